"""Operators that turn a text corpus into training data for language models.

All operators handle these edge cases the same way; see each docstring for specific behaviour:

- Only the documented input columns are read, so extra columns never cause name collisions.
- Rows with a null id are skipped, since they cannot be identified in the output.
- Null text is treated as empty. Text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
"""

from gasday.session import register_module_by_value

register_module_by_value(__name__)
