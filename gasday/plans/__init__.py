"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries only wire tables to the operators, jobs, reports and models. Those that write take an
`output_dir` for their warehouse, which defaults to a new directory under `spark.checkpoint.dir`.
"""
