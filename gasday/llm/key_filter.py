"""A blocked Bloom filter that lets tasks drop rows that cannot match in a downstream join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

MIN_CELLS = 1 << 14
# Caps the filter at 32 MiB. Beyond about 16 million keys, only the false-positive rate grows.
MAX_CELLS = 1 << 22
KEYS_PER_CELL = 4
# Each key sets four bits in one 64-bit cell. Its low 24 bits select them; the next select the cell.
_BIT_SHIFTS = (0, 6, 12, 18)
_CELL_SHIFT = 24


def build_filter(keys: DataFrame) -> np.ndarray:
    """Build a Bloom filter from the `key` column, which must hold well-mixed 64-bit hashes."""
    num_cells = min(
        max(1 << (keys.count() // KEYS_PER_CELL).bit_length(), MIN_CELLS), MAX_CELLS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _BIT_SHIFTS
    )
    cell_idx = shiftright("key", _CELL_SHIFT).bitwiseAND(num_cells - 1).alias("cell")
    cell_masks = (
        keys.groupBy(cell_idx).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom_filter


def may_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible, but false negatives are not."""
    cells = bloom_filter[(keys >> _CELL_SHIFT) & (len(bloom_filter) - 1)]
    all_bits_set = np.ones(len(keys), np.int64)
    for shift in _BIT_SHIFTS:
        all_bits_set &= cells >> ((keys >> shift) & 63)
    return all_bits_set.astype(bool)
