"""Tables of flags that tell in advance which hashes are worth looking up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table has one byte for each slot, however many hashes it stands for.
SLOTS = 1 << 22


def flag_table(hashes: DataFrame, column: str) -> np.ndarray:
    """Flags at the slots of all hashes in ``column``; other hashes are flagged by chance as the table fills."""
    slots = hashes.select(F.col(column).bitwiseAND(F.lit(SLOTS - 1)).alias("slot")).distinct()
    table = np.zeros(SLOTS, bool)
    table[slots.toPandas()["slot"].to_numpy(np.int64)] = True  # at most SLOTS rows
    return table


def flagged(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return table[hashes & hashes.dtype.type(SLOTS - 1)]
