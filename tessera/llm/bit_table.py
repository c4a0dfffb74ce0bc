"""Bit tables of fixed size: cheap tests for "perhaps in the set" that can go to every task.

A table has a bit set for every hash of a set. Testing a hash never misses a
member; a few others pass, more as the table fills up, so callers check again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """A table of ``2 ** bits`` bits for the values of ``column``, a 64-bit hash.

    Tasks combine bits before the shuffle, and the driver receives the bytes of
    the table, however many hashes there are.
    """
    words_in_part = min(1 << 13, 1 << (bits - 6))
    word = F.shiftright(F.col(column).bitwiseAND((1 << bits) - 1), 6)
    mark = F.expr(f"shiftleft(1L, int(`{column}` & 63))")
    words = hashes.groupBy(word.alias("word")).agg(F.bit_or(mark).alias("marks"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(words_in_part, dtype=np.int64)
        part[rows["word"].to_numpy() % words_in_part] = rows["marks"].to_numpy()
        return pd.DataFrame({"part": [rows["word"].iloc[0] // words_in_part], "marks": [part.tobytes()]})

    parts = words.groupBy(F.floor(F.col("word") / words_in_part)).applyInPandas(pack, "part long, marks binary")
    table = np.zeros((1 << (bits - 6)) // words_in_part * words_in_part, dtype=np.uint64)
    for row in parts.collect():
        table[row["part"] * words_in_part :][:words_in_part] = np.frombuffer(row["marks"], dtype=np.uint64)
    return table


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (unsigned 64-bit) has its bit set."""
    bit = hashes & np.uint64(64 * len(table) - 1)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads unsigned 64-bit integers evenly over all bits; different inputs stay different."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))
