"""Words and word shingles of whole texts, as used inside Arrow batches.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  Only ``A-Z`` are lower-cased.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from recordsmith.session import ship_package, table_path

SHINGLE_WORDS = 5
# Odd 64-bit multipliers, one per place in a shingle.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)
# Stands for a null doc_id while rows are shuffled: it sorts last and is never the smallest.
NO_ID = (1 << 63) - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of ``folder``; makes this package importable on the workers first."""
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, ``A-Z`` lower-cased; none for a null text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per window of ``size`` words; a shorter text is one window of all its words."""
    width = min(size, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for place in range(width):
        total += hashes[place:place + count] * _PLACES[place]
    return mix(total)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; empty without words."""
    return np.unique(window_hashes(word_hashes(folded_words(text))))
