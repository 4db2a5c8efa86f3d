"""Document fingerprints that follow edit distance: Order MinHash over character k-mers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from quarry.llm.text import MIX, mixed

KMER_CHARS = 8
FUNCTIONS = 32
# Elements of the table of hash values that are held at once.
BLOCK = 1 << 20
SEEDS = np.random.default_rng(11).integers(0, 2**31, (2, FUNCTIONS, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def order_minhash(text: str | None) -> str:
    """32 hashed pairs of k-mers as 4 hexadecimal digits each.

    Repeats of a k-mer are numbered, so each occurrence is an element of its own.  Each hash
    function picks its two smallest elements, keeps them in text order and hashes their k-mers.
    Moved passages therefore change the fingerprint, unlike with plain MinHash.  A text shorter
    than a k-mer is one k-mer; null counts as empty.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    size = max(1, min(KMER_CHARS, len(points)))
    points = points if len(points) else np.zeros(1, np.uint64)
    kmers = np.zeros(len(points) - size + 1, np.uint64)
    for k in range(size):
        kmers = kmers * MIX + points[k : k + len(kmers)]
    kmers = mixed(kmers)
    order = np.argsort(kmers, kind="stable")
    ordered = kmers[order]
    places = np.arange(len(kmers))
    first = np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], places, 0))
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[order] = places - first
    elements = (mixed(kmers + occurrence * MIX) >> np.uint64(32)).astype(np.uint32)

    pairs, step = [], max(1, BLOCK // len(elements))
    for i in range(0, FUNCTIONS, step):
        values = elements * SEEDS[0, i : i + step] + SEEDS[1, i : i + step]
        rows = np.arange(len(values))
        low = values.argmin(axis=1)
        values[rows, low] = np.iinfo(np.uint32).max
        pairs.append(np.sort([low, values.argmin(axis=1)], axis=0))
    left, right = np.concatenate(pairs, axis=1)
    return mixed(kmers[left] * MIX + kmers[right]).astype(">u2").tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """``order_minhash`` of a text column."""
    return texts.map(order_minhash)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of equal pairs of two fingerprints, 0 to 1; null if either is null."""
    digits = lambda value: np.frombuffer(bytes.fromhex(value), np.uint16)
    return pd.Series([float(np.mean(digits(a) == digits(b))) if a and b else None
                      for a, b in zip(left, right, strict=True)], dtype="float64")
