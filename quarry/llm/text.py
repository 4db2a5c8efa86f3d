"""Word hashing, signature and table helpers shared by the corpus operators."""

from __future__ import annotations

import string

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir

MIX = np.uint64(0x9E3779B97F4A7C15)
# Up to this many ids (32 MB) are broadcast to pick documents; more are joined by shuffle.
BROADCAST_IDS = 4_000_000
# Keys with more than one in this many uses are frequent; there can't be more of them than this.
FREQUENT_KEYS = 10_000


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table in the session's shared folder and read back.

    Later steps read the files, so a lost executor never recomputes what came before, and the
    optimizer knows the table's size.
    """
    path = f"{work_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pick(documents: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose ``doc_id`` is in ``ids`` (``left_semi``) or is not (``left_anti``).

    Few ids are broadcast, so that texts stay where they are; many are joined by shuffle.
    """
    ids = written(ids.select("doc_id").distinct(), "ids")
    return documents.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how).select(*documents.columns)


def look_up(rows: DataFrame, table: DataFrame, key: str, uses: str) -> DataFrame:
    """``rows`` joined with ``table``, which holds each ``key`` once and in ``uses`` how often it is used.

    Frequent keys are broadcast and the others joined by shuffle, so no key's rows meet in one task.
    """
    limit = (table.agg(F.sum(uses)).first()[0] or 0) / FREQUENT_KEYS
    frequent = F.broadcast(table.where(F.col(uses) > limit))
    others = rows.join(F.broadcast(table.where(F.col(uses) > limit).select(key)), key, "left_anti")
    return rows.join(frequent, key).unionByName(others.join(table.where(F.col(uses) <= limit), key))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``size`` words.

    Words are separated by ASCII white space and A to Z are folded.  A text of fewer words is
    one shingle; a text without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * MIX + hashes[k : k + len(total)]
    return np.unique(mixed(total + np.uint64(size)))


class UniversalMinima:
    """Minima of ``count`` universal hash functions ``a * x + b`` modulo 2 ** 64, ``a`` odd."""

    def __init__(self, count: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.a = rng.integers(0, 2**63, count, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        self.b = rng.integers(0, 2**63, count, np.uint64)[:, None] * np.uint64(2)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        blocks = (values[i : i + 512] for i in range(0, len(values), 512))
        return np.minimum.reduce([(self.a * block + self.b).min(axis=1) for block in blocks])
