"""Near-duplicate documents by MinHash bands, with every link confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.components import connected_components
from quarry.llm.text import UniversalMinima, mixed, pick, shingle_set, written
from quarry.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# 32 bands of 4 minima miss a pair at similarity 0.75 five times in a million, and fewer above.
BANDS, ROWS = 32, 4
# A pair at 0.75 agrees in less than this share of its 128 minima once in ten million cases.
LEAST_AGREEMENT = 0.55


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    minima = UniversalMinima(BANDS * ROWS)
    salt = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        out = []
        for doc_id, text in zip(batch.doc_id, batch.text, strict=True):
            shingles = shingle_set(text, SHINGLE_WORDS)
            if not len(shingles):
                out.append((doc_id, 0, None, None, None))
                continue
            low = minima(shingles)
            bands = salt
            for column in low.reshape(BANDS, ROWS).T:
                bands = mixed(bands + column)
            out.append((doc_id, len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(),
                        bands.view(np.int64), mixed(low).astype(np.uint16).tobytes()))
        yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_key", "bands", "signature"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc": batch.doc_id, "shingles": [
            shingle_set(text, SHINGLE_WORDS).view(np.int64) for text in batch.text]})


@F.pandas_udf(DoubleType())
def _agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of equal minima of two signatures."""
    return pd.Series([np.mean(np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16))
                      for a, b in zip(left, right, strict=True)], dtype="float64")


def _confirmed(documents: DataFrame, pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose signatures agree and whose full shingle sets are similar."""
    side = lambda name: signatures.select(F.col("doc_id").alias(name), F.col("signature").alias(f"{name}_signature"))
    likely = written(pairs.join(side("a"), "a").join(side("b"), "b")
                     .where(_agreement("a_signature", "b_signature") >= LEAST_AGREEMENT).select("a", "b"), "likely")
    chosen = pick(documents, likely.select(F.col("a").alias("doc_id")).union(likely.select("b")))
    sets = written(chosen.mapInPandas(_sets, "doc long, shingles array<long>"), "shingles")
    full = (likely.join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("b_set")), "b")
            .join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("a_set")), "a"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return written(full.where(100 * shared >= SIMILARITY_PERCENT * (F.size("a_set") + F.size("b_set") - shared))
                   .select("a", "b"), "near_links")


def _possible_between_groups(documents: DataFrame, undecided: DataFrame) -> DataFrame:
    """Pairs of documents in different groups that can still be similar enough.

    With the shingles of every set in one order, rarest first, two similar sets must share one
    early in both: at least ``need`` shingles have to follow.  Texts that share a passage but
    differ elsewhere have their own rare shingles in front, so they never meet.
    """
    sets = pick(documents, undecided.withColumnRenamed("doc", "doc_id")).mapInPandas(_sets, "doc long, shingles array<long>")
    entries = written(sets.select("doc", F.explode("shingles").alias("shingle")), "rest_shingles")
    counts = entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # A shingle of one document cannot be shared, but takes its place in front.
    ordered = (entries.join(counts, "shingle", "left").groupBy("doc").agg(
        F.count("*").alias("size"), F.array_sort(F.collect_list(F.when(F.col("n") > 1, F.struct("n", "shingle")))).alias("common"))
        .withColumn("own", F.col("size") - F.size("common")))
    early = (ordered.join(undecided, "doc").select("doc", "group", "size", "own", F.posexplode("common").alias("at", "entry"))
             .select("doc", "group", "size", F.col("entry.shingle").alias("shingle"),
                     (F.col("size") - F.col("own") - F.col("at")).alias("left"))
             .where(100 * F.col("left") >= SIMILARITY_PERCENT * F.col("size")))
    early = written(early, "early_shingles")
    # Members of the group that most documents of a shingle belong to are compared with the others only.
    main = (early.groupBy("shingle", "group").agg(F.count("*").alias("n")).groupBy("shingle")
            .agg(F.max_by("group", "n").alias("main"), F.count("*").alias("groups")).where("groups > 1").select("shingle", "main"))
    side = lambda name: F.struct("doc", "group", "size", "left").alias(name)
    a = early.join(main, "shingle").where("group != main").select("shingle", side("a"))
    b = early.join(main, "shingle").select("shingle", "main", side("b"))
    need = SIMILARITY_PERCENT * (F.col("a.size") + F.col("b.size"))
    return (a.join(b, "shingle").where("a.group != b.group and (b.group = main or a.doc < b.doc)")
            .where((100 + SIMILARITY_PERCENT) * F.least("a.left", "b.left") >= need)
            .select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct())


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    ``documents`` has a unique ``doc_id`` and a ``text``; other columns are ignored.  Two
    documents are linked when the Jaccard similarity of their sets of 5-word shingles is at
    least 0.75; ``component_id`` is the smallest ``doc_id`` reachable over links and ``kept``
    marks that document.  A text of fewer than five words is one shingle; null, empty and blank
    texts have no shingle, are linked with nothing and are kept.

    Equal shingle sets are merged first, so copies cost one row each.  Each band bucket links
    its members to its smallest one, which joins a large group in linear work.  Buckets that
    still hold several groups are searched again for links between groups, so none is lost.
    """
    documents = documents.select("doc_id", "text")
    prints = written(documents.mapInPandas(
        _fingerprints, "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"), "minhash")
    classes = written(prints.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first")), "classes")
    distinct = prints.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    banded = distinct.select(F.col("doc_id").alias("doc"), F.explode("bands").alias("band"))
    centers = banded.groupBy("band").agg(F.min("doc").alias("center"), F.count("*").alias("n")).where("n > 1")
    buckets = written(banded.join(centers.drop("n"), "band"), "buckets")

    signatures = prints.select("doc_id", "signature")
    links = _confirmed(documents, buckets.where("doc != center").select(
        F.col("center").alias("a"), F.col("doc").alias("b")).distinct(), signatures)
    groups = written(connected_components(links), "groups")

    placed = buckets.join(groups.withColumnRenamed("node", "doc"), "doc", "left").join(
        groups.select(F.col("node").alias("center"), F.col("component").alias("center_group")), "center", "left")
    placed = written(placed.select("band", "doc", F.coalesce("component", "doc").alias("group"),
                                   F.coalesce("center_group", "center").alias("center_group")), "placed")
    open_bands = placed.where("group != center_group").select("band").distinct()
    undecided = written(placed.join(open_bands, "band", "left_semi").select("doc", "group").distinct(), "undecided")
    rest = _possible_between_groups(documents, undecided)
    more = _confirmed(documents, rest, signatures)
    if not more.isEmpty():
        groups = written(connected_components(links.union(more)), "groups")

    return (prints.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .join(groups, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
