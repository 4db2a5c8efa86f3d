"""Prepares a training corpus: each stage filters or packs what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import contaminated_words
from quarry.llm.line_templates import drop_repeated_lines
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.packing import default_tokenizer, pack_documents
from quarry.llm.text import pick, written
from quarry.llm.toxicity import score_toxicity
from quarry.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scores = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return pick(docs, scores.where("predicted = 1"), "left_anti")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across them; ``n_chars`` follows the new text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return pick(docs, near_duplicate_groups(docs).where("not kept"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no window of a benchmark item."""
    found = contaminated_words(docs, read_table(spark, sf_dir, "benchmark"))
    return pick(docs, found.where(F.size("hits") > 0), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' tokens placed into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
