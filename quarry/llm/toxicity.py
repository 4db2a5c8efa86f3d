"""Toxicity scores: gradient-boosted trees over dense text features, calibrated isotonically."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import written
from quarry.tables import read_table

# The model learns from at most this many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 20_000
# A lexicon word is this much likelier in toxic documents and appears in this share of them.
LEXICON_ODDS, LEXICON_SHARE, LEXICON_WORDS = 8.0, 0.02, 1_000
NEAR_WORDS = 5
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre "
                          "vos tú ti tus usted ustedes vosotros".split())
WORD = re.compile(r"[^\W\d_]+")
CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
SYMBOL = re.compile(r"[^\w\s.,;:'\"-]")
DISGUISED = re.compile(r"(?<!\w)[^\W\d_]+(?:[0-9@$*!|+.-]+[^\W\d_]+)+(?!\w)")
# Characters that stand for letters in disguised words.
PLAIN = str.maketrans("013457@$!|+", "oieastasilt", "*.-")
FEATURES = ["hit_density", "hits", "weight_density", "top_weight", "kinds", "near_second_person", "second_person",
            "capitals", "exclamations", "symbols", "disguised", "disguised_hits", "words"]


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The values of ``FEATURES`` for one text; all zero for a text without words."""
    text = text or ""
    words = WORD.findall(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    hits = [i for i, word in enumerate(words) if word in lexicon]
    weights = [lexicon[words[i]] for i in hits]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
    disguised = DISGUISED.findall(text)
    uncovered = sum(word.lower().translate(PLAIN) in lexicon for word in disguised)
    return [len(hits) / n, math.log1p(len(hits)), sum(weights) / n, max(weights, default=0.0),
            float(len({words[i] for i in hits})), near / max(1, len(hits)),
            sum(map(SECOND_PERSON.__contains__, words)) / n, len(CAPITAL.findall(text)) / len(text),
            text.count("!") / n, len(SYMBOL.findall(text)) / n, len(disguised) / n, float(uncovered), math.log(n)]


def with_features(documents: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``doc_id`` and one column for each of ``FEATURES``."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([text_features(text, lexicon) for text in batch.text], columns=FEATURES, dtype=float)
            rows.insert(0, "doc_id", batch.doc_id.to_numpy())
            yield rows

    return documents.select("doc_id", "text").mapInPandas(
        measure, "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES))


def learn_lexicon(examples: DataFrame) -> dict[str, float]:
    """Log odds of the words that mark toxic texts; ``examples`` has ``text`` and ``toxic``."""
    texts = examples.select("text", "toxic").distinct()
    sizes = {toxic: n for toxic, n in texts.groupBy("toxic").count().collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return {}
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    toxic, other = F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    odds = F.log(((toxic + 0.5) / sizes[1]) / ((other + 0.5) / sizes[0]))
    found = (words.where("word != ''").groupBy("word").agg(toxic.alias("toxic"), odds.alias("odds"))
             .where((F.col("toxic") >= max(2, LEXICON_SHARE * sizes[1])) & (F.col("odds") >= math.log(LEXICON_ODDS)))
             .orderBy(F.desc("odds"), "word").limit(LEXICON_WORDS))
    return {row.word: row.odds for row in found.collect()}


def fold(doc_id: Column) -> Column:
    """A fifth of all documents, 0 to 4, by the checksum of the id's text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)).cast("int")


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(``doc_id``, ``held_out``, ``score``, ``predicted``) for every document.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1,
    null ignored).  Labels of fold 0 are never read, so those documents measure the model.
    Folds 2 to 4 give the lexicon and the trees, fold 1 the calibration, together from at most
    20,000 documents.  Features are lexicon densities, second-person words near lexicon words,
    capitals, punctuation and disguised spellings.  Null and empty texts score like any text
    without words.  When the labels hold only one class, or none, every document gets the share
    of toxic labels (0 without labels).
    """
    labelled = (labels.where(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id")) != 0)).select("doc_id", "toxic")
                .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    examples = written(documents.select("doc_id", "text").join(F.broadcast(labelled), "doc_id"), "toxicity_examples")
    trees_part, calibration_part = fold(F.col("doc_id")) != 1, fold(F.col("doc_id")) == 1
    lexicon = learn_lexicon(examples.where(trees_part))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    held_out = (fold(F.col("doc_id")) == 0).alias("held_out")

    learn = written(with_features(examples, lexicon).join(examples.select("doc_id", "toxic"), "doc_id"),
                    "toxicity_features")
    counts = {(bool(part), toxic) for part, toxic in learn.select(trees_part, "toxic").distinct().collect()}
    if len(counts) < 4:
        share = learn.agg(F.avg("toxic")).first()[0] or 0.0
        scored = documents.select("doc_id", held_out, F.lit(float(share)).alias("score"))
    else:
        learn = assemble.transform(learn.coalesce(4)).select("doc_id", "features", F.col("toxic").cast("double").alias("toxic"))
        trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=10, seed=1,
                              ).fit(learn.where(trees_part))
        raw = vector_to_array("probability")[1]
        calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(
            trees.transform(learn.where(calibration_part)).select(raw.alias("raw"), "toxic"))
        rated = trees.transform(assemble.transform(with_features(documents, lexicon))).select("doc_id", raw.alias("raw"))
        scored = calibration.transform(rated).select("doc_id", held_out, "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from ``labels``."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
