"""URL verdicts: listed rules first, then naive Bayes over segmented host and path words."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from quarry.llm.text import ascii_lower, look_up, written
from quarry.tables import read_table

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# Words of site names that mark unwanted pages; hosts that hold one are the model's examples.
UNWANTED = frozenset("adult ads bet betting bingo casino escort gambling malware nude pills poker porn sex spam "
                     "tracker track viagra warez xxx".split())
LONGEST_WORD = 24
# Rows per batch of word candidates, so that a long name takes little memory.
CANDIDATE_ROWS = 50_000
# Log odds are summed as whole numbers of this size, so their order never changes a verdict.
ODDS_UNIT = 1_000_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z folded) and path of a url; both empty without ``://`` or for null."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits the host or a parent domain, else null."""
    fits = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        domain, _, start = rule.partition("/")
        within = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(within & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def pieces(host: Column, path: Column) -> Column:
    """Runs of letters of host and path, in lower case."""
    return F.array_remove(F.split(F.lower(F.concat_ws("/", host, path)), r"[^\p{L}]+"), "")


def segment(name: str, cost: dict[str, float], unknown: float) -> list[str]:
    """The likeliest split of a run of letters under a unigram model (Viterbi).

    ``cost`` is the negative log probability of each word.  An unknown word costs ``unknown``
    and as much again for each of its letters, so unknown names stay whole.
    """
    best, last = [0.0] + [math.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            price = best[start] + cost.get(name[start:end], unknown * (1 + (end - start) / 4))
            if price < best[end]:
                best[end], last[end] = price, start
    words, end = [], len(name)
    while end:
        words.append(name[last[end]:end])
        end = last[end]
    return words[::-1]


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every part of a name that can be a word: two letters or more, up to the longest word."""
    for batch in batches:
        parts = ((name, name[start:end]) for name in batch.name for start in range(len(name) - 1)
                 for end in range(start + 2, min(start + LONGEST_WORD, len(name)) + 1))
        for rows in batched(parts, CANDIDATE_ROWS):
            yield pd.DataFrame(rows, columns=["name", "word"])


def split_names(names: DataFrame, unwanted: frozenset[str]) -> DataFrame:
    """``names`` (``name``, ``hosts``, ``uses``) with ``words``, the likeliest split of each name.

    Words are all names that stand on several hosts, and those of ``unwanted``; a name of one host
    only can be several words run together.
    """
    spark = names.sparkSession
    listed = spark.createDataFrame([(word, 0) for word in sorted(unwanted)], "word string, hosts long")
    seen = names.where(F.length("name").between(2, LONGEST_WORD) & (F.col("hosts") > 1)).select(F.col("name").alias("word"), "hosts")
    counts = written(seen.unionByName(listed).groupBy("word").agg((F.sum("hosts") + 1).alias("n")), "url_vocabulary")
    total = math.log(counts.agg(F.sum("n")).first()[0] or 1)

    candidates = written(names.select("name").mapInPandas(_candidates, "name string, word string").distinct(), "url_candidates")
    words = written(candidates.groupBy("word").agg(F.count("*").alias("uses")).join(counts, "word"), "url_words_used")
    known = (look_up(candidates, words, "word", "uses").groupBy("name")
             .agg(F.map_from_entries(F.collect_list(F.struct("word", (F.lit(total) - F.log("n")).alias("cost")))).alias("costs")))

    @F.pandas_udf(ArrayType(StringType()))
    def split(name: pd.Series, costs: pd.Series) -> pd.Series:
        return pd.Series([segment(text, dict(cost or ()), total + 1) for text, cost in zip(name, costs, strict=True)], dtype=object)

    return names.join(known, "name", "left").select("name", "hosts", "uses", split("name", "costs").alias("words"))


def word_odds(urls: DataFrame) -> DataFrame:
    """Per word of ``urls`` (``words``, ``marked``) how much likelier marked urls hold it (log odds), and its ``uses``."""
    examples = urls.select("marked", F.explode("words").alias("word"))
    counts = written(examples.groupBy("word").agg(F.count_if("marked").alias("bad"), F.count_if(~F.col("marked")).alias("good")), "url_word_counts")
    sums = counts.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("bad", "good")), F.count("*").alias("words")).first()
    share = lambda name: F.log((F.col(name) + 1) / float(sums[name] + sums.words + 1))
    return written(counts.select("word", (F.col("bad") + F.col("good")).alias("uses"),
                                 F.round((share("bad") - share("good")) * ODDS_UNIT).cast("long").alias("odds")), "url_word_odds")


def judge_urls(urls: DataFrame, rules: dict[str, str], unwanted: frozenset[str] = UNWANTED) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``words`` and ``verdict`` (allow or block).

    ``urls`` has a ``url`` and an id column ``page_id``; other columns are dropped.  The longest
    fitting rule decides.  Without one, concatenated names are split into words by a unigram
    model, counted over the pieces of all distinct hosts and paths, and a multinomial naive Bayes
    model decides.  Its examples are all urls: unwanted are those with a word of ``unwanted``.
    Null, empty and malformed urls have an empty host and path and are allowed.  Repeated ids and
    urls keep a row each.

    Both models keep every word, as tables joined to the urls' names and words.
    """
    host, path = host_and_path(F.col("url"))
    parts = written(urls.select("page_id", host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("row"))
                    .withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules), "pieces": pieces(F.col("host"), F.col("path"))}), "url_parts")
    names = (parts.select("host", F.explode("pieces").alias("name")).groupBy("host", "name").agg(F.count("*").alias("uses"))
             .groupBy("name").agg(F.count("*").alias("hosts"), F.sum("uses").alias("uses")))
    splits = written(split_names(written(names, "url_names"), unwanted).drop("hosts"), "url_splits")
    words = (look_up(parts.select("row", F.posexplode("pieces").alias("at", "name")), splits, "name", "uses")
             .groupBy("row").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "words"))), lambda piece: piece.words)).alias("words")))
    none = F.array().cast("array<string>")
    rated = parts.drop("pieces").join(words, "row", "left").withColumn("words", F.coalesce("words", none))
    rated = written(rated.withColumn("marked", F.arrays_overlap("words", F.array(*map(F.lit, sorted(unwanted))))), "url_words")

    urls_of = rated.agg(F.count_if("marked").alias("bad"), F.count_if(~F.col("marked")).alias("good")).first()
    prior = round(math.log((urls_of.bad + 1) / (urls_of.good + 1)) * ODDS_UNIT)
    scores = (look_up(rated.select("row", F.explode("words").alias("word")), word_odds(rated), "word", "uses")
              .groupBy("row").agg(F.sum("odds").alias("odds")))
    listed = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    learned = F.when(F.coalesce("odds", F.lit(0)) + prior > 0, "block").otherwise("allow")
    return rated.join(scores, "row", "left").select("page_id", "host", "path", "rule", F.coalesce(listed, learned).alias("verdict"), "words")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which urls of the ``pages`` table to crawl."""
    return judge_urls(read_table(spark, root, "pages"), RULES)
