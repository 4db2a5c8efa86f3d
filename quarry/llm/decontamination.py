"""Benchmark decontamination: words of training documents that repeat benchmark windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import ascii_lower, look_up, written
from quarry.tables import read_table

WINDOW_WORDS = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows up to this number (about 1 GB of text) are broadcast; more are joined by shuffle.
BROADCAST_WINDOWS = 5_000_000


def _words(text: Column) -> Column:
    """Folded words: runs of digits, letters and all characters beyond ASCII."""
    pieces = F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), "")
    return F.coalesce(pieces, F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct (``item_id``, ``window``) of ``width`` consecutive words; a shorter item is one window."""
    n = F.size("words")
    spans = F.transform(F.sequence(F.lit(1), F.greatest(n - width + 1, F.lit(1))),
                        lambda i: F.slice("words", i, F.lit(width)))
    return (items.select("item_id", _words(F.col("text")).alias("words")).where(n > 0)
            .select("item_id", F.explode(spans).alias("window")).distinct())


def _found_in_place(words: DataFrame, grams: DataFrame, lengths: list[int]) -> DataFrame:
    """Windows by document and place (``doc_id``, ``at``, ``length``, ``window``), found in a broadcast table.

    Place 0 stands for the document itself and has its word count ``n``.
    """
    # Position 0 carries the document's word count through the scan and matches no window.
    places = words.select("doc_id", "words", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("at"))
    if len(lengths) > 1:
        places = places.withColumn("span", F.explode(F.array(*map(F.lit, lengths))))
    else:
        places = places.withColumn("span", F.lit(lengths[0]))
    inside = (F.col("at") > 0) & (F.col("at") + F.col("span") - 1 <= F.size("words"))
    run = F.slice("words", F.greatest("at", F.lit(1)), F.col("span"))
    probes = places.withColumn("key", F.when(inside, F.xxhash64(run)))
    return (probes.join(F.broadcast(grams), (F.col("key") == F.col("gram")) & (run == F.col("window")), "left")
            .where("at = 0 or gram is not null")
            .select("doc_id", "at", "length", "window", F.when(F.col("at") == 0, F.size("words")).alias("n")))


def _found_by_shuffle(words: DataFrame, grams: DataFrame, lengths: list[int]) -> DataFrame:
    """The same as ``_found_in_place`` for a table of any size.

    Only places and hashes are shuffled.  The words of a document are fetched once, for those
    with a matching hash, and confirm all of its matches.
    """
    starts = lambda length: F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))), lambda at: F.struct(
        at.alias("at"), F.when(at + length - 1 <= F.size("words"), F.xxhash64(F.slice("words", at, F.lit(length)))).alias("gram")))
    probes = words.select("doc_id", F.inline(F.concat(*map(starts, lengths)))).where("gram is not null")
    uses = written(probes.groupBy("gram").agg(F.count("*").alias("uses")).join(grams.select("gram").distinct(), "gram"), "windows_used")
    likely = written(look_up(probes, uses, "gram", "uses").select("doc_id", "at", "gram"), "likely_windows")
    texts = look_up(likely, uses.join(grams, "gram").groupBy("gram").agg(F.first("uses").alias("uses"), F.collect_set("window").alias("windows")), "gram", "uses")
    by_document = texts.select("doc_id", "at", F.explode("windows").alias("window")).groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "window")).alias("matches"))
    same = lambda match: F.slice("words", match["at"], F.size(match["window"])) == match["window"]
    hits = words.join(by_document, "doc_id").select("doc_id", F.inline(F.filter("matches", same)))
    none = lambda kind: F.lit(None).cast(kind)
    return (hits.select("doc_id", "at", F.size("window").alias("length"), "window", none("int").alias("n"))
            .unionByName(words.select("doc_id", F.lit(0).alias("at"), none("int").alias("length"), none("array<string>").alias("window"), F.size("words").alias("n"))))


def contaminated_words(documents: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per document its words, the words inside benchmark windows and the items they come from.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Returns
    ``doc_id``, ``n_words``, ``hits`` (array of 1-based word positions) and ``items`` (sorted
    array of item ids as strings; a null id has no name and is left out).  Texts that are null
    or hold no words give zero words and no hits, and items without words match nothing.
    Repeated items count once; ``doc_id`` must be unique.

    Each word position is looked up once per window length in a hash table of windows, and a
    match on the hash is confirmed on the words themselves.
    """
    windows = written(benchmark_windows(items, width), "windows")
    grams = windows.select("window", F.size("window").alias("length"), F.xxhash64("window").alias("gram")).distinct()
    lengths = sorted(r[0] for r in grams.select("length").distinct().collect()) or [width]
    words = documents.select("doc_id", _words(F.col("text")).alias("words"))
    search = _found_in_place if grams.count() <= BROADCAST_WINDOWS else _found_by_shuffle
    found = written(search(words, grams, lengths).distinct(), "window_hits")
    names = (found.where("at > 0").select("doc_id", "window").distinct().join(windows, "window")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    hits = (found.where("at > 0").select("doc_id", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("hit"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("hit")).alias("hits")))
    none = F.array()
    return (found.where("at = 0").select("doc_id", F.col("n").alias("n_words")).distinct()
            .join(hits, "doc_id", "left").join(names, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("hits", none.cast("array<int>")).alias("hits"),
                    F.coalesce("items", none.cast("array<string>")).alias("items")))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat windows of the ``benchmark`` table, and how much of them."""
    found = contaminated_words(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
