"""Lines that recur across documents, found with a template tree of fixed depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import written
from quarry.tables import read_table

LEADING_TOKENS = 3
OPEN_SPANS = 4
# A template counts when so many documents each fill it with a wording that no earlier one has.
LEAST_WORDINGS = 10
SPACE = r"(?U)\s+"
# A whole token that holds a digit; anchored at its start, so long tokens cost one pass.
VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
# A whole token that holds a letter and, once tokens with digits are open, no digit.
WORD = r"(?<!\S)[^\s\p{L}]*+\p{L}\S*+"
# Numbers are open only in lines with so many words, and so many words to each number: the rest is data.
LEAST_WORDS, WORDS_PER_NUMBER = 5, 2


def _leaves(lines: DataFrame) -> DataFrame:
    """Lines that are not blank: their text's hash, and their leaves in the tree if something in them is open.

    A leaf leaves tokens with digits open and one span of a long line's tokens.
    """
    text = F.col("text")
    tokens = lines.select("doc_id", "line", "text", F.trim(F.regexp_replace(text, SPACE, " ")).alias("tokens")).where("tokens != ''")
    # Every token with a digit becomes "0", so that each "0" stands for one of them.
    opened = tokens.withColumn("fixed", F.when(F.col("tokens").rlike("[0-9]"), F.regexp_replace("tokens", VARIABLE, "0")))
    count = lambda column, part: F.length(column) - F.length(F.replace(column, F.lit(part), F.lit("")))
    numbers, words = count("fixed", "0"), F.regexp_count("fixed", F.lit(WORD))
    data = F.col("fixed").isNotNull() & (words < F.greatest(F.lit(LEAST_WORDS), WORDS_PER_NUMBER * numbers))
    counted = opened.select("doc_id", "line", "text", data.alias("data"), F.col("fixed").isNotNull().alias("numbered"), F.coalesce("fixed", "tokens").alias("tokens"),
                            (count("tokens", " ") + 1).alias("n"))
    width = F.floor((F.col("n") - LEADING_TOKENS) / OPEN_SPANS).cast("int")
    leaves = []
    for i in range(OPEN_SPANS):
        before = LEADING_TOKENS + i * width
        after = F.col("n") - before - width if i < OPEN_SPANS - 1 else F.lit(0)
        leaves.append(F.xxhash64("n", F.lit(i), F.call_function("substring_index", "tokens", F.lit(" "), before),
                                 F.call_function("substring_index", "tokens", F.lit(" "), -after)))
    return counted.select("doc_id", "line", F.xxhash64(F.trim(text)).alias("text"),
                          F.when(F.col("data") | ((width < 1) & ~F.col("numbered")), F.array().cast("array<bigint>"))
                          .when(width < 1, F.array(F.xxhash64("tokens"))).otherwise(F.array(*leaves)).alias("leaves"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``repeated``): 0-based numbers of lines that recur, in ascending order.

    A line recurs if an earlier document has the same text, spaces at its ends aside, or if an
    earlier document has its template.  A line's path in the tree is its token count, its first
    three tokens and then its other tokens with one quarter of them open; tokens with digits are
    open where they stand among enough words.  A path is a template only if ten documents each
    bring a wording of their own, so sentences that differ in what they say about a few things
    are kept.  Rows of numbers are data: only their exact text makes them equal.  Lines of fewer
    than seven tokens, such as those of scripts without spaces, have no open span.  The document
    with the smallest id keeps the line.
    """
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    leaves = written(_leaves(lines), "line_leaves")
    copied = leaves.groupBy("text").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = leaves.select("doc_id", "line", "text").join(copied.select("text", "first"), "text").where("doc_id > first")
    each = leaves.select("doc_id", "line", "text", F.explode("leaves").alias("leaf"))
    # Few paths are frequent, so their wordings are counted apart from all other lines.
    frequent = each.groupBy("leaf").agg(F.count("*").alias("lines")).where(F.col("lines") >= LEAST_WORDINGS).select("leaf")
    filled = written(each.join(frequent, "leaf"), "frequent_leaves")
    templates = (filled.groupBy("leaf", "text").agg(F.min("doc_id").alias("introduced"))
                 .groupBy("leaf").agg(F.min("introduced").alias("first"), F.count_distinct("introduced").alias("wordings"))
                 .where(F.col("wordings") >= LEAST_WORDINGS).select("leaf", "first"))
    alike = filled.join(templates, "leaf").where("doc_id > first")
    return (copies.select("doc_id", "line").unionByName(alike.select("doc_id", "line"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("repeated")))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without lines that recur across documents; all columns are kept.

    ``documents`` has a unique ``doc_id`` and a ``text``.  Every recurring line stays in the
    document with the smallest id and goes from all others.  A document that loses its last
    line with a word goes too: it held nothing that others do not.  Null, empty and blank texts
    lose nothing and stay, and lines that recur only within one document stay.
    """
    dropped = repeated_lines(documents).select(F.col("doc_id").alias("__doc_id"), "repeated")
    # Kept lines are fetched by number from an array of its own column, so each is copied once.
    numbers = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "repeated")
    kept = F.array_join(F.transform(numbers, lambda i: F.get("__lines", i)), "\n")
    return (documents.join(dropped, F.col("doc_id") == F.col("__doc_id"), "left")
            .withColumn("__lines", F.when(F.col("repeated").isNotNull(), F.split("text", "\n")))
            .withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(kept))
            .where(F.col("repeated").isNull() | F.col("text").rlike(r"(?U)\S"))
            .select(*documents.columns))


def document_lines_kept(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without recurring lines, with the new text's length."""
    return drop_repeated_lines(read_table(spark, root, "documents")).withColumn("n_chars", F.length("text").cast("long"))
