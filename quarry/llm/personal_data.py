"""Personal data in texts, and the terms around it that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text import look_up, pick, written
from quarry.tables import read_table

# Each pattern starts only where a run of its characters starts, or where the last match ended,
# and never gives characters back, so that long runs cost one pass.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A character that every match of the kind holds; texts without it are not searched.
MARKS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"
# A term reveals a value when whoever reads it is left with this many bits of doubt, or fewer.
DOUBT_BITS = 1.0
# Between a letter and anything else.
WORD_EDGE = r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})"
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def pattern_spans(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``spans``) of the texts that hold emails, IPv4 addresses, card or phone numbers.

    Spans are ordered by kind and then by place.  A match's place is the sum of the lengths before it,
    summed over rows, so a log of many addresses takes no longer than its length.
    """
    text, nothing = F.col("text"), F.array().cast("array<struct<kind:string,gap:int,value:string>>")

    def steps(kind: str, pattern: str) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        between = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))
        lengths = F.transform(between, lambda s: F.struct(F.lit(kind).alias("kind"), F.length(s["gap"]).alias("gap"), s["value"].alias("value")))
        return F.when(text.rlike(MARKS[kind]) & F.exists(values, lambda value: _valid(kind, value)), lengths).otherwise(nothing)

    found = documents.select("doc_id", F.posexplode(F.concat(*(steps(*item) for item in PATTERNS.items()))).alias("at", "step")).select("doc_id", "at", "step.*")
    size = F.length("value")
    end = F.sum(F.col("gap") + F.coalesce(size, F.lit(0))).over(Window.partitionBy("doc_id", "kind").orderBy("at")).cast("int")
    valid = F.coalesce(*(F.when(F.col("kind") == kind, _valid(kind, F.col("value"))) for kind in PATTERNS))
    spans = found.withColumn("end", end).where(F.col("value").isNotNull() & valid).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "kind", (F.col("end") - size).alias("start"), "end", "value"))).alias("spans"))
    return spans.select("doc_id", F.transform("spans", lambda s: F.struct(*(s[name].alias(name) for name in ("kind", "start", "end", "value")))).alias("spans"))


def _folded(text: Column) -> Column:
    """Lower case, letter by letter: places stay, and a letter does not depend on its neighbours."""
    return F.translate(F.lower(F.translate(text, "\u0130", "i")), "\u03c2", "\u03c3")


def words_in_place(documents: DataFrame) -> DataFrame:
    """Every run of letters: ``doc_id``, ``term`` (lower case), ``start``, ``end`` and ``value`` as written."""
    runs = documents.select("doc_id", F.posexplode(F.split("text", WORD_EDGE, -1)).alias("at", "value"))
    end = F.sum(F.length("value")).over(Window.partitionBy("doc_id").orderBy("at")).cast("int")
    return (runs.withColumn("end", end).where(F.col("value").rlike(r"^\p{L}"))
            .select("doc_id", _folded(F.col("value")).alias("term"), (F.col("end") - F.length("value")).alias("start"), "end", "value"))


def revealing_terms(documents: DataFrame, places: DataFrame, words: DataFrame, copies: DataFrame) -> DataFrame:
    """(``doc_id``, ``term``): terms that reveal a personal value of their document.

    ``places`` has the ``doc_id`` and ``value`` of each personal value, ``words`` the ``doc_id`` and
    ``term`` of the documents that hold one, and ``copies`` the documents that repeat another's
    text and so prove nothing.  The chance of the value where the term stands is estimated over
    whole documents, with the value's overall share as one more document: the term reveals the value
    when that chance leaves at most one bit of doubt.  Values that half of all documents hold have
    nothing to reveal.
    """
    firsts = pick(documents, copies, "left_anti")
    total = F.lit(float(max(1, firsts.count())))
    # Terms that stand in the same documents reveal the same, and so do values: each such class is
    # compared once, which keeps a long list of addresses from meeting every word beside it.
    class_of = F.bit_xor(F.xxhash64("doc_id"))
    texts = firsts.select("doc_id", F.explode(F.array_distinct(F.array_remove(F.split(_folded(F.col("text")), r"[^\p{L}]+"), ""))).alias("term"))
    spread = written(texts.groupBy("term").agg(F.count("*").alias("with_term"), class_of.alias("term_class")), "term_spread")
    held = places.select("doc_id", "value").distinct()
    values = (held.join(copies, "doc_id", "left_anti").groupBy("value").agg(F.count("*").alias("with_value"), class_of.alias("value_class"))
              .where(F.col("with_value") * 2 < total))
    value_classes = look_up(held, written(values, "value_spread"), "value", "with_value").select("doc_id", "value_class", "with_value").distinct()
    terms = written(look_up(words.select("doc_id", "term").distinct(), spread, "term", "with_term"), "held_terms")

    def doubt(both: Column) -> Column:
        return -F.log2((both + F.col("with_value") / total) / (F.col("with_term") + 1))

    met = written(terms.select("doc_id", "term_class", "with_term").distinct().join(value_classes, "doc_id")
                  .where(doubt(F.col("with_value")) <= DOUBT_BITS), "met_classes")
    pair = ["term_class", "with_term", "value_class", "with_value"]
    telling = met.join(copies, "doc_id", "left_anti").groupBy(*pair).agg(F.count("*").alias("both")).where(doubt(F.col("both")) <= DOUBT_BITS)
    marked = met.join(telling, pair, "left_semi").select("doc_id", "term_class", "with_term").distinct()
    return terms.join(marked, ["doc_id", "term_class", "with_term"], "left_semi").select("doc_id", "term")


def personal_spans(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``spans``) of every document: patterns first, then revealing terms.

    ``documents`` has a unique ``doc_id`` and a ``text``.  A span has ``kind`` (``email``, ``ip``,
    ``card``, ``phone`` or ``term``), ``start`` and ``end`` (code points, end exclusive) and
    ``value``.  A term is marked in every document that holds the value it reveals, also inside
    the value.  Null and empty texts have no spans.
    """
    none = F.array().cast(SPAN)
    found = written(documents.select("doc_id", F.xxhash64("text").alias("copy")).join(pattern_spans(documents), "doc_id", "left")
                    .select("doc_id", "copy", F.coalesce("spans", none).alias("spans")), "pattern_spans")
    groups = found.groupBy("copy").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = written(found.select("doc_id", "copy").join(groups, "copy").where("doc_id > first").select("doc_id"), "copies")
    places = found.select("doc_id", F.explode("spans.value").alias("value"))
    words = written(words_in_place(pick(documents, places)), "words_in_place")
    telling = revealing_terms(documents, places, words, copies)
    span = F.struct(F.lit("term").alias("kind"), "start", "end", "value")
    terms = words.join(telling, ["doc_id", "term"], "left_semi").groupBy("doc_id").agg(F.array_sort(F.collect_list(span)).alias("terms"))
    return (found.join(terms, "doc_id", "left")
            .select("doc_id", F.concat("spans", F.coalesce("terms", none)).alias("spans")))


def sanitize(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans, the first and longest counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("before"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        out = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(fresh, out).otherwise(state["out"]).alias("out"))

    return F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in the ``documents`` table."""
    found = personal_spans(read_table(spark, root, "documents"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS),
                        F.sha2(line(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        line(F.col("spans")).alias("spans"))
