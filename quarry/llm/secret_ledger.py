"""Secrets in every version of every file, with a ledger of what has been scanned by which rule."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import pick, written
from quarry.session import work_dir
from quarry.tables import read_table


class Rule(NamedTuple):
    """A pattern and the least length of its first group, or of the whole match without one.

    A match that is too short is dropped and its characters are not searched again.  Raise
    ``version`` with every change: texts scanned by an older version are then scanned once more.
    """

    version: int
    pattern: str
    least: int = 1


# Runs are matched from their start only, so a long one costs one pass.
RULES = {
    "assign": Rule(1, r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": Rule(1, r"AKIA[A-Z0-9]{12,}"),
    "hex": Rule(1, r"(?<![0-9a-f])[0-9a-f]{32,}"),
    "private_key": Rule(1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    "hosting": Rule(1, r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    "chat": Rule(1, r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    "web_token": Rule(1, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+"),
    "login": Rule(1, r"(?<=://)[^\s/:@]++:[^\s/:@]++@"),
}
SPANS = "array<struct<start:int,kind:string,end:int>>"
LEDGER = f"blob binary, rules array<string>, spans {SPANS}"
# Copies of one text are dealt over this many keys when findings return to them.
SALTS = 32


def _blob(text: Column) -> Column:
    """A text's address: the SHA-256 of its content; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(text: Column, rule: Rule) -> Column:
    """Each match's length, the length of the gap before it, and whether it is long enough."""
    value = (lambda match: F.regexp_extract(match, rule.pattern, 1)) if rule.least > 1 else (lambda match: match)
    matches = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), lambda match: F.struct(
        F.length(match).alias("length"), (F.length(value(match)) >= rule.least).alias("valid")))
    return F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"), matches.alias("match"))


def find_secrets(texts: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """(``blob``, ``spans``) of the texts with a match; places are code points, ``end`` excluded.

    The places of a rule's matches are running sums over its gaps and matches, so the work grows
    with the text, not with the number of matches times its length.
    """
    text = F.col("text")
    found = F.array(*(F.when(text.rlike(rule.pattern), F.struct(F.lit(kind).alias("kind"), _matches(text, rule).alias("steps")))
                      for kind, rule in rules.items()))
    steps = (texts.where(text.isNotNull()).select(_blob(text).alias("blob"), F.explode(F.filter(found, lambda f: f.isNotNull())).alias("found"))
             .select("blob", "found.kind", F.posexplode("found.steps").alias("place", "step"))
             .select("blob", "kind", "place", F.col("step.gap").alias("gap"), "step.match.length", "step.match.valid"))
    ends = steps.selectExpr("*", "sum(gap + coalesce(length, 0)) over (partition by blob, kind order by place) as end")
    return ends.where("valid").groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
        (F.col("end") - F.col("length")).cast("int").alias("start"), "kind", F.col("end").cast("int").alias("end")))).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, rules: dict[str, Rule] = RULES) -> DataFrame:
    """(``doc_id``, ``spans``) of every row: the secrets in its text, from the ledger.

    ``versions`` has a unique ``doc_id`` for each version of each file, and its whole ``text``;
    other columns are ignored.  ``ledger`` is a folder that later calls go on using.  A text is
    known by its content: however many paths and versions hold it, each rule version scans it
    once, in whichever call meets it first.  A span has ``start``, ``kind`` (the rule's name) and
    ``end``; spans are ordered by start, then as ``rules`` lists them.  Null and empty texts have
    none; an empty table gives no rows.

    Each ledger row is complete in itself, so a call that was stopped leaves at most texts that
    the next call scans.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    current = F.array(*(F.lit(f"{kind} {rule.version}") for kind, rule in rules.items()))
    stored = written(versions.select("doc_id", _blob(F.col("text")).alias("blob")), "blobs")
    seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    unseen = written(stored.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(seen, "blob", "left").select(
        "doc_id", "blob", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules")).where(F.size("rules") > 0), "unseen_blobs")
    # Texts that lack the same rules are scanned together; there are as many such sets as past changes of the rules.
    for names, texts in unseen.groupBy("rules").count().collect():
        wanted = unseen.where(F.col("rules") == F.array(*map(F.lit, names)))
        # The shorter list picks the texts, which then mostly stay where they are.
        few = 2 * texts <= stored.count()
        texts = pick(versions.select("doc_id", "text"), wanted if few else stored.join(wanted, "doc_id", "left_anti"), "left_semi" if few else "left_anti")
        found = find_secrets(texts, {kind: rule for kind, rule in rules.items() if f"{kind} {rule.version}" in names})
        wanted.join(found, "blob", "left").select("blob", "rules", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")).write.mode("append").parquet(ledger)
    return _joined_back(stored, spark.read.schema(LEDGER).parquet(ledger), rules)


def _joined_back(stored: DataFrame, ledger: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """Every stored version with the spans that the rules' present versions found in its text."""
    place = F.create_map(*(F.lit(x) for i, kind in enumerate(rules) for x in (kind, i)))
    current = F.create_map(*(F.lit(x) for kind, rule in rules.items() for x in (kind, f"{kind} {rule.version}")))
    # An older version's findings stay in the ledger but no longer count.
    valid = F.filter("spans", lambda s: F.array_contains("rules", F.try_element_at(current, s["kind"])))
    ordered = F.transform(F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_list("spans"))), lambda s: F.struct(
        s["start"].alias("start"), place[s["kind"]].alias("place"), s["kind"].alias("kind"), s["end"].alias("end")))),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    found = ledger.select("blob", valid.alias("spans")).where(F.size("spans") > 0).groupBy("blob").agg(ordered.alias("spans"))
    salted = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (stored.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(salted, ["blob", "salt"], "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in the ``documents`` table, each row taken as one version of a file."""
    base = ["assign", "access", "hex"]
    found = scan_versions(read_table(spark, root, "documents"), f"{work_dir(spark, 'secret_ledger')}/table")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base), F.sha2(line(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        line(F.col("spans")).alias("spans"))
