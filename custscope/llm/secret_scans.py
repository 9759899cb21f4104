"""Secret scans over document versions with a ledger of scanned contents.

Texts are addressed by their SHA-256, so a content that many documents or
versions hold is scanned once.  The ledger records each pair of content and rule
version that was scanned, with what was found; a later scan with the same ledger
reads only contents or rules that are new.  Findings are joined back to every
document that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custscope.llm.store import written
from custscope.sources.storage import path_exists, run_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``length`` characters."""

    kind: str
    pattern: str
    group: int
    length: int

    @property
    def version(self) -> str:
        """Changes with everything that changes what the rule finds."""
        return f"{self.kind}/{self.group}/{self.length}/{self.pattern}"


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)

LEDGER = "content binary, rule string, spans array<struct<start:int,end:int>>"


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every text, scanning only contents and rules that ``ledger`` lacks.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and a row may
    be any version of a document.  ``ledger`` is a folder that all executors see;
    it is created if missing and added to.  Matches are leftmost and do not
    overlap per rule; too short ones are dropped.

    Returns one row per row of ``docs``: ``doc_id``, ``content`` (SHA-256 of the
    text) and ``findings`` (array of ``start``, ``rank``, ``end``, ``kind`` in
    code points, end exclusive, sorted by start, then by the order of the rules).
    A null text counts as empty; nothing is found in it.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    places = written(texts.select("doc_id", "content"), "content-addresses")

    # One document stands for each content; equal rows may stand for it twice.
    chosen = places.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    if path_exists(spark, ledger):
        seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("content").agg(F.collect_set("rule").alias("seen"))
        chosen = chosen.join(seen, "content", "left")
    else:
        chosen = chosen.withColumn("seen", F.lit(None).cast("array<string>"))
    every = F.array(*[F.lit(rule.version) for rule in rules])
    chosen = chosen.where(F.size(F.array_except(every, F.coalesce("seen", F.array().cast("array<string>")))) > 0)
    chosen = chosen.select(F.col("content").alias("_content"), F.col("doc_id").alias("_doc"), "seen")
    unseen = texts.join(chosen, (F.col("content") == F.col("_content")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
    scanned = unseen.select(
        "content",
        F.explode(
            F.array(
                *[
                    F.when(
                        ~F.coalesce(F.array_contains("seen", rule.version), F.lit(False)),
                        F.struct(F.lit(rule.version).alias("rule"), _spans(F.col("text"), rule).alias("spans")),
                    )
                    for rule in rules
                ]
            )
        ).alias("found"),
    )
    scanned.where("found is not null").select("content", "found.rule", "found.spans").write.mode("append").parquet(ledger)

    current = {rule.version: (i, rule.kind) for i, rule in enumerate(rules)}
    rank = F.create_map(*[F.lit(x) for version, (i, _) in current.items() for x in (version, i)])
    kind = F.create_map(*[F.lit(x) for version, (_, name) in current.items() for x in (version, name)])
    found = (
        spark.read.schema(LEDGER).parquet(ledger)
        .where(F.col("rule").isin(list(current)) & (F.size("spans") > 0))
        .select("content", rank[F.col("rule")].alias("rank"), kind[F.col("rule")].alias("kind"), F.explode("spans").alias("span"))
        .groupBy("content")
        .agg(F.array_sort(F.collect_set(F.struct("span.start", "rank", "span.end", "kind"))).alias("findings"))
    )
    # Few contents have findings.  Written, they are a small side of known size, so that
    # a content with very many places is not gathered in one task.
    found = written(found, "secret-findings")
    nothing = F.array().cast(found.schema["findings"].dataType)
    return places.join(found, "content", "left").select("doc_id", "content", F.coalesce("findings", nothing).alias("findings"))


def scan_secrets_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document, with a ledger begun for this run."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = scan_secrets(docs, run_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    return found.select("doc_id", *[count(rule.kind) for rule in RULES], F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end of every match of a rule: what stands between matches gives their places."""
    pattern = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["before"]
        end = start + F.coalesce(part["match"], F.lit(0))
        spans = F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.when(part["value"] >= rule.length, spans).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.rlike(text, pattern), spans).otherwise(none)
