"""Secret scanning through a ledger of text blobs.

Every version of every file is addressed by the SHA-256 of its text.  The ledger
holds one row for each blob and version of the rules that has been scanned, with
the spans found.  A run scans only pairs that the ledger lacks, so text that
many paths or versions share is scanned once, and a new rule set rescans all.
Findings are joined back to every path that holds the blob.

Null texts count as empty.  Positions are code points, from 0, ends excluded.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from postlens.session import new_work_dir, read_table


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern``, leftmost first and not overlapping, whose ``group`` has ``least`` characters or more.

    ``literal`` is a text that every match holds; texts without it are not searched.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    literal: str = ""


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20, literal="AKIA"),
    # Shorter runs would be dropped anyway, and nearly every word has one.
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", literal="PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", literal="eyJ"),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}", literal="gh"),
)
BASE_KINDS = ("assign", "access", "hex")


def rules_version(rules: tuple[SecretRule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(text: Column, rule: SecretRule, order: int) -> Column:
    """For each match: its number, the length of the text since the last match, its own length, and whether it counts."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))

    def measured(whole: Column) -> Column:
        gaps = F.split(text, rule.pattern)
        parts = whole if rule.group == 0 else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
        return F.transform(
            F.arrays_zip(gaps.alias("gap"), whole.alias("all"), parts.alias("part")),
            lambda m, i: F.struct(
                F.lit(order).alias("kind"), i.alias("i"), F.length(m["gap"]).alias("gap"), F.length(m["all"]).alias("size"),
                (F.length(m["part"]) >= rule.least).alias("counts"),
            ),
        )

    nothing = F.expr("array()").cast("array<struct<kind:int,i:int,gap:int,size:int,counts:boolean>>")
    result = F.transform(F.array(found), lambda m: F.when(F.size(m) > 0, measured(m)).otherwise(nothing))[0]
    return F.when(text.contains(rule.literal), result).otherwise(nothing) if rule.literal else result


def scan(blobs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan ``(blob, text)`` rows, one for each blob: ``(blob, spans)``, spans empty where nothing is found.

    ``spans`` is sorted by start, then by the order of the rules.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    matches = blobs.select("blob", F.explode_outer(F.concat(*(_matches(text, r, k) for k, r in enumerate(rules)))).alias("m")).select("blob", "m.*")
    # The matches of one text, in order; the text between and in them adds up to their positions.
    before = W.partitionBy("blob", "kind").orderBy("i").rowsBetween(W.unboundedPreceding, 0)
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "kind", "end")
    kinds = F.lit([r.kind for r in rules])
    return placed.groupBy("blob").agg(F.array_sort(F.collect_list(F.when(F.col("counts"), span))).alias("spans")).select(
        "blob", F.transform("spans", lambda s: F.struct(F.get(kinds, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")
    )


def update_ledger(versions: DataFrame, ledger: DataFrame | None, path: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan the texts of ``versions`` that ``ledger`` lacks under these rules; returns the ledger as it is then.

    The new rows ``(blob, rules, spans)`` are written to ``path``, a new folder.
    ``ledger`` is None for the first run.
    """
    version = rules_version(rules)
    unseen = versions.select(blob_id(F.col("text")).alias("blob"), "text")
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rules") == version).select("blob"), "blob", "left_anti")
    blobs = unseen.groupBy("blob").agg(F.first("text").alias("text"))
    scan(blobs, rules).select("blob", F.lit(version).alias("rules"), "spans").write.parquet(path)
    new = versions.sparkSession.read.parquet(path)
    return new if ledger is None else ledger.select("blob", "rules", "spans").unionByName(new)


def findings(versions: DataFrame, ledger: DataFrame, keep: list[str], rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The ``keep`` columns of every version with its ``spans``, from the ledger's rows for these rules."""
    # Most blobs hold nothing, so only those with findings are joined.
    found = ledger.where((F.col("rules") == rules_version(rules)) & (F.size("spans") > 0)).select(F.col("blob").alias("_blob"), "spans")
    rows = versions.select(*keep, blob_id(F.col("text")).alias("_blob"))
    none = F.expr("array()").cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return rows.join(found, "_blob", "left").select(*keep, F.coalesce("spans", none).alias("spans"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each base kind, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents")
    ledger = update_ledger(docs, None, new_work_dir(spark, "secret-ledger"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return findings(docs, ledger, ["doc_id"]).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(text(of(*BASE_KINDS)), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
    )
