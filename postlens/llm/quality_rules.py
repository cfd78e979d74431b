"""Rule-based quality, judged by document and by host.

Each document is measured and held against fixed rules.  The failures are then
counted by host; a host's failure rate is shrunk towards the rate of all hosts
by a beta prior fitted to their spread, so that a host with three documents is
not condemned by two of them.  A host whose shrunken rate for any rule is over
the limit is rejected with all its documents.

Null texts count as empty, null hosts as one host; repeated rows are judged one
by one.  Extra columns do not matter: only those named in ``keep`` are returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import read_table

# A word is a run of characters other than these six.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Rules by name, each true when it fails; the first two also reject a document by themselves.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "n_words > 0 and 10 * n_dup_lines > n_words",
}


def _with(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in a run of three words that the text holds twice or more."""

    def covered(grams: Column) -> Column:
        pairs = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        repeated = _with(pairs, lambda p: F.transform(
            F.filter(p, lambda x, i: (x["g"] == F.get(p, i - 1)["g"]) | (x["g"] == F.get(p, i + 1)["g"])), lambda x: x["i"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(
            F.aggregate(F.array_sort(repeated), start, step, lambda a: a["n"]))

    return _with(words, lambda w: _with(
        F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))),
        covered))


def measures(text: Column) -> list[Column]:
    """The columns of ``MEASURES`` for a text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    values = (
        F.size(words),
        F.length(F.translate(text, SPACES, "")),
        F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        _repeat_words(words),
    )
    return [v.cast("long").alias(name) for name, v in zip(MEASURES, values, strict=True)]


def host_verdicts(measured: DataFrame, limit: float) -> DataFrame:
    """``(host, host_failed)``: whether a host's shrunken failure rate is over ``limit`` for any rule.

    The prior's mean and strength come from the hosts' own rates by the method
    of moments; hosts that hardly differ give a strong prior, and a single host,
    which shows no spread, one worth ten documents.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n"), *(F.sum(F.expr(rule).cast("int")).alias(name) for name, rule in HOST_RULES.items())
    )
    spread = hosts.agg(*(f(F.col(name) / F.col("n")).alias(f"{name}_{k}") for name in HOST_RULES for k, f in (("mean", F.avg), ("var", F.var_samp)))).first()
    failed = F.lit(False)
    for name in HOST_RULES:
        mean, var = spread[f"{name}_mean"] or 0.0, spread[f"{name}_var"]
        strength = 10.0 if not var else min(max(mean * (1 - mean) / var - 1, 1.0), 1e6)
        failed = failed | ((F.col(name) + mean * strength) / (F.col("n") + strength) > limit)
    return hosts.select("host", failed.alias("host_failed"))


def judge(docs: DataFrame, text: str, host: str, keep: list[str], limit: float = 0.5) -> DataFrame:
    """The ``keep`` columns of every document, its measures, ``base_failed``, ``host_failed`` and ``kept``."""
    names = [f"_{i}" for i in range(len(keep))]
    measured = docs.select(
        *(F.col(k).alias(n) for k, n in zip(keep, names, strict=True)), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), *measures(F.col(text))
    ).checkpoint()
    base = F.lit(False)
    for rule in BASE_RULES.values():
        base = base | F.expr(rule)
    return (
        measured.join(host_verdicts(measured, limit), "host")
        .select(
            *(F.col(n).alias(k) for k, n in zip(keep, names, strict=True)), *MEASURES, base.alias("base_failed"), "host_failed",
            (~base & ~F.col("host_failed")).alias("kept"),
        )
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document; its source stands for the host."""
    return judge(read_table(spark, tables_dir, "documents"), "text", "source", ["doc_id"])
