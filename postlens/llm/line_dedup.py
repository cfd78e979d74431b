"""Removal of repeated runs of lines by winnowing.

Lines are hashed.  A window is a shortest run of lines with ``min_words`` words, from
each line on or up to it.  Its smallest hash is its fingerprint, so a passage of that
length which two documents share gives both the same fingerprint.  Only windows
whose fingerprint has several places can repeat; these are joined by all their lines
to the first place that has the same ones.  From there a match extends both ways,
over all neighbouring windows that also have an earlier place: windows from a line on
reach back to the first line of the repeated run, windows up to a line reach its
last.  The run is deleted; the earliest copy of a line always stays.

Documents are ordered by ``doc_id``.  Lines without words are ignored in matching
and go if the lines before and after them go.  Null texts and texts without repeated runs are
unchanged, a text that consists of repeats becomes empty, and documents without
an id stay as they are.  Equal rows are one document and are treated alike.  The work
grows with the number of lines, also in a text of equal lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import WindowSpec
from pyspark.sql import functions as F

from postlens.session import read_table

MIN_WORDS = 50


def _lines(text: Column) -> Column:
    """Position, hash and number of words of each line that has words."""
    line = lambda x, i: F.struct(
        i.alias("pos"), F.xxhash64(x).alias("hash"), F.size(F.filter(F.split(x, r"[\x20\x09-\x0D]+"), lambda w: w != "")).alias("words")
    )
    return F.filter(F.transform(F.split(text, "\n"), line), lambda x: x["words"] > 0)


def _window(frame: WindowSpec) -> Column:
    """The lines of a frame: fingerprint and its place, a hash of all, first and last position, and words."""
    least = F.min(F.struct("hash", "pos")).over(frame)
    return F.struct(
        least["hash"].alias("fingerprint"),
        least["pos"].alias("at"),
        F.xxhash64(F.collect_list("hash").over(frame)).alias("content"),
        F.min("pos").over(frame).alias("first"),
        F.max("pos").over(frame).alias("last"),
        F.min("number").over(frame).alias("from"),
        F.max("number").over(frame).alias("to"),
        F.sum("words").over(frame).alias("words"),
    )


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc, runs)``: for documents with repeats, the first and last line of each run to delete, in order and apart.

    ``doc`` is a struct of the id and a hash of the text.
    """
    # Lines without text: a few bytes for each line of the corpus.
    lines = (
        docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
        .select(_doc_key(), _lines(F.col("text")).alias("lines"))
        .groupBy("doc").agg(F.first("lines").alias("lines"))
        .select("doc", F.posexplode("lines").alias("number", "line")).select("doc", "number", "line.*")
        .checkpoint()
    )
    ends = F.sum("words").over(W.partitionBy("doc").orderBy("pos"))
    lines = lines.withColumn("ends", ends).withColumn("begins", F.col("ends") - F.col("words"))
    # Lines that begin less than min_words after this one begins, and those that end less than that before it ends.
    ahead = _window(W.partitionBy("doc").orderBy("begins").rangeBetween(0, min_words - 1))
    behind = _window(W.partitionBy("doc").orderBy("ends").rangeBetween(1 - min_words, 0))
    both = lines.select("doc", F.col("words").alias("own"), ahead.alias("ahead"), behind.alias("behind"))
    # Without its last line, a window up to a line is too short if it is also one from its first line on.
    new = F.when(F.col("behind.words") - F.col("own") >= min_words, F.col("behind"))
    windows = both.select("doc", F.inline(F.filter(F.array("ahead", new), lambda w: w["words"] >= min_words)))

    # A fingerprint with one place in the corpus cannot lie in a repeated run.
    place = F.struct("doc", "at")
    shared = windows.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high").select("fingerprint")
    candidates = windows.join(shared, "fingerprint", "left_semi")
    place = F.struct("doc", "first")
    content = ["fingerprint", "content"]
    earliest = candidates.groupBy(*content).agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest")
    repeats = candidates.join(earliest, content).where(place > F.col("earliest")).select("doc", "first", "last", "from", "to")

    # Windows that touch make one run; only lines without words may lie between them.
    in_order = W.partitionBy("doc").orderBy("from", "to")
    reached = F.max("to").over(in_order.rowsBetween(W.unboundedPreceding, -1))
    begins = F.when(F.col("from") <= reached + 1, 0).otherwise(1)
    return (
        repeats.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(in_order.rowsBetween(W.unboundedPreceding, 0)))
        .groupBy("doc", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )


def _doc_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc")


def delete_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs deleted from ``text``, and ``n_deleted_lines``.

    All rows and other columns stay.
    """
    runs = repeated_runs(docs, min_words).select(F.col("doc.doc_id").alias("_id"), F.col("doc.version").alias("_version"), F.col("runs").alias("_runs"))
    joined = docs.join(runs, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    lines = joined.withColumn("_lines", F.when(F.col("_runs").isNotNull(), F.split("text", "\n"))).withColumn("_n", F.size("_lines"))
    # What stays lies before each run, and after the last one.
    after = lambda i: F.when(i == 0, 0).otherwise(F.get("_runs", i - 1)["last"] + 1)
    before_runs = F.transform("_runs", lambda run, i: F.slice("_lines", after(i) + 1, run["first"] - after(i)))
    last = after(F.size("_runs"))
    kept = F.concat(F.flatten(before_runs), F.slice("_lines", last + 1, F.col("_n") - last))
    judged = lines.withColumn("_kept", F.when(F.col("_runs").isNotNull(), kept))
    text = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n"))
    count = F.when(F.col("_runs").isNull(), 0).otherwise(F.col("_n") - F.size("_kept"))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return judged.select(*columns, count.alias("n_deleted_lines"))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document, or an earlier place in it, has."""
    return delete_repeated_runs(read_table(spark, tables_dir, "documents")).select("doc_id", "n_deleted_lines", "text")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages deleted, in the same columns."""
    return delete_repeated_runs(docs).drop("n_deleted_lines")
