"""The continuous producer: feed files that land over time become keyed messages and rejects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.plans.sink_jobs import keyed_messages
from postlens.sources.feed import parse_feed_lines
from postlens.streaming.sinks import BatchSink, run

REJECT_COLUMNS = ["landed_file", "value", "reason"]


def landed_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land in ``folder``, in any order: ``landed_file`` and ``value``.

    A file must appear whole, for instance by being moved into the folder.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.col("_metadata.file_path").alias("landed_file"), "value")


def publish_feed(
    lines: DataFrame,
    publish: Callable[[DataFrame, int], object],
    rejects: BatchSink,
    checkpoint: str,
    trigger: str | None = "60 seconds",
    wait_seconds: float | None = None,
) -> None:
    """Publish each accepted line's post as a keyed message and keep every other line with its reason.

    Each batch is parsed once and gives both outputs, so records plus rejects equal
    the lines.  ``publish`` gets a batch's records (``key``, ``value``) and number.
    A batch may come again after a failure: with :meth:`BatchSink.write` that
    leaves nothing extra, while a broker gets its records a second time.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed_lines(batch).persist()
        accepted = F.col("reason").isNull()
        rejects.write(parsed.filter(~accepted).select(*REJECT_COLUMNS), batch_id)
        publish(keyed_messages(parsed.filter(accepted)), batch_id)
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    run(writer, trigger=trigger, wait_seconds=wait_seconds, query_name="publish_feed")
