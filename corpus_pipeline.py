"""From raw documents to a training mixture, in stages that each write a table.

Every stage takes all documents that the one before kept.  Its result is written
as Parquet and read again, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm.decontamination import without_benchmark_items
from postlens.llm.line_dedup import without_repeated_lines
from postlens.llm.mixing import in_mixed_order
from postlens.llm.near_duplicates import one_of_each_class
from postlens.llm.toxicity import without_toxic
from postlens.session import new_work_dir, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return without_toxic(spark, docs, tables_dir)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete passages that an earlier document has."""
    return without_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return one_of_each_class(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_benchmark_items(spark, docs, tables_dir)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order the documents so that every stretch holds the sources in their target shares."""
    return in_mixed_order(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
