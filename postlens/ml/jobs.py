"""Classifier jobs over ``labelled_posts`` and the current posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.messages import raw_message_text
from postlens.ml import classifier
from postlens.ml.lexicon import learn_lexicon
from postlens.ml.themes import find_themes
from postlens.operators.scoring import score
from postlens.plans.message_jobs import RAW_TOPIC
from postlens.plans.posts import load_current_posts, load_scored_posts
from postlens.session import new_work_dir, read_table
from postlens.streaming.jobs import record_stream_topics
from postlens.streaming.sinks import run


def train_and_save(spark: SparkSession, tables_dir: str) -> str:
    """Train on the labelled training split and save the model; returns its folder."""
    model = classifier.train(read_table(spark, tables_dir, "labelled_posts"))
    path = new_work_dir(spark, "sentiment_model")
    classifier.save(model, path)
    return path


def ml_sentiment_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the classifier; one row describing the saved model."""
    labelled = read_table(spark, tables_dir, "labelled_posts")
    path = train_and_save(spark, tables_dir)
    model = classifier.load(path)
    n_train = classifier.eligible(labelled, "train").count()
    return spark.createDataFrame(
        [(path, n_train, list(model.stages[0].labelsArray[0]))],
        "model_path string, n_train bigint, labels array<string>",
    )


def ml_sentiment_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current post with text labelled by the saved, reloaded classifier."""
    model = classifier.load(train_and_save(spark, tables_dir))
    posts = load_current_posts(spark, tables_dir).filter(F.col("text").isNotNull())
    return classifier.predict(model, posts.select("post_id", "text"), keep=["post_id"])


def ml_sentiment_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on the held-out test split of a classifier trained on the training split."""
    labelled = read_table(spark, tables_dir, "labelled_posts")
    model = classifier.train(labelled)
    test = classifier.eligible(labelled, "test")
    n_train = classifier.eligible(labelled, "train").agg(F.count("*").alias("n_train"))
    n_test = test.agg(F.count("*").alias("n_test"))
    acc = classifier.accuracy(model, test)
    return n_train.crossJoin(n_test).crossJoin(acc).select(
        "n_train", "n_test", F.col("accuracy").cast("double").alias("accuracy")
    )


def lexicon_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon labels cross-tabulated against classifier predictions on current posts with text."""
    model = classifier.load(train_and_save(spark, tables_dir))
    scored = load_scored_posts(spark, tables_dir).filter(F.col("text").isNotNull())
    predicted = classifier.predict(model, scored.select("post_id", "text", "sentiment"), keep=["post_id", "sentiment"])
    return predicted.groupBy("sentiment", "prediction").agg(F.count("*").alias("n_posts"))


def distinct_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled posts with text and label, copies of a post once."""
    return classifier.eligible(read_table(spark, tables_dir, "labelled_posts")).dropDuplicates(["post_id"])


def learn_sentiment_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A lexicon learned from the training split, written as a table that scoring accepts."""
    train = distinct_labelled(spark, tables_dir).filter(F.col("split") == "train")
    folder = new_work_dir(spark, "learned_lexicon")
    learn_lexicon(train, read_table(spark, tables_dir, "lexicon_entries")).write.parquet(folder)
    return spark.read.parquet(folder)


def lexicon_sentiment_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-given labels cross-tabulated against the lexicon's."""
    scored = score(distinct_labelled(spark, tables_dir), read_table(spark, tables_dir, "lexicon_entries"))
    return scored.groupBy("label", "sentiment").agg(F.count("*").alias("n_posts"))


def audit_hand_labels(spark: SparkSession, tables_dir: str, folds: int = 4) -> DataFrame:
    """Labelled posts whose label a classifier trained on the other folds contradicts."""
    folder = new_work_dir(spark, "judged_labels")
    fold = F.pmod(F.xxhash64("post_id"), F.lit(folds))
    posts = distinct_labelled(spark, tables_dir).withColumn("fold", fold)
    for k in range(folds):
        model = classifier.build_pipeline().fit(posts.filter(F.col("fold") != k))
        judged = classifier.predict(model, posts.filter(F.col("fold") == k), keep=["post_id", "text", "label", "split"])
        judged.write.mode("append").parquet(folder)
    return spark.read.parquet(folder).filter(F.col("prediction") != F.col("label"))


def stream_ml_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages labelled by a saved classifier as they arrive; run over what is there and restarted once."""
    work = new_work_dir(spark, "stream_ml_sentiment")
    path = train_and_save(spark, tables_dir)
    for _ in range(2):
        records = record_stream_topics(tables_dir).read_stream(spark, RAW_TOPIC)
        texts = records.select("partition", "offset", raw_message_text("value").alias("text")).filter(F.col("text").isNotNull())
        labelled = classifier.predict(classifier.load(path), texts, keep=["partition", "offset", "text"])
        writer = labelled.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
        run(writer, query_name="stream_ml_sentiment")
    return spark.read.schema(labelled.schema).parquet(f"{work}/out")


def discover_post_themes(spark: SparkSession, tables_dir: str, themes: int = 12, words: int = 10) -> DataFrame:
    """Themes of the current posts, each with its most typical words, and how many posts it leads."""
    posts = load_current_posts(spark, tables_dir).filter(F.col("text").isNotNull()).select("post_id", "text")
    return find_themes(posts, new_work_dir(spark, "post_themes"), themes, words)
