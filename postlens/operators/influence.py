"""Which accounts a conversation turns to: a random reader's walk along mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.patterns import WORD_RUN

FOLLOWS = 0.85


def mentions(posts: DataFrame) -> DataFrame:
    """``account``, ``mentioned`` and ``n``, the account's posts that mention the other one; a null ``mentioned`` stands for its posts."""
    handles = F.transform(F.regexp_extract_all("text", F.lit(f"@({WORD_RUN})"), 1), F.lower)
    each = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(F.array_distinct(handles), F.array().cast("array<string>")))
    return posts.select(F.lower("author").alias("account"), F.explode(each).alias("mentioned")).groupBy("account", "mentioned").agg(F.count("*").alias("n"))


def rank_accounts(posts: DataFrame, folder: str, precision: float = 1e-3) -> DataFrame:
    """``account``, ``n_mentions`` by others and ``score``, for every author and every mentioned handle.

    The score is the share of time a reader spends with an account who follows its
    mentions, each as often as it is made, and jumps to any account with
    probability 0.15, or always from one that mentions nobody.  Rounds go on until
    scores are within ``precision`` of the solution; each is stored in ``folder``.
    """
    spark = posts.sparkSession
    mentions(posts).write.parquet(f"{folder}/mentions")
    links = spark.read.parquet(f"{folder}/mentions").filter(~F.col("account").eqNullSafe(F.col("mentioned")))
    made = links.filter("mentioned is not null")
    accounts = links.select(F.explode(F.array_compact(F.array("account", "mentioned"))).alias("account")).distinct()
    (
        accounts.join(made.groupBy("account").agg(F.sum("n").alias("made")), "account", "left")
        .join(made.groupBy(F.col("mentioned").alias("account")).agg(F.sum("n").alias("n_mentions")), "account", "left")
        .fillna(0, ["n_mentions"]).write.parquet(f"{folder}/accounts")
    )
    accounts = spark.read.parquet(f"{folder}/accounts")
    n = accounts.count()
    scores, change, rounds = accounts.withColumn("score", F.lit(1 / max(n, 1))), 1.0, 0
    # What later rounds could still change is at most the last change times this.
    ahead = FOLLOWS / (1 - FOLLOWS)
    while n and change * ahead > precision / 2:
        idle = scores.agg(F.sum(F.when(F.col("made").isNull(), F.col("score")))).first()[0] or 0.0
        passed = (
            made.join(scores.select("account", (F.col("score") / F.col("made")).alias("each")), "account")
            .groupBy(F.col("mentioned").alias("account")).agg(F.sum(F.col("n") * F.col("each")).alias("passed"))
        )
        score = F.lit((1 - FOLLOWS + FOLLOWS * idle) / n) + FOLLOWS * F.coalesce("passed", F.lit(0.0))
        after = scores.withColumnRenamed("score", "before").join(passed, "account", "left").withColumn("score", score).drop("passed")
        rounds += 1
        after.write.parquet(f"{folder}/round={rounds}")
        after = spark.read.parquet(f"{folder}/round={rounds}")
        change = after.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        scores = after.drop("before")
    return scores.select("account", "n_mentions", "score")
