"""Themes that posts talk about, by latent Dirichlet allocation over the words of their cleaned text."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import clean_text, score_tokens

# The model's size is bounded by its words, and words of many posts say nothing about a theme.
MAX_WORDS = 20_000
COMMON = 0.1
# Each round of learning takes a twentieth of the posts, but of few posts no fewer than this.
ROUND_POSTS = 10_000
# Spark's default of 1024 is meant for far more rounds: after 20, themes are still half chance.
LEARNING_OFFSET = 10.0


def find_themes(posts: DataFrame, folder: str, themes: int, words: int, common: float = COMMON, seed: int = 5) -> DataFrame:
    """``theme``, ``rank``, ``word``, ``weight`` and ``n_posts``, the posts in which the theme is the strongest.

    Words of more than a share ``common`` of the posts are left out.  Learning passes
    over the posts several times, so their words are stored in ``folder`` first.
    """
    posts.select(F.array_distinct(score_tokens(clean_text("text"))).alias("words")).write.parquet(folder)
    tokens = posts.sparkSession.read.parquet(folder)
    found = CountVectorizer(inputCol="words", outputCol="features", vocabSize=MAX_WORDS, minDF=2, maxDF=common).fit(tokens)
    # Learning starts from random weights by a word's place, and equally frequent words come in any order.
    counter = CountVectorizerModel.from_vocabulary(sorted(found.vocabulary), inputCol="words", outputCol="features")
    counted = counter.transform(tokens)
    share = min(1.0, max(0.05, ROUND_POSTS / max(tokens.count(), 1)))
    learner = LDA(k=themes, maxIter=20, seed=seed, subsamplingRate=share, learningOffset=LEARNING_OFFSET)
    learner = learner.setFeaturesCol("features").setTopicDistributionCol("shares")
    model = learner.fit(counted)
    vocabulary = F.lit(counter.vocabulary)
    typical = model.describeTopics(words).select(
        F.col("topic").alias("theme"), F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("at", "term")
    )
    judged = model.transform(counted).select(vector_to_array("shares").alias("shares"))
    # Posts without known words have no theme and count as -1: for each filter or null check on the theme, Spark would judge every
    # post again.
    strongest = F.when(F.array_max("shares") > 0, F.array_position("shares", F.array_max("shares")) - 1)
    sizes = judged.groupBy(F.coalesce(strongest, F.lit(-1)).cast("int").alias("theme")).agg(F.count("*").alias("n_posts"))
    return typical.join(F.broadcast(sizes), "theme", "left").select(
        "theme",
        (F.col("at") + 1).alias("rank"),
        F.get(vocabulary, F.col("term.termIndices")).alias("word"),
        F.col("term.termWeights").alias("weight"),
        F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
    )
