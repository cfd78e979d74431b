"""A text classifier for the three sentiment labels, trained with Spark ML.

The pipeline is ``RegexTokenizer -> HashingTF -> IDF -> LogisticRegression``
(multinomial), with labels indexed by ``StringIndexer`` and mapped back by
``IndexToString``.  Hashing keeps the feature space fixed, so training and
prediction never build a vocabulary on the driver; the model is saved to and
loaded from a folder every executor can reach.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.patterns import WORD_RUN

NUM_FEATURES = 1 << 16


def eligible(labelled: DataFrame, split: str | None = None) -> DataFrame:
    """Distinct labelled rows with text and label, optionally of one split."""
    rows = labelled.filter(F.col("text").isNotNull() & F.col("label").isNotNull())
    if split is not None:
        rows = rows.filter(F.col("split") == split)
    return rows.distinct()


def build_pipeline(num_features: int = NUM_FEATURES, reg_param: float = 0.01, max_iter: int = 30) -> Pipeline:
    """The untrained pipeline: text in, ``prediction`` (a label string) out."""
    indexer = StringIndexer(inputCol="label", outputCol="_label_index", handleInvalid="skip")
    tokenizer = RegexTokenizer(inputCol="text", outputCol="_words", pattern=WORD_RUN, gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=1)
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label_index",
        predictionCol="_prediction_index",
        family="multinomial",
        regParam=reg_param,
        maxIter=max_iter,
    )
    return Pipeline(stages=[indexer, tokenizer, tf, idf, lr])


def train(labelled: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on the eligible rows of the ``train`` split."""
    return build_pipeline(**params).fit(eligible(labelled, "train"))


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(model: PipelineModel, posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Label each row's ``text``: ``keep`` columns plus ``prediction`` (Negative, Neutral or Positive)."""
    labels = model.stages[0].labelsArray[0]
    # The label indexer is only needed for training; prediction runs the feature and model stages.
    scored = PipelineModel(model.stages[1:]).transform(posts)
    to_label = IndexToString(inputCol="_prediction_index", outputCol="prediction", labels=labels)
    return to_label.transform(scored).select(*(keep or []), "prediction")


def accuracy(model: PipelineModel, test: DataFrame) -> DataFrame:
    """One row: share of ``test`` rows whose prediction equals the label."""
    predicted = predict(model, test.select("text", "label"), keep=["label"])
    return predicted.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
