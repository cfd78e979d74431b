"""The sentiment classifier: trains, saves, loads, predicts, and beats the majority label."""

import os

from pyspark.sql import functions as F

from postlens.ml import classifier


def test_held_out_accuracy_beats_majority(spark, data_root, scratch):
    labelled = spark.read.parquet(os.path.join(data_root, "sf0.01", "labelled_posts.parquet"))
    model = classifier.train(labelled)
    classifier.save(model, f"{scratch}/model")
    loaded = classifier.load(f"{scratch}/model")
    test = classifier.eligible(labelled, "test")
    acc = classifier.accuracy(loaded, test).first()["accuracy"]
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority
    preds = classifier.predict(loaded, test.select("post_id", "text"), keep=["post_id"])
    assert preds.count() == test.count()
    assert {r.prediction for r in preds.select("prediction").distinct().collect()} <= {"Negative", "Neutral", "Positive"}
