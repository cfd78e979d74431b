"""Learning from labelled posts: lexicon, doubted labels, labels of a stream, themes."""

from pyspark.sql import functions as F

from postlens.ml.jobs import audit_hand_labels, distinct_labelled, lexicon_sentiment_evaluate, stream_ml_sentiment
from postlens.ml.lexicon import LEXICON_COLUMNS, learn_lexicon
from postlens.ml.themes import find_themes
from postlens.operators.scoring import score
from postlens.plans.message_jobs import score_raw_messages


def test_learned_lexicon_beats_the_most_frequent_label(spark, data_root):
    tables = f"{data_root}/sf0.1"
    posts = distinct_labelled(spark, tables).cache()
    base = spark.read.parquet(f"{tables}/lexicon_entries.parquet")
    lexicon = learn_lexicon(posts.filter("split = 'train'"), base).cache()
    assert lexicon.columns == LEXICON_COLUMNS and lexicon.dtypes == base.dtypes
    assert lexicon.count() == lexicon.select("word").distinct().count()
    function_words = [df.filter("kind <> 'term'").select(LEXICON_COLUMNS) for df in (lexicon, base)]
    assert sorted(function_words[0].collect()) == sorted(function_words[1].collect())
    terms = {r["word"]: r for r in lexicon.filter("kind = 'term'").collect()}
    assert terms["good"]["polarity"] > 0 > terms["bad"]["polarity"]
    assert all(-1 <= r["polarity"] <= 1 and 0 <= r["subjectivity"] <= 1 for r in terms.values())
    test = score(posts.filter("split = 'test'"), lexicon)
    right = test.agg(F.avg((F.col("label") == F.col("sentiment")).cast("double"))).first()[0]
    most_frequent = test.groupBy("label").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert right > most_frequent + 0.2


def test_evaluation_counts_every_labelled_post(spark, small):
    found = lexicon_sentiment_evaluate(spark, small).collect()
    assert sum(r["n_posts"] for r in found) == distinct_labelled(spark, small).count()
    assert len({(r["label"], r["sentiment"]) for r in found}) == len(found)


def test_contradicted_labels_and_streamed_ones(spark, data_root, small):
    tables = f"{data_root}/sf0.01"
    posts = {r["post_id"]: r for r in distinct_labelled(spark, tables).collect()}
    doubted = audit_hand_labels(spark, tables).collect()
    assert 0 < len(doubted) < len(posts) / 2 and len({r["post_id"] for r in doubted}) == len(doubted)
    assert all(r["label"] == posts[r["post_id"]]["label"] != r["prediction"] for r in doubted)
    labelled = stream_ml_sentiment(spark, small)
    texts = score_raw_messages(spark, small).filter("text is not null").select("partition", "offset", "text")
    assert labelled.drop("prediction").exceptAll(texts).isEmpty() and labelled.count() == texts.count()
    assert labelled.groupBy("text").agg(F.count_distinct("prediction").alias("n")).filter("n > 1").isEmpty()


def test_themes(spark, scratch):
    topics = ["ferry harbour boat wave", "bread oven flour yeast"]
    rows = [(i, f"{topics[i % 2]} x{'abcdefghij'[i % 10]}") for i in range(60)]
    found = find_themes(spark.createDataFrame(rows, "post_id long, text string"), f"{scratch}/words", themes=2, words=4, common=0.6)
    by_theme = {}
    for r in found.collect():
        by_theme.setdefault((r["theme"], r["n_posts"]), set()).add(r["word"])
    assert sorted(map(sorted, by_theme.values())) == sorted(sorted(t.split()) for t in topics)
    assert sum(n for _, n in by_theme) == 60


def test_each_post_is_judged_once(spark, scratch, capsys):
    rows = [(i, "ferry harbour" if i % 3 else "bread oven") for i in range(30)] + [(30, "unknown"), (31, "")]
    found = find_themes(spark.createDataFrame(rows, "post_id long, text string"), f"{scratch}/words", themes=2, words=2, common=0.9)
    found.explain()
    # The model is a function of a post's words; each mention in the plan is another run of it.
    assert capsys.readouterr().out.count("UDF(words") == 1
    assert sum(n for _, n in {(r["theme"], r["n_posts"]) for r in found.collect()}) == 30
