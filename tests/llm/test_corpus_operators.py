"""Corpus operators against brute force on small texts, odd rows included.

All texts, URLs and secrets here are made up for the tests.
"""

import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlens.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secret_scan,
    toxicity,
    url_filter,
)
from postlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, runs string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    shared, long = words(rng, 60), words(rng, 4000)
    base = words(rng, 300).split()
    near = [" ".join("changed" if i == k else w for i, w in enumerate(base)) for k in (10, 150, 290)]
    return [
        None, "", "", " \n\t", "one", "a b c a b c a b c", "x\nx\nx #$%",
        f"{words(rng, 20)}\n{shared}\n{words(rng, 20)}", f"{words(rng, 30)}\n{shared}", shared,
        " ".join(base), *near, long, long, words(rng, 100),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A column that shares its name with something computed inside, and nulls in others.
    rows = [(i, t, None, "s1" if i % 3 else None, None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def collect(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_near_duplicates(docs, texts):
    got = {i: c for i, (c,) in collect(near_duplicates.duplicate_classes(docs), "class_id").items()}
    same = {1: 0, 2: 0, 11: 10, 12: 10, 13: 10, 15: 14}
    assert got == {i: same.get(i, i) for i in range(len(texts))}
    assert near_duplicates.one_of_each_class(docs).count() == len(texts) - len(same)


def test_edited_copies_join_as_all_pairs_would(spark):
    rng = random.Random(3)
    base = words(rng, 90).split()
    texts = [" ".join(base)]
    for i in range(60):
        text = base[:] if i % 5 else base[:45] + words(rng, 45).split()
        for _ in range(rng.randint(1, 4)):
            text[rng.randrange(len(text))] = rng.choice(["x", "y", "z"])
        texts.append(" ".join(text))
    runs = [collections.Counter(tuple(t.split()[k : k + 5]) for k in range(86)) for t in texts]
    pairs = [(i, j) for j in range(61) for i in range(j) if (runs[i] & runs[j]).total() / (runs[i] | runs[j]).total() >= 0.8]
    for low in (0, 1):  # with the text they come from, and without it
        rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts) if i >= low], "doc long, text string")
        members = rows.select(F.lit(1).alias("bucket"), "doc", F.lit(1).alias("rank"), F.col("doc").alias("joined"))
        shingles = rows.select("doc", F.arrow_udf(near_duplicates._sorted_shingles, "binary")("text").alias("shingles"))
        links = near_duplicates._links_by_differences(members, shingles, 0.8)
        assert {(min(r), max(r)) for r in links.collect()} <= set(pairs)
        expected = connected_components(spark.createDataFrame([p for p in pairs if p[0] >= low], "a long, b long"))
        assert sorted(connected_components(links).collect()) == sorted(expected.collect())


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, 40), (40, 50), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys((30, 40, 50), 30)}


def test_components_take_few_shuffles(spark):
    # The number of shuffles so far is also the next one's id.
    number = spark.sparkContext._jsc.sc().newShuffleId
    before = number()
    found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")).collect()
    shuffles = number() - before - 1
    assert {r["component"] for r in found} == {0} and len(found) == 201
    assert shuffles <= 44, shuffles


def test_repeated_lines(docs, texts):
    got = collect(line_dedup.delete_repeated_runs(docs), "text", "runs")
    for i, text in enumerate(texts):
        expected = {8: (text or "").split("\n")[0], 9: "", 15: ""}.get(i, text)
        assert got[i] == (expected, "kept")


def test_quality_rules(docs, texts):
    got = collect(quality_rules.judge(docs, "text", "source", ["doc_id"]), *quality_rules.MEASURES, "base_failed", "kept")
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = collections.defaultdict(list)
        for k in range(len(found) - 2):
            grams[tuple(found[k : k + 3])].append(k)
        repeated = len({k + j for at in grams.values() if len(at) > 1 for k in at for j in range(3)})
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        measures = (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), repeated)
        assert got[i][:5] == measures
        assert got[i][5] == (len(found) < 50 or 2 * repeated > len(found))
        assert not (got[i][5] and got[i][6])


def test_secrets_and_ledger(spark, scratch):
    key, run = "AKIA" + "B7" * 9, "0123456789abcdef" * 2
    rows = [(0, f'é password = "hunter22x" {key} {run}'), (1, None), (2, "Token:abc secret= token : abcdefgh"), (3, f"x{run}"), (4, f"x{run}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = secret_scan.update_ledger(docs.where("doc_id < 4"), None, f"{scratch}/1")
    assert ledger.count() == 4
    grown = secret_scan.update_ledger(docs, ledger, f"{scratch}/2")
    assert grown.count() == 4, "blob 4 is known from document 3"
    spans = {r["doc_id"]: [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["spans"]] for r in secret_scan.findings(docs, grown, ["doc_id", "text"]).collect()}
    assert spans == {0: [("assign", 'password = "hunter22x'), ("access", key), ("hex", run)], 1: [], 2: [], 3: [("hex", run)], 4: [("hex", run)]}


def test_url_rules(spark):
    rules = [url_filter.site_rule(*r) for r in url_filter.SITE_RULES.items()] + [url_filter.word_rule("casino", "block")]
    expected = {
        "http://A.example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://x.net/en": ("x.net", "/en", "net/", "block"),
        "http://x.net": ("x.net", "", None, "allow"), "http://internet/": ("internet", "/", None, "allow"), "http://b.org/fr/#a": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://b.com/Casino": ("b.com", "/Casino", None, "block"), "b.net/": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in expected], "url string")
    host, path = url_filter.host_and_path(F.col("url"))
    index = url_filter.build_index(rules, url_filter.token_counts(pages, host, path, rules))
    judged = pages.select("url", host.alias("h"), path.alias("p")).withColumn("j", url_filter.judge(F.col("h"), F.col("p"), index))
    assert {r["url"]: (r["h"], r["p"], r["j"]["rule"], r["j"]["verdict"]) for r in judged.collect()} == expected


def test_mixture_keeps_its_shares(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 6, "a").when(F.col("id") % 10 < 9, "b").alias("source"))
    weights = {"a": 0.5, "b": 0.3, None: 0.2}
    got = mixing.mix(rows, weights, block=4).toPandas()
    assert got.doc_id.nunique() == len(got) == 4000
    slots = got[got.on_target].drop_duplicates("mix_slot").sort_values("mix_slot")
    for source, weight in weights.items():
        served = (slots.source.isna() if source is None else slots.source == source).cumsum()
        assert abs(served - (slots.mix_slot + 1) * weight).max() < 1


@pytest.mark.parametrize("weights", [[0.9, 0.1], [3**0.5 * 3] + [1] * 19, [0.5] + [0.5 / 499] * 499, [1 + i % 7 for i in range(1500)]])
def test_long_mixture_stays_within_a_block_of_its_weights(weights):
    shares = np.array(weights) / sum(weights)
    blocks = np.ceil(shares * 30_000).astype(int)
    served, largest, slots = np.zeros(len(shares)), 0, []
    for slot, i, j in mixing.schedule(shares.tolist(), blocks.tolist(), [0] * len(shares)):
        if j == blocks[i]:
            break
        served[i] += 1
        slots.append(slot)
        largest = max(largest, np.abs(served - shares * (slot + 1)).max())
    assert slots == list(range(len(slots))) and len(slots) > 25_000
    assert largest < 1 + 1e-6


def test_mixture_of_more_sources_than_a_stretch_has_slots(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH", 700)
    monkeypatch.setattr(mixing, "ROWS_PER_PART", 1000)
    rows = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "hot").otherwise((F.col("id") % 1500).cast("string")).alias("source"))
    got = mixing.mix(rows, block=3).toPandas()
    assert got.doc_id.nunique() == len(got) == 9000
    assert not got.duplicated(["mix_slot", "mix_rank"]).any()
    assert (got.groupby("mix_slot").source.nunique() == 1).all() and (got.groupby("source").mix_slot.nunique() == got.groupby("source").size() // -3 * -1).all()


def test_benchmark_items(spark):
    rng = random.Random(9)
    items = [(i, words(rng, n)) for i, n in enumerate((15, 25, 40, 60))] + [(8, None), (9, "")]
    loose = items[2][1].split()
    loose[5::6] = ["other"] * len(loose[5::6])
    rows = [(i, f"{words(rng, 37)} {t}. {words(rng, 80)}") for i, t in items[:4]]
    rows += [(5, f"{words(rng, 11)} {' '.join(loose)} {words(rng, 50)}"), (6, None), (7, "")] + [(10 + i, words(rng, 200)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = decontamination.build_index(spark.createDataFrame(items, "item_id long, text string"), decontamination.word_weights(docs))
    got = collect(docs.select("doc_id", index.matches(F.col("text")).alias("items")), "items")
    assert {i: x for i, (x,) in got.items() if x} == {0: [0], 1: [1], 2: [2], 3: [3], 5: [2]}


def test_benchmark_item_in_a_third_of_the_documents(spark):
    rng = random.Random(10)
    items = [(i, words(rng, n)) for i, n in enumerate((6, 15, 31, 60))]
    rows = [(i, f"{words(rng, 20 + i % 40)} {items[i // 3 % 4][1] if i % 3 == 0 else ''} {words(rng, 60)}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = decontamination.with_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert collect(got, "item_ids") == {i: ([i // 3 % 4] if i % 3 == 0 else [],) for i in range(600)}
    one = spark.createDataFrame([(i, f"{words(rng, 20 + i % 40)} {items[1][1] if i % 3 == 0 else ''} {words(rng, 60)}") for i in range(600)], docs.schema)
    got = decontamination.with_benchmark_items(one, spark.createDataFrame(items, "item_id long, text string"))
    assert collect(got, "item_ids") == {i: ([1] if i % 3 == 0 else [],) for i in range(600)}


@pytest.mark.parametrize("per_pass", [2_500, 900])
def test_every_item_of_a_large_benchmark(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", per_pass)
    rng = random.Random(11)
    items = [(i, words(rng, 15 + i % 45)) for i in range(2_000)]
    docs = spark.createDataFrame([(i, f"{words(rng, i % 40)} {t} {words(rng, 40)}") for i, t in items], "doc_id long, text string")
    got = decontamination.with_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert collect(got, "item_ids") == {i: ([i],) for i, _ in items}


def test_classifiers_on_held_out_labels(spark, data_root):
    for job, label in ((quality_classifier.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        got = job(spark, f"{data_root}/sf0.1")
        judged = got.where("held_out").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
        assert got.where("score is null or not score between 0 and 1").isEmpty()
        assert judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] > 0.97
