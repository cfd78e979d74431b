"""All stages in a row on small tables.  All texts are made up for the test."""

import random

import corpus_pipeline
from postlens.session import table_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id long, text string"


def text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(folder, name))


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    texts = {i: text(rng, 120) for i in range(200)}
    toxic = set(range(0, 200, 4))
    for i in toxic:
        texts[i] += " you grobnark" * 6
    item, passage = text(rng, 40), text(rng, 70)
    texts |= {200: f"{text(rng, 60)} {item} {text(rng, 60)}", 201: f"{text(rng, 90)}\n{passage}\nend", 202: f"{text(rng, 90)}\n{passage}\nanother end"}
    texts |= {203: texts[1], 204: texts[3].replace(" ", "  ", 1) + " more", 205: None, 206: ""}
    rows = [(i, t, None, f"s{i % 3}" if i % 5 else None, None) for i, t in texts.items()]
    labels = [(i, None, int(i in toxic)) for i in range(200)]
    write(spark, str(tmp_path), documents=(rows, DOCS), labels=(labels, LABELS), benchmark=([(1, item), (None, None)], BENCHMARK))
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.dtypes[:5] == spark.createDataFrame([], DOCS).dtypes
    got = {r["doc_id"]: r["text"] for r in kept.collect()}
    # The copy goes whole, and its line is deleted before; empty texts are one class.
    clean = set(range(200)) - toxic | {201, 202}
    assert clean <= set(got) and not set(got) & (toxic | {200, 204}) and len(set(got) & {203, 205, 206}) == 1
    assert got[201] == texts[201] and passage not in got[202] and got[202].endswith("\nanother end")


def test_empty_tables(spark, tmp_path):
    write(spark, str(tmp_path), documents=([], DOCS), labels=([], LABELS), benchmark=([], BENCHMARK))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_are_named_in_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "line_dedup", "near_duplicates", "decontamination", "mixing"]
