"""Ranked lexical search by pipelined term partitioning.

Documents are indexed in blocks: for each block and each term of the queries, the
documents that hold the term and how often.  Terms belong to owners by their
weight, the rarest terms first.  A bundle stands for one block and up to
``BUNDLE_ITEMS`` items; it carries a sparse table of scores from owner to owner,
where a cogroup brings the owner's postings of that block, and each owner adds its
share.  After the last owner a bundle gives its best documents for each item, and
the best of all bundles are ranked.

Scores are sums of 64-bit integers, so they do not depend on the order of work.
A group is one block and one bundle of items, whatever a term's frequency is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.texts import utf8_blocks, word_hashes
from postlens.session import bounded_broadcast, new_work_dir, read_table

BEST = 10
BLOCK_DOCS = 4096
BLOCK_BYTES = 4 << 20
BUNDLE_ITEMS = 256

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

# Least weight of an owner's terms: roughly those in under 1/64, under 1/8 and in more of the documents.
OWNERS = (4159, 2079, 0)

_INDEX = "block long, n_docs long, n_terms long, doc_ids array<long>, lengths array<int>, term long, docs array<int>, counts array<int>"
_BUNDLE = "block long, bundle int, doc_ids array<long>, lengths array<int>, items array<int>, docs array<int>, scores array<long>"


def _hashed_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for data, offsets in utf8_blocks(texts, BLOCK_BYTES):
        yield word_hashes(_LOWER[data], offsets, _GAPS)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for hashes, first in _hashed_terms(batch["text"]):
            at = np.repeat(np.arange(row, row + len(first) - 1), np.diff(first))
            yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(at)), pa.array(hashes.view(np.int64))], ["item_id", "term"])
            row += len(first) - 1


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


def _index(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # One more entry, for hashes beyond the last; no term is found there.
    known_terms = np.append(vocabulary, 0)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                ids, row = part["doc_id"].to_numpy(zero_copy_only=False), 0
                for hashes, first in _hashed_terms(part["text"]):
                    yield ids[row : row + len(first) - 1], hashes, first
                    row += len(first) - 1

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for ids, hashes, first in blocks(batches):
            lengths = np.diff(first)
            at = np.searchsorted(vocabulary, hashes)
            known = (known_terms[at] == hashes) & (at < len(vocabulary))
            doc = np.repeat(np.arange(len(ids)), lengths)
            pairs, counts = np.unique(at[known] * len(ids) + doc[known], return_counts=True)
            terms, cuts = np.unique(pairs // len(ids), return_index=True)
            n, cuts = len(terms) + 1, np.append(cuts, len(pairs))
            # The first row describes the block, the others are its postings.
            one = np.minimum(np.arange(n + 1), 1) * len(ids)
            columns = [
                pa.array(np.full(n, block)),
                pa.array(np.append((lengths > 0).sum(), np.zeros(n - 1, np.int64))),
                pa.array(np.append(lengths.sum(), np.zeros(n - 1, np.int64))),
                _lists(ids, one, pa.int64()),
                _lists(lengths, one, pa.int32()),
                pa.array(np.append(np.uint64(0), vocabulary[terms]).view(np.int64), mask=np.arange(n) == 0),
                _lists(pairs % len(ids), np.append(0, cuts), pa.int32()),
                _lists(counts, np.append(0, cuts), pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["block", "n_docs", "n_terms", "doc_ids", "lengths", "term", "docs", "counts"])
            block += 1

    return index


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _add_scores(bundle: pa.Table, postings: pa.Table, n_docs: int, n_terms: int) -> np.ndarray:
    """Scores by item and document: what the bundle brings, and what the owner's postings add."""
    items, docs = _flat(bundle, "items"), _flat(bundle, "docs")
    lengths = _flat(bundle, "lengths").astype(np.int64)
    here = postings["items"].to_pylist()
    n_items = 1 + max([int(items.max(initial=-1)), *map(max, here)])
    scores = np.zeros((n_items, len(lengths)), np.int64)
    scores[items, docs] = _flat(bundle, "scores")
    if here:
        found, counts = _flat(postings, "docs"), _flat(postings, "counts").astype(np.int64)
        sizes = postings["docs"].combine_chunks().value_lengths().to_numpy()
        norm = 10 + 90 * lengths * n_docs // n_terms
        share = np.repeat(postings["weight"].to_numpy(), sizes) * (10**9 * counts // (1000 * counts + 8 * norm[found]))
        end = np.cumsum(sizes)
        for begin, end, held_by in zip(end - sizes, end, here):
            for item in held_by:
                scores[item, found[begin:end]] += share[begin:end]
    return scores


def _pass_on(n_docs: int, n_terms: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def pass_on(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        scores = _add_scores(bundle, postings, n_docs, n_terms)
        items, docs = np.nonzero(scores)
        whole = np.array([0, len(items)])
        carried = [_lists(items, whole, pa.int32()), _lists(docs, whole, pa.int32()), _lists(scores[items, docs], whole, pa.int64())]
        kept = ["block", "bundle", "doc_ids", "lengths"]
        return pa.table([*(bundle[c] for c in kept), *carried], [*kept, "items", "docs", "scores"])

    return pass_on


def _select(n_docs: int, n_terms: int, best: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def select(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        ids, found = _flat(bundle, "doc_ids"), []
        for item, scores in enumerate(_add_scores(bundle, postings, n_docs, n_terms)):
            least = np.partition(scores, -best)[-best] if len(scores) > best else 1
            docs = np.flatnonzero(scores >= max(least, 1))
            docs = docs[np.lexsort((ids[docs], -scores[docs]))[:best]]
            found.append((np.full(len(docs), item), ids[docs], scores[docs]))
        item, doc_id, score = map(np.concatenate, zip(*found)) if found else np.zeros((3, 0), np.int64)
        number = bundle["bundle"][0].as_py()
        return pa.table({"bundle": pa.array(np.full(len(item), number), pa.int32()), "item": pa.array(item, pa.int32()), "doc_id": doc_id, "score": score})

    return select


def _owner(weight: Column) -> Column:
    """The first owner whose terms may weigh as little as ``weight``."""
    return F.coalesce(*[F.when(weight >= least, F.lit(k)) for k, least in enumerate(OWNERS)])


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  Null and empty texts have no terms: such a
    document is never found, such an item has no rows.  Only scores above 0
    count, and equal scores rank by ``doc_id``.  Rows that repeat an
    ``item_id`` are one item with the terms of all of them; each row of ``docs`` is
    a document.  The terms of all items go to every task as 8 bytes each.
    """
    spark = docs.sparkSession
    wanted = items.select("item_id", "text").mapInArrow(_item_terms, f"item_id {items.schema['item_id'].dataType.simpleString()}, term long").distinct()
    work = new_work_dir(spark, "ranked_search")
    wanted.write.parquet(f"{work}/items")
    wanted = spark.read.parquet(f"{work}/items")
    vocabulary = np.sort(np.array([r["term"] for r in wanted.select("term").distinct().toLocalIterator()], np.int64).view(np.uint64))
    docs.select("doc_id", "text").mapInArrow(_index(vocabulary), _INDEX).write.parquet(f"{work}/index")
    # Read twice, so that the two sides of a cogroup have columns of their own.
    blocks, postings = [spark.read.parquet(f"{work}/index").where(rows) for rows in ("term is null", "term is not null")]

    totals = blocks.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = totals["docs"] or 0, max(totals["terms"] or 0, 1)
    bundles = max(1, -(-wanted.select("item_id").distinct().count() // BUNDLE_ITEMS))
    numbered = wanted.withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int")).withColumn(
        "item", F.dense_rank().over(Window.partitionBy("bundle").orderBy("item_id")) - 1
    )
    postings = postings.select("block", "term", "docs", "counts")
    held_by = postings.groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    terms = numbered.join(held_by.select("term", weight.alias("weight")), "term").groupBy("term", "bundle", "weight").agg(F.collect_list("item").alias("items"))
    weighted = postings.join(bounded_broadcast(terms), "term").withColumn("owner", _owner(F.col("weight")))

    none = [F.array().cast(kind).alias(c) for c, kind in (("items", "array<int>"), ("docs", "array<int>"), ("scores", "array<long>"))]
    bundle = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"), "doc_ids", "lengths", *none)
    for owner in range(len(OWNERS)):
        met = bundle.groupBy("block", "bundle").cogroup(weighted.where(F.col("owner") == owner).groupBy("block", "bundle"))
        if owner < len(OWNERS) - 1:
            bundle = met.applyInArrow(_pass_on(n_docs, n_terms), _BUNDLE)
    found = met.applyInArrow(_select(n_docs, n_terms, best), "bundle int, item int, doc_id long, score long")

    order = Window.partitionBy("bundle", "item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = numbered.select("bundle", "item", "item_id").distinct()
    return ranked.join(names, ["bundle", "item"]).select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each item of the benchmark best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
