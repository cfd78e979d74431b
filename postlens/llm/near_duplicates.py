"""Near-duplicate documents by BagMinHash signatures, bands and exact overlap.

A text is a multiset of runs of five words.  Its signature estimates the weighted
Jaccard similarity of such multisets: every unit of a run's count owns a Poisson
process in time whose points fall on random registers, and a register keeps its
earliest point.  Two texts keep the same point with a probability that equals
their similarity.  The processes are hierarchical: counts are covered by layers
of doubling height, and time by slots of doubling length, so neither large counts
nor short texts cost more than the points that matter.

Texts that agree on all registers of a band are candidates.  All texts of such a
bucket are compared with its most connected one, not with each other.  What this
does not join is mostly a cloud of edited copies that are alike, but not enough.
There, each text is written as its differences from one reference, and only texts
that share rare differences are compared, which loses no link.  A link needs a
multiset overlap of ``threshold`` or more.
Documents joined by links, or with equal texts, form a class, named by its
smallest ``doc_id``.

Null texts count as empty, and all empty texts are equal.  Rows with the same id
are one document.  Rows without an id have no class.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.texts import BLOCK_ROW_BITS, mix, utf8_blocks, word_hashes
from postlens.session import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# 25 bands of 6 registers find a pair of similarity 0.8 with probability 0.9995.
BANDS, ROWS = 25, 6
REGISTERS = BANDS * ROWS
_FIRST_SLOT = 0.125
_HASH_BITS = np.uint64(64 - BLOCK_ROW_BITS)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: the runs of five words of each text; a shorter text is one run, an empty one has none."""
    words, first = word_hashes(data, offsets)
    n = np.diff(first)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    inside = np.repeat(first[1:], n) - np.arange(len(words))
    rolled = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + np.where(inside > k, padded[k : k + len(words)], np.uint64(0))
    starts = (inside >= SHINGLE_WORDS) | (np.arange(len(words)) == np.repeat(first[:-1], n))
    return mix(rolled[starts]), np.concatenate([[0], np.cumsum(starts)])[first]


@lru_cache(None)
def _poisson(mean: float) -> np.ndarray:
    """The cumulative distribution of a Poisson variable, up to where it is 1."""
    k = np.arange(1, int(mean + 12 * mean**0.5 + 20))
    return np.cumsum(np.exp(np.concatenate([[0], np.cumsum(np.log(mean) - np.log(k))]) - mean))


def _uniform(seed: np.ndarray) -> np.ndarray:
    return (seed >> np.uint64(11)) * 2.0**-53


def _signatures(row: np.ndarray, element: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """The earliest point on each register for ``n`` multisets, given as rows of (text, element, count)."""
    earliest = np.full(n * REGISTERS, np.inf)
    # By then, all registers of a text have a point in all but 2 % of texts.
    horizon = REGISTERS * (np.log(REGISTERS) + 4) / np.maximum(np.bincount(row, count, n), 1)
    for layer in range(int(count.max(initial=0)).bit_length() + 1):
        below = (1 << layer) >> 1
        at = np.flatnonzero(count > below)
        if not len(at):
            break
        begin, end = 0.0, _FIRST_SLOT
        while len(at := at[horizon[row[at]] > begin]):
            seed = mix(element[at] + np.uint64((layer * 0xA24BAED4963EE407 + int(end / _FIRST_SLOT) * 0x9FB21C651E98DF25) % (1 << 64)))
            table = _poisson((end - begin) * max(1, below))
            points = np.minimum(np.searchsorted(table, _uniform(seed)), len(table))
            of = np.repeat(np.arange(len(at)), points)
            nth = np.arange(len(of)) - np.repeat(np.cumsum(points) - points, points)
            point = mix(seed[of] + (nth + 1).astype(np.uint64) * np.uint64(0xE7037ED1A0B428DB))
            if below:
                height = below + 1 + (_uniform(mix(point ^ np.uint64(0x8EBC6AF09C88C6E3))) * below).astype(np.int64)
                held = height <= count[at[of]]
                of, point = of[held], point[held]
            register = (_uniform(point) * REGISTERS).astype(np.int64)
            time = begin + _uniform(mix(point + np.uint64(0x589965CC75374CC3))) * (end - begin)
            np.minimum.at(earliest, row[at[of]] * REGISTERS + register, time)
            begin, end = end, end * 2
    return earliest.reshape(n, REGISTERS)


def _band_hashes(texts: pa.Array) -> pa.Array:
    out = [np.empty((0, BANDS), np.int64)]
    for data, offsets in utf8_blocks(texts):
        shingles, first = _shingles(data, offsets)
        n = len(first) - 1
        # The number of the text in the upper bits, the hash in the others: the same in every block.
        row = np.repeat(np.arange(n, dtype=np.uint64), np.diff(first))
        cells, count = np.unique(row << _HASH_BITS | shingles >> (np.uint64(64) - _HASH_BITS), return_counts=True)
        element = mix(cells & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)))
        signature = _signatures((cells >> _HASH_BITS).astype(np.int64), element, count, n)
        registers = signature.view(np.uint64).reshape(n, BANDS, ROWS)
        band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
        for k in range(ROWS):
            band = mix(band * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, k])
        out.append(band.view(np.int64))
    flat = np.concatenate(out)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * BANDS), pa.array(flat.ravel()))


def _sorted_shingles(texts: pa.Array) -> pa.Array:
    """Each text's runs of words as sorted 32-bit hashes, repeated as often as they occur."""
    out = []
    for data, offsets in utf8_blocks(texts):
        shingles, first = _shingles(data, offsets)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        out += [np.sort(short[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
    return pa.array(out, pa.binary())


def _numbered(packed: pa.Scalar) -> np.ndarray:
    """A sorted multiset as a set: the k-th copy of a value can only meet the k-th copy elsewhere."""
    x = np.frombuffer(packed.as_buffer(), np.uint32)
    return x.astype(np.uint64) << np.uint64(32) | (np.arange(len(x)) - np.searchsorted(x, x)).astype(np.uint64)


def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """The weighted Jaccard similarity of two multisets in the form of ``_sorted_shingles``."""
    out = np.empty(len(left))
    for i, (a, b) in enumerate(zip(left, right, strict=True)):
        a, b = _numbered(a), _numbered(b)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out[i] = both / max(1, len(a) + len(b) - both)
    return pa.array(out)


def _differences(own: pa.Array, reference: pa.Array) -> pa.Array:
    """What only one of two multisets in the form of ``_sorted_shingles`` has."""
    out = [np.setxor1d(_numbered(a), _numbered(b), assume_unique=True).view(np.int64) for a, b in zip(own, reference, strict=True)]
    return pa.array(out, pa.list_(pa.int64()))


def similar_groups(texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(node, component)``: the group of every ``(doc, text)`` row that links join to another."""
    spark = texts.sparkSession
    bands = texts.select("doc", F.arrow_udf(_band_hashes, "array<bigint>")("text").alias("buckets")).checkpoint()
    bands = bands.select("doc", F.explode("buckets").alias("bucket"))
    sizes = bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    rows = bands.join(sizes, "bucket")
    rank = rows.groupBy("doc").agg(F.sum("size").alias("rank"))
    members = rows.select("bucket", "doc").join(rank, "doc").checkpoint()
    shingles = texts.join(rank.select("doc"), "doc", "left_semi").select("doc", F.arrow_udf(_sorted_shingles, "binary")("text").alias("shingles")).checkpoint()
    leaders = members.groupBy("bucket").agg(F.max_by("doc", F.struct("rank", "doc")).alias("leader"))
    pairs = (
        members.join(leaders, "bucket").where("doc <> leader")
        .select(F.least("doc", "leader").alias("a"), F.greatest("doc", "leader").alias("b")).distinct()
    )
    similar = (
        pairs.join(shingles.select(F.col("doc").alias("a"), "shingles"), "a")
        .join(shingles.select(F.col("doc").alias("b"), F.col("shingles").alias("others")), "b")
        .select("a", "b", F.arrow_udf(_similarity, "double")("shingles", "others").alias("similarity"))
        .where(F.col("similarity") >= threshold).select("a", "b").checkpoint()
    )
    groups = _with_links(spark.createDataFrame([], "node long, component long"), similar)
    apart = _still_apart(members, leaders, groups)
    return groups if apart.isEmpty() else _with_links(groups, _links_by_differences(apart, shingles, threshold))


def _still_apart(members: DataFrame, leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` without the leaders, which have met all others, of the buckets where these are in several groups."""
    others = (
        members.join(leaders, "bucket").where("doc <> leader").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        .select("bucket", "doc", "rank", F.coalesce("component", "doc").alias("joined"))
    )
    mixed = others.groupBy("bucket").agg(F.min("joined").alias("low"), F.max("joined").alias("high")).where("low < high").select("bucket")
    return others.join(mixed, "bucket", "left_semi").checkpoint()


def _with_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def _links_by_differences(members: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """``(a, b)``: links that join all texts of ``members`` that are similar, directly or through others.

    Buckets with common texts form a cluster, and one text of it is the reference.
    Two texts differ in what one of them has among its differences from the
    reference and the other has not.  With ``spare`` the number of a text's
    differences less its part of those that ``threshold`` allows a pair, two texts
    are similar if they share at least half the sum of their spares.  So one of
    the shared differences has that many shared ones behind it in any order; with
    the most frequent at the end, only rare ones qualify.
    """
    allowed = (1 - threshold) / (1 + threshold)
    low = members.groupBy("bucket").agg(F.min("doc").alias("b"))
    cluster = connected_components(members.join(low, "bucket").select(F.col("doc").alias("a"), "b")).withColumnsRenamed({"node": "doc", "component": "cluster"})
    texts = members.groupBy("doc").agg(F.first("joined").alias("joined"), F.first("rank").alias("rank")).join(cluster, "doc")
    reference = (
        texts.groupBy("cluster").agg(F.max_by("doc", F.struct("rank", "doc")).alias("reference"))
        .join(shingles.select(F.col("doc").alias("reference"), F.col("shingles").alias("others")), "reference")
    )
    texts = (
        texts.join(shingles, "doc").join(reference, "cluster")
        .select("cluster", "doc", "joined", "reference", (F.length("shingles") / 4).cast("long").alias("size"), (F.length("others") / 4).alias("others"),
                F.arrow_udf(_differences, "array<bigint>")("shingles", "others").alias("differences"))
        .withColumn("spare", F.size("differences") - allowed * F.col("size") - 1e-6)
        .checkpoint()
    )
    to_reference = texts.where((F.col("doc") != F.col("reference")) & (F.col("spare") <= allowed * F.col("others"))).select(F.col("doc").alias("a"), F.col("reference").alias("b"))
    # The reference has met all others.
    texts = texts.where("doc <> reference")
    items = texts.select("cluster", "doc", "joined", "spare", F.explode("differences").alias("item"))
    frequency = items.groupBy("cluster", "item").agg(F.count("*").alias("frequency")).where("frequency > 1")
    least = texts.groupBy("cluster").agg(F.min("spare").alias("least"))
    behind = F.row_number().over(W.partitionBy("doc").orderBy(F.desc("frequency"), "item"))
    rare = (
        items.join(frequency, ["cluster", "item"]).withColumn("behind", 2 * behind - F.col("spare"))
        .join(least, "cluster").where("behind >= least").select("cluster", "item", "doc", "joined", "spare", "behind")
    )
    left, right = (rare.select("cluster", "item", *[F.col(c).alias(f"{c}_{side}") for c in ("doc", "joined", "spare", "behind")]) for side in "ab")
    pairs = (
        left.join(right, ["cluster", "item"]).where("doc_a < doc_b and joined_a <> joined_b and behind_a >= spare_b and behind_b >= spare_a")
        .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct()
    )
    a, b = (texts.select(F.col("doc").alias(side), F.struct("size", "differences").alias(f"text_{side}")) for side in "ab")
    differences = lambda side: F.col(f"text_{side}.differences")
    apart = F.size(differences("a")) + F.size(differences("b")) - 2 * F.size(F.array_intersect(differences("a"), differences("b")))
    total = F.col("text_a.size") + F.col("text_b.size")
    similar = pairs.join(a, "a").join(b, "b").where((total - apart) / (total + apart) >= threshold).select("a", "b")
    return to_reference.unionByName(similar).checkpoint()


def duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, class_id)``, one row for each id."""
    text = F.coalesce(F.col("text"), F.lit(""))
    copies = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("content"))
    first = copies.groupBy("content").agg(F.min("doc_id").alias("first"))
    member = copies.join(first, "content").groupBy("doc_id").agg(F.min("first").alias("first")).checkpoint()
    # Of equal texts, one stands for all.
    alone = member.where("doc_id = first").select("doc_id")
    texts = docs.join(alone, "doc_id", "left_semi").select(F.col("doc_id").cast("long").alias("doc"), text.alias("text"))
    component = similar_groups(texts, threshold)
    return member.join(component.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", F.coalesce("component", "first").alias("class_id")
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return duplicate_classes(read_table(spark, tables_dir, "documents"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; rows without an id stay."""
    others = duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
