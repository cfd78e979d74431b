"""Extracts the main text of web pages with a graphical model over the tree of their blocks.

Each block is main text or not.  A potential connects every block with its parent:
it depends on both states and on the block's features, so a heading inside an
article and one inside a menu are judged differently.  Sum-product message passing,
once upward and once downward, gives every block's exact marginal.  The potentials
are learned from labelled pages by maximum likelihood, with the same messages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.dom import FEATURES, Page, block_features, parse_page
from postlens.llm.labelled_layouts import LayoutWriter
from postlens.session import read_table

# Pages to learn from, and steps of learning.
LABELLED_PAGES = 2000
STEPS = 150
PAGES_AT_ONCE = 256


@dataclass
class Forest:
    """The blocks of several pages, with flat lists of their features."""

    parents: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Page]) -> Forest:
        parents, depths, features, owners = [], [], [], []
        for page in pages:
            base = len(parents)
            for block, (up, seen) in enumerate(zip(page.parents, block_features(page))):
                parents.append(base + up if up >= 0 else -1)
                depths.append(depths[base + up] + 1 if up >= 0 else 0)
                features += seen
                owners += [base + block] * len(seen)
        depth = np.array(depths, np.int64)
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 1)))
        return cls(np.array(parents, np.int64), levels, np.array(features, np.int64), np.array(owners, np.int64))


def joint_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """For each block the probability that it is main text while its parent is not, and while its parent is.

    ``weights`` has a row for each state of the parent.  Above a page is nothing, which is not main text.
    """
    n = len(forest.parents)
    score = np.stack([np.bincount(forest.owners, w[forest.features], n) for w in weights])
    # Upward: what the blocks below say for main text and against it.
    below = np.zeros((2, n))
    for level in reversed(forest.levels[1:]):
        for state in (0, 1):
            message = np.logaddexp(below[0, level], score[state, level] + below[1, level])
            np.add.at(below[state], forest.parents[level], message)
    with np.errstate(over="ignore"):
        given = 1 / (1 + np.exp(below[0] - below[1] - score))
    # Downward: the parent's marginal decides between the two.
    joint = np.zeros((2, n))
    for k, level in enumerate(forest.levels):
        above = joint[:, forest.parents[level]].sum(axis=0) if k else np.zeros(len(level))
        joint[0, level], joint[1, level] = (1 - above) * given[0, level], above * given[1, level]
    return joint


def learn_potentials(pages: Sequence[Page], labels: Sequence[list[int]], steps: int = STEPS, penalty: float = 1e-4) -> np.ndarray:
    """Potentials that make the labels of these pages most likely, by gradient ascent with a step size for each weight."""
    forest = Forest.of(pages)
    label = np.array([x for page in labels for x in page], float)
    above = np.where(forest.parents >= 0, label[forest.parents], 0)
    observed = np.stack([(1 - above) * label, above * label])
    weights, squares = np.zeros((2, FEATURES)), np.full((2, FEATURES), 1e-8)
    for _ in range(steps):
        missing = observed - joint_marginals(forest, weights)
        slope = np.stack([np.bincount(forest.features, m[forest.owners], FEATURES) for m in missing]) / len(pages) - penalty * weights
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
    return weights


def labelled_page(source: str) -> tuple[Page, list[int]]:
    """A page and the label of each block: its own ``data-main`` or its parent's label."""
    page = parse_page(source)
    labels = [page.marks[0] or 0]
    for up, mark in zip(page.parents[1:], page.marks[1:]):
        labels.append(labels[up] if mark is None else mark)
    return page, labels


def main_text_model(sources: Iterable[str] | None = None) -> np.ndarray:
    """Potentials learned from labelled pages, by default ``LABELLED_PAGES`` common layouts.

    An element's ``data-main="1"`` or ``"0"`` says whether it and all inside it are main text, up to the next such mark.
    """
    if sources is None:
        writer = LayoutWriter(seed=1)
        sources = (writer.page() for _ in range(LABELLED_PAGES))
    return learn_potentials(*zip(*map(labelled_page, sources)))


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """``pages`` with the main text of ``html`` in a new column ``text``, which replaces any column of that name.

    The text is that of all blocks that are main text with a probability of one half
    or more, in page order.  Null and empty pages, and pages without main text, give an empty text.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for start in range(0, len(batch), PAGES_AT_ONCE):
                parsed = [parse_page(source.as_py() or "") for source in batch[start : start + PAGES_AT_ONCE]]
                main = joint_marginals(Forest.of(parsed), weights).sum(axis=0) >= 0.5
                for page in parsed:
                    texts.append(page.text(main))
                    main = main[len(page.tags) :]
            yield pa.array(texts, pa.string())

    return pages.withColumn("text", F.arrow_udf(extract, "string")("html"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_main_text(pages, main_text_model()).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
