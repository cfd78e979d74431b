"""Words related to short passages, by a randomised decomposition of a whole corpus.

The corpus is a matrix of passages by words, weighed by TF-IDF.  Its strongest
dimensions join words that stand in the same passages.  A short passage is
projected into them and back: the words it gains there are related to it although
it does not hold them.

The dimensions span the product of the matrix, its transpose and a random matrix.
That product is a sum over passages, so every part of the corpus is read once and
parts are added up.  Words are told apart by a hash slot, and a slot stands for the
word that fills most of it; so the sums' size does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PASSAGE_WORDS = 32
# A word in fewer passages has no company to speak of.
LEAST_PASSAGES = 3
SLOT_BITS = 16
# Of its products with the random matrix each passage adds the largest ones; passages on one subject have them in common.
STRONGEST = 4
# A part's sums travel in so many rows.
PACKED_ROWS = 64


def word_slot(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class LatentWords:
    """Up to ``rank`` dimensions of the passages given to :meth:`add`; ``weights`` are by hash slot."""

    packed_schema = "at int, sums binary, count binary, word binary, votes binary"

    def __init__(self, weights: np.ndarray, rank: int, seed: int = 3):
        slots = 1 << SLOT_BITS
        rng = np.random.default_rng(seed)
        self.weights, self.rank = weights, rank
        # The random matrix has one entry, 1 or -1, for each word.
        self._column, self._sign = rng.integers(0, rank, slots), rng.choice(np.array([-1, 1], np.float32), slots)
        self.sums = np.zeros((slots, rank), np.float32)
        self.count = np.zeros(slots, np.int64)
        self.word = np.zeros(slots, np.uint64)
        self.votes = np.zeros(slots, np.int64)

    def add(self, words: np.ndarray, first: np.ndarray) -> None:
        """Add texts given as hashed ``words`` and the place ``first`` where each text begins."""
        if not len(words):
            return
        nth = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
        passage = np.cumsum(nth % PASSAGE_WORDS == 0) - 1
        slot = word_slot(words)
        value = self.weights[slot]
        value = (value / np.sqrt(np.bincount(passage, value**2))[passage]).astype(np.float32)
        seen = np.bincount(passage * self.rank + self._column[slot], value * self._sign[slot], (passage[-1] + 1) * self.rank)
        seen = seen.astype(np.float32).reshape(-1, self.rank)
        most = np.argpartition(-np.abs(seen), min(STRONGEST, self.rank) - 1, axis=1)[:, :STRONGEST]
        sums = self.sums.reshape(-1)
        for column in most.T:
            strength = seen[np.arange(len(seen)), column]
            np.add.at(sums, slot * self.rank + column[passage], value * strength[passage])
        self.count += np.bincount(slot, minlength=len(self.count))
        # Every word votes as often as it stands here; a slot's most frequent one goes on with its lead over the next.
        distinct, votes = np.unique(words, return_counts=True)
        slot = word_slot(distinct)
        order = np.lexsort((votes, slot))
        distinct, votes, slot = distinct[order], votes[order], slot[order]
        lead = votes.copy()
        lead[1:] -= np.where(slot[1:] == slot[:-1], votes[:-1], 0)
        most = np.flatnonzero(np.append(slot[1:] != slot[:-1], True))
        self._vote(slot[most], distinct[most], lead[most])

    def _vote(self, slot: np.ndarray, word: np.ndarray, votes: np.ndarray) -> None:
        """Keep the word with a majority of each slot's votes, if there is one."""
        left = np.where(self.word[slot] == word, self.votes[slot] + votes, self.votes[slot] - votes)
        self.word[slot] = np.where((left < 0) | (self.word[slot] == 0), word, self.word[slot])
        self.votes[slot] = np.abs(left)

    def pack(self) -> pa.RecordBatch:
        """The sums as rows of ``packed_schema``."""
        parts = [[pa.scalar(x.tobytes(), pa.binary()) for x in np.split(a, PACKED_ROWS)] for a in (self.sums, self.count, self.word, self.votes)]
        return pa.RecordBatch.from_arrays([pa.array(range(PACKED_ROWS), pa.int32()), *map(pa.array, parts)], ["at", "sums", "count", "word", "votes"])

    def add_packed(self, batch: pa.RecordBatch) -> None:
        """Add the sums of another part of the corpus."""
        size = (1 << SLOT_BITS) // PACKED_ROWS
        for row in batch.to_pylist():
            slot = np.arange(row["at"] * size, (row["at"] + 1) * size)
            self.sums[slot] += np.frombuffer(row["sums"], np.float32).reshape(size, -1)
            self.count[slot] += np.frombuffer(row["count"], np.int64)
            self._vote(slot, np.frombuffer(row["word"], np.uint64), np.frombuffer(row["votes"], np.int64))

    def related(self, passages: list[tuple[np.ndarray, np.ndarray]], most: int, least: float = 0.3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each passage, given as words and values, up to ``most`` words that it does not hold but gains, and their values.

        Each gains at least the share ``least`` of what the passage's own words have on average.
        """
        common = np.flatnonzero(self.count >= LEAST_PASSAGES)
        place = np.full(len(self.count), -1)
        place[common] = np.arange(len(common))
        left, size, _ = np.linalg.svd(self.sums[common], full_matrices=False)
        # A passage adds at most about 1 to a dimension, so smaller ones are the chance company of a few passages.
        basis = np.ascontiguousarray(left[:, size > LEAST_PASSAGES])
        for begin in range(0, len(passages), 64):
            some = passages[begin : begin + 64]
            places = [place[word_slot(words)] for words, _ in some]
            projected = np.array([values[at >= 0] @ basis[at[at >= 0]] for at, (_, values) in zip(places, some, strict=True)])
            for gained, at, (_, values) in zip(projected @ basis.T, places, some, strict=True):
                gained[at[at >= 0]] = 0
                best = np.flatnonzero(gained >= max(least * values.mean(), 1e-9))
                best = best[np.argsort(-gained[best], kind="stable")[:most]]
                yield self.word[common[best]], gained[best].astype(np.float32)
