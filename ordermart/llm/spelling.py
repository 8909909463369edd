"""Spelling variants: words of a corpus that differ by one letter, grouped under the most frequent form.

One inserted, deleted or replaced letter changes the letter counts of a word by two at
most (sum of the absolute differences, the difference in length included). So the words
near a word lie in a small box around its letter counts. K-d trees over the counts, one
for each length, find them: a query enters a branch only if the branch's box comes within
that distance. Letter counts ignore the order of letters, so each pair found is then
compared letter by letter.

The vocabulary is dealt over cells, the leaves of an outer k-d tree that is fitted on a
bounded sample. Each cell holds its own words and receives the words near its box.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import reach_workers, settle

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 6, 5
#: How much more frequent a near word must be to count as the right form.
FORM_FACTOR = 5
#: Words of a cell, and sampled words that the outer tree is fitted on.
CELL_WORDS, SAMPLE_WORDS = 8_192, 20_000
#: Words of a leaf inside a cell.
LEAF_WORDS = 32
#: Letters a to z have counts of their own; the others share these.
OTHER_COUNTS = 6
REACH = 2


def words_of(text: Column, shortest: int = 1) -> Column:
    """The maximal runs of letters with at least ``shortest`` of them, A to Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return F.transform(runs, lambda w: F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def codes(words: list[str], width: int) -> np.ndarray:
    """Code points, one row per word, padded with zeros."""
    return np.array([w.ljust(width, "\0") for w in words], f"<U{width}").view(np.uint32).reshape(len(words), width)


def letter_counts(words: list[str]) -> np.ndarray:
    """Length, counts of a to z, and counts of the other letters by code point."""
    counts = np.zeros((len(words), 27 + OTHER_COUNTS), np.int32)
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    counts[:, 0] = [len(w) for w in words]
    kind = np.where((points >= 97) & (points <= 122), points - 96, 27 + points % OTHER_COUNTS)
    np.add.at(counts, (np.repeat(np.arange(len(words)), counts[:, 0]), kind), 1)
    return counts


class Node:
    """A k-d tree over integer vectors: a leaf holds ``rows``, another node a plane and two branches."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf: int, low: np.ndarray, high: np.ndarray):
        self.rows, self.low, self.high, self.branches = rows, low, high, ()
        inside = points[rows]
        spread = inside.var(axis=0) if len(rows) > leaf else np.zeros(1)
        self.axis = int(spread.argmax())
        if spread[self.axis] == 0:  # few enough, or all alike
            return
        values = inside[:, self.axis]
        self.plane = int(min(np.median(values), values.max() - 1))
        left, right = high.copy(), low.copy()
        left[self.axis], right[self.axis] = self.plane, self.plane + 1
        self.branches = (Node(points, rows[values <= self.plane], leaf, low, left), Node(points, rows[values > self.plane], leaf, right, high))

    def leaves(self) -> Iterator[Node]:
        if not self.branches:
            yield self
        for branch in self.branches:
            yield from branch.leaves()

    def near(self, queries: np.ndarray, asking: np.ndarray, away: np.ndarray) -> Iterator[tuple[Node, np.ndarray]]:
        """Every leaf whose box some queries come near, with those; ``away`` is their distance to this node's box."""
        if not self.branches:
            yield self, asking
            return
        value = queries[asking, self.axis]
        here = np.maximum(np.maximum(self.low[self.axis] - value, value - self.high[self.axis]), 0)
        for branch in self.branches:  # their boxes differ from this one along one axis only
            there = np.maximum(np.maximum(branch.low[self.axis] - value, value - branch.high[self.axis]), 0)
            close = away - here + there <= REACH
            if close.any():
                yield from branch.near(queries, asking[close], (away - here + there)[close])


def plant(points: np.ndarray, leaf: int, unbounded: bool = False) -> Node:
    """The tree over ``points``; with ``unbounded`` its boxes cover the whole space."""
    low, high = points.min(axis=0), points.max(axis=0)
    if unbounded:
        low, high = np.full_like(low, -(1 << 30)), np.full_like(high, 1 << 30)
    return Node(points, np.arange(len(points)), leaf, low, high)


def one_edit(short: np.ndarray, long: np.ndarray, length: int, longer: int) -> np.ndarray:
    """Which rows of ``short`` (words of ``length`` letters) become those of ``long`` by one edit."""
    if length == longer:
        return (short != long).sum(axis=1) == 1
    # The words agree up to some place, and from there on with one letter left out.
    ahead = np.cumprod(short[:, :length] == long[:, :length], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    behind = np.cumprod((short[:, :length] == long[:, 1:longer])[:, ::-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    return ahead + behind >= length


def near_pairs(own: list[str], asking: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of near words: those asking, and those in ``own`` of the same length or one letter more."""
    points, queries = letter_counts(own), letter_counts(asking)
    for longer in np.unique(points[:, 0]):
        rows = np.flatnonzero(points[:, 0] == longer)
        tree = plant(points[rows], LEAF_WORDS)
        long_codes = codes([own[i] for i in rows], longer)
        for length in (longer - 1, longer):
            ask = np.flatnonzero(queries[:, 0] == length)
            if not len(ask):
                continue
            short_codes, vectors = codes([asking[i] for i in ask], longer), queries[ask]
            away = (np.maximum(tree.low - vectors, 0) + np.maximum(vectors - tree.high, 0)).sum(axis=1)
            close = np.flatnonzero(away <= REACH)
            for leaf, at in tree.near(vectors, close, away[close]):
                for part in np.array_split(at, -(-len(at) * len(leaf.rows) // 100_000) or 1):  # many alike make a large leaf
                    apart = np.abs(vectors[part][:, None] - points[rows[leaf.rows]][None]).sum(axis=2)
                    q, p = np.nonzero(apart <= REACH)
                    q, p = part[q], leaf.rows[p]
                    real = one_edit(short_codes[q], long_codes[p], length, longer)
                    yield ask[q[real]], rows[p[real]]


def find_near_words(words: DataFrame, cell: int = CELL_WORDS) -> DataFrame:
    """``(word, n, near, near_n)`` for all ordered pairs of ``words (word, n)`` that differ by one edit."""
    reach_workers(words.sparkSession)
    total = words.count()
    # The sample shapes the cells only; every word is put into its cell and searched for.
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    sampled = words.where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("word")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(letter_counts(batch.column(0).to_pylist())), pa.list_(pa.int32()))], ["counts"])

    sample = np.array([r[0] for r in sampled.mapInArrow(measure, "counts array<int>").collect()], np.int32).reshape(-1, 27 + OTHER_COUNTS)
    if not len(sample):
        sample = np.zeros((1, 27 + OTHER_COUNTS), np.int32)
    outer = plant(sample, max(1, int(cell * share)), unbounded=True)
    for number, leaf in enumerate(outer.leaves()):
        leaf.number, leaf.rows = number, None

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = letter_counts(batch.column("word").to_pylist())
            for leaf, at in outer.near(vectors, np.arange(len(vectors)), np.zeros(len(vectors), np.int64)):
                if len(at):
                    own = ((vectors[at] >= leaf.low) & (vectors[at] <= leaf.high)).all(axis=1)
                    part = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([leaf.number] * len(at), pa.int32()), pa.array(own), *part.columns], ["cell", "own", "word", "n"])

    def search(group: pd.DataFrame) -> pd.DataFrame:
        own = group[group["own"]]
        found = list(near_pairs(own["word"].to_list(), group["word"].to_list())) if len(own) else []
        if not found:
            return pd.DataFrame({"word": [], "n": [], "near": [], "near_n": []})
        asking, near = (np.concatenate(x) for x in zip(*found))
        left, right = group.iloc[asking].reset_index(drop=True), own.iloc[near].reset_index(drop=True)
        pairs = pd.DataFrame({"word": left["word"], "n": left["n"], "near": right["word"], "near_n": right["n"]})
        # A pair of one length is found from both sides, one of different lengths from the shorter word only.
        other = pairs[left["word"].str.len() != right["word"].str.len()]
        return pd.concat([pairs, other.set_axis(["near", "near_n", "word", "n"], axis=1)])

    dealt = words.select("word", "n").mapInArrow(deal, "cell int, own boolean, word string, n bigint")
    return dealt.groupBy("cell").applyInPandas(search, "word string, n bigint, near string, near_n bigint")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, factor: int = FORM_FACTOR) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``docs`` that is long and frequent enough.

    ``form`` is the most frequent near word (of several, the first in code-point order) if
    it occurs at least ``factor`` times as often as the word, else null; ``root`` is the
    last of the forms that follow one another from the word. ``n_near`` counts near words.

    Null texts have no words, rows that repeat count each time, and no rows give no words.
    Columns other than ``text`` play no part.
    """
    words = settle(
        docs.select(F.explode(words_of(F.col("text"), min_letters)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count), "words")
    best = find_near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= factor * F.col("n")
    known = settle(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    # Each form is `factor` times as frequent as the last, which bounds how many follow one
    # another; each round doubles the steps already taken.
    steps = math.log(max(known.agg(F.max("n")).first()[0] or 1, 1), max(factor, 2)) + 1
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settle(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
