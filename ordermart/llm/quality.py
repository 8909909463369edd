"""Document quality by Bradley-Terry pairwise ranking.

A text is described by its form only: how often each kind of character follows
which (letters, capitals, digits, stops, symbols, blanks, line ends), how much it
repeats its words, and how long its words and lines are. Weights are learned from
pairs of one good and one bad document: the chance that the good one wins is the
logistic function of the difference of their scores. Scores are then set against
the quantile of the training scores below which the share of bad documents lies.
Every labelled document outside the held-out fold takes part: each Newton step is a sum
over all pairs, made by Spark, and only the sums come to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import fold, map_texts, read_table, settle, shuffle_width
from ordermart.llm.letters import blocks

#: How many pairs a document of the larger class is in.
PARTNERS = 5
#: Documents of the smaller class that a slice of the training documents holds on average, at least.
LEAST_PER_SLICE = 64
FOLDS, HELD_OUT_FOLD = 5, 0
THRESHOLD = 0.3
KINDS = 7
FEATURES = KINDS * KINDS + 5


def _kind(character: str) -> int:
    """0 blank, 1 line end, 2 letter, 3 capital, 4 digit, 5 stop, 6 any other symbol."""
    if character in "\n\r":
        return 1
    if character.isspace():
        return 0
    if character.isalpha():
        return 3 if character.isupper() else 2
    return 4 if character.isdigit() else 5 if character in ".,;:?'\"()-" else 6


#: Kind of each code point of the basic plane; those above count as symbols.
KIND_OF = np.array([_kind(chr(i)) for i in range(0x10000)], dtype=np.int16)


def describe(texts: list[str]) -> np.ndarray:
    """One row of features per text."""
    pairs = np.zeros((len(texts), KINDS * KINDS))
    for numbers, starts, points in blocks(texts, overlap=1):
        kinds = KIND_OF[np.minimum(points, 0xFFFF)]
        owner = np.repeat(numbers, np.diff(np.r_[starts, len(points)]))
        follow = np.append(kinds[:-1] * KINDS + kinds[1:], 0)
        follow = owner * KINDS * KINDS + follow
        follow = np.delete(follow, np.r_[starts[1:], len(points)] - 1)  # a part's last character begins no pair of its own
        pairs += np.bincount(follow, minlength=pairs.size).reshape(pairs.shape)
    total = pairs.sum(axis=1, keepdims=True)
    rest = []
    for text in texts:
        words = text.split()
        count = max(1, len(words))
        rest.append((
            sum(map(eq, words, words[1:])) / count, len(set(words)) / count ** 0.8, np.log1p(len(words)),
            len(text) / count / 10, np.log1p(count / (1 + text.count("\n")))))
    return np.hstack([np.sqrt(pairs / np.maximum(total, 1)), np.array(rest).reshape(-1, 5)])


@dataclass
class Ranking:
    """Score of a described text: ``features @ weights``, shifted and scaled for the threshold."""

    weights: np.ndarray
    cut: float
    scale: float

    def rate(self, features: np.ndarray) -> np.ndarray:
        odds = (features @ self.weights - self.cut) * self.scale + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES).astype(float)


def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Features of good documents less those of bad ones; every document is in a pair.

    Documents wait until one of the other class has come.
    """
    waiting: dict[bool, list] = {True: [], False: []}
    latest: dict[bool, np.ndarray] = {}
    for batch in batches:
        features, good = _features(batch), batch.column("quality").to_numpy(zero_copy_only=False) == 1
        for side in waiting:
            rows = features[good == side]
            if len(rows):
                waiting[side].append(rows)
                latest[side] = rows
        if len(latest) == 2:
            better, worse = (np.vstack(waiting[side] or [latest[side]]) for side in (True, False))
            shape = max(len(better), len(worse)), FEATURES
            for turn in range(PARTNERS):
                yield np.resize(better, shape) - np.resize(np.roll(worse, turn, axis=0), shape)
            waiting = {True: [], False: []}


def _total(rows: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """The sum of all arrays that ``compute`` makes of the rows; they have one length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "part"])

    sums = rows.mapInArrow(run, "place int, part double").groupBy("place").agg(F.sum("part").alias("total"))
    return np.array([r["total"] for r in sums.orderBy("place").collect()])


def rank(described: DataFrame, ridge: float = 1.0) -> Ranking:
    """Bradley-Terry weights from pairs of all good and bad rows of ``(quality, features)``, by Newton steps."""
    counts = dict(tuple(r) for r in described.groupBy("quality").count().collect())
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:  # nothing to compare: everything gets the one score seen
        return Ranking(np.zeros(FEATURES), -1.0 if good else 1.0, 10.0)
    # Dealt out at random, so that each slice has documents of both classes.
    slices = max(1, min(shuffle_width(described.sparkSession), min(good, bad) // LEAST_PER_SLICE))
    place = F.xxhash64("doc_id", F.lit("pair"))
    rows = settle(described.repartition(slices, place).sortWithinPartitions(place), "quality-pairs").select("quality", "features")

    def moments(batches):
        for features in map(_features, batches):
            yield np.r_[features.sum(axis=0), (features ** 2).sum(axis=0)]

    mean, square = (_total(rows, moments) / (good + bad)).reshape(2, FEATURES)
    spread = np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-3
    weights = np.zeros(FEATURES)
    for _ in range(25):
        def slopes(batches, weights=weights):
            for gap in pairs(batches):
                gap = gap / spread
                wins = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
                yield np.r_[gap.T @ (1 - wins), ((gap * (wins * (1 - wins))[:, None]).T @ gap).ravel()]

        sums = _total(rows, slopes)
        step = np.linalg.solve(sums[FEATURES:].reshape(FEATURES, FEATURES) + ridge * np.eye(FEATURES), sums[:FEATURES] - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    weights = weights / spread

    def rate(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_features(batch) @ weights)], ["score"])

    scores = rows.mapInArrow(rate, "score double")
    below = scores.agg(F.percentile_approx("score", bad / (good + bad), 100_000)).first()[0]
    above = scores.where(F.col("score") > below).agg(F.min("score")).first()[0]
    return Ranking(weights, (below + (below if above is None else above)) / 2, 1.0)


def fit(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Rank all labelled documents outside the held-out fold."""
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    learned = docs.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    described = map_texts(learned, lambda texts: [list(describe(texts).astype(np.float32))], "features array<float>")
    return rank(settle(described.join(marked, "doc_id"), "described-documents"))


def score_documents(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``(doc_id, score)`` for every row; null and empty texts are scored like any other."""
    return map_texts(docs, lambda texts: [ranking.rate(describe(texts))], "score double")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_documents(docs, fit(docs, read_table(spark, source_dir, "labels")))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
