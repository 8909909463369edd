"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Scores are inner products of integer vectors. They are computed by matrix products in
single precision, which rounds integers above 2^24, and yet are exact: the components are
reduced modulo several small primes, each prime's product stays below that bound, and
the residues of a product together determine it (Chinese remainder theorem).

Anchors are scored in blocks against blocks of rows: once against the rows of their own
label for the positives, and once against all rows for the negatives.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.common import reach_workers, settle

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: Negatives score from 30 to 90 percent of the positive.
LOW_PERCENT, HIGH_PERCENT = 30, 90
ROW_BLOCK, ANCHOR_BLOCK = 16_384, 2_048
#: Anchors whose scores are held at a time.
SCORE_ROWS = 128
EXACT = 1 << 24
BEST_COLUMNS = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


def residue_primes(width: int, largest: int) -> list[int]:
    """Primes whose residue products of ``width`` components are exact in single precision.

    Together they tell apart all products of size up to ``largest``.
    """
    candidate, primes, span = min(2_048, int(2 * (EXACT / max(width, 1)) ** 0.5)), [], 1
    while span <= 4 * largest + 4:
        candidate -= 1
        if candidate < 3:
            raise ValueError("vectors are too long for exact products in single precision")
        if all(candidate % d for d in range(2, int(candidate ** 0.5) + 1)):
            primes.append(candidate)
            span *= candidate
    return primes


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues from ``-prime / 2`` to ``prime / 2``."""
    return x - prime * np.rint(x / np.float32(prime))


def residues(points: np.ndarray, primes: Iterable[int]) -> list[np.ndarray]:
    """One single-precision matrix of residues per prime, of an integer matrix."""
    return [((points + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Signed inner products of all rows of two matrices given as residues."""
    digits: list[np.ndarray] = []
    total, weight = 0, 1
    for prime, a, b in zip(primes, left, right):
        digit = _centred(a @ b.T, prime)
        for smaller, known in zip(primes, digits):  # take the known digits off, then divide by their prime
            inverse = pow(smaller, -1, prime)
            digit = _centred((digit - _centred(known, prime)) * np.float32(inverse - prime * (inverse > prime // 2)), prime)
        digits.append(digit)
        total = total + digit.astype(np.int64) * weight
        weight *= prime
    return total


def labelled_points(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, point)`` with integer components ``floor(scale * x)``.

    Rows with a null id, label or vector, an empty vector, or a null or non-finite component are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("point"))


def _best_in_block(rows: pd.DataFrame, asked: pd.DataFrame, primes: list[int], count: int, same_label: bool) -> pd.DataFrame:
    """For each anchor and window, the ``count`` best rows of the block whose score lies in the window."""
    rows = rows.sort_values("vec_id")
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    right = residues(np.stack(rows["point"].to_list()), primes)
    place = np.arange(len(ids))
    found: list[tuple[int, int, int, np.ndarray, np.ndarray]] = []
    for begin in range(0, len(asked), SCORE_ROWS):
        part = asked.iloc[begin:begin + SCORE_ROWS]
        scores = exact_products(residues(np.stack(part["point"].to_list()), primes), right, primes)
        for anchor, label, windows, score in zip(part["vec_id"], part["label"], part["windows"], scores):
            allowed = np.flatnonzero((labels == label) & (ids != anchor) if same_label else labels != label)
            rank = score[allowed] * len(ids) - place[allowed]  # distinct, and higher for smaller ids
            for window in windows:
                inside = (score[allowed] >= window["low"]) & (score[allowed] <= window["high"])
                best, order = allowed[inside], rank[inside]
                if len(best) > count:
                    best = best[np.argpartition(-order, count - 1)[:count]]
                found.append((anchor, window["positive_id"], window["positive_score"], ids[best], score[best]))
    *names, best_ids, best_scores = zip(*found)
    sizes = [len(f) for f in best_ids]
    return pd.DataFrame(dict(zip(BEST_COLUMNS, [*(np.repeat(n, sizes) for n in names), np.concatenate(best_ids), np.concatenate(best_scores)])), dtype=np.int64)


def best_rows(points: DataFrame, anchors: DataFrame, primes: list[int], slices: int, count: int, same_label: bool) -> DataFrame:
    """``(anchor_id, positive_id, positive_score, vec_id, score, rank)``: the ``count`` best rows in each window of each anchor.

    ``anchors`` holds ``vec_id, label, point`` and ``windows (positive_id, positive_score, low, high)``.
    Higher scores come first, then smaller ids.
    """
    group = F.col("label") if same_label else F.lit("")
    blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1
    rows = points.select("*", group.alias("group"), F.size("point").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("slice"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = anchors.select("*", group.alias("group"), F.size("point").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))).alias("slice"))

    def run(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if len(rows) and len(asked):
            return _best_in_block(rows, asked, primes, count, same_label)
        return pd.DataFrame({c: [] for c in BEST_COLUMNS}, dtype=np.int64)

    key = ["group", "width", "slice", "block"]
    found = rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(run, ", ".join(f"{c} bigint" for c in BEST_COLUMNS))
    best = Window.partitionBy(*BEST_COLUMNS[:3]).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW_PERCENT, high: int = HIGH_PERCENT, scale: int = SCALE) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; the SQL condition ``is_anchor``
    picks the anchors. An anchor's positives are its ``positives`` best other rows of the
    same label. For each, the first ``negatives`` rows of another label are returned whose
    score is from ``low`` to ``high`` percent of the positive's. With fewer such rows all
    are returned, with none no row.

    Rows without a label or a usable vector play no part, and only vectors of the same
    length are compared. Anchors that share an id are one anchor, the one with the
    smallest label and vector; other rows that share an id each count. Other columns are ignored.
    """
    reach_workers(vectors.sparkSession)
    points = settle(labelled_points(vectors, scale), "labelled-points")
    square = F.aggregate("point", F.lit(0).cast("bigint"), lambda total, x: total + x * x)
    total, largest, width = points.agg(F.count(F.lit(1)), F.coalesce(F.max(square), F.lit(0)), F.coalesce(F.max(F.size("point")), F.lit(1))).first()
    label_rows = points.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    primes = residue_primes(width, largest)  # no product exceeds the largest squared length

    anchors = points.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "point")).alias("row")).select("vec_id", "row.*")
    nothing, limit = F.lit(0).cast("bigint"), F.lit(1 << 62)
    anything = F.array(F.struct(nothing.alias("positive_id"), nothing.alias("positive_score"), (-limit).alias("low"), limit.alias("high")))
    found = best_rows(points, anchors.withColumn("windows", anything), primes, -(-label_rows // ROW_BLOCK), positives, True)
    # Whole scores between the two shares; division of whole numbers drops the fraction, which is the floor from 0 on.
    # A negative positive has no scores between them.
    windows = found.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct(
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"(score * {low} + 99) div 100").alias("low"), F.expr(f"score * {high} div 100").alias("high"))).alias("windows"))
    asked = settle(anchors.join(windows, "vec_id"), "windows")
    chosen = best_rows(points, asked, primes, -(-total // ROW_BLOCK) or 1, negatives, False)
    return chosen.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
