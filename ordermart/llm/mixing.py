"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue that may be passed twice. A
document's virtual finish time is the number of its source's words up to and
including it, divided by the source's target. Taking documents by finish time
serves all sources in proportion to their targets at every moment; the queue is
cut where the words taken reach the budget, the sum of all targets.

Running sums are made in two steps, sums of small slices and then sums within
each slice, so neither a large source nor the whole queue lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.common import read_table, settle, shuffle_width

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words to take, as a share of all words.
BUDGET_SHARE = 1.5
#: How often a document may be taken.
MAX_PASSES = 2


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   budget_share: float = BUDGET_SHARE, passes: int = MAX_PASSES) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes (source, size)``.

    Every source gets ``weight * level`` words, but at most ``passes`` times its own;
    the level is the one at which the targets add up to the budget. All windows here
    run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy(F.lit(1))
    totals = totals.select("source", "source_size", weight.alias("weight")).select(
        "*", (F.col("source_size") * passes).alias("limit"), (F.sum("source_size").over(everything) * budget_share).alias("budget"))
    # Sources reach their limits in the order of limit / weight; the level follows from those that don't.
    reach = F.col("limit") / F.col("weight")
    order = Window.partitionBy(F.lit(1)).orderBy(reach, F.asc_nulls_last("source"))
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(onward)
    # Setting aside one source too many only lowers the level, so the largest candidate is right.
    levels = totals.select("*", F.when(level <= reach, level).alias("level"))
    return levels.select(
        "source", "source_size",
        F.least(F.col("limit").cast("double"), F.col("weight") * F.coalesce(F.max("level").over(everything), F.lit(float("inf")))).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
        passes: int = MAX_PASSES, seed: int = 1) -> DataFrame:
    """``(doc_id, source, rows, size, source_size, target, times)``: how often the mix takes each document.

    ``size`` counts words, 0 for a null text. Rows that share an id and a source
    count as one document of ``rows`` rows and are taken together. A null source is
    a source of its own, the last one. Documents without words are never taken.
    The same documents give the same mix, however they are stored.
    """
    slices = shuffle_width(docs.sparkSession) * 4
    sizes = settle(
        docs.groupBy("doc_id", "source").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")).alias("size"))
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("slice", F.floor((F.col("draw") / 2.0**63 + 1) / 2 * slices)), "sizes")
    targets = source_targets(sizes, weights, budget_share, passes)

    by_slice = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")).select(
        "source", "slice", F.coalesce(F.sum("slice_size").over(by_slice), F.lit(0)).alias("slice_start"))
    starts = starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        "s.*", "source_size", "target").withColumnsRenamed({"source": "s_source", "slice": "s_slice"})
    within = Window.partitionBy("source", "slice").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = sizes.withColumn("upto", F.sum("size").over(within)).join(
        starts, F.expr("source <=> s_source and slice <=> s_slice")).select(
        "doc_id", "source", "rows", "size", "source_size", "target", (F.col("slice_start") + F.col("upto")).alias("upto"))

    # The queue, dealt into stretches of equal virtual time.
    turn = F.explode(F.sequence(F.lit(0), F.lit(passes - 1)))
    finish = (F.col("upto") + F.col("turn") * F.col("source_size")) / F.col("target")
    queue = settle(
        queued.withColumn("turn", turn).withColumn("finish", F.when(F.col("size") > 0, finish))
        .withColumn("stretch", F.floor(F.col("finish") * slices)), "queue")
    by_stretch = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    taken_before = queue.where("size > 0").groupBy("stretch").agg(F.sum("size").alias("stretch_size")).select(
        "stretch", F.coalesce(F.sum("stretch_size").over(by_stretch), F.lit(0)).alias("before"))
    budget = targets.agg(F.sum("target").alias("budget"))
    served = Window.partitionBy("stretch").orderBy("finish", "source", "doc_id", "turn").rowsBetween(Window.unboundedPreceding, 0)
    taken = (queue.where("size > 0").withColumn("served", F.sum("size").over(served))
             .join(taken_before, "stretch").crossJoin(F.broadcast(budget))  # one row
             .where(F.col("before") + F.col("served") <= F.col("budget") + 0.5)
             .groupBy("doc_id", "source").agg(F.count(F.lit(1)).alias("times")))
    return queue.where("turn = 0").alias("q").join(
        taken.alias("k"), F.expr("q.doc_id <=> k.doc_id and q.source <=> k.source"), "left").select(
        "q.doc_id", "q.source", "rows", "size", "source_size", "target", F.coalesce("times", F.lit(0)).alias("times"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    mixed = mix(read_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes; a document taken twice appears twice."""
    times = mix(docs).where("times > 0").select(F.col("doc_id").alias("m_id"), F.col("source").alias("m_source"), "times")
    taken = docs.select(F.struct(*docs.columns).alias("row")).join(times, F.expr("row.doc_id <=> m_id and row.source <=> m_source"))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")
