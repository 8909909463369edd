"""Exact duplicates by content sort.

Texts are range-partitioned by their leading bytes (and digest, for texts that
begin alike) at splitters that Spark samples, sorted within each partition so
that equal texts lie next to each other, and compared in full with their
neighbours. A text with more copies than one task should read is found by counting
digests first and dealt over several slices; one representative of each slice is
then compared in full with those of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.common import read_table, settle, shuffle_width

#: Runs of ASCII white space other than a single space; each becomes one space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: Leading characters that splitters hold.
SPLITTER_CHARS = 32
#: Texts with fewer copies than this are never dealt over slices.
LEAST_DEALT = 1000


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def digest(content: Column) -> Column:
    """Sorts texts that begin alike. Two texts that share a digest are still told apart."""
    return F.xxhash64(content)


def frequent_digests(docs: DataFrame, slices: int) -> DataFrame:
    """Digests of more rows than an even share of the table; there are fewer than ``slices`` of them."""
    counts = settle(docs.groupBy(digest(normalised(F.col("text"))).alias("frequent")).count(), "digest-counts")
    share = counts.agg((F.sum("count") / slices).alias("share"))
    return counts.join(F.broadcast(share), F.col("count") > F.greatest("share", F.lit(LEAST_DEALT))).select("frequent")


def mark_copies(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``row`` (its ``keep`` columns, default all), ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Of equal texts the row with the smallest ``doc_id`` is kept. A null text is an
    empty one. A null id sorts after all others; of rows that repeat the smallest
    id, exactly one is kept. No rows give no rows. ``docs`` may have any other
    columns, under any name; they travel inside ``row``.
    """
    slices = shuffle_width(docs.sparkSession)
    rows = docs.select(
        F.struct(*(docs[c] for c in keep or docs.columns)).alias("row"), "doc_id", normalised(F.col("text")).alias("content"))
    rows = rows.select("*", F.substring("content", 1, SPLITTER_CHARS).alias("head"), digest(F.col("content")).alias("digest"))
    frequent = settle(frequent_digests(docs, slices), "frequent-digests")
    dealt = F.when(F.col("frequent").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(slices))).otherwise(-1)
    rows = rows.join(F.broadcast(frequent), rows["digest"] == frequent["frequent"], "left").withColumn("slice", dealt)
    order = ["head", "digest", "slice"]
    # The windows' keys begin with the range keys, so they reuse the range partitioning and one sort;
    # `content` among them makes every boundary a comparison of whole neighbouring texts.
    run = Window.partitionBy(*order, "content").orderBy(F.asc_nulls_last("doc_id"))
    whole_run = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.repartitionByRange(slices, *order).select(
        "row", "doc_id", *order, "content", F.row_number().over(run).alias("place"),
        F.min("doc_id").over(whole_run).alias("keep_id"), F.count(F.lit(1)).over(whole_run).alias("group_size"))
    # Where a text begins among those of its digest and slice tells it from them.
    line = F.row_number().over(Window.partitionBy(*order).orderBy("content", F.asc_nulls_last("doc_id")))
    ranked = ranked.withColumn("begin", line - F.col("place"))
    speaks = (F.col("slice") >= 0) & (F.col("place") == 1)
    sliced = settle(
        ranked.withColumn("text_sha256", F.sha2("content", 256)).withColumn("content", F.when(speaks, F.col("content"))), "content-sort")
    # At most one representative a slice of each frequent text.
    text = Window.partitionBy("digest", "content")
    whole = settle(
        sliced.where(F.col("content").isNotNull()).select(
            *order, "begin", F.min("keep_id").over(text).alias("all_keep_id"),
            F.sum("group_size").over(text).alias("all_size"),
            (F.row_number().over(text.orderBy(F.asc_nulls_last("keep_id"), "slice")) == 1).alias("first_slice")),
        "frequent-texts")
    return sliced.join(whole, [*order, "begin"], "left").select(
        "row", "doc_id", F.coalesce("all_keep_id", "keep_id").alias("keep_id"), F.coalesce("all_size", "group_size").alias("group_size"),
        ((F.col("place") == 1) & F.coalesce("first_slice", F.lit(True))).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return mark_copies(read_table(spark, source_dir, "documents"), keep=["doc_id"]).drop("row")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    return mark_copies(docs).where("kept").select("row.*")
