"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, then of their id. The boundaries
between shards are found by counting: each round counts the exact bytes in the
cells that candidate boundaries cut out of the hash range, then looks closer into
the cells that hold a boundary, until every boundary is as near to its share of
the bytes as the tolerance asks. Only then are the documents exchanged, once.

Equal texts share a hash, so they stay in one shard, unless a boundary has to cut
through a group of copies larger than the tolerance.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.common import read_table, settle, shuffle_width

SHARDS = 8
#: Largest accepted distance of a boundary from its place, as a share of a shard.
TOLERANCE = 0.002
#: Candidate boundaries per round and shard boundary.
PROBES = 1024
HASH_RANGE = 1 << 62


def _hash(*columns) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


class Stretch(NamedTuple):
    """Keys ``low`` to ``low + width - 1``: text hashes or, where ``text`` is set, id hashes of that one text hash."""

    low: int = 0
    width: int = HASH_RANGE
    text: int | None = None

    @property
    def step(self) -> int:
        return -(-self.width // PROBES)

    def rows(self) -> str:
        key = "text_key" if self.text is None else f"text_key = {self.text} and id_key"
        return f"{key} between {self.low} and {self.low + self.width - 1}"

    def cell(self) -> str:
        return f"({'text_key' if self.text is None else 'id_key'} - {self.low}) div {self.step}"


def find_boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Keys ``(text_key, id_key)`` at which shards 1, 2, ... begin, from ``keys (text_key, id_key, size)``.

    Only counts come to the driver: at most ``PROBES`` a boundary and round.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    found: list[tuple[int, int]] = []
    searches = [(total * i / shards, 0, Stretch()) for i in range(1, shards)]  # target, bytes below the stretch, stretch
    while searches:
        stretches = list(dict.fromkeys(s for *_, s in searches))
        number = F.expr("case " + " ".join(f"when {s.rows()} then {i}" for i, s in enumerate(stretches)) + " end")
        cell = F.expr("case number " + " ".join(f"when {i} then {s.cell()}" for i, s in enumerate(stretches)) + " end")
        counted = (keys.withColumn("number", number).where("number is not null")
                   .groupBy("number", cell.alias("cell")).agg(F.sum("size").alias("size")).collect())
        nearer = []
        for target, below, stretch in searches:
            for _, at, size in sorted(c for c in counted if c[0] == stretches.index(stretch)):
                if below + size > target:
                    break
                below += size
            low, single = stretch.low + at * stretch.step, stretch.step == 1
            gap = min(target - below, below + size - target)
            if gap <= tolerance * total / shards or (single and stretch.text is not None):
                edge = low if target - below <= below + size - target else low + stretch.step
                found.append((edge, 0) if stretch.text is None else (stretch.text, edge))
            elif single:
                nearer.append((target, below, Stretch(text=low)))
            else:
                nearer.append((target, below, Stretch(low, stretch.step, stretch.text)))
        searches = nearer
    return sorted(found)


def shard_documents(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``(row, shard, slot)`` for every row of ``docs``; ``row`` holds its columns, whatever their names.

    A row weighs the UTF-8 bytes of its text plus 1; a null text is an empty one. Rows of
    equal texts share a shard, unless a boundary has to cut a large group of them. Slots
    count from 0 in each shard without gaps, in an order that does not depend on the
    source or age of a document. No rows give no rows.
    """
    cells = shuffle_width(docs.sparkSession)
    keyed = docs.select(
        F.struct(*docs.columns).alias("row"), "doc_id", _hash(F.coalesce("text", F.lit(""))).alias("text_key"), _hash("doc_id", F.lit("id")).alias("id_key"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"))
    keys = settle(keyed.select("text_key", "id_key", "size"), "shard-keys")
    boundaries = find_boundaries(keys, shards, tolerance)
    shard = sum((F.expr(f"int(text_key > {t} or text_key = {t} and id_key >= {i})") for t, i in boundaries), F.lit(0))
    cell = F.pmod("id_key", F.lit(cells))
    counts = keys.groupBy(shard.alias("shard"), cell.alias("cell")).count()
    start = F.sum("count").over(Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("shard", "cell", F.coalesce(start, F.lit(0)).alias("start"))  # one row per shard and cell
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("text_key", "id_key", "doc_id"))
    return (keyed.withColumns({"shard": shard, "cell": cell}).select("row", "doc_id", "shard", "cell", "text_key", "id_key")
            .join(F.broadcast(starts), ["shard", "cell"])
            .select("row", "shard", (F.col("start") + place - 1).alias("slot")))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its shard and slot, and size and checksum of the text that arrived there."""
    placed = shard_documents(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("row.text", F.lit(""))
    return placed.select(
        "row.doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
