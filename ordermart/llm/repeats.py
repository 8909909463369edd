"""Removal of long passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``match`` bytes that also starts elsewhere, in the
same document or another.

*Which strings to compare.* Every such string has an anchor: its leftmost short run of
bytes with the smallest hash. Equal strings have equal anchors at equal places, so only
strings with the same surroundings of the anchor can be equal. Neighbouring strings with
one anchor form a piece. Pieces are keyed by the bytes that all their strings share, and
a piece that occurs many times travels once, with the number of its copies.

*How they are compared.* The pieces of a key are aligned at the anchor and read column by
column, from the last to the first. Each round inserts one symbol of every piece: a stable
sort by that symbol turns the order of the suffixes one column further right into the
order of the suffixes from here, as the Burrows-Wheeler transform of the collection is
built, and the common prefixes of neighbours grow by one or start anew. Suffixes with a
common prefix of ``match`` bytes are equal strings. Each round reads its predecessor's
arrays once from front to back.

*Large groups.* A key shared by more than ``GROUP_PIECES`` different pieces (a common
passage in many surroundings) is not brought into one task: its strings are counted
one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import reach_workers, read_table, settle

MATCH_BYTES = 400
#: Most different pieces of one key that are compared in one task.
GROUP_PIECES = 8_192
#: Pieces compared together, and bytes hashed together.
BATCH_PIECES, CHUNK_BYTES = 16_384, 1 << 20
POSITION_BITS = np.uint64(24)
BASE = 0x9E3779B97F4A7C15
ROW = ["row", "twin"]  # two hashes of id and text, in place of the id, which may repeat or be null

#: ``form`` holds ``times``, ``lead`` and ``size`` in one number, as this table is the largest to be shuffled.
PIECE_SCHEMA = "row bigint, twin bigint, key bigint, digest bigint, start bigint, form bigint"
TIMES, LEAD, SIZE = "shiftright(form, 32)", "shiftright(form, 16) & 65535", "form & 65535"


def _bands(match: int) -> tuple[int, int]:
    """Length of an anchor, and the number of string starts whose shared bytes make a key."""
    gram = max(2, match // 12)
    return gram, -(-(match - gram + 1) // 2)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, base, np.uint64)])


class _Hashes:
    """Hashes of any ranges of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        bits = len(data).bit_length()
        self.inverse = _powers(pow(BASE, -1, 1 << 64), bits)
        self.sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, bits)[:len(data)])]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def find_pieces(data: np.ndarray, ends: np.ndarray, count: int, match: int) -> tuple[np.ndarray, ...]:
    """Pieces of the strings that start in the first ``count`` bytes, none reaching over one of ``ends``.

    Returns start, key, digest, lead (columns before the piece), size (strings) and times:
    a piece that repeats at once, as in a long run of one letter, is given once.
    """
    gram, band = _bands(match)
    empty = tuple(np.empty(0, np.int64) for _ in range(6))
    count = min(count, len(data) - match + 1)
    if count <= 0:
        return empty
    over = np.zeros(len(data) + 1, np.int32)
    np.add.at(over, np.maximum(ends - match + 1, 0), 1)
    np.add.at(over, ends, -1)
    inside = np.cumsum(over[:count]) == 0
    hashes = _Hashes(data)
    place = np.arange(len(data) - gram + 1)
    least = (hashes.of(place, place + gram) >> POSITION_BITS << POSITION_BITS) | place.astype(np.uint64)
    width, wanted = 1, match - gram + 1
    while width < wanted:  # minimum over ever wider windows
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(inside)
    if not len(starts):
        return empty
    anchor = (least[starts] & np.uint64((1 << int(POSITION_BITS)) - 1)).astype(np.int64)
    left = anchor - ((anchor - starts) // band + 1) * band + 1  # first column of the band
    new = np.r_[True, (np.diff(left) != 0) | (np.diff(starts) != 1)]
    first = np.flatnonzero(new)
    size = np.diff(np.r_[first, len(starts)])
    start, left = starts[first], left[first]
    lead = start - left
    key = hashes.of(left + band - 1, left + match)
    digest = _mix(hashes.of(start, start + size + match - 1) + (lead * 65_536 + size).astype(np.uint64))
    same = (digest[1:] == digest[:-1]) & (key[1:] == key[:-1]) & (start[1:] == start[:-1] + size[:-1])
    head = np.flatnonzero(np.r_[True, ~same])
    times = np.diff(np.r_[head, len(start)])
    return start[head], key[head].view(np.int64), digest[head].view(np.int64), lead[head], size[head], times


def document_pieces(docs: DataFrame, match: int) -> DataFrame:
    """The pieces of all documents; ``docs`` has the row hashes and ``data``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("data").cast(pa.large_binary())
            if not len(column):
                continue
            _, offsets, values = column.buffers()
            offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
            data = np.frombuffer(values or b"", np.uint8)
            rows = [batch.column(name).to_numpy() for name in ROW]
            for begin in range(int(offsets[0]), int(offsets[-1]), CHUNK_BYTES):
                end = min(begin + CHUNK_BYTES + match - 1, int(offsets[-1]))
                ends = offsets[np.searchsorted(offsets, begin, "right"):np.searchsorted(offsets, end, "right")]
                start, key, digest, lead, size, times = find_pieces(data[begin:end], ends - begin, CHUNK_BYTES, match)
                doc = np.searchsorted(offsets, start + begin, "right") - 1
                out = [rows[0][doc], rows[1][doc], key, digest, start + begin - offsets[doc], times << 32 | lead << 16 | size]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], [f.split()[0] for f in PIECE_SCHEMA.split(", ")])

    return docs.mapInArrow(run, PIECE_SCHEMA)


def repeated_strings(columns: np.ndarray, lead: np.ndarray, size: np.ndarray, copies: np.ndarray, match: int) -> np.ndarray:
    """Which strings of aligned pieces occur more than once: a flag per start column and piece.

    ``columns`` holds one row per column and one byte per piece. A piece has strings from
    column ``lead`` to ``lead + size - 1``.
    """
    length, pieces = columns.shape
    order = np.arange(pieces)
    common = np.zeros(pieces + 1, np.int32)  # with the piece before in the order; one spare at the end
    flags = np.zeros((length - match + 1, pieces), bool)
    for column in range(length - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        # Two neighbours with one symbol had these pieces between them; the least common prefix there holds.
        between = np.minimum.reduceat(common, moved + 1)
        common[1:pieces] = np.where(symbols[1:] == symbols[:-1], between[:-1] + 1, 0)
        common[0] = 0
        order = order[moved]
        if column <= length - match:
            text = np.cumsum(common[:pieces] < match)
            own = (lead <= column) & (column < lead + size)
            count = np.bincount(text, np.where(own, copies, 0)[order])
            flags[column, order] = (count[text] > 1)
    return flags & (lead <= np.arange(len(flags))[:, None]) & (np.arange(len(flags))[:, None] < lead + size)


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def compare_pieces(pieces: DataFrame, match: int) -> DataFrame:
    """``(key, digest, runs)``: for each piece the ranges of its strings that occur more than once."""
    band = _bands(match)[1]
    span_type = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))

    def compare(rows: dict[str, list]) -> pa.RecordBatch:
        # Repeated documents give a piece several times; its number of copies covers them already.
        rows = {name: list(values) for name, values in zip(rows, zip(*{(r[0], r[1]): r for r in zip(*rows.values())}.values()))}
        lead, size, copies = (np.array(rows[c], np.int64) for c in ("lead", "size", "copies"))
        columns = np.zeros((len(lead), band + match - 1), np.uint8)
        for line, at, data in zip(columns, lead, rows["data"]):
            line[at:at + len(data)] = np.frombuffer(data, np.uint8)
        flags = repeated_strings(np.ascontiguousarray(columns.T), lead, size, copies, match)
        found = np.flatnonzero(flags.any(axis=0))
        runs = [[{"from": a - int(lead[i]), "to": b - int(lead[i])} for a, b in _runs(flags[:, i])] for i in found]
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[c][i] for i in found], pa.int64()) for c in ("key", "digest")] + [pa.array(runs, span_type)],
            ["key", "digest", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            for name, column in zip(batch.schema.names, batch.columns):
                held.setdefault(name, []).extend(column.to_pylist())
            while len(held["key"]) > BATCH_PIECES + GROUP_PIECES:
                cut = BATCH_PIECES
                while held["key"][cut] == held["key"][cut - 1]:  # a key's pieces stay together
                    cut += 1
                yield compare({name: values[:cut] for name, values in held.items()})
                held = {name: values[cut:] for name, values in held.items()}
        if held.get("key"):
            yield compare(held)

    together = pieces.drop("large").repartition("key").sortWithinPartitions("key", "digest")
    return together.mapInArrow(run, "key bigint, digest bigint, runs array<struct<`from`:int, `to`:int>>")


def count_strings(pieces: DataFrame, match: int) -> DataFrame:
    """The result of ``compare_pieces``, from the number of times that each single string occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                strings = [xxhash.xxh3_128_digest(row["data"][i:i + match]) for i in range(row["size"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[c]] * len(strings), pa.int64()) for c in ("key", "digest", "copies")]
                    + [pa.array(range(len(strings)), pa.int32()), pa.array(strings, pa.binary())],
                    ["key", "digest", "copies", "at", "string"])

    strings = pieces.dropDuplicates(["key", "digest"]).mapInArrow(run, "key bigint, digest bigint, copies bigint, at int, string binary")
    repeated = strings.groupBy("string").agg(F.sum("copies").alias("total")).where("total > 1").select("string")
    return strings.join(repeated, "string").groupBy("key", "digest").agg(
        F.collect_list(F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to"))).alias("runs"))


def cut_pieces(docs: DataFrame, wanted: DataFrame, match: int) -> DataFrame:
    """The bytes of the wanted pieces, each taken from one document that holds it (and from rows that repeat it)."""
    fields = ["key", "digest", "lead", "size", "copies", "large", "start"]
    lists = wanted.groupBy(*ROW).agg(F.collect_list(F.struct(*fields)).alias("pieces"))
    held = docs.join(lists, ROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, pieces in zip(batch.column("data"), batch.column("pieces")):
                data, pieces = data.as_buffer(), pieces.values
                start, size = (pieces.field(c).to_numpy() for c in ("start", "size"))
                cut = [data[a:b].to_pybytes() for a, b in zip(start.tolist(), (start + size + match - 1).tolist())]
                yield pa.RecordBatch.from_arrays([*(pieces.field(c) for c in fields[:-1]), pa.array(cut, pa.binary())], [*fields[:-1], "data"])

    return held.select("data", "pieces").mapInArrow(
        run, "key bigint, digest bigint, lead bigint, size bigint, copies bigint, large boolean, data binary")


def repeated_pieces(docs: DataFrame, pieces: DataFrame, match: int, group: int) -> DataFrame:
    """``(key, digest, runs)`` of all pieces with a string that occurs more than once."""
    kinds = pieces.groupBy("key", "digest").agg(F.sum(F.expr(TIMES)).alias("copies"), F.min(F.struct(*ROW, "start", "form")).alias("at"))
    keys = kinds.groupBy("key").agg(F.sum("copies").alias("total"), F.count(F.lit(1)).alias("kinds")).where("total > 1")
    wanted = kinds.join(keys.select("key", (F.col("kinds") > group).alias("large")), "key").select(
        "key", "digest", "copies", "large", "at.*").withColumns({"lead": F.expr(LEAD), "size": F.expr(SIZE)})
    cut = settle(cut_pieces(docs, wanted, match), "cut-pieces")  # stored, so that the texts are fetched once for both ways
    return compare_pieces(cut.where("not large"), match).unionByName(count_strings(cut.where("large"), match))


def remove_repeats(docs: DataFrame, match: int = MATCH_BYTES, group: int = GROUP_PIECES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``removed`` (ranges of bytes) and ``kept`` (the other bytes).

    Texts are their UTF-8 bytes, a null text none. ``removed`` holds maximal ranges
    ``(from, to)`` in order, and ``kept`` may begin or end inside a character. Rows that
    repeat count as often as they occur, so the long texts among them go altogether. No
    rows give no rows. Other columns of ``docs`` play no part.
    """
    if not 8 <= match < 65_536:
        raise ValueError("strings must have 8 to 65,535 bytes")
    reach_workers(docs.sparkSession)
    texts = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text", F.lit(1), "doc_id").alias("twin"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    pieces = settle(document_pieces(texts.select(*ROW, "data"), match), "all-pieces")
    repeated = settle(repeated_pieces(texts.select(*ROW, "data"), pieces, match, group), "repeated-pieces")
    spans = pieces.join(repeated, ["key", "digest"]).groupBy(*ROW).agg(
        F.collect_list(F.struct("start", F.expr(SIZE).alias("size"), F.expr(TIMES).alias("times"), "runs")).alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        for batch in batches:
            ranges, kept = [], []
            for data, found in zip(batch.column("data"), batch.column("pieces").to_pylist()):
                data = data.as_py()
                gone = np.zeros(len(data) + 1, np.int64)
                for p in found or ():
                    for r in p["runs"]:
                        first = p["start"] + np.arange(p["times"]) * p["size"]
                        np.add.at(gone, first + r["from"], 1)
                        np.add.at(gone, first + r["to"] + match - 1, -1)
                gone = np.cumsum(gone[:-1]) > 0
                ranges.append([{"from": a, "to": b} for a, b in _runs(gone)])
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if ranges[-1] else data)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(d) for d in batch.column("data").to_pylist()], pa.int64()),
                 pa.array(ranges, span_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, ROW, "left").select("doc_id", "data", "pieces").mapInArrow(
        run, f"doc_id {id_type}, n_bytes bigint, removed array<struct<`from`:bigint, `to`:bigint>>, kept binary")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without the passages of 400 bytes that occur elsewhere too."""
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["to"] - r["from"])
    return remove_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
