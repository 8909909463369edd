"""Near-duplicate documents by 64-bit SimHash and a byte-position inverted index.

A fingerprint has eight positional bytes. Two fingerprints that differ in at most
two bits share at least six of them, and so two whole pairs of neighbouring bytes. The
index has a posting list for every two of the four byte pairs and their values. For
each two members of a list their shared positional bytes are tallied; those that reach
the guaranteed six are verified by their bit distance.

A list with many members is divided by two more of its bytes into lists that leave
only two bytes free. Such a list holds at most 65,536 different fingerprints, however
many there are, and all its members reach the tally. Linked members leave a list as a
star, not as all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import map_texts, reach_workers, read_table, settle
from ordermart.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Bytes that two fingerprints share at least if they are within ``MAX_BITS``.
SHARED_BYTES = 8 - MAX_BITS
#: Up to this many members, a posting list is tallied pair by pair.
SMALL_LIST = 64


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text: a bit is 1 if set in over half of their hashes."""
    words = text.encode().lower().split()  # of bytes, these two touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1:].tolist())), np.uint64, len(starts))
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs``; ``bits`` is the fingerprint as a signed long."""

    def run(texts: list[str]) -> list[np.ndarray]:
        return [np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64)]

    return map_texts(docs, run, "bits bigint")


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs share enough positional bytes and, of these, are within ``MAX_BITS``."""
    apart = a ^ b
    tally = (apart[..., None].view(np.uint8) == 0).sum(axis=-1)
    near = tally >= SHARED_BYTES
    near[near] = np.bitwise_count(apart[near]) <= MAX_BITS
    return near


def _link_list(members: np.ndarray) -> np.ndarray:
    """For each different fingerprint of a posting list, the smallest one it is linked to within the list."""
    if len(members) <= SMALL_LIST:
        near = _near(members[:, None], members[None, :])

        def smallest_neighbour(label: np.ndarray) -> np.ndarray:
            return np.where(near, label, len(members)).min(axis=1)
    else:  # look up every value at one or two bits' distance in the two free bytes
        spread = int(np.bitwise_or.reduce(members ^ members[0]))
        free = [np.uint64(1 << b) for b in range(64) if spread >> b & 1]

        def smallest_neighbour(label: np.ndarray) -> np.ndarray:
            new = label.copy()
            for mask in [*free, *(a | b for a, b in combinations(free, 2))]:
                at = np.searchsorted(members, members ^ mask).clip(max=len(members) - 1)
                new = np.where(members[at] == members ^ mask, np.minimum(new, label[at]), new)
            return new
    label = np.arange(len(members))
    while True:
        new = smallest_neighbour(label)
        new = new[new]
        if (new == label).all():
            return members[label]
        label = new


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of all posting lists of a partition sorted by list and fingerprint."""
    rest = (np.empty(0, np.int64), np.empty(0, np.uint64))

    def verify(lists: np.ndarray, bits: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
        sizes = np.diff(np.r_[starts, len(lists)])
        two = starts[sizes == 2]
        two = two[_near(bits[two], bits[two + 1])]
        a, b = [bits[two]], [bits[two + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            members = bits[start:start + size]
            smallest = _link_list(members)
            linked = smallest != members
            a.append(smallest[linked])
            b.append(members[linked])
        return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)}).drop_duplicates()

    for batch in batches:
        lists = np.r_[rest[0], batch["list"].to_numpy()]
        bits = np.r_[rest[1], batch["bits"].to_numpy().view(np.uint64)]
        cut = np.searchsorted(lists, lists[-1]) if len(lists) else 0  # the last list may go on in the next batch
        if cut:
            yield verify(lists[:cut], bits[:cut])
        rest = (lists[cut:], bits[cut:])
    if len(rest[0]):
        yield verify(*rest)


def _bytes(value: Column, positions: tuple[int, ...]) -> Column:
    """The bytes of ``value`` at ``positions``, closed up."""
    closed = F.lit(0).cast("bigint")
    for position in positions:
        closed = F.shiftleft(closed, 8).bitwiseOR(F.shiftright(value, 8 * position).bitwiseAND(255))
    return closed


def postings(bits: DataFrame, small_list: int = SMALL_LIST) -> DataFrame:
    """``(list, bits)``: the posting lists that each fingerprint is in, long ones divided."""
    pairs = [(p, p + 1) for p in range(0, 8, 2)]
    entries = []
    for number, (a, b) in enumerate(combinations(pairs, 2)):
        c, d = (p for p in pairs if p not in (a, b))
        key = _bytes(F.col("bits"), a + b).bitwiseOR(F.lit(number << 32))
        entries.append(F.struct(key.alias("list"), _bytes(F.col("bits"), c + d).alias("rest")))
    lists = bits.select("bits", F.explode(F.array(*entries)).alias("entry")).select("bits", "entry.*")
    long_lists = settle(lists.groupBy("list").count().where(F.col("count") > small_list).select("list"), "long-lists")
    # Two of the four remaining bytes are shared as well; 6 x 6 numbers tell the choices apart, a high bit the divided lists.
    divided = F.array(*(
        F.lit(1 << 60).bitwiseOR(F.shiftleft(F.col("list") * 6 + number, 16)).bitwiseOR(_bytes(F.col("rest"), kept))
        for number, kept in enumerate(combinations(range(4), 2))))
    return (lists.join(long_lists, "list", "left_anti").select("list", "bits")
            .union(lists.join(long_lists, "list", "left_semi").select(F.explode(divided).alias("list"), "bits")))


def near_links(bits: DataFrame, small_list: int = SMALL_LIST) -> DataFrame:
    """Links ``(a, b)`` that connect all different fingerprints of ``bits`` within two bits of each other."""
    reach_workers(bits.sparkSession)
    # The sign is taken off for sorting: members are compared as unsigned numbers.
    unsigned = F.col("bits").bitwiseXOR(F.lit(-(1 << 63)))
    return (postings(bits, small_list)
            .repartition("list").sortWithinPartitions("list", unsigned).mapInPandas(_links, "a bigint, b bigint"))


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most two
    differing bits. A null or empty text has the fingerprint zero and links like any
    other. Rows that share an id are told apart by their texts only. A null id is
    never the smallest, unless a component has no other. No rows give no rows.
    """
    marked = settle(fingerprints(docs, shingle_words), "fingerprints")
    different = settle(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "different")
    roots = connected_components(near_links(different.select("bits")))
    rooted = different.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = settle(rooted.join(smallest, "root").select("bits", "component_id"), "groups")
    # One fingerprint may hold a third of all documents: adaptive execution splits its partition here.
    return marked.join(groups, "bits", "left").select("doc_id", "bits", "component_id")


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint as hexadecimal digits and its component."""
    found = near_copies(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each component, the one with the smallest id. Rows that repeat it stay with it."""
    stay = near_copies(docs, shingle_words).where("doc_id <=> component_id").select(F.col("doc_id").alias("stay_id")).distinct()
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["stay_id"]), "left_semi")
