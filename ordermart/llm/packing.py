"""Packing tokenised documents into training sequences of fixed length.

Documents are encoded once and only cut when longer than a sequence. Pieces are
dealt at random into blocks of bounded size; each block is packed by itself, so at
most about one sequence per block is left underfull. In a block, sequences are filled
in the order of the documents and then improved by local search: documents are moved,
exchanged one for one, or two for one, from the emptiest sequence to others. Every
step raises the sum of squared fills, which ends in sequences running empty.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm.common import reach_workers, read_table, settle

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Pieces packed together in one block.
BLOCK_PIECES = 8192
#: Bins that the local search looks at first, a stretch at a time.
STRETCH_BINS = 64
#: How the tokenizer cuts a lower-cased word before it merges letters.
PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Words and word parts whose ids a worker remembers.
REMEMBERED = 400_000, 700_000
#: Documents encoded at a time.
BATCH_DOCUMENTS = 8192


class WordEncoder:
    """Ids of texts for a tokenizer that splits at white space and drops it.

    Arrow finds the different words of a batch. They are cut into the parts that the
    tokenizer encodes one by one; words and parts seen before are looked up. Ids are
    little-endian unsigned 32-bit numbers in a row.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        for known, limit in zip((self.words, self.parts), REMEMBERED):
            if len(known) > limit:
                known.clear()
        new = [w for w in words if w not in self.words]
        # Capital sigma is lower-cased by itself, not by its place in the word.
        lowered = [w.lower() if w.isascii() else unicodedata.normalize("NFC", w).replace("Σ", "σ").lower() for w in new]
        cut = [(w,) if w.isalpha() else PART.findall(w) for w in lowered]
        parts = list(set(chain.from_iterable(cut)).difference(self.parts))
        encoded = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        self.parts.update((p, array("I", e.ids).tobytes()) for p, e in zip(parts, encoded))
        self.words.update(zip(new, (b"".join([self.parts[p] for p in ps]) for ps in cut)))
        return [self.words[w] for w in words]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text. One that holds a token such as an end mark is encoded whole, as that token may cut words."""
        texts = texts.cast(pa.large_string())
        marked = np.zeros(len(texts), bool)
        for token in self.added:
            marked |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids, order, bounds = self.encode_words(words.dictionary.to_pylist()), words.indices.to_numpy(), split.offsets.to_pylist()
        found = [b"".join([ids[i] for i in order[a:b].tolist()]) for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(marked):
            found[i] = array("I", self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids).tobytes()
        return found


@cache
def encoder_of(path: str) -> WordEncoder:
    """The worker's encoder; its later tasks go on with the words it knows."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_DOCUMENT, with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32[, ids])``: every document's ids, cut every ``capacity`` ids.

    A document is its text's ids and ``end_id``; a null or empty text is ``end_id``
    alone. ``tokenizer`` is a file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        end, wide = array("I", [end_id]).tobytes(), 4 * capacity
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(first, BATCH_DOCUMENTS)
                rows, pieces = [], []
                for i, ids in enumerate(encoder.encode(pc.fill_null(part.column("text"), ""))):
                    ids += end
                    for start in range(0, len(ids), wide):
                        rows.append(i)
                        pieces.append((start // wide, start // 4, ids[start:start + wide]))
                number, start, ids = zip(*pieces)
                columns = [
                    part.column("doc_id").take(pa.array(rows)), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    reach_workers(docs.sparkSession)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


class Bins:
    """Sequences under construction: the bin of each piece and the free room of each bin.

    Pieces first fill one bin after the other in the order given. The local search then
    takes the emptiest bin and moves one or two of its pieces to another underfull bin,
    for nothing or for one piece in return, always by the exchange that raises the sum of
    squared fills most. Bins run empty one by one; it ends when they cannot be fewer or no
    exchange is left.
    """

    def __init__(self, lengths: list[int], capacity: int):
        self.size, self.capacity = np.array(lengths, np.int64), capacity
        self.home = np.zeros(len(lengths), np.int64)
        fill = number = 0
        for i, length in enumerate(lengths):
            if fill + length > capacity:
                fill, number = 0, number + 1
            fill += length
            self.home[i] = number
        self.free = capacity - np.bincount(self.home, self.size).astype(np.int64)

    def used(self, bins: np.ndarray) -> int:
        return int((self.free[bins] < self.capacity).sum())

    def offers(self, pieces: np.ndarray) -> dict[int, list[int]]:
        """One or two of ``pieces`` for every total length that they can make."""
        alike: dict[int, list[int]] = {}
        for i, length in zip(pieces.tolist(), self.size[pieces].tolist()):
            alike.setdefault(length, []).append(i)
        found = {length: own[:1] for length, own in alike.items()}
        for (a, first), (b, second) in combinations(alike.items(), 2):
            found.setdefault(a + b, [first[0], second[0]])
        for length, own in alike.items():
            if len(own) > 1:
                found.setdefault(2 * length, own[:2])
        return found

    def exchange(self, donor: int, bins: np.ndarray, pieces: np.ndarray) -> bool:
        """Fill one of ``bins`` from ``donor`` by the best exchange; False if none raises the squared fills."""
        others = bins[(bins != donor) & (self.free[bins] > 0) & (self.free[bins] < self.capacity)]
        pieces = pieces[self.free[self.home[pieces]] > 0]
        own = self.home[pieces] == donor
        offers, returned = self.offers(pieces[own]), pieces[~own]
        if not len(others):
            return False
        totals = np.array(sorted(offers))
        # A bin gives nothing back, or one of its pieces; it takes the largest offer that then fits.
        target = np.concatenate([others, self.home[returned]])
        back = np.concatenate([np.zeros(len(others), np.int64), self.size[returned]])
        fits = np.searchsorted(totals, back + self.free[target], "right") - 1
        gain = np.where(fits >= 0, totals[fits], 0) - back
        raised = np.where(gain > 0, gain * (self.free[donor] - self.free[target] + gain), 0)
        best = int(raised.argmax())
        if raised[best] <= 0:
            return False
        self.home[offers[int(totals[fits[best]])]] = target[best]
        if best >= len(others):
            self.home[returned[best - len(others)]] = donor
        self.free[target[best]] -= gain[best]
        self.free[donor] += gain[best]
        return True

    def search(self, bins: np.ndarray) -> None:
        """Exchange pieces among ``bins`` until as few as possible are used or no exchange is left."""
        least = -(-int((self.capacity - self.free[bins]).sum()) // self.capacity)
        changed = True
        while changed:
            changed = False
            underfull = bins[(self.free[bins] > 0) & (self.free[bins] < self.capacity)]
            pieces = np.flatnonzero(np.isin(self.home, underfull))
            for donor in underfull[np.argsort(-self.free[underfull], kind="stable")]:
                while 0 < self.free[donor] < self.capacity:
                    if self.used(bins) <= least:
                        return
                    if not self.exchange(donor, underfull, pieces):
                        break
                    changed = True

    def local_search(self) -> None:
        """Search short stretches of bins, which is quick and fills most of them, then ever longer ones up to all."""
        everything, stretch = np.arange(len(self.free)), STRETCH_BINS
        while stretch < len(everything):
            for start in range(0, len(everything), stretch):
                self.search(everything[start:start + stretch])
            stretch *= 8
        self.search(everything)


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The bin of each length; bins of ``capacity`` are as few as the local search finds.

    If more are left than the lengths add up to, the search also starts from the longest
    and shortest pieces in turn, which suits few or long pieces, and the better result counts.
    """
    given = np.arange(len(lengths))
    by_length = np.argsort(lengths, kind="stable")
    in_turn = np.stack([by_length[::-1], by_length], 1).ravel()[:len(lengths)]
    found = []
    for order in (given, in_turn):
        bins = Bins([lengths[i] for i in order], capacity)
        bins.local_search()
        home = np.empty(len(lengths), np.int64)
        home[order] = bins.home
        found.append((bins.used(np.arange(len(bins.free))), home))
        if found[-1][0] * capacity < sum(lengths) + capacity:
            break
    return min(found, key=lambda f: f[0])[1]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` with the sequence each one lies in and its ``offset`` there.

    Needs a stored frame with ``doc_id``, ``piece`` and ``length``; repeated rows are
    packed each for itself. No rows give no rows.
    """
    blocks = -(-pieces.count() // block_pieces) or 1
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(blocks)))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "piece", "length"], ignore_index=True)
        sequence = block["block"] * (1 << 32) + pack(block["length"].tolist(), capacity)
        offset = block.groupby(sequence)["length"].cumsum() - block["length"]
        return block.assign(sequence_id=sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    return dealt.groupBy("block").applyInPandas(run, f"{fields}, sequence_id bigint, offset bigint").drop("block")


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)`` from packed pieces that carry their ids."""
    members = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most one sequence's ids
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(members, lambda m: m["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(settle(token_pieces(docs, tokenizer), "token-pieces"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"))
