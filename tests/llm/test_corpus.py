"""Mixing, shards, packing and token counts: laws, exact round trips and odd rows."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import defaultdict

import pyarrow as pa
import pytest
from llm_texts import data_dir, documents, no_documents, odd_documents
from tokenizers import Tokenizer

from ordermart.llm import mixing, packing, shards, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, packing.TOKENIZER_FILE)
RANKS = os.path.join(FOLDER, token_counts.RANKS_FILE)


def plain_targets(sizes):
    """Excess above twice a source's size is shared again until no target is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(names)
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full


def test_mix_meets_its_targets(spark, documents):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 30), None, draw.choice(["a", "b", "ä", "Z", "c", "a", "a", None])) for i in range(600)]
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += text.count("w")
    taken, expected = defaultdict(int), plain_targets(sizes)
    found = mixing.mix(documents(rows)).collect()
    assert len(found) == 600
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source]) and 0 <= r.times <= 2
        taken[r.source] += r.size * r.times
    assert all(abs(taken[s] - expected[s]) <= 60 for s in sizes)
    again = mixing.mix(documents(rows[::-1]).repartition(7)).collect()
    assert {(r.doc_id, r.times) for r in again} == {(r.doc_id, r.times) for r in found}


def test_mix_of_odd_rows(odd_documents, no_documents):
    taken = mixing.take_mix(odd_documents)
    assert taken.columns == odd_documents.columns and 1 not in {r.doc_id for r in taken.collect()}
    assert mixing.mix(no_documents).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(documents):
    draw = random.Random(4)
    rows = [(i, "same text" if i % 3 == 0 else "x" * draw.randint(0, 200)) for i in range(900)]
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in shards.shard_documents(documents(rows), shards=4).collect():
        sizes[r.shard] += len(r.row.text) + 1
        slots[r.shard].append(r.slot)
        homes[r.row.text].add(r.shard)
    assert sum(map(len, slots.values())) == 900 and max(sizes.values()) - min(sizes.values()) <= 400
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 3  # only boundaries cut groups of equal texts


def test_shards_of_odd_rows(odd_documents, no_documents):
    assert shards.shard_documents(odd_documents).count() == 8
    empty = {r.shard for r in shards.shard_documents(odd_documents).where("coalesce(row.text, '') = ''").collect()}
    assert len(empty) == 1
    assert shards.shard_documents(no_documents).count() == 0


def test_word_encoder_equals_the_tokenizer(spark):
    texts = [r.text or "" for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()]
    texts += ["", " ", "ΣΑΣ it's 123 İx", "a\x1cb　c\x85d é don't!!", "<|endoftext|> <|startoftext|>", "a" * 5000]
    tokenizer = Tokenizer.from_file(WORDS)
    texts += ["a <|endoftext|> b", "a<|endoftext|>b  <|startoftext|>", "<|endoftext|"]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [list(array("I", ids)) for ids in packing.WordEncoder(WORDS).encode(pa.array(texts))] == expected


def test_packing_loses_nothing(documents, odd_documents, no_documents):
    draw = random.Random(6)
    docs = documents([(i, "cat " * draw.randint(0, 30)) for i in range(300)]).unionByName(odd_documents.limit(3))
    pieces = packing.settle(packing.token_pieces(docs, WORDS, capacity=20, with_ids=True), "test-pieces")
    packed = packing.pack_pieces(pieces, capacity=20, block_pieces=100)
    rows = packed.collect()
    places = defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(array("i", r.ids).tobytes()) == r.ids_crc32
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 20
    assert sum(r.ids[-1] == 1 for r in rows) == 303  # every document ends once
    assert len(places) <= sum(r.length for r in rows) / 20 + 8
    assert all(len(r.ids) <= 20 for r in packing.sequences(packed).collect())
    assert packing.pack_documents(no_documents, WORDS).count() == 0


@pytest.mark.parametrize("count", [1, 2, 400, 3000])
def test_local_search_empties_bins(count):
    draw = random.Random(count)
    lengths = [draw.choice([draw.randint(1, 400), draw.randint(1, 4096)]) for _ in range(count)]
    bins = packing.Bins(lengths, 4096)
    start, least = len(bins.free), -(-sum(lengths) // 4096)
    bins.local_search()
    fills = defaultdict(int)
    for length, home in zip(lengths, bins.home.tolist()):
        fills[home] += length
    assert max(fills.values()) <= 4096 and bins.free.tolist() == [4096 - fills.get(b, 0) for b in range(start)]
    assert len(fills) <= least + count // 100
    assert count < 400 or len(fills) < 0.95 * start  # the filling it starts from is far from that


def test_equal_and_tiny_pieces_are_packed():
    assert len(set(packing.pack([1] * 5000, 4096).tolist())) == 2
    assert sorted(packing.pack([60, 60, 40, 40], 100).tolist()) in ([0, 0, 1, 1], [0, 0, 2, 2], [1, 1, 2, 2])


@pytest.mark.parametrize("end", ["\n", "e"])
def test_section_tokens_add_up(spark, documents, odd_documents, end):
    docs = documents([(20, "One line.\n\n\n  Next line\nünd 日本 end")]).unionByName(odd_documents.where("doc_id <= 6"))
    encoder = token_counts.SpanEncoder(RANKS)
    found = defaultdict(list)
    for r in token_counts.section_tokens(docs, RANKS, end).collect():
        found[r.doc_id].append(r)
    for doc in docs.collect():
        text, rows = doc.text or "", sorted(found[doc.doc_id], key=lambda r: r.section)
        assert "".join(text[r.start:r.end] for r in rows) == text
        first, last = encoder.spans(text)
        for r in rows:
            own = [(a, b) for a, b in zip(first, last) if r.start <= a < r.end]
            assert (r.tokens, r.crossing) == (len(own), sum(b >= r.end for _, b in own))
    if end == "e":
        assert any(r.crossing for r in found[20])
