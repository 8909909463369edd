"""Removal of repeated passages against a plain count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from llm_texts import ODD_ROWS, documents, no_documents, odd_documents, sentence

from ordermart.llm import repeats


def plain_remains(texts: list[str], match: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + match] for d in data for i in range(len(d) - match + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - match + 1):
            if seen[d[i:i + match]] > 1:
                gone[i:i + match] = [True] * match
        edges = [i for i in range(len(d) + 1) if (i > 0 and gone[i - 1]) != (i < len(d) and gone[i])]
        out.append((len(d), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def found_remains(frame):
    return {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in frame.collect()}


def corpus(seed: int) -> list[str]:
    """Texts that share passages, also in themselves, whole and cut off; one passage is very common."""
    draw = random.Random(seed)
    common = sentence(seed, 12)
    passages = [sentence(seed * 100 + i, draw.randint(5, 25)) for i in range(6)]
    texts = [" ".join(draw.choice([sentence(draw.random(), draw.randint(1, 20)), draw.choice(passages), passages[0][draw.randrange(40):], common])
                      for _ in range(draw.randint(1, 6))) for _ in range(60)]
    return texts + ["ab" * 150, "x" * 200, "x" * 39, "", None, "é" * 30, texts[0], "y" + "x" * 90]


@pytest.mark.parametrize("group", [10_000, 3])
@pytest.mark.parametrize("seed", [1, 2])
def test_matches_a_count_of_all_strings(spark, documents, seed, group):
    texts = corpus(seed)
    found = found_remains(repeats.remove_repeats(documents(list(enumerate(texts))), match=40, group=group))
    assert found == dict(enumerate(plain_remains(texts, 40)))


def test_pieces_cut_between_chunks_lose_nothing(spark, documents, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 64)
    texts = corpus(3)
    # Workers import the module anew, so the smaller chunks are tried on the function itself.
    data = np.frombuffer(" ".join(t or "" for t in texts).encode(), np.uint8)
    starts = 0
    for begin in range(0, len(data), 64):
        _, _, _, _, size, times = repeats.find_pieces(data[begin:begin + 64 + 39], np.empty(0, np.int64), 64, 40)
        starts += int((size * times).sum())
    assert starts == len(data) - 39


def test_columns_of_random_pieces():
    draw = np.random.default_rng(5)
    match, band, pieces = 8, 6, 300
    columns = draw.integers(0, 2, (band + match - 1, pieces), dtype=np.uint8)
    lead = draw.integers(0, band, pieces)
    size = np.minimum(draw.integers(1, band + 1, pieces), band - lead)
    copies = draw.choice([1, 1, 1, 2], pieces)
    flags = repeats.repeated_strings(columns, lead, size, copies, match)
    for column in range(band):
        strings = Counter()
        owners = [p for p in range(pieces) if lead[p] <= column < lead[p] + size[p]]
        for p in owners:
            strings[columns[column:column + match, p].tobytes()] += int(copies[p])
        assert flags[column].tolist() == [p in owners and strings[columns[column:column + match, p].tobytes()] > 1 for p in range(pieces)]


def test_odd_rows(odd_documents, no_documents):
    rows = repeats.remove_repeats(odd_documents).collect()
    sizes = [(i, len((text or "").encode())) for i, text in ODD_ROWS]
    assert sorted((r.doc_id, r.n_bytes, len(r.kept)) for r in rows) == [(i, n, 0 if i == 4 else n) for i, n in sizes]
    assert repeats.remove_repeats(no_documents).count() == 0


def test_repeated_rows_and_null_ids(spark, documents):
    long, other = sentence(1, 100), sentence(2, 100)
    found = repeats.remove_repeats(documents([(1, long), (1, long), (None, other), (2, sentence(3, 100))])).collect()
    assert sorted((r.doc_id or 0, len(r.kept) > 0) for r in found) == [(0, True), (1, False), (1, False), (2, True)]
