"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash
from llm_texts import data_dir, documents, no_documents, odd_documents
from pyspark.sql import functions as F

from ordermart.llm import exact_dedup, simhash
from ordermart.operators import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("least_dealt", [3, 1000])
@pytest.mark.parametrize("digest", [exact_dedup.digest, lambda content: F.length(content) % 2])
def test_exact_copies_match_brute_force(spark, monkeypatch, documents, least_dealt, digest):
    monkeypatch.setattr(exact_dedup, "LEAST_DEALT", least_dealt)  # some texts have more copies than that
    monkeypatch.setattr(exact_dedup, "digest", digest)  # with the second one, different texts share digests
    draw = random.Random(3)
    texts = ["a  b", "a b", "a\tb", "a b ", "A b", None, "", " ", *("x" * 40 + str(i) for i in range(5))]
    rows = [(i, draw.choice(texts)) for i in draw.sample(range(1000), 120)]
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    found = exact_dedup.mark_copies(documents(rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected


def test_one_row_of_repeated_rows_stays_and_columns_with_clashing_names_survive(odd_documents, no_documents):
    kept = exact_dedup.drop_exact_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6]
    assert exact_dedup.drop_exact_copies(no_documents).count() == 0


@pytest.mark.parametrize("text", [None, "", "One", "One two", "ONE  two\tthree É É", "a b c d e f a b c d e f a b c"])
def test_fingerprints_follow_their_definition(text):
    assert simhash.fingerprint(text or "") == plain_fingerprint(text)


@pytest.mark.parametrize("count", [2, 40, 300])
def test_posting_lists_lose_no_link(count):
    draw = random.Random(count)
    members = np.array(sorted({draw.getrandbits(16) for _ in range(count)}), dtype=np.uint64) << np.uint64(8)
    parent = {int(m): int(m) for m in members}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(parent, 2):
        if (a ^ b).bit_count() <= 2:
            parent[max(root(a), root(b))] = min(root(a), root(b))
    assert simhash._link_list(members).tolist() == [root(int(m)) for m in members]


@pytest.mark.parametrize("small_list", [1, 3, 64])
def test_links_connect_all_fingerprints_within_two_bits(spark, small_list):
    draw = random.Random(5)
    bits = {draw.getrandbits(64) for _ in range(60)}
    for start in list(bits)[:20]:  # chains of steps of one or two bits
        for _ in range(8):
            start ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            bits.add(start)
    signed = {b - (1 << 64) if b >> 63 else b: b for b in bits}
    frame = spark.createDataFrame([(s,) for s in signed], "bits long")
    roots = {r.node: r.root for r in components.connected_components(simhash.near_links(frame, small_list)).collect()}
    for a, b in combinations(signed, 2):
        if (signed[a] ^ signed[b]).bit_count() <= 2:
            assert roots[a] == roots[b]
    assert len({roots.get(s, s) for s in signed}) == 60


def test_components_of_a_sorted_chain(spark):
    links = spark.range(1, 60).selectExpr("id as a", "id + 1 as b")
    assert {r.root for r in components.connected_components(links).collect()} == {1}


def test_near_copies_of_odd_rows(odd_documents, no_documents):
    found = {r.doc_id: (r.bits, r.component_id) for r in simhash.near_copies(odd_documents).collect()}
    assert found[1] == found[2] == found[3] == (0, 1) and found[7] == found[6] and found[6][1] == 6
    kept = simhash.drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6]
    assert simhash.near_copies(no_documents).count() == 0


def test_small_documents_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    rows = {r.doc_id: r for r in docs.collect()}
    prints = pd.Series({i: plain_fingerprint(r.text) for i, r in rows.items()})
    found = simhash.near_copies(docs).toPandas().set_index("doc_id")
    assert {i: b % (1 << 64) for i, b in found["bits"].items()} == prints.to_dict()
    for a, b in combinations(rows, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            assert found["component_id"][a] == found["component_id"][b]
