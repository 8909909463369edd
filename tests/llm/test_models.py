"""Classifiers by held-out accuracy and vector search by brute force, on rows made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from llm_texts import documents, no_documents, odd_documents, sentence

from ordermart.llm import language, letters, quality, toxicity, vector_search

INSULTS = ["blorfnik", "grumwazzle"]  # invented words that stand for insults


def test_toxicity_finds_gapped_and_inserted_letters(spark, documents, odd_documents, no_documents):
    draw = random.Random(1)
    rows, marks = [], []
    for i in range(400):
        words = sentence(i).split()
        if toxic := i % 4 == 0:
            for insult in INSULTS:
                words.insert(draw.randrange(len(words)), insult)
        rows.append((i, " ".join(words)))
        marks.append((i, int(toxic)))
    docs, labels = documents(rows), spark.createDataFrame(marks, "doc_id long, toxic int")
    machine = toxicity.fit(docs.withColumn("toxic", docs["size"]).withColumn("label_id", docs["size"]), labels)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, machine).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == bool(t) for i, t in marks)
    tricks = ["blorfxnik", "b l o r f n i k", "blorf-nik", "GRUMWAZZLE!", "grumwaazzle"]
    tests = documents([(i, f"{sentence(900 + i)} {t} {sentence(950 + i)}") for i, t in enumerate(tricks)])
    assert all(r.score >= toxicity.THRESHOLD for r in toxicity.score_texts(tests, machine).collect())
    assert sorted(r.doc_id for r in toxicity.drop_toxic(odd_documents, docs, labels).collect()) == [1, 2, 3, 4, 5, 6, 7, 7]
    assert toxicity.score_texts(no_documents, machine).count() == 0
    assert toxicity.fit(docs, labels.limit(0)) is None


def test_toxicity_is_learned_from_a_small_vocabulary(spark, documents):
    draw = random.Random(2)
    vocabulary = sorted(set(sentence(1, 200).split()))[:100]
    rows = []
    for i in range(600):
        words = draw.choices(vocabulary, k=40)
        if i % 2:
            words.insert(draw.randrange(40), draw.choice(INSULTS))
        rows.append((i, " ".join(words)))
    docs, labels = documents(rows), spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, toxic int")
    found = {r.doc_id: r.score >= toxicity.THRESHOLD for r in toxicity.score_texts(docs, toxicity.fit(docs, labels)).collect()}
    assert found == {i: bool(i % 2) for i in range(600)}


def test_quality_ranks_clean_text_above_junk(spark, documents, odd_documents, no_documents):
    rows = [(i, sentence(i) + "." if i % 3 else " ".join(w + "%$" for w in sentence(i).split())) for i in range(300)]
    docs = documents(rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    ranking = quality.fit(docs.withColumn("quality", docs["size"]).withColumn("label_id", docs["size"]), labels)
    scores = {r.doc_id: r.score for r in quality.score_documents(docs, ranking).collect()}
    assert all((scores[i] >= quality.THRESHOLD) == (i % 3 > 0) for i in range(200, 300))
    odd = quality.score_documents(odd_documents, ranking).collect()
    assert len(odd) == 8 and all(0 <= r.score <= 1 for r in odd)
    assert quality.score_documents(no_documents, ranking).count() == 0


def test_quality_learns_from_every_labelled_document():
    def batch(*rows):  # each document has its number as its only feature
        features = [[float(number)] + [0.0] * (quality.FEATURES - 1) for number, _ in rows]
        return pa.RecordBatch.from_pydict({"quality": [label for _, label in rows], "features": features})

    good, bad = [(1000 * i, 1) for i in range(1, 9001)], [(i, 0) for i in range(1, 4)]
    gaps = np.concatenate([gap[:, 0] for gap in quality.pairs(iter([batch(*good[:5000]), batch(*bad), batch(*good[5000:])]))])
    assert set(np.ceil(gaps / 1000)) == set(range(1, 9001)) and set(-gaps % 1000) == {1, 2, 3}


def test_language_codes_tell_languages_apart(documents, odd_documents, no_documents):
    tables = {"aa": "abcdefghij", "bb": "bcdklmnopa", "cc": "xyzabcuvwi"}
    names = list(tables)
    rows = [(i, sentence(i).translate(str.maketrans("kalomineru", tables[names[i % 3]])), names[i % 3]) for i in range(300)]
    docs = documents(rows)
    decoder = language.fit(docs)
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, decoder).collect()}
    assert sum(found[i] == name for i, _, name in rows) >= 297
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd_documents, decoder).collect()}
    assert odd[1] == odd[2] == odd[3] == ("und", 0.0) and odd[4][0] in tables
    assert decoder.decode(["123 \N{GRINNING FACE} !", "\N{GRINNING FACE}" * 5])[0] == ["und", "und"]
    assert language.identify(no_documents, decoder).count() == 0
    assert {r.lang_pred for r in language.identify(odd_documents, language.fit(no_documents)).collect()} == {"und"}


@pytest.mark.parametrize("classes", [1, 2, 4, 12])
def test_codewords_differ(classes):
    codes = language.codewords(classes)
    assert len({tuple(c) for c in codes}) == classes


def test_blocks_cover_long_texts_once(monkeypatch):
    monkeypatch.setattr(letters, "BLOCK", 10)
    texts = ["abcdefghijklmnopqrstuvwxyz", "", "xy", "q" * 10]
    pairs = {i: [] for i in range(4)}
    for numbers, starts, points in letters.blocks(texts, overlap=1):
        for number, a, b in zip(numbers, starts, [*starts[1:], len(points)]):
            part = "".join(map(chr, points[a:b]))
            pairs[number] += [part[i:i + 2] for i in range(len(part) - 1)]
    assert pairs == {i: [(t + " ")[j:j + 2] for j in range(len(t))] for i, t in enumerate(texts)}


@pytest.mark.parametrize("page", [8, 1024])
def test_search_equals_brute_force(spark, monkeypatch, page):
    monkeypatch.setattr(vector_search, "PAGE_ENTRIES", page)
    monkeypatch.setattr(vector_search, "PAGE_FILL", page // 2)
    draw = np.random.default_rng(page)
    vectors = draw.normal(size=(500, 6)).round(1)
    vectors[100:200] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (620, [1.0, None]), (640, [float("nan")]), (660, []), (680, [1.0])]
    points = vector_search.grid_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = {}
    for r in vector_search.nearest_vectors(points, points.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    grid = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    for q in range(0, 500, 20):
        best = sorted((-int(grid[q] @ grid[i]), i) for i in range(500) if i != q)[:20]
        assert found.pop(q) == [(i, -s) for s, i in best]
    assert not found  # a vector without others of its length has no neighbours
    assert vector_search.nearest_vectors(points.limit(0), points).count() == 0
