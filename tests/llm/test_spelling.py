"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from llm_texts import documents, no_documents, odd_documents

from ordermart.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int], factor: int = 5) -> dict[str, tuple]:
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= factor * counts[w] else None

    def root(w):
        while form[w] is not None:
            w = form[w]
        return w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_words(seed: int, roots: int) -> Counter:
    """Random words and their misspellings of several generations, with letters outside a to z."""
    draw, letters = random.Random(seed), "abcdeéüß"
    counts = Counter()
    for _ in range(roots):
        word, n = "".join(draw.choices(letters, k=draw.randint(6, 9))), draw.choice([3, 700, 5000])
        for _ in range(6):
            counts[word] += n
            place = draw.randrange(len(word))
            word = word[:place] + draw.choice(["", draw.choice(letters), word[place] + draw.choice(letters)]) + word[place + 1:]
            n = max(1, n // draw.choice([1, 5, 6]))
    return Counter({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})


@pytest.mark.parametrize("cell", [10_000, 40])
def test_near_words_match_all_pairs(spark, cell):
    counts = made_up_words(1, 120)
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = sorted((r.word, r.n, r.near, r.near_n) for r in spelling.find_near_words(frame, cell=cell).collect())
    assert found == sorted((a, counts[a], b, counts[b]) for a in counts for b in counts if is_near(a, b))


def test_forms_and_roots_match_plain_code(spark, documents):
    counts = made_up_words(2, 40)
    texts = [" ".join([word] * n) for word, n in counts.items()]
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(documents(list(enumerate(texts)))).collect()}
    assert found == plain_variants(counts)
    assert any(form is not None and form != root for form, root, *_ in found.values())


def test_words_are_runs_of_letters(spark, documents):
    text = "Straße STRASSE ÀÉÎÕÜß x1abcdefg2 abcdef-ghijkl short日本longer " * 5
    found = {r.word: r.n for r in spelling.spelling_variants(documents([(1, text)])).collect()}
    assert found == {w: 5 for w in ("straße", "strasse", "ÀÉÎÕÜß", "abcdefg", "abcdef", "ghijkl", "longer")}


def test_odd_rows(odd_documents, no_documents):
    assert spelling.spelling_variants(odd_documents).count() == 0
    assert [tuple(r) for r in spelling.spelling_variants(odd_documents, min_count=1).collect()] == [("a" * 300_000, None, "a" * 300_000, 1, 0, None)]
    assert spelling.spelling_variants(no_documents).count() == 0
