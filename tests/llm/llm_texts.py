"""Sentences and small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "to", "ve", "wi", "zu"]


def sentence(seed: int, words: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words))


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture()
def documents(spark):
    """A function from ``(id, text[, lang, source])`` rows to a documents table with clashing extra columns."""
    def build(rows):
        full = [(i, t, *rest, *[None] * (2 - len(rest)), "x", 1, 2, 3.0, "y") for i, t, *rest in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, kept string, row int, size int, score double, slice string")
    return build


ODD_ROWS = [(1, None), (2, ""), (3, " \t\n"), (4, "a" * 300_000), (5, "ä ö ü 日本 😀"), (6, "same text"), (7, "same text"), (7, "same text")]


@pytest.fixture()
def odd_documents(documents):
    return documents(ODD_ROWS)


@pytest.fixture()
def no_documents(odd_documents):
    return odd_documents.limit(0)
