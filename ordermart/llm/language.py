"""Language of a text by error-correcting output codes.

Every language has a codeword of bits. One linear classifier a bit, over hashed
letter triples, tells the languages with that bit set from the others. A text gets
the language whose codeword its bits fit best, each bit weighted by how well it
separated the training texts; if the second-best fits nearly as well, the text is
flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import class_sample, fold, map_texts, read_table
from ordermart.llm.letters import blocks

#: Training takes at most about this many documents of each language.
SAMPLE_PER_LANGUAGE = 1000
FOLDS, HELD_OUT_FOLD = 4, 2
DIMENSIONS = 1 << 12
AMBIGUOUS_BELOW = 0.6
UNKNOWN = "und"
#: Letters keep their code point, everything else becomes a blank.
LETTER = np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], dtype=np.uint32)


def codewords(classes: int) -> np.ndarray:
    """Codewords of -1 and 1, one row a class, far from each other.

    Up to seven classes get every way to part them in two; more get the best of
    many random codes.
    """
    if classes <= 7:
        splits = [s for s in product((-1, 1), repeat=classes) if -1 in s and s[0] == 1] or [(1,) * classes]
        return np.array(splits).T
    draw = np.random.default_rng(1)
    width = int(np.ceil(10 * np.log2(classes)))
    codes = [draw.choice([-1, 1], (classes, width)) for _ in range(200)]
    return max(codes, key=lambda c: ((c[:, None] != c[None]).sum(axis=2) + width * np.eye(classes)).min())


def triples(texts: list[str]):
    """Blocks of (texts' numbers, starts, hashed letter triples, whether each begins at a letter)."""
    for numbers, starts, points in blocks([t.lower() for t in texts], overlap=2):
        points = np.append(points, np.uint32(32))  # so that even an empty text has a triple, of blanks
        letters = LETTER[points]
        mixed = letters[:-2] * np.uint32(2654435761) + letters[1:-1] * np.uint32(2246822519) + letters[2:] * np.uint32(3266489917)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263)
        yield numbers, starts, (mixed >> np.uint32(20)).astype(np.int32), letters[:-2] != 32


def frequencies(texts: list[str]) -> np.ndarray:
    """Share of each hashed triple among those of a text that begin at a letter."""
    found = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for numbers, starts, codes, real in triples(texts):
        owner = np.repeat(numbers, np.diff(np.r_[starts, len(codes) + 1]))[:len(codes)]
        np.add.at(found, (owner[real], codes[real]), 1)
    return found / np.maximum(found.sum(axis=1, keepdims=True), 1)


@dataclass
class Decoder:
    """Bits of a text: the mean of ``table`` over its triples, plus ``bias``."""

    languages: list[str]
    codes: np.ndarray
    table: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the score is the share of the best codeword among all."""
        sums = np.zeros((len(texts), self.table.shape[1]))
        counts = np.zeros(len(texts))
        for numbers, starts, codes, real in triples(texts):
            values = self.table[codes] * real[:, None]
            np.add.at(sums, numbers, np.add.reduceat(values, starts, axis=0))
            np.add.at(counts, numbers, np.add.reduceat(real, starts, dtype=np.int64))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = sums / np.maximum(counts, 1)[:, None] + self.bias
        loss = (np.logaddexp(0, -bits[:, None, :] * self.codes[None]) * self.trust).sum(axis=2)
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share = 1 / fit.sum(axis=1)
        named = [self.languages[i] if n else UNKNOWN for i, n in zip(loss.argmin(axis=1), counts)]
        return named, np.where(counts > 0, share, 0.0)


def fit_decoder(features: np.ndarray, labels: list[str]) -> Decoder:
    """One logistic classifier a bit, all trained together by accelerated gradient steps."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    if not languages:
        return Decoder([], codes, np.zeros((DIMENSIONS, codes.shape[1]), np.float32), np.zeros(codes.shape[1]), np.ones(codes.shape[1]))
    index = {name: i for i, name in enumerate(languages)}
    target = codes[[index[x] for x in labels]].astype(np.float32)
    share = np.bincount([index[x] for x in labels])
    weight = np.array([1 / share[index[x]] / len(languages) for x in labels], dtype=np.float32)[:, None]
    scale = np.float32(100)
    x = np.hstack([features * scale, np.ones((len(features), 1), np.float32)])
    w = ahead = np.zeros((x.shape[1], codes.shape[1]), dtype=np.float32)
    rate = np.float32(4 / np.einsum("ij,ij->i", x, x).max())
    for n in range(300):
        wrong = 1 / (1 + np.exp(np.clip(target * (x @ ahead), -30, 30)))
        new = ahead + rate * (x.T @ (weight * target * wrong) - np.float32(1e-4) * ahead)
        ahead = new + np.float32(n / (n + 3)) * (new - w)
        w = new
    right = ((x @ w) * target > 0).mean(axis=0)
    return Decoder(languages, codes, w[:-1] * scale, w[-1], np.maximum(right - 0.5, 0.01) * 2)


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Decoder:
    """Train on a sample of the documents with a language outside the held-out fold."""
    marked = docs.where(F.col("lang").isNotNull() & (fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD))
    sample = class_sample(marked, "lang", "doc_id", per_language).select(F.col("lang").alias("doc_id"), "text")
    rows = sample.toArrow()
    texts = [t or "" for t in rows.column("text").to_pylist()]
    return fit_decoder(frequencies(texts), rows.column("doc_id").to_pylist())


def identify(docs: DataFrame, decoder: Decoder) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row.

    A text without a letter, null and empty ones among them, is ``und`` with score 0.
    """
    found = map_texts(docs, decoder.decode, "lang_pred string, score double")
    return found.withColumn("ambiguous", F.col("score") < AMBIGUOUS_BELOW)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, source_dir, "documents")
    return identify(docs, fit(docs)).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score", "ambiguous")
