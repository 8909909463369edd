"""Gap-weighted subsequence kernel over terms, and a Nyström SVM on top of it.

Two terms are similar when they share ordered letter triples, adjacent or with
a few letters between them; each extra letter in between multiplies the triple's
weight by ``DECAY``. An inserted or missing letter therefore costs little:
``idxiot`` still shares most triples with ``idiot``.

The kernel has an explicit feature map (one weight per hashed triple), so the
trained machine, a weighted sum of kernels with the landmarks, collapses into a
single weight table and scores a term without visiting the landmarks.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

DIMENSIONS = 1 << 16
DECAY = 0.5
#: Offsets of the second and third letter of a triple: at most three letters skipped.
OFFSETS = [(a, b) for b in range(2, 6) for a in range(1, b)]
#: Longer terms are cut into overlapping windows of this many letters.
WINDOW = 24


def windows(term: str) -> list[str]:
    """The term between boundary marks, or its overlapping windows if it is long."""
    if len(term) <= WINDOW:
        return [f"^{term}$"]
    return [term[i:i + WINDOW] for i in range(0, len(term) - WINDOW // 2, WINDOW // 2)]


def _triples(terms: list[str]):
    """Per length: positions in ``terms``, hashed triples and their normalised weights."""
    by_length = defaultdict(list)
    for i, term in enumerate(terms):
        by_length[len(term)].append(i)
    for length, rows in by_length.items():
        offsets = [(a, b) for a, b in OFFSETS if b < length]
        if not offsets:
            continue
        letters = np.array([terms[i] for i in rows], dtype=f"<U{length}").view(np.uint32).reshape(len(rows), length)
        codes, weights = [], []
        for a, b in offsets:
            end = length - b
            mixed = letters[:, :end] * np.uint32(2654435761)
            mixed = (mixed ^ (mixed >> np.uint32(15))) + letters[:, a:a + end]
            mixed = mixed * np.uint32(2246822519)
            mixed = (mixed ^ (mixed >> np.uint32(13))) + letters[:, b:b + end]
            mixed = mixed * np.uint32(3266489917)
            codes.append((mixed >> np.uint32(16)).astype(np.int32))
            weights.append(np.full(end, DECAY ** (b - 2), dtype=np.float32))
        weight = np.concatenate(weights)
        yield np.array(rows), np.concatenate(codes, axis=1), weight / np.sqrt((weight ** 2).sum())


def project(terms: list[str], table: np.ndarray, step: int = 4096) -> np.ndarray:
    """Feature map of each term times ``table`` (one row per hashed triple)."""
    out = np.zeros((len(terms), *table.shape[1:]), dtype=np.float32)
    for rows, codes, weight in _triples(terms):
        for i in range(0, len(rows), step):
            out[rows[i:i + step]] = np.einsum("nt...,t->n...", table[codes[i:i + step]], weight)
    return out


@dataclass
class KernelMachine:
    """Decision value of a term: ``project(term, table) + bias``; above 0 is positive."""

    table: np.ndarray
    bias: float

    def decide(self, terms: list[str]) -> np.ndarray:
        """Largest decision value over the windows of each term."""
        parts = [windows(t) for t in terms]
        values = project([w for p in parts for w in p], self.table) + np.float32(self.bias)
        if len(values) == len(terms):
            return values
        starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
        return np.maximum.reduceat(values, starts)


def fit(positive: list[str], negative: list[str], landmarks: list[str], cost: float = 10.0) -> KernelMachine:
    """Squared-hinge support vector machine on Nyström features of the landmarks."""
    landmarks = [f"^{t[:WINDOW]}$" for t in landmarks]
    maps = np.zeros((DIMENSIONS, len(landmarks)), dtype=np.float32)
    for rows, codes, weight in _triples(landmarks):
        np.add.at(maps, (codes, rows[:, None]), np.broadcast_to(weight, codes.shape))
    gram = project(landmarks, maps, 32).astype(np.float64)
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    keep = values > 1e-4 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    terms = [f"^{t[:WINDOW]}$" for t in [*positive, *negative]]
    x = np.hstack([project(terms, maps, 32) @ whiten, np.ones((len(terms), 1))])
    y = np.where(np.arange(len(terms)) < len(positive), 1.0, -1.0)
    share = np.where(y > 0, len(terms) / (2 * len(positive)), len(terms) / (2 * max(1, len(negative))))
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):  # Newton steps on the active set
        active = y * (x @ w) < 1
        xa, ca = x[active], cost * share[active]
        new = np.linalg.solve(ridge + (xa * ca[:, None]).T @ xa, (xa * ca[:, None]).T @ y[active])
        done = np.allclose(new, w, atol=1e-6)
        w = new
        if done:
            break
    return KernelMachine((maps @ (whiten @ w[:-1])).astype(np.float32), float(w[-1]))
