"""Toxic documents by a subsequence string-kernel machine.

Labels mark whole documents; what makes one toxic is a few terms in a few of its
sentences. Training therefore first finds the terms that only toxic documents
share, then trains the kernel machine on these terms, with letters inserted into
some of them, against terms of clean documents. Clean terms that the machine finds
most suspicious are added, and it is trained again. A sentence, and so a document,
is as toxic as its worst term.

A term is a run of letters between white space, lower-cased, other characters left
out (``id.iot``, ``id-iot``), or a row of single letters (``i d i o t``).
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import string_kernel
from ordermart.llm.common import class_sample, fold, map_texts, read_table

#: Training takes at most about this many documents of each class.
SAMPLE_PER_CLASS = 3000
FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.3
#: Least and largest decision value that makes a document toxic. It is above 0, because a text has
#: thousands of chances to look toxic; between the two, at most this share of clean ones may reach it.
MARGINS, CLEAN_SHARE = (0.25, 0.8), 0.002
LANDMARKS = 256
#: Terms whose decision values are computed together in training.
POOL_STEP = 4_096
TRAINING_ROUNDS = 4
#: Terms whose value a task remembers.
REMEMBERED = 500_000
SPACED_LETTERS = re.compile(r"(?<!\S)[^\W\d_](?:[^\S\n]+[^\W\d_]){3,}(?!\S)")


def words(text: str) -> set[str]:
    """White-space separated words of a text, lower-cased, and rows of single letters as one word."""
    text = text.lower()
    return set(text.split()).union("".join(m.split()) for m in SPACED_LETTERS.findall(text))


def term(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def toxic_terms(toxic: list[set[str]], clean: Counter) -> list[str]:
    """Terms that toxic documents share more often than chance explains.

    Copies of one document, told by their longest uncommon term (or all their terms, if
    none is uncommon), count once. A term counts if
    fewer than one such term would be expected by chance among all terms; where a
    document has none, the term that explains most of such documents joins.
    """
    spread = Counter(t for terms in toxic for t in terms)
    telling = [[t for t in terms if spread[t] <= max(3, len(toxic) // 10)] for terms in toxic]
    toxic = list({max(own, key=lambda w: (len(w), w)) if own else frozenset(terms): terms for own, terms in zip(telling, toxic)}.values())
    found = Counter(t for terms in toxic for t in terms)
    share = len(toxic) / (len(toxic) + clean[""])
    least = max(3, math.ceil(math.log(max(2, len(found))) / -math.log(share)))
    chosen = [t for t, n in found.most_common() if n >= least and clean[t] <= n // 50]
    unexplained = [{t for t in terms if not clean[t]} for terms in toxic if terms.isdisjoint(chosen)]
    while unexplained:
        best, n = max(Counter(t for terms in unexplained for t in terms).items(), key=lambda x: (x[1], x[0]), default=("", 0))
        if n < 3:
            break
        chosen.append(best)
        unexplained = [terms for terms in unexplained if best not in terms]
    return chosen


def with_inserted_letters(terms: list[str], draw: np.random.Generator) -> list[str]:
    """Each term with one foreign letter inside, twice."""
    spots = [(t, int(draw.integers(1, len(t))), "xqz"[int(draw.integers(3))]) for t in terms if len(t) > 4 for _ in range(2)]
    return [t[:i] + letter + t[i:] for t, i, letter in spots]


def train(toxic: list[set[str]], clean: list[set[str]]) -> string_kernel.KernelMachine | None:
    """A machine from the terms of toxic and clean documents; None if toxic ones share nothing.

    Documents with a term of decision value 0 or more are toxic.
    """
    if not toxic or not clean:
        return None
    counts = Counter(t for terms in clean for t in terms)
    counts[""] = len(clean)
    positive = toxic_terms(toxic, counts)
    del counts[""]
    if not positive or not counts:
        return None
    draw = np.random.default_rng(1)
    positive += [t for t in with_inserted_letters(positive, draw) if t not in counts]
    pool = sorted(counts)
    negative = [t for t, _ in counts.most_common(2000)] + [pool[i] for i in draw.integers(0, len(pool), 4000)]
    worst: list[str] = []
    for _ in range(TRAINING_ROUNDS):
        negative = list(dict.fromkeys(negative + worst))
        chosen = [positive[i] for i in draw.permutation(len(positive))[:LANDMARKS // 2]] + worst[:LANDMARKS // 4]
        chosen += [negative[i] for i in draw.permutation(len(negative))[:LANDMARKS - len(chosen)]]
        machine = string_kernel.fit(positive, negative, list(dict.fromkeys(chosen)))
        # A stretch at a time, as the kernel's features of all terms together would fill the driver.
        values = np.concatenate([machine.decide(pool[i:i + POOL_STEP]) for i in range(0, len(pool), POOL_STEP)])
        worst = [pool[i] for i in np.argsort(-values, kind="stable")[:3000]]
    value = dict(zip(pool, values.tolist()))
    reached = np.quantile([max(map(value.__getitem__, terms), default=-1.0) for terms in clean], 1 - CLEAN_SHARE)
    machine.bias -= float(np.clip(reached + 0.05, *MARGINS))
    return machine


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> string_kernel.KernelMachine | None:
    """Train on a sample of the labelled documents outside the held-out fold."""
    marked = labels.where(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD))
    sample = class_sample(marked, "toxic", "doc_id", per_class).select(F.col("doc_id").alias("label_id"), "toxic")
    docs = docs.select("doc_id", "text")
    texts = docs.join(F.broadcast(sample), docs["doc_id"] == sample["label_id"]).select(F.col("toxic").alias("doc_id"), "text")
    rows = map_texts(texts, lambda ts: [[sorted({term(w) for w in words(t)} - {""}) for t in ts]], "terms array<string>").toArrow()
    parts: dict[int, list[set[str]]] = {0: [], 1: []}
    shared: dict[str, str] = {}  # one string for each term, however many documents hold it
    for label, terms in zip(rows.column(0).to_pylist(), rows.column(1)):
        parts[label].append({shared.setdefault(t, t) for t in terms.as_py()})
    return train(parts[1], parts[0])


def score_texts(docs: DataFrame, machine: string_kernel.KernelMachine | None) -> DataFrame:
    """``(doc_id, score)``: 0 to 1; the decision value 0 gives ``THRESHOLD``. Texts without letters get 0."""
    offset = math.log(THRESHOLD / (1 - THRESHOLD))
    known: dict[str, float] = {"": -math.inf}

    def run(texts: list[str]) -> list[np.ndarray]:
        if machine is None:
            return [np.zeros(len(texts))]
        if len(known) > REMEMBERED:
            known.clear()
            known[""] = -math.inf
        found = [words(t) or {""} for t in texts]
        new = sorted(set().union(*found).difference(known))
        terms = [term(w) for w in new]
        known.update(dict.fromkeys(new, -math.inf))
        spelled = [i for i, t in enumerate(terms) if t]
        if spelled:
            known.update(zip([new[i] for i in spelled], machine.decide([terms[i] for i in spelled]).tolist()))
        worst = np.array([max(map(known.__getitem__, ws)) for ws in found])
        return [1 / (1 + np.exp(-np.clip(4 * worst + offset, -500, 500)))]

    return map_texts(docs, run, "score double")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_texts(docs, fit(docs, read_table(spark, source_dir, "labels")))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with their own columns."""
    toxic = score_texts(docs, fit(labelled_docs, labels)).where(F.col("score") >= THRESHOLD)
    toxic = toxic.select(F.col("doc_id").alias("toxic_id")).distinct()
    return docs.join(toxic, docs["doc_id"] == toxic["toxic_id"], "left_anti")
