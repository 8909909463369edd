"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one would cut tokens at their borders and count too many.
Here the whole text is encoded once; every token's characters follow from the
lengths of the tokens before it. Tokens are then joined to the sections their
characters lie in. A token that crosses a border belongs to the section of its
first character, so the counts of the sections add up to that of the document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.common import reach_workers, read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts were split before letters were merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class SpanEncoder:
    """Tokens of a text with the characters they begin and end in."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First and last character of every token."""
        if not text:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ends = np.cumsum(self.lengths[self.encoding.encode_ordinary(text)])
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.r_[0, ends[:-1]]], character[ends - 1]


@cache
def encoder_of(path: str) -> SpanEncoder:
    return SpanEncoder(path)


def section_starts(text: str, end: str = "\n") -> np.ndarray:
    """First character of every section; a section ends with the character ``end``."""
    breaks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype="<u4") == ord(end)) + 1
    return np.r_[0, breaks[breaks < len(text)]]


def section_tokens(docs: DataFrame, ranks: str, end: str = "\n") -> DataFrame:
    """``(doc_id, section, start, end, tokens, crossing)`` for every section of every document.

    A section ends with the character ``end``, so by default it is a line. ``start`` and
    ``end`` of a row count characters. ``crossing`` tokens are those counted here
    that reach into a later section. A null or empty text has one empty section.
    ``ranks`` is a file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                found = []
                for text in part.column("text").to_pylist():
                    text = text or ""
                    starts = section_starts(text, end)
                    first, last = encoder.spans(text)
                    home = np.searchsorted(starts, first, side="right") - 1
                    away = home[np.searchsorted(starts, last, side="right") - 1 > home]
                    found.append((
                        np.arange(len(starts)), starts, np.r_[starts[1:], len(text)],
                        np.bincount(home, minlength=len(starts)), np.bincount(away, minlength=len(starts))))
                rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), *columns], names)

    reach_workers(docs.sparkSession)
    names = ["doc_id", "section", "start", "end", "tokens", "crossing"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, " + ", ".join(f"`{n}` bigint" for n in names[1:]))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
