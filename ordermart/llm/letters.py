"""Texts as arrays of code points, for statistics over every position of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Code points per block; longer texts are cut, shorter ones share a block.
BLOCK = 1 << 20


def blocks(texts: list[str], overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of ``(texts' numbers, starts of their parts, code points)``.

    A part ends with ``overlap`` blanks, or where a long text was cut, with the first
    characters of its next part, so that runs of ``overlap + 1`` characters that begin
    at the other positions cover each text exactly once.
    """
    numbers: list[int] = []
    parts: list[str] = []
    size = 0
    for number, text in enumerate(texts):
        for start in range(0, max(1, len(text)), BLOCK):
            part = text[start:start + BLOCK + overlap].ljust(min(len(text) - start, BLOCK) + overlap)
            if size + len(part) > BLOCK and parts:
                yield _block(numbers, parts)
                numbers, parts, size = [], [], 0
            numbers.append(number)
            parts.append(part)
            size += len(part)
    if parts:
        yield _block(numbers, parts)


def _block(numbers: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(parts).encode("utf-32-le"), dtype="<u4")
    starts = np.cumsum([0, *map(len, parts[:-1])])
    return np.array(numbers), starts, points
