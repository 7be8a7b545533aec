"""Hashes of the words of many lines at once, for tasks that get texts in Arrow batches.

Words are runs of characters other than ASCII marks and white space. Texts are
UTF-8 and already in small letters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Runs that start with a word of fewer bytes are picked last: short words are common.
START_LETTERS = 6
RUN_WORDS = 3
# Different words share one of these codes by rare chance only. None is a control character or half a pair in UTF-16.
CODES, FIRST_CODE = 32_000, 256

_rng = np.random.default_rng(20)
# A number for each byte of a word; 0 for what separates words.
LETTERS = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
LETTERS[[i for i in range(128) if not chr(i).isalnum()]] = 0
# An odd factor and the one that undoes it, modulo 2 ** 64.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)
# Lines that one sort key can tell apart.
KEY_LINES = 1 << 20


class Words(NamedTuple):
    """Words of some texts in order: their hashes and lengths, the words of each line and the lines of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    per_line: np.ndarray
    per_text: np.ndarray


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that all of them depend on all."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers = (numbers ^ (numbers >> np.uint64(shift))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(31))


def _powers(factor: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, factor, dtype=np.uint64))


# Kept for the usual length of some texts; longer ones get their own.
STEPS, BACKS = _powers(STEP, 1 << 19), _powers(BACK, 1 << 19)


def hashed_sequences(numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for each sequence in ``numbers``; one ends where the next one starts, and zeros do not count."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    steps, backs = STEPS[: len(numbers)], BACKS
    if len(numbers) > len(STEPS):
        steps, backs = _powers(STEP, len(numbers)), _powers(BACK, len(numbers))
    return mixed(np.add.reduceat(numbers * steps, starts) * backs[starts])


def words_of_texts(texts: list[bytes]) -> Words:
    """Hash every word of the texts."""
    letters = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    numbers = np.take(LETTERS, letters)
    inside = numbers != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.insert(edges, 0, 0)
    starts, ends = edges[::2], edges[1::2]
    line_ends = np.flatnonzero(letters == ord("\n"))
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    return Words(
        hashed_sequences(numbers, starts),
        ends - starts,
        np.diff(np.searchsorted(starts, line_ends), prepend=0),
        np.diff(np.searchsorted(line_ends, text_ends, side="right"), prepend=0),
    )


def runs_to_enter(words: Words, sizes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of up to ``count`` runs of three words for each line, and how many each has.

    ``sizes`` are the words of each line that has any. Runs are picked whose first
    words come first in the order of their hashes, longer words before short
    ones. The line's end runs on into its start.
    """
    line = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    rank = (words.hashes >> np.uint64(1)) | ((words.lengths < START_LETTERS).astype(np.uint64) << np.uint64(63))
    if len(sizes) < KEY_LINES:
        order = np.argsort((line.astype(np.uint64) << np.uint64(44)) | (rank >> np.uint64(20)), kind="stable")
    else:
        order = np.lexsort((rank, line))
    picked = order[np.arange(len(order)) - first[line] < count]
    at, size, start = picked - first[line[picked]], sizes[line[picked]], first[line[picked]]
    runs = np.zeros(len(picked), dtype=np.uint64)
    for step in range(RUN_WORDS):
        runs = mixed(runs * np.uint64(STEP) + words.hashes[start + (at + step) % size])
    return runs, np.minimum(sizes, count)


def codes_of_texts(texts: list[bytes]) -> list[str]:
    """Every text with one character per word and its line breaks, so that edits of words are edits of characters."""
    words = words_of_texts(texts)
    codes = (words.hashes % np.uint64(CODES) + np.uint64(FIRST_CODE)).astype("<u2")
    out = np.insert(codes, np.cumsum(words.per_line), ord("\n"))
    ends = np.cumsum(np.add.reduceat(words.per_line + 1, np.cumsum(words.per_text) - words.per_text)) if texts else []
    starts = [0, *ends[:-1]]
    return [out[start : end - 1].tobytes().decode("utf-16-le") for start, end in zip(starts, ends)]
