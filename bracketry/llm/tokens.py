"""Token ids of whole texts with a byte-level BPE vocabulary.

The vocabulary's split rule never joins text across the start of a run of
white space that follows other characters, nor across the point between an
ASCII word and the punctuation after it. Encoding the pieces between such
points therefore gives the same ids as encoding the text at once. Pieces
repeat far more often than texts do, so each task encodes a piece once and
looks its ids up afterwards, mostly by whole words.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

from bracketry.functions.worker import kept

# The characters with Unicode's White_Space property, which the vocabulary's split rule calls white space.
WHITE_SPACE = "".join(
    map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
PIECE = re.compile(
    rf"[{WHITE_SPACE}]*[A-Za-z]+(?=[.,;:!?{WHITE_SPACE}]|\Z)|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
)
# Pieces remembered by one Python worker, about 150 bytes each, and the length of the longest one worth it.
REMEMBERED = 800_000
LONGEST = 64
# Id appended to every document.
END_ID = np.array([0], dtype="<u4").tobytes()


def tokenizer_file(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the 50k byte-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, with a bounded memory of pieces.

    When half of the memory is full, its pieces become the older half. Those that
    occur again return from there; the rare ones are forgotten with the next change.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # One thread per task: Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # Ids of what follows a space, the space included, and of all other pieces.
        self.words: dict[str, bytes] = {}
        self.others: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.older_others: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, then the end id. NULL counts as empty."""
        if not text:
            return END_ID
        if len(self.words) + len(self.others) > REMEMBERED // 2:
            self.older_words, self.words = self.words, {}
            self.older_others, self.others = self.others, {}
        first, *words = text.split(" ")
        unknown = set(words).difference(self.words)
        back = {w for w in unknown if w in self.older_words}
        self.words.update((w, self.older_words[w]) for w in back)
        unknown -= back
        if any(w[:1] in WHITE_SPACE for w in unknown):
            # White space after a space belongs to one run with it, and an empty word stands for another space.
            first, words, unknown = text, [], ()
        cut = {w: PIECE.findall(" " + w) for w in unknown}
        opening = PIECE.findall(first)
        fresh = {p for pieces in (opening, *cut.values()) for p in pieces if not self._knows(p)}
        passing = self._learn(list(fresh))
        for w, pieces in cut.items():
            if len(pieces) > 1:
                self.words[w] = b"".join(map(self._ids, pieces))
                # A word with a new piece is rare; its pieces are remembered, but not their combination.
                if len(w) > LONGEST or not fresh.isdisjoint(pieces):
                    passing.append((self.words, w))
        out = b"".join(map(self._ids, opening)) + b"".join(map(self.words.__getitem__, words)) + END_ID
        for known, piece in passing:
            known.pop(piece, None)
        return out

    def _knows(self, piece: str) -> bool:
        known, older, name = (
            (self.words, self.older_words, piece[1:]) if piece[0] == " " else (self.others, self.older_others, piece)
        )
        if name not in known and name in older:
            known[name] = older[name]
        return name in known

    def _ids(self, piece: str) -> bytes:
        return self.words[piece[1:]] if piece[0] == " " else self.others[piece]

    def _learn(self, fresh: list[str]) -> list[tuple[dict[str, bytes], str]]:
        """Encode new pieces; returns those too long to be worth remembering, with where they are kept meanwhile."""
        long = []
        for piece, e in zip(fresh, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)):
            known, name = (self.words, piece[1:]) if piece[0] == " " else (self.others, piece)
            known[name] = array("I", e.ids).tobytes()
            if len(piece) > LONGEST:
                long.append((known, name))
        return long


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, kept over its tasks."""
    return kept(("encoder", path), lambda: Encoder(path))
