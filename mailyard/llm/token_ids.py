"""Token ids of whole texts from a word-level BPE tokenizer file, at corpus speed.

A tokenizer whose pre-tokenizer never crosses white space gives each word the same ids
wherever it stands, so the ids of a word are asked for once and kept.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Letters of the Latin-1 range after lower-casing; all have a composed form only.
_LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff"
_RUNS = re.compile(f"[{_LETTERS}]+|[^{_LETTERS}]+")
_WORD = re.compile(f"[{_LETTERS}]+")


def _visible_bytes() -> dict[int, str]:
    """The character that byte-level BPE shows for each byte: itself if printable, else from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids of whole texts as packed little-endian integers (two bytes each if they fit)."""

    def __init__(self, path: str, max_words: int = 250_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.max_words = max_words
        self.shown = _visible_bytes()
        self.known: dict[str, bytes] = {"": b""}
        for mark in ".,!":
            self.known[mark] = self._full(mark)

    def _pack(self, ids: list[int]) -> bytes:
        packed = array(self.code, ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def _full(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _run(self, run: str) -> bytes:
        """Ids of a run of lower-case letters, straight from the merges."""
        if not run.isascii():
            run = run.encode().decode("latin-1").translate(self.shown)
        return self._pack([t.id for t in self.model.tokenize(run)])

    def _chunk(self, chunk: str, simple: bool) -> bytes:
        """Ids of a new word with all that touches it."""
        known = self.known
        if not simple or "'" in chunk or "<|" in chunk:
            out = self._full(chunk)
        elif _WORD.fullmatch(chunk):
            out = self._run(chunk)
        elif chunk[-1] in ".,!" and chunk[:-1] in known and _WORD.match(chunk[-2]):
            out = known[chunk[:-1]] + known[chunk[-1]]
        else:
            parts = []
            for run in _RUNS.findall(chunk):
                ids = known.get(run)
                if ids is None:
                    ids = self._run(run) if _WORD.match(run) else self._full(run)
                    if len(known) < self.max_words:
                        known[run] = ids
                parts.append(ids)
            out = b"".join(parts)
        if len(known) < self.max_words:
            known[chunk] = out
        return out

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text, equal to the tokenizer's own without special tokens."""
        if "<|" in text:  # a special token may hold any character
            return self._full(text)
        try:
            text.isascii() or text.encode("latin-1")
            simple = True
        except UnicodeEncodeError:
            simple = False  # letters may compose or change with their neighbours
        chunks = (text.lower() if simple else text).replace("\n", " ").split(" ")
        ids = list(map(self.known.get, chunks))
        if None in ids:
            chunk = self._chunk
            ids = [chunk(c, simple) if x is None else x for c, x in zip(chunks, ids, strict=True)]
        return b"".join(ids)


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that its known words serve all tasks there."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
