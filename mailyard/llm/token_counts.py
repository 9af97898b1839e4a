"""Count the tokens of texts under a unigram tokenizer without producing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass. A dynamic
programme over the word's characters carries the best score so far and how many pieces it
took. Ties go as in the ``tokenizers`` library's unigram model: the path whose last piece
starts earliest stays. Characters in no piece are unknown; a run of them is one token.

Words are separated by white space and each starts with the mark U+2581, so a word has the
same count everywhere and is worked out once per worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import log

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from mailyard.llm.staging import small_batches

MARK = "▁"
#: How much worse than the worst piece an unknown character is.
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 250_000
#: Control characters that Python takes for white space and Unicode does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


class UnigramCounter:
    """Token counts for pieces with log-probabilities."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of one word, its mark included."""
        n = len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)
        best, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            top, single = None, False
            for size, score in ends[end - 1]:  # longest first, so the earliest start
                single = single or size == 1
                candidate = best[end - size] + score
                if top is None or candidate > top:
                    top, count[end] = candidate, count[end - size] + 1
            if not single and (top is None or best[end - 1] + self.unknown > top):
                top = best[end - 1] + self.unknown
                count[end], unknown[end] = count[end - 1] + (not unknown[end - 1]), True
            best[end] = top
        return count[n]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for null."""
        if not text:
            return 0
        words = [w for w in _SPACE.split(text) if w] if _SEPARATORS.search(text) else text.split()
        counts = list(map(self.known.get, words))
        if None in counts:
            for i, n in enumerate(counts):
                if n is None:
                    counts[i] = self.count_word(MARK + words[i])
                    if len(self.known) < KNOWN_WORDS:
                        self.known[words[i]] = counts[i]
        return sum(counts)


def ranked_pieces(model_file: str) -> list[tuple[str, float]]:
    """The text pieces of a SentencePiece file with log-probabilities by Zipf's law over their ranks.

    Control and byte pieces are left out, and so are pieces that run over a word's end.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [p for p in map(model.id_to_piece, ids) if MARK not in p[1:]]
    return [(piece, -log(rank + 3)) for rank, piece in enumerate(pieces)]


@lru_cache(maxsize=1)
def worker_counter(model_file: str) -> UnigramCounter:
    """One counter per Python worker, so that its known words serve all tasks there."""
    return UnigramCounter(ranked_pieces(model_file))


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id and n_tokens of every whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(model_file)
        for batch in small_batches(batches):
            counts = pa.array([counter.count(t) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], counts], names=["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents under the pieces of the 32,000-piece file in TOKENIZER_DIR."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_file)
