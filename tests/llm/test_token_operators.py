"""Token stores, packing and token counts against the tokenizers library itself."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from mailyard.llm import huffman, packing, token_counts, token_ids, token_store
from tests.llm.rows import odd_texts, table


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(token_ids.default_tokenizer())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd_texts()]


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_encoder_equals_the_tokenizer(expected):
    encoder = token_ids.WordEncoder(token_ids.default_tokenizer(), max_words=20)
    for text, ids in zip(odd_texts(), expected, strict=True):
        assert np.frombuffer(encoder.encode(text or ""), encoder.dtype).tolist() == ids


def test_huffman_codes_are_short_complete_and_reversible():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 2 ** 40])
    lengths = huffman.code_lengths(counts, 6)
    assert lengths.max() <= 6 and lengths[0] == 0
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1
    coder = huffman.Coder(huffman.code_lengths(counts))
    ids = np.random.default_rng(0).integers(1, len(counts), 2000)
    runs = np.array([700, 0, 1299, 1])
    payload, starts, marks, lanes = coder.encode(ids, runs)
    first = np.concatenate([[0], np.cumsum(lanes)])
    for i, n in enumerate(runs):
        sizes = np.minimum(huffman.STRIDE, n - huffman.STRIDE * np.arange(lanes[i]))
        got = coder.decode(payload[starts[i]:starts[i + 1]], marks[first[i]:first[i + 1]], sizes)
        assert got.tolist() == ids[runs[:i].sum():runs[:i + 1].sum()].tolist()


def test_token_store_gives_back_all_ids_in_order(spark, tmp_path, expected):
    docs = table(spark, odd_texts()).repartition(3)
    token_store.write_token_store(docs, str(tmp_path), token_ids.default_tokenizer(), end_id=1)
    rows = sorted(token_store.token_digest(spark, str(tmp_path)).collect())
    start = 0
    for i, (row, ids) in enumerate(zip(rows, expected, strict=True)):
        assert tuple(row) == (i, start, len(ids) + 1, checksum([*ids, 1]))
        start += len(ids) + 1


def test_token_store_of_no_documents(spark, tmp_path):
    token_store.write_token_store(table(spark, []), str(tmp_path), token_ids.default_tokenizer(), end_id=1)
    assert token_store.token_digest(spark, str(tmp_path)).count() == 0


def test_packing_places_every_id_once_and_keeps_the_mixture(spark, expected):
    docs = table(spark, odd_texts())
    rows = packing.pack(docs.union(docs.where("doc_id = 8")), token_ids.default_tokenizer(), end_id=2, size=256, with_ids=True).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert checksum(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        sequences[r["sequence_id"]].append(r)
        pieces[r["doc_id"]].append(r)
    for i, ids in enumerate(expected):
        got = sorted(pieces[i], key=lambda r: r["start"])
        times = 2 if i == 8 else 1
        assert sum(r["length"] for r in got) == times * (len(ids) + 1)
        if times == 1:
            assert [x for r in got for x in r["ids"]] == [*ids, 2]
    shares = []
    for number, members in sequences.items():
        end = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end == 256 or end & (end - 1) == 0
        if end == 256:
            shares.append([sum(r["length"] for r in members if r["source"] == s) for s in (None, "s0", "s1", "s2")])
    assert (np.ptp(np.array(shares), axis=0) <= 4).all()


def test_packing_no_documents(spark):
    assert packing.pack(table(spark, []), token_ids.default_tokenizer(), end_id=2).count() == 0


def test_token_counts_equal_a_unigram_tokenizer(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = token_counts.ranked_pieces(model_file)
    tokenizer = Tokenizer(models.Unigram([*pieces, ("\0", pieces[-1][1])], unk_id=len(pieces)))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    counts = dict(token_counts.count_tokens(table(spark, odd_texts()), model_file).collect())
    assert counts == {i: len(tokenizer.encode(t or "").ids) for i, t in enumerate(odd_texts())}


def test_equal_scores_keep_the_earliest_start():
    counter = token_counts.UnigramCounter([("a", -1.0), ("b", -1.0), ("ab", -2.0), ("abab", -4.0)])
    assert counter.count_word("ab") == 1
    assert counter.count_word("abab") == 1
    assert counter.count_word("xxab") == 2
