"""Entity mentions: flattening tagger output, the per-message pivot and the gazetteer tagger."""

from __future__ import annotations

import random

from mailyard.operators import tagger
from mailyard.operators.entities import flatten_annotations, person_org_pairs, pivot_mentions
from mailyard.operators.tagger import tag_bodies

NER = "id long, finished_ner_chunk array<string>, finished_ner_chunk_metadata array<struct<_1:string,_2:string>>"


def test_flatten_pads_the_shorter_list_and_skips_empty_rows(spark):
    rows = [
        (1, ["a", "b"], [("entity", "PER"), ("chunk", "0")]),
        (2, [], []),
        (3, None, None),
        (4, ["c"], [("entity", "ORG"), ("entity", "LOC")]),
        (1, ["a", "b"], [("entity", "PER"), ("chunk", "0")]),
    ]
    got = sorted(tuple(r) for r in flatten_annotations(spark.createDataFrame(rows, NER)).collect())
    assert got == [(1, 0, "a", "PER"), (1, 0, "a", "PER"), (1, 1, "b", None), (1, 1, "b", None),
                   (4, 0, "c", "ORG"), (4, 1, None, "LOC")]


def test_pivot_keeps_duplicates_and_gives_empty_lists(spark):
    mentions = spark.createDataFrame(
        [(1, 0, "Ann", "PER"), (1, 1, "Ann", "PER"), (2, 0, "X", "MISC"), (3, 0, None, "ORG"), (3, 1, "Oslo", "LOC")],
        "id long, pos int, finished_ner_chunk string, entity_type string")
    got = {r.id: (r.loc, r.org, r.per) for r in pivot_mentions(mentions).collect()}
    assert got == {1: ([], [], ["Ann", "Ann"]), 2: ([], [], []), 3: (["Oslo"], [], [])}


def test_tagger_prefers_leftmost_then_longest(spark):
    gaz = spark.createDataFrame(
        [("Lena York", "PER", 2), ("New York Gas", "ORG", 3), ("New York", "LOC", 2), ("York", "LOC", 1)],
        "phrase string, entity_type string, n int")
    texts = spark.createDataFrame([(1, "Lena York at New York Gas in York"), (2, "nothing here"), (3, None)],
                                  "id long, text string")
    got = [(r.finished_ner_chunk, r.entity_type) for r in tag_bodies(texts, gaz).orderBy("id", "pos").collect()]
    assert got == [("Lena York", "PER"), ("New York Gas", "ORG"), ("York", "LOC")]


def test_pairs_need_two_messages(spark):
    mentions = spark.createDataFrame(
        [(1, "Ann", "PER"), (1, "Acme", "ORG"), (2, "Ann", "PER"), (2, "Acme", "ORG"), (2, "Acme", "ORG"),
         (3, "Bob", "PER"), (3, "Acme", "ORG")],
        "id long, finished_ner_chunk string, entity_type string")
    got = [tuple(r) for r in person_org_pairs(mentions).collect()]
    assert got == [("Ann", "Acme", 2)]


def test_a_user_tagger_runs_in_batches_and_flattens(spark):
    import pandas as pd

    from mailyard.operators.tagger import tag_with

    def capitalised_words(batch: pd.DataFrame) -> pd.DataFrame:
        chunks = [[w for w in (t or "").split() if w[:1].isupper()] for t in batch["text"]]
        meta = [[{"_1": "entity", "_2": "PER"} for _ in c] for c in chunks]
        return pd.DataFrame({"id": batch["id"], "finished_ner_chunk": chunks, "finished_ner_chunk_metadata": meta})

    texts = spark.createDataFrame([(1, "hello Ann and Bob"), (2, None)], "id long, text string")
    got = [(r.id, r.pos, r.finished_ner_chunk) for r in flatten_annotations(tag_with(texts, capitalised_words))
           .orderBy("id", "pos").collect()]
    assert got == [(1, 0, "Ann"), (1, 1, "Bob")]


def test_names_equal_a_search_at_every_token(spark, monkeypatch):
    rng = random.Random(3)
    words = ["Ann", "of", "New", "York", "Gas", "the"]
    names = {" ".join(rng.choices(words, k=rng.randint(1, 5))): rng.choice(["PER", "ORG", "LOC"]) for _ in range(40)}
    texts = [" ".join(rng.choices([*words, "x", "y", "z"], k=rng.randint(0, 60))) for _ in range(50)] + [None, "", "  \n", " Ann,\tAnn "]
    expected = []
    for i, text in enumerate(texts):
        tokens, at, pos = (text or "").replace(",", " ").split(), 0, 0
        while at < len(tokens):
            size = next((n for n in range(5, 0, -1) if len(tokens) >= at + n and " ".join(tokens[at:at + n]) in names), 0)
            if size:
                phrase = " ".join(tokens[at:at + size])
                expected.append((i, pos, phrase, names[phrase]))
                pos += 1
            at += size or 1
    gazetteer = spark.createDataFrame([*names.items(), (None, "PER"), ("", "PER"), ("z", None)], "phrase string, entity_type string")
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for most in (tagger.NAMES_PER_TRIE, 7):  # one trie, then several
        monkeypatch.setattr(tagger, "NAMES_PER_TRIE", most)
        found = tag_bodies(rows, gazetteer)
        assert sorted(tuple(r) for r in found.collect()) == expected
    assert tag_bodies(rows, gazetteer.limit(0)).count() == tag_bodies(rows.limit(0), gazetteer).count() == 0


def test_names_may_begin_with_any_character(spark):
    names = ["3M", "eBay", "Acme Corp of Ohio", "Acme"]
    mentions = spark.createDataFrame([(n, "ORG") for n in names], "finished_ner_chunk string, entity_type string")
    texts = spark.createDataFrame([(1, "sold by eBay and 3M to Acme Corp of Ohio and Acme")], "id long, text string")
    found = tagger.tag_bodies(texts, tagger.gazetteer_from_mentions(mentions)).orderBy("pos").collect()
    assert [r["finished_ner_chunk"] for r in found] == ["eBay", "3M", "Acme Corp of Ohio", "Acme"]
