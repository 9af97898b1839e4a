"""Jobs that repair, extend and rank a store: conversations, ranks, repairs, own taggers, databases."""

from __future__ import annotations

import email
import email.policy
import re
from collections import Counter, defaultdict
from email.utils import parsedate_to_datetime

import pytest

from mailyard import schemas
from mailyard.operators.graph import components, link_rank
from mailyard.operators.tagger import capitalised_names
from mailyard.plans import conversations, correspondents, entities, language, new_mail, repair, reports
from mailyard.sources.tables import mail_file_listing, read_table
from mailyard.store import TableStore


def mail(headers: dict[str, str], body: str = "made up for the test") -> bytes:
    return ("".join(f"{k}: {v}\n" for k, v in headers.items()) + "\n" + body).encode()


def threads_of(spark, messages: dict[str, bytes]) -> dict[str, tuple]:
    files = spark.createDataFrame([(p, bytearray(c)) for p, c in messages.items()], "path string, content binary")
    return {r.filepath: (r.thread, r.messages) for r in conversations.reconstruct_threads(files).collect()}


def test_threads_follow_ids_and_quotes_but_not_subjects(spark):
    quote = "\n  -----Original Message-----  \nFrom:\tAnn <ANN@x.test>\nSent: Mon, 1 Jan 2001 10:00:00 +0000\nTo: b\n"
    sent = {"From": "ann@x.test", "Date": "Mon, 1 Jan 2001 12:00:00 +0200", "Subject": "plan"}
    found = threads_of(spark, {
        "a": mail(sent), "b": mail({"From": "bo@x.test"}, quote), "c": mail({"From": "cy@x.test"}, "hi" + quote),
        "d": mail({"From": "d@x.test", "Message-ID": "<1>", "Subject": "plan"}),
        "e": mail({"From": "e@x.test", "References": "<0> <1>"}), "f": mail({"From": "f@x.test", "In-Reply-To": "<0>"}),
        "g": b"no header here", "h": mail({"From": "h@x.test", "Message-ID": "<>"}),
        "i": mail({"From": "i@x.test", "Message-ID": "<>"}),
        # Sent at one instant by one person, which nobody quotes.
        "j": mail({"From": "j@x.test", "Date": sent["Date"]}), "k": mail({"From": "j@x.test", "Date": sent["Date"]}),
    })
    assert found == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 3), "e": ("d", 3), "f": ("d", 3),
                     **{x: (x, 1) for x in "ghijk"}}


def _plain_threads(listing) -> dict[str, str]:
    """Conversations by union-find over the same clues, read with Python's mail parser."""
    holders, own, parent = defaultdict(set), {}, {}
    for path, content in {r.path: bytes(r.content) for r in listing.collect() if r.length}.items():
        parent[path] = path
        msg = email.message_from_bytes(content, policy=email.policy.default)
        for name in ("Message-ID", "In-Reply-To", "References"):
            for found in re.findall("<([^>]+)>", str((msg.get_all(name) or [""])[-1])):
                holders[found].add(path)

        def key(sender, date):
            address = re.findall("<([^<>]*)>", sender)
            return (address[-1] if address else sender).strip().lower(), parsedate_to_datetime(date.strip())

        if msg["From"] and msg["Date"]:
            try:
                own[path] = key(str(msg["From"]), str(msg["Date"]))
            except ValueError:
                pass
        part = msg.get_body(("plain",))
        lines = [line.strip() for line in (part.get_content() if part else "").split("\n")]
        for i, line in enumerate(lines[:-2]):
            if line == "-----Original Message-----" and lines[i + 1][:5] == "From:" and lines[i + 2][:5] == "Sent:":
                try:
                    holders[key(lines[i + 1][5:], lines[i + 2][5:])].add(path)
                except ValueError:
                    pass
    for path, sent in own.items():
        if sent in holders:
            holders[sent].add(path)

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for paths in holders.values():
        for p in paths:
            low, high = sorted((top(p), top(min(paths))))
            parent[high] = low
    return {p: top(p) for p in parent}


def test_threads_of_a_mail_archive_equal_union_find(spark, small):
    found = {r.filepath: r.thread for r in conversations.thread_reconstruction(spark, small).collect()}
    assert found == _plain_threads(mail_file_listing(spark, small, "reply_mail"))


def test_components_and_rank_of_small_graphs(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (7, 9), (9, 7), (5, 5)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 9: 7}
    none = spark.createDataFrame([], "source string, target string, weight long")
    assert link_rank(spark.createDataFrame([], "node string"), none).count() == 0
    alone = link_rank(spark.createDataFrame([("x",), ("y",)], "node string"), none).collect()
    assert [r.score for r in alone] == [0.5, 0.5]


def test_rank_solves_its_equation(spark, small):
    edges = [tuple(r) for r in reports.correspondence_edges(spark, small).collect()]
    ranked = {r.address: r for r in correspondents.correspondent_rank(spark, small).collect()}
    out = Counter()
    for sender, recipient, n in edges:
        out[sender] += n * (sender != recipient)
    lost = sum(r.score for a, r in ranked.items() if not out[a])
    expected = dict.fromkeys(ranked, 0.15 / len(ranked) + 0.85 * lost / len(ranked))
    for sender, recipient, n in edges:
        if sender != recipient:
            expected[recipient] += 0.85 * ranked[sender].score * n / out[sender]
    assert {a for s, r, _ in edges for a in (s, r)} == set(ranked)
    assert all(r.score == pytest.approx(expected[a], rel=1e-3) for a, r in ranked.items())
    assert sum(r.score for r in ranked.values()) == pytest.approx(1)


def test_repair_keeps_one_load_with_its_analyses(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    rows = [(1, "a"), (2, "a"), (3, "a"), (4, "b")]
    store.append("emails", spark.createDataFrame([(i, None, "x", None, None, None, None, None, p, None, None) for i, p in rows],
                                                 schemas.EMAILS))
    store.append("is_spam", spark.createDataFrame([(2, True), (3, False), (9, True)], schemas.IS_SPAM))
    store.append("entities", spark.createDataFrame([(3, ["L"], [], [])], schemas.ENTITIES))
    store.append("language", spark.createDataFrame([(1, "en"), (2, "en")], schemas.LANGUAGE))
    assert sorted(map(tuple, repair.repair(store).collect())) == [(1, "a", 3, True, ["L"], [], []), (4, "b", 1, None, None, None, None)]
    assert sorted(map(tuple, repair.repair(store).collect())) == [(1, "a", 1, True, ["L"], [], []), (4, "b", 1, None, None, None, None)]
    assert [r.id for r in store.read("language").collect()] == [1]
    # A load that was tagged without result counts as analysed.
    tagged = spark.createDataFrame([(1, [], [])], schemas.NER_OUTPUT)
    assert all(r.loc is None for r in repair.repair(store, tagged).collect())


def test_repair_of_tables(spark, odd):
    rows = repair.repair_store(spark, odd).collect()
    loads = Counter(r.filepath for r in read_table(spark, odd, "emails").collect())
    assert {r.filepath: r.loads for r in rows} == loads and len({r.id for r in rows}) == len(rows)


def test_own_tagger(spark, odd):
    assert capitalised_names("Ann Lee met  Big Oil Company in New York City Hall and Bo") == [
        ("Ann Lee", "PER"), ("Big Oil Company", "ORG"), ("New York City Hall", "LOC")]
    expected = {r.id for r in read_table(spark, odd, "emails").collect() if capitalised_names(r.body or "")}
    assert {r.id for r in entities.tag_with_own_model(spark, odd).collect()} == expected


def test_detector_reads_texts_as_written_and_as_stored(spark, data_root):
    recall = {r.lang: r for r in language.train_language_detector(spark, f"{data_root}/sf0.01").collect()}
    assert all(r.recall_written >= 0.9 for r in recall.values())
    assert all(r.recall_stored >= 0.9 for lang, r in recall.items() if lang != "ja")


def test_new_mail_is_analysed_once_and_stopped_runs_are_completed(spark, small, tmp_path, monkeypatch):
    listing = mail_file_listing(spark, small)
    model = language.language_model_of_tables(spark, small)
    spam, _ = new_mail.spam_model_of_tables(spark, small)
    names = spark.createDataFrame([("the", 1, "ORG")], "phrase string, n int, entity_type string")
    store = TableStore(spark, str(tmp_path / "store"))

    def run():
        return new_mail.ingest_and_analyse(spark, listing, store, model, spam, names)

    with monkeypatch.context() as stopped:
        stopped.setattr(new_mail, "spam_flags_of", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    stored = store.read("emails").count()
    first = run().collect()
    assert stored == len(first) > 0 and all(r.language and (r.is_spam is None) == (r.body is None) for r in first)
    before = {t: store.read(t).count() for t in ("emails", "language", "is_spam", "entities")}
    assert run().count() == 0 and before == {t: store.read(t).count() for t in before}
    assert before["language"] == before["is_spam"] == stored
