"""Ingest: directory scans, ids, rejects, idempotent appends and the run report.

All mail files here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from mailyard import schemas
from mailyard.session import fresh_folder
from mailyard.sources.tables import table_path
from mailyard.store import TableStore

GOOD = b"From: a@x.example\nTo: b@x.example,\nDate: Mon, 14 May 2001 16:39:00 -0700\nSubject: hi\n\nHello there!"
NO_DATE = b"From: c@x.example\nSubject: undated\n\nHi"
NO_FROM = b"To: b@x.example\nSubject: lost\n\nbody"
NO_HEADERS = b"just some text\nwithout headers"


def _tree(files: dict[str, bytes]) -> str:
    root = tempfile.mkdtemp(prefix="maildir-test-")
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return root


def test_store_keeps_previous_table_when_a_write_stops(spark):
    store = TableStore(spark, fresh_folder(spark, "store-test"))
    store.overwrite("language", spark.createDataFrame([(1, "en")], schemas.LANGUAGE))
    broken = f"{store.table_path('language')}/00000099-base-0badc0de"
    spark.createDataFrame([(2, "fr")], schemas.LANGUAGE).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert [tuple(r) for r in store.read("language").collect()] == [(1, "en")]
    store.append("language", spark.createDataFrame([(3, "de")], schemas.LANGUAGE), tag="abc1")
    store.append("language", spark.createDataFrame([(3, "de")], schemas.LANGUAGE), tag="abc1")
    assert sorted(tuple(r) for r in store.read("language").collect()) == [(1, "en"), (3, "de")]


def test_store_root_may_contain_glob_characters(spark):
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="store-test-"), "store [1]"))
    store.append("language", spark.createDataFrame([(1, "en")], schemas.LANGUAGE))
    assert [tuple(r) for r in store.read("language").collect()] == [(1, "en")]
