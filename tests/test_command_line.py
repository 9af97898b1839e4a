"""Each job runs alone from its command line against one store folder.

The mail files here are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from mailyard.__main__ import main
from mailyard.session import fresh_folder
from mailyard.store import TableStore

MESSAGES = {
    "u1/inbox/1.": b"From: a@x.example\nTo: b@x.example\nDate: Mon, 14 May 2001 16:39:00 -0700\nSubject: hi\n\n"
                   b"The quick brown fox and the meeting tomorrow about the price of gas.\n",
    "u1/_sent/2.": "From: c@x.example\nSubject: bonjour\n\nBonjour, la réunion de demain est annulée.\n".encode(),
    "u1/inbox/3.": b"To: nobody@x.example\n\nno sender\n",
}


def test_jobs_share_one_store(spark, data_root):
    root = tempfile.mkdtemp(prefix="cli-maildir-")
    for rel, data in MESSAGES.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    small = os.path.join(data_root, "sf0.01")
    store_root = fresh_folder(spark, "cli-store")
    main(["ingest", "--mail-dir", root, "--store", store_root])
    main(["ingest", "--mail-dir", root, "--store", store_root])
    main(["language", "--store", store_root, "--training", os.path.join(small, "documents.parquet")])
    main(["entities", "--store", store_root, "--tagger-output", os.path.join(small, "ner_output.parquet")])
    model_dir = fresh_folder(spark, "cli-model")
    main(["spam", "train", "--training-listing", os.path.join(small, "training_mail.parquet"), "--model-dir", model_dir])
    main(["spam", "score", "--store", store_root, "--model-dir", model_dir])
    store = TableStore(spark, store_root)
    assert store.read("emails").count() == 2 and store.read("rejects").count() == 1
    assert store.read("language").count() == 2 and store.read("is_spam").count() == 2
    assert store.read("entities").count() > 0


def test_compact_keeps_rows_and_leaves_one_segment(spark):
    from mailyard import schemas

    store = TableStore(spark, fresh_folder(spark, "cli-compact"))
    for i in range(3):
        store.append("language", spark.createDataFrame([(i, "en")], schemas.LANGUAGE))
    main(["compact", "--store", store.root, "--table", "language", "--files", "1"])
    assert sorted(r.id for r in store.read("language").collect()) == [0, 1, 2]
    assert len(store.paths("language")) == 1


def test_stream_command_processes_landed_scores(spark, data_root):
    from mailyard import schemas
    from mailyard.sources.tables import read_table
    from mailyard.store import conform

    small = os.path.join(data_root, "sf0.01")
    landing = fresh_folder(spark, "cli-landing")
    conform(read_table(spark, small, "spam_scores"), schemas.SPAM_SCORES).repartition(2).write.parquet(landing)
    store_root = fresh_folder(spark, "cli-stream-store")
    main(["stream", "spam-flags", "--landing", landing, "--store", store_root,
          "--checkpoint", fresh_folder(spark, "cli-ck"), "--available-now"])
    assert TableStore(spark, store_root).read("is_spam").count() == read_table(spark, small, "spam_scores").count()
