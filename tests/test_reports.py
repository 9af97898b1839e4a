"""Store reports whose results cannot be stated in SQL exactly: estimates and ids."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mailyard.functions import mailbox_of, recipients_of
from mailyard.plans import reports
from mailyard.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_distinct_correspondents_within_ten_percent(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    est = {r.mailbox: (r.messages, r.addresses) for r in reports.approx_distinct_correspondents(spark, source).collect()}
    emails = reports.with_sender(read_table(spark, source, "emails"))
    sender = F.when(F.col("sender") != "", F.array("sender")).otherwise(F.array().cast("array<string>"))
    exact_rows = (
        emails.select(mailbox_of("filepath").alias("mailbox"),
                      F.concat(sender, recipients_of("to", "cc", "bcc")).alias("a"))
        .groupBy("mailbox")
        .agg(F.count(F.lit(1)).alias("messages"),
             F.size(F.array_distinct(F.flatten(F.collect_list("a")))).alias("addresses"))
        .collect()
    )
    assert len(exact_rows) == len(est)
    for r in exact_rows:
        messages, addresses = est[r.mailbox]
        assert messages == r.messages
        if r.addresses == 0:
            assert addresses == 0
        else:
            assert abs(addresses - r.addresses) <= 0.1 * r.addresses
