"""Column functions: dates, recipients, cleaning, prefixes, addresses and paths."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailyard.functions import (
    body_prefix,
    clean_text,
    domain_of,
    mailbox_of,
    reduce_address,
    split_recipients,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_split_recipients_keeps_empty_items_and_nulls(spark):
    cases = [("a@x,\r\n\tb@x,", ["a@x", "b@x", ""]), ("", [""]), (None, None),
             ('"Doe, J" <j@x>, b@x', ['"Doe', 'J" <j@x>', "b@x"]), ("A@X , a@x", ["A@X", "a@x"])]
    rows = spark.createDataFrame([(c,) for c, _ in cases], "v string").select(split_recipients("v").alias("r")).collect()
    assert [r.r for r in rows] == [e for _, e in cases]


def test_clean_text_is_ascii_word_only(spark):
    assert _one(spark, clean_text, "¡Café, a_b 東京!") == " Caf a_b "
    assert _one(spark, clean_text, "") == ""
    assert _one(spark, clean_text, None) is None


@settings(max_examples=30, deadline=None)
@given(st.text(max_size=60))
def test_clean_text_is_idempotent_and_closed(spark, text):
    once = _one(spark, clean_text, text)
    assert _one(spark, clean_text, once) == once
    assert all(c.isascii() and (c.isalnum() or c in "_ ") for c in once)
    assert "  " not in once


def test_body_prefix_counts_code_points(spark):
    long = "é" * 3000 + "😀" * 2000
    prefix = _one(spark, body_prefix, long)
    assert len(prefix) == 4097 and prefix == long[:4097]
    assert _one(spark, body_prefix, "short") == "short"
    assert _one(spark, body_prefix, None) is None


def test_address_reduction_and_domains(spark):
    assert _one(spark, reduce_address, " Jane Doe <Jane.Doe@X.example> ") == "jane.doe@x.example"
    assert _one(spark, reduce_address, "<a@x> and <B@Y>") == "b@y"
    assert _one(spark, reduce_address, "  Plain@Example.ORG\t") == "plain@example.org"
    assert _one(spark, reduce_address, "x> <y") == "x> <y"
    assert _one(spark, domain_of, "a@b@Corp.Example") == "corp.example"
    assert _one(spark, domain_of, "nobody") is None


def test_mailbox_is_percent_decoded_without_plus_rule(spark):
    path = "file:/srv/store/maildir/r%C3%A9sum+%20x/inbox/1."
    assert _one(spark, mailbox_of, path) == "résum+ x"
    assert _one(spark, mailbox_of, "/no/such/layout") is None


def test_month_and_hour_are_utc_in_any_session_zone(spark):
    from mailyard.functions import hour_of, month_of

    df = spark.createDataFrame([(986081400000000,)], "m long").select(F.timestamp_micros("m").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for tz in ["UTC", "Asia/Kolkata", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = df.select(F.unix_micros(month_of("t")).alias("m"), F.unix_micros(hour_of("t")).alias("h")).first()
            seen.add((r.m, r.h))
        assert seen == {(983404800000000, 986079600000000)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_quote_aware_split_keeps_quoted_names_whole(spark):
    df = spark.createDataFrame([('"Doe, J" <j@x>, b@x',), ('a@x,,"x, y, z" <q@x>',)], "v string")
    rows = df.select(split_recipients("v", quote_aware=True).alias("r")).collect()
    assert [r.r for r in rows] == [['"Doe, J" <j@x>', "b@x"], ["a@x", "", '"x, y, z" <q@x>']]
