"""What SQL users work with: functions, and tables bucketed by message id."""

from __future__ import annotations
from mailyard.plans import tables, views
from mailyard.session import fresh_folder

# Header values and texts made up for the test.
VALUES = [
    "Mon, 14 May 2001 16:39:00 -0700 (PDT)", "14 May 99 16:39 EST", "sat, 26 MAY 2049 23:10:59 +0130", "14 May 50 1:02 z",
    "2001-05-14 16:39", "2001-05-14 16:39:07", "31 Feb 2001 10:00", "1 Jan 2001 24:00", "1 Jan 2001 10:00:60", "1 Foo 2001 10:00",
    "2001-13-01 10:00", None, "", "Ann <ANN@x.test>, \t'Bo' <b@x.test> ,c@x.test", "<>", "a ", "x/maildir/a%20b+c/1.", "maildir/%zz/1",
]


def test_published_tables_join_without_moving_messages(spark, odd):
    store = views.analysed_store(spark, odd)
    folder = fresh_folder(spark, "published-test")
    tables.publish_tables(store, folder, "published_test", 4)
    joined = tables.publish_tables(store, folder, "published_test", 4)
    expected = views.enriched_from_store(store, view=None)
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, expected.collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        again = views.enriched(*(spark.table(f"published_test.{name}") for name in tables.PUBLISHED))
        plan = again._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
