"""The store as tables of the session's catalog, for analyses in SQL.

``publish_tables`` writes ``emails`` and its analyses as tables bucketed and sorted by message id, so
joining them on ``id`` moves no rows. Each run writes new tables and then switches the views
``emails``, ``language``, ``is_spam``, ``entities`` and ``enriched`` of a database to them; queries
that are still running finish on the earlier tables, which stay until an operator drops them.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..functions.sql import register_functions
from ..operators.parse import distinct_mail_files
from ..session import build_session, fresh_folder
from ..sources.tables import mail_file_listing
from ..store import TableStore
from .views import analysed_store, enriched

PUBLISHED = ("emails", "language", "is_spam", "entities")


def publish_tables(store: TableStore, folder: str, database: str = "mail", buckets: int = 64) -> DataFrame:
    """Write the store's tables below ``folder``, bucketed by id, and return the combined view of them.

    Choose ``buckets`` so that one bucket of ``emails`` fits a task, about 200 MB to 1 GB.
    """
    spark, run = store.spark, uuid.uuid4().hex[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in PUBLISHED:
        # One file for each bucket, instead of one for each bucket and task.
        rows = store.read(name).repartition(buckets, "id")
        (rows.write.bucketBy(buckets, "id").sortBy("id").option("path", f"{folder}/{name}_{run}")
         .saveAsTable(f"{database}.{name}_{run}"))
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {database}.{name}_{run}")
    return enriched(*(spark.table(f"{database}.{name}") for name in PUBLISHED))


def published_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined view of the folder's tables, joined from tables bucketed by message id."""
    return publish_tables(analysed_store(spark, source_dir), fresh_folder(spark, "published"))


#: One row per file of the view ``mail_files``, typed like the store's messages.
TYPED_MESSAGES = """
SELECT f.path AS filepath, mail_date(m.date) AS date, m.`from`, mail_address(m.`from`) AS sender,
       mail_recipients(m.`to`) AS `to`, m.subject, mail_text(m.body) AS body, mailbox(f.path) AS mailbox
FROM mail_files f, LATERAL mail_message(f.content) m
"""


def messages_in_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw files parsed and typed by a query in SQL alone."""
    register_functions(spark)
    distinct_mail_files(mail_file_listing(spark, source_dir)).createOrReplaceTempView("mail_files")
    return spark.sql(TYPED_MESSAGES)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Publish a store as bucketed tables of the session's catalog.")
    ap.add_argument("--store", required=True)
    ap.add_argument("--folder", required=True, help="shared folder for the tables' files")
    ap.add_argument("--database", default="mail")
    ap.add_argument("--buckets", type=int, default=64)
    args = ap.parse_args(argv)
    spark = build_session("mailyard-publish")
    publish_tables(TableStore(spark, args.store), args.folder, args.database, args.buckets)


if __name__ == "__main__":
    main()
