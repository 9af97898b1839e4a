"""Rebuild conversations from reply headers and quoted message headers.

Messages belong together when they name the same message id, quote the same message, or one
quotes the other. A quoted message is known by its sender and instant, which mail clients
write above the quoted text, so replies to a lost message still meet. Subjects play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_mail_date, reduce_address
from ..operators.graph import components
from ..operators.parse import distinct_mail_files, last_header, with_parsed
from ..session import staged
from ..sources.tables import mail_file_listing

ID_HEADERS = ("message-id", "in-reply-to", "references")

# The line that opens a quoted message, with the From and Sent lines directly below it.
QUOTED_HEADERS = (r"(?dmU)^[^\S\n]*-----Original Message-----[^\S\n]*\n"
                  r"[^\S\n]*From:([^\n]*)\n[^\S\n]*Sent:([^\n]*)")


def _message_ids(headers: Column) -> Column:
    named = [F.regexp_extract_all(F.coalesce(last_header(headers, name), F.lit("")), F.lit("<([^>]+)>"), F.lit(1))
             for name in ID_HEADERS]
    return F.array_distinct(F.concat(*named))


def _sent_by_at(sender: Column, instant: Column) -> Column:
    """A key for one message by its sender and instant; null unless both are known."""
    return F.when(sender != "", F.concat(F.lit("sent "), F.unix_micros(instant).cast("string"), F.lit(" "), sender))


def reconstruct_threads(files: DataFrame) -> DataFrame:
    """(filepath, thread, messages, first_date) of every file (path, content).

    ``thread`` is the smallest path of the conversation. A message without links, also one
    that cannot be parsed, is a conversation of its own.
    """
    headers = F.col("msg.headers")
    body = F.coalesce(F.col("msg.body"), F.lit(""))
    messages = staged(with_parsed(files).select(
        F.col("path").alias("filepath"),
        reduce_address(last_header(headers, "from")).alias("sender"),
        last_header(headers, "date").alias("date_header"),
        _message_ids(headers).alias("ids"),
        F.arrays_zip(F.regexp_extract_all(body, F.lit(QUOTED_HEADERS), F.lit(1)).alias("sender"),
                     F.regexp_extract_all(body, F.lit(QUOTED_HEADERS), F.lit(2)).alias("sent")).alias("quoted"),
    ), "messages").withColumn("date", parse_mail_date("date_header"))

    ids = messages.select("filepath", F.explode("ids").alias("id")).select(
        "filepath", F.concat(F.lit("id "), "id").alias("clue"))
    quotes = messages.select("filepath", F.inline("quoted").alias("by", "sent")).select(
        "filepath", _sent_by_at(reduce_address("by"), parse_mail_date(F.trim("sent"))).alias("clue"))
    own = messages.select("filepath", _sent_by_at(F.col("sender"), F.col("date")).alias("clue"))
    # Two messages sent at one instant by one person are linked only through a quote of them.
    clues = ids.union(quotes).union(own.join(quotes.select("clue"), "clue", "left_semi").select("filepath", "clue")) \
        .where(F.col("clue").isNotNull())
    first = clues.groupBy("clue").agg(F.min("filepath").alias("b"))
    found = components(clues.join(first, "clue").select(F.col("filepath").alias("a"), "b"))

    placed = messages.join(found, F.col("filepath") == F.col("node"), "left").select(
        "filepath", "date", F.coalesce("component", "filepath").alias("thread"))
    totals = placed.groupBy("thread").agg(F.count("*").alias("messages"), F.min("date").alias("first_date"))
    return placed.join(totals, "thread").select("filepath", "thread", "messages", "first_date")


def thread_reconstruction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The conversations of the folder's ``reply_mail`` listing."""
    listing = mail_file_listing(spark, source_dir, "reply_mail")
    return reconstruct_threads(distinct_mail_files(listing).select("path", "content"))
