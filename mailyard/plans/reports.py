"""Reports over the message store: senders, recipients, mailboxes, domains and integrity.

All are aggregations whose partial (map-side) step runs before the shuffle, so a hot
sender, mailbox or domain only costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import domain_of, mailbox_of, month_of, recipients_of, reduce_address, sender_of, trim_space
from ..operators.spam import flag_per_message, flags_from_scores
from ..sources.tables import read_table

RECIPIENT_FIELDS = ("to", "cc", "bcc")


def _emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "emails")


def ranked_top(df: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` keeps the top ``k`` of each partition before one small merge, so
    no single task sorts the whole input; the rank is numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_sender(emails: DataFrame) -> DataFrame:
    return emails.withColumn("sender", sender_of("from"))


def rank_senders(emails: DataFrame, k: int = 100) -> DataFrame:
    """Senders by messages sent, with first and last send dates; ranks 1 to ``k``."""
    counts = (
        with_sender(emails).filter(F.col("sender") != "")
        .groupBy("sender")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )
    return ranked_top(counts, k, F.desc("messages"), F.asc("sender")) \
        .select("rank", "sender", "messages", "first_date", "last_date")


def top_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 senders with most stored messages."""
    return rank_senders(_emails(spark, source_dir), 100)


def find_by_sender(emails: DataFrame, sender: str) -> DataFrame:
    """Messages whose reduced sender equals ``sender`` trimmed and lower-cased."""
    wanted = F.lower(trim_space(F.lit(sender)))
    return (
        with_sender(emails).filter(F.col("sender") == wanted)
        .select("id", "date", "from", "subject", "filepath")
    )


def sender_lookup(spark: SparkSession, source_dir: str, sender: str | None = None) -> DataFrame:
    """Messages sent by ``sender`` (default: the most frequent sender)."""
    emails = _emails(spark, source_dir)
    if sender is None:
        top = rank_senders(emails, 1).collect()
        sender = top[0]["sender"] if top else ""
    return find_by_sender(emails, sender)


def find_by_recipient(emails: DataFrame, recipient: str) -> DataFrame:
    """Messages with ``recipient`` among their reduced To, Cc or Bcc items; ``fields`` names
    the lists holding it."""
    wanted = F.lower(trim_space(F.lit(recipient)))

    def holds(c: str):
        return F.coalesce(F.exists(F.col(c), lambda x: reduce_address(x) == wanted), F.lit(False))

    names = F.array_compact(F.array(*[F.when(holds(c), F.lit(c)) for c in sorted(RECIPIENT_FIELDS)]))
    return (
        emails.select("id", "date", "from", "subject", names.alias("fields"))
        .filter(F.size("fields") > 0)
    )


def most_frequent_recipient(emails: DataFrame) -> str | None:
    counts = (
        emails.select(F.explode(recipients_of(*RECIPIENT_FIELDS)).alias("r"))
        .groupBy("r").count()
        .orderBy(F.desc("count"), F.asc("r"))
        .limit(1)
        .collect()
    )
    return counts[0]["r"] if counts else None


def recipient_lookup(spark: SparkSession, source_dir: str, recipient: str | None = None) -> DataFrame:
    """Messages addressed to ``recipient`` (default: the most frequent recipient)."""
    emails = _emails(spark, source_dir)
    if recipient is None:
        recipient = most_frequent_recipient(emails) or ""
    return find_by_recipient(emails, recipient)


def mailbox_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and distinct non-empty senders per mailbox and sent month."""
    df = with_sender(_emails(spark, source_dir))
    return df.groupBy(mailbox_of("filepath").alias("mailbox"), month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct(F.when(F.col("sender") != "", F.col("sender"))).alias("distinct_senders"),
    )


def correspondence_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per (sender, recipient) address pair."""
    df = with_sender(_emails(spark, source_dir)).filter(F.col("sender") != "")
    return (
        df.select("sender", F.explode(recipients_of(*RECIPIENT_FIELDS)).alias("recipient"))
        .groupBy("sender", "recipient")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def sender_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, senders and date range per sender domain; empty or '@'-less senders share a
    null domain."""
    df = with_sender(_emails(spark, source_dir))
    return df.groupBy(domain_of(F.col("sender")).alias("domain")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("sender").alias("senders"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


# Registers of a distinct-count sketch, as a power of two; its relative error is about 1%.
SKETCH_BITS = 14


def approx_distinct_correspondents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mailbox: exact message count and an estimate of the distinct addresses involved.

    Every mailbox is counted with one HyperLogLog sketch, which is merged before the shuffle.
    Each row expands to its addresses, and the first expanded row of a message counts it.
    """
    df = with_sender(_emails(spark, source_dir))
    sender = F.when(F.col("sender") != "", F.array("sender")).otherwise(F.array().cast("array<string>"))
    addresses = F.array_distinct(F.concat(sender, recipients_of(*RECIPIENT_FIELDS)))
    exploded = df.select(mailbox_of("filepath").alias("mailbox"), F.posexplode_outer(addresses).alias("pos", "address"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("address", F.lit(SKETCH_BITS)))
    return exploded.groupBy("mailbox").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("messages"),
        F.coalesce(estimate, F.lit(0)).cast("double").alias("addresses"),
    )


def integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the store's rules, one row per rule, 0 when none."""
    emails = _emails(spark, source_dir)
    ner = read_table(spark, source_dir, "ner_output")
    scores = read_table(spark, source_dir, "spam_scores")
    ids = emails.select("id")

    def repeated(df: DataFrame, key: str, rule: str) -> DataFrame:
        return (
            df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
            .select(F.lit(rule).alias("rule"), F.col("violations").cast("long"))
        )

    def counted(df: DataFrame, rule: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(F.lit(rule).alias("rule"), "violations")

    blank_from = F.col("from").isNull() | (F.regexp_replace(F.col("from"), r"(?U)\s", "") == "")
    parts = [
        repeated(emails.select("id"), "id", "duplicate_id"),
        counted(emails.filter(blank_from), "empty_from"),
        repeated(emails.select("filepath"), "filepath", "duplicate_filepath"),
        counted(ner.select("id").join(ids, "id", "left_anti"), "orphan_entities"),
        counted(scores.select("id").join(ids, "id", "left_anti"), "orphan_spam"),
        repeated(scores.select("id"), "id", "repeated_spam_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pending_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored messages still lacking a spam score or tagger output."""
    emails = _emails(spark, source_dir).select("id")
    scored = read_table(spark, source_dir, "spam_scores").select(F.col("id").alias("_scored")).distinct()
    tagged = read_table(spark, source_dir, "ner_output").select(F.col("id").alias("_tagged")).distinct()
    return (
        emails.join(scored, emails["id"] == scored["_scored"], "left")
        .join(tagged, emails["id"] == tagged["_tagged"], "left")
        .select("id", F.col("_scored").isNull().alias("needs_spam"), F.col("_tagged").isNull().alias("needs_entities"))
        .filter(F.col("needs_spam") | F.col("needs_entities"))
    )


def mail_directory_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files, bytes, empty files and latest file time per mailbox and folder of a listing."""
    listing = read_table(spark, source_dir, "mail_files").select("path", "length", "modification_time")
    per_path = listing.groupBy("path").agg(F.max("length").alias("length"),
                                           F.max("modification_time").alias("modification_time"))
    rel = F.regexp_extract("path", r"maildir/(.*)$", 1)
    mailbox = F.substring_index(rel, "/", 1)
    inner = F.substr(rel, F.length(mailbox) + 2)
    folder = F.when(inner.contains("/"), F.regexp_extract(inner, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))
    return per_path.groupBy(mailbox.alias("mailbox"), folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.count_if(F.col("length") == 0).alias("empty_files"),
        F.max("modification_time").alias("last_modified"),
    )


def emails_with_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored messages with their combined spam flag (null when unscored)."""
    flags = flag_per_message(flags_from_scores(read_table(spark, source_dir, "spam_scores")))
    return _emails(spark, source_dir).join(flags, "id", "left")


def _spam_share(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("is_spam")).alias("flagged"),
    ).withColumn("ratio", (F.col("flagged") / F.col("messages")).cast("double"))


def spam_ratio_by_mailbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each mailbox's stored messages flagged as spam."""
    return _spam_share(emails_with_flags(spark, source_dir), mailbox_of("filepath").alias("mailbox")) \
        .select("mailbox", "messages", "flagged", "ratio")


def spam_ratio_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of stored messages flagged as spam."""
    return _spam_share(emails_with_flags(spark, source_dir), month_of("date").alias("month")) \
        .select("month", "messages", "flagged", "ratio")


def spam_senders(spark: SparkSession, source_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` senders with most flagged messages."""
    df = with_sender(emails_with_flags(spark, source_dir)).filter(F.col("sender") != "")
    shares = _spam_share(df, "sender").filter(F.col("flagged") > 0)
    return ranked_top(shares, k, F.desc("flagged"), F.asc("sender")) \
        .select("rank", "sender", "flagged", "messages", "ratio")


# Check SQL (DuckDB) over the tables as views: the tests compare these reports with it.

def _reduced(item: str) -> str:
    """SQL for an address item reduced to the text in its last <...>, trimmed, lower-cased."""
    return (
        f"lower(regexp_replace(CASE WHEN regexp_matches({item}, '<[^<]*>[^<]*$') "
        f"THEN regexp_extract({item}, '<([^<]*)>[^<]*$', 1) ELSE {item} END, '^\\s+|\\s+$', '', 'g'))"
    )


_SENDER_SQL = _reduced('"from"')
_RECIPIENTS_SQL = (
    "list_distinct(list_filter(list_transform(flatten([coalesce(\"to\", []), coalesce(cc, []), coalesce(bcc, [])]), "
    f"lambda x: {_reduced('x')}), lambda a: a <> ''))"
)
_MAILBOX_SQL = (
    "CASE WHEN regexp_matches(filepath, 'maildir/') "
    "THEN url_decode(regexp_extract(filepath, 'maildir/([^/]*)', 1)) END"
)
_FLAGS_SQL = """
flags AS (
  SELECT id, bool_or(CASE WHEN len(category) > 0 THEN coalesce(category[1].result = 'spam', false) END) AS is_spam
  FROM spam_scores GROUP BY id
)"""

TOP_SENDERS_SQL = f"""
WITH c AS (
  SELECT sender, count(*) AS messages, min(date) AS first_date, max(date) AS last_date
  FROM (SELECT {_SENDER_SQL} AS sender, date FROM emails) WHERE sender <> '' GROUP BY sender
)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, sender ASC) AS INTEGER) AS rank,
       sender, messages, first_date, last_date
FROM c ORDER BY rank LIMIT 100
"""

SENDER_LOOKUP_SQL = f"""
WITH s AS (SELECT *, {_SENDER_SQL} AS sender FROM emails),
top AS (SELECT sender FROM s WHERE sender <> '' GROUP BY sender ORDER BY count(*) DESC, sender ASC LIMIT 1)
SELECT id, date, "from", subject, filepath FROM s WHERE sender = (SELECT sender FROM top)
"""

RECIPIENT_LOOKUP_SQL = f"""
WITH e AS (SELECT *, {_RECIPIENTS_SQL} AS rcpts FROM emails),
top AS (
  SELECT r FROM (SELECT unnest(rcpts) AS r FROM e) GROUP BY r ORDER BY count(*) DESC, r ASC LIMIT 1
),
w AS (SELECT e.*, (SELECT r FROM top) AS wanted FROM e),
marked AS (
  SELECT id, date, "from", subject,
    list_filter([
      CASE WHEN coalesce(len(list_filter(bcc, lambda x: {_reduced('x')} = wanted)) > 0, false) THEN 'bcc' END,
      CASE WHEN coalesce(len(list_filter(cc, lambda x: {_reduced('x')} = wanted)) > 0, false) THEN 'cc' END,
      CASE WHEN coalesce(len(list_filter("to", lambda x: {_reduced('x')} = wanted)) > 0, false) THEN 'to' END
    ], lambda f: f IS NOT NULL) AS fields
  FROM w
)
SELECT * FROM marked WHERE len(fields) > 0
"""

MAILBOX_MONTHLY_VOLUME_SQL = f"""
SELECT {_MAILBOX_SQL} AS mailbox, date_trunc('month', date) AS month, count(*) AS messages,
       count(DISTINCT CASE WHEN sender <> '' THEN sender END) AS distinct_senders
FROM (SELECT *, {_SENDER_SQL} AS sender FROM emails)
GROUP BY 1, 2
"""

CORRESPONDENCE_EDGES_SQL = f"""
SELECT sender, recipient, count(*) AS messages FROM (
  SELECT sender, unnest(rcpts) AS recipient
  FROM (SELECT {_SENDER_SQL} AS sender, {_RECIPIENTS_SQL} AS rcpts FROM emails)
  WHERE sender <> ''
) GROUP BY sender, recipient
"""

SENDER_DOMAINS_SQL = f"""
SELECT CASE WHEN sender LIKE '%@%' THEN regexp_extract(sender, '@([^@]*)$', 1) END AS domain,
       count(*) AS messages, count(DISTINCT sender) AS senders,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT {_SENDER_SQL} AS sender, date FROM emails)
GROUP BY 1
"""

INTEGRITY_REPORT_SQL = """
SELECT 'duplicate_id' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
  FROM (SELECT count(*) AS n FROM emails GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'empty_from', count(*) FROM emails WHERE "from" IS NULL OR regexp_replace("from", '\\s', '', 'g') = ''
UNION ALL
SELECT 'duplicate_filepath', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM emails GROUP BY filepath HAVING count(*) > 1)
UNION ALL
SELECT 'orphan_entities', count(*) FROM ner_output n WHERE NOT EXISTS (SELECT 1 FROM emails e WHERE e.id = n.id)
UNION ALL
SELECT 'orphan_spam', count(*) FROM spam_scores s WHERE NOT EXISTS (SELECT 1 FROM emails e WHERE e.id = s.id)
UNION ALL
SELECT 'repeated_spam_id', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM spam_scores GROUP BY id HAVING count(*) > 1)
"""

PENDING_ANALYSIS_SQL = """
SELECT * FROM (
  SELECT e.id,
         NOT EXISTS (SELECT 1 FROM spam_scores s WHERE s.id = e.id) AS needs_spam,
         NOT EXISTS (SELECT 1 FROM ner_output n WHERE n.id = e.id) AS needs_entities
  FROM emails e
) WHERE needs_spam OR needs_entities
"""

MAIL_DIRECTORY_PROFILE_SQL = """
WITH p AS (
  SELECT path, max(length) AS length, max(modification_time) AS modification_time FROM mail_files GROUP BY path
), r AS (
  SELECT *, regexp_extract(path, 'maildir/(.*)$', 1) AS rel FROM p
), m AS (
  SELECT *, split_part(rel, '/', 1) AS mailbox, substr(rel, length(split_part(rel, '/', 1)) + 2) AS rest FROM r
)
SELECT mailbox, CASE WHEN contains(rest, '/') THEN regexp_extract(rest, '^(.*)/[^/]*$', 1) ELSE '' END AS folder,
       count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes, count(*) FILTER (WHERE length = 0) AS empty_files,
       max(modification_time) AS last_modified
FROM m GROUP BY 1, 2
"""

SPAM_RATIO_BY_MAILBOX_SQL = f"""
WITH {_FLAGS_SQL}
SELECT {_MAILBOX_SQL} AS mailbox, count(*) AS messages, count(*) FILTER (WHERE f.is_spam) AS flagged,
       CAST(count(*) FILTER (WHERE f.is_spam) AS DOUBLE) / count(*) AS ratio
FROM emails e LEFT JOIN flags f ON f.id = e.id GROUP BY 1
"""

SPAM_RATIO_BY_MONTH_SQL = f"""
WITH {_FLAGS_SQL}
SELECT date_trunc('month', e.date) AS month, count(*) AS messages, count(*) FILTER (WHERE f.is_spam) AS flagged,
       CAST(count(*) FILTER (WHERE f.is_spam) AS DOUBLE) / count(*) AS ratio
FROM emails e LEFT JOIN flags f ON f.id = e.id GROUP BY 1
"""

SPAM_SENDERS_SQL = f"""
WITH {_FLAGS_SQL},
s AS (
  SELECT {_SENDER_SQL} AS sender, count(*) AS messages, count(*) FILTER (WHERE f.is_spam) AS flagged
  FROM emails e LEFT JOIN flags f ON f.id = e.id GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, sender ASC) AS INTEGER) AS rank, sender, flagged, messages,
       CAST(flagged AS DOUBLE) / messages AS ratio
FROM s WHERE sender <> '' AND flagged > 0 ORDER BY rank LIMIT 50
"""


def copy_key() -> F.Column:
    """SHA-256 of sender, subject and body as stored (nulls kept distinct from '')."""
    def part(c: str):
        return F.coalesce(F.col(f"`{c}`"), F.lit("\u0001"))

    return F.sha2(F.concat_ws("\u0000", part("from"), part("subject"), part("body")), 256)


def duplicate_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored messages that have an exact copy (same sender, subject and body), with the
    size of their copy group.

    Group sizes are counted with a partial aggregation and joined back on the key, so one
    group holding a large share of the store never collects its members in one task;
    adaptive execution splits such a skewed join partition.
    """
    keyed = _emails(spark, source_dir).select("id", "filepath", copy_key().alias("copy_key"))
    sizes = keyed.groupBy("copy_key").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return keyed.join(sizes, "copy_key").select("id", "filepath", "copy_key", "copies")


# Reply and forward markers at the start of a subject, repeated.
REPLY_PREFIX = r"(?i)^\s*((re|fw|fwd)\s*(\[\d+\])?\s*:\s*)+"


def thread_subject(subject: F.Column) -> F.Column:
    """Subject without leading reply/forward markers, trimmed and lower-cased."""
    return F.lower(trim_space(F.regexp_replace(subject, REPLY_PREFIX, "")))


def subject_threads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversations grouped by subject without reply and forward markers.

    One row per non-empty thread subject: messages, replies (messages whose subject had a
    marker), distinct non-empty senders, and the first and last sent dates.
    """
    df = with_sender(_emails(spark, source_dir)).select(
        thread_subject(F.col("subject")).alias("thread"),
        F.col("subject").rlike(REPLY_PREFIX).alias("is_reply"),
        "sender", "date",
    )
    return df.filter(F.col("thread") != "").groupBy("thread").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("is_reply").alias("replies"),
        F.countDistinct(F.when(F.col("sender") != "", F.col("sender"))).alias("senders"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


DUPLICATE_MESSAGES_SQL = """
WITH keyed AS (
  SELECT id, filepath,
         sha256(concat_ws(chr(0), coalesce("from", chr(1)), coalesce(subject, chr(1)), coalesce(body, chr(1)))) AS copy_key
  FROM emails
), sizes AS (
  SELECT copy_key, count(*) AS copies FROM keyed GROUP BY copy_key HAVING count(*) > 1
)
SELECT k.id, k.filepath, k.copy_key, s.copies FROM keyed k JOIN sizes s USING (copy_key)
"""

SUBJECT_THREADS_SQL = f"""
WITH t AS (
  SELECT lower(regexp_replace(regexp_replace(subject, '^\\s*((re|fw|fwd)\\s*(\\[\\d+\\])?\\s*:\\s*)+', '', 'i'),
                              '^\\s+|\\s+$', '', 'g')) AS thread,
         regexp_matches(subject, '^\\s*((re|fw|fwd)\\s*(\\[\\d+\\])?\\s*:\\s*)+', 'i') AS is_reply,
         {_SENDER_SQL} AS sender, date
  FROM emails
)
SELECT thread, count(*) AS messages, count(*) FILTER (WHERE is_reply) AS replies,
       count(DISTINCT CASE WHEN sender <> '' THEN sender END) AS senders, min(date) AS first_date, max(date) AS last_date
FROM t WHERE thread <> '' GROUP BY thread
"""
