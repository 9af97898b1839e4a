"""The library's functions for queries in SQL alone.

``register_functions`` defines them in a session as temporary functions. They are plain SQL
expressions, so Spark plans them like built-in ones; only those that decode raw files run Python.

| Function | Result |
| --- | --- |
| ``mail_date(header)`` | instant of a ``Date`` header, null if it has none |
| ``mail_recipients(header)`` | list of recipients |
| ``mail_address(item)`` | address of a sender or recipient, in lower case |
| ``mail_text(body)`` | body as the store keeps it |
| ``mailbox(path)`` | mailbox of a stored path |
| ``mail_header(headers, name)`` | last value of a header, whatever the case of its name |
| ``mail_parts(content)`` | headers and body of a raw file, as a struct |
| ``mail_message(content)`` | table function: one row with date, from, to, cc, bcc, subject and body of a raw file |
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .dates import ISO_DATE, MONTHS, RFC_DATE, ZONE_OFFSETS_MINUTES
from .text import _ITEM_SPACE, _OUTER_SPACE, NON_WORD_RUN

_MONTHS = ", ".join(f"'{m}'" for m in MONTHS)
_ZONES = ", ".join(f"'{name}', {minutes}" for name, minutes in ZONE_OFFSETS_MINUTES.items())

# Year, month, day, hour, minute, second and zone of a header, as text.
_DATE_FIELDS = f"""
mail_date_fields(header STRING) RETURNS ARRAY<STRING> RETURN CASE
  WHEN header RLIKE r'{RFC_DATE}' THEN split(regexp_replace(header, r'{RFC_DATE}', '$3/$2/$1/$4/$5/$6/$7'), '/')
  WHEN header RLIKE r'{ISO_DATE}' THEN split(regexp_replace(header, r'{ISO_DATE}', '$1/$2/$3/$4/$5/$6/'), '/')
END"""

_YEAR = """
mail_year(digits STRING) RETURNS INT RETURN
  CAST(digits AS INT) + CASE WHEN length(digits) = 4 THEN 0 WHEN CAST(digits AS INT) < 50 THEN 2000 ELSE 1900 END"""

_MONTH = f"""
mail_month(name STRING) RETURNS INT RETURN
  coalesce(try_cast(name AS INT), CAST(array_position(array({_MONTHS}), lower(name)) AS INT))"""

_ZONE_MINUTES = f"""
mail_zone_minutes(zone STRING) RETURNS INT RETURN CASE
  WHEN zone = '' THEN 0
  WHEN zone RLIKE '^[+-]' THEN
    CAST(concat(left(zone, 1), '1') AS INT) * (60 * CAST(substr(zone, 2, 2) AS INT) + CAST(substr(zone, 4, 2) AS INT))
  ELSE map({_ZONES})[upper(zone)]
END"""

_INSTANT = """
mail_instant(f ARRAY<STRING>) RETURNS TIMESTAMP RETURN CASE
  WHEN CAST(f[3] AS INT) <= 23 AND CAST(f[4] AS INT) <= 59 AND CAST(concat('0', f[5]) AS INT) <= 59 THEN
    timestamp_micros(unix_micros(try_make_timestamp(
      mail_year(f[0]), mail_month(f[1]), CAST(f[2] AS INT), CAST(f[3] AS INT), CAST(f[4] AS INT),
      CAST(concat('0', f[5]) AS DECIMAL(8, 6)), 'UTC')) - 60000000L * mail_zone_minutes(f[6]))
END"""

FUNCTIONS = [
    _DATE_FIELDS, _YEAR, _MONTH, _ZONE_MINUTES, _INSTANT,
    "mail_date(header STRING) RETURNS TIMESTAMP RETURN mail_instant(mail_date_fields(header))",
    f"""mail_recipients(header STRING) RETURNS ARRAY<STRING> RETURN
      transform(split(header, ','), item -> regexp_replace(item, r'{_ITEM_SPACE}', ''))""",
    f"""mail_address(item STRING) RETURNS STRING RETURN lower(regexp_replace(
      CASE WHEN item RLIKE '<[^<]*>[^<]*$' THEN regexp_extract(item, '<([^<]*)>[^<]*$', 1) ELSE item END, r'{_OUTER_SPACE}', ''))""",
    f"mail_text(body STRING) RETURNS STRING RETURN regexp_replace(body, r'{NON_WORD_RUN}', ' ')",
    """mailbox(path STRING) RETURNS STRING RETURN CASE WHEN path LIKE '%maildir/%' THEN
      try_url_decode(replace(regexp_extract(path, 'maildir/([^/]*)', 1), '+', '%2B')) END""",
    """mail_header(headers ARRAY<STRUCT<name: STRING, value: STRING>>, wanted STRING) RETURNS STRING RETURN
      try_element_at(filter(headers, h -> lower(h.name) = lower(wanted)), -1).value""",
]


MESSAGE_FIELDS = ("date", "from", "to", "cc", "bcc", "subject")


class MailMessage:
    """The table function ``mail_message``: one row for a file with a header block, else none."""

    def eval(self, content):
        from ..operators.mime import parse_mail_bytes

        parsed = parse_mail_bytes(None if content is None else bytes(content), ("body",))
        if parsed["has_header_block"]:
            last = {h["name"].lower(): h["value"] for h in parsed["headers"] or []}
            yield (*(last.get(name) for name in MESSAGE_FIELDS), parsed["body"])


def register_functions(spark: SparkSession) -> None:
    """Define the functions above in the session, replacing those of an earlier call."""
    from ..operators.mime import mail_parser

    columns = ", ".join(f"`{name}` STRING" for name in (*MESSAGE_FIELDS, "body"))
    spark.udf.register("mail_parts", mail_parser(("body",)))
    spark.udtf.register("mail_message", F.udtf(MailMessage, returnType=columns))
    for definition in FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
