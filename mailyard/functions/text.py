"""Column functions for message text, addresses and paths. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the store keeps in a body: ASCII letters, digits and underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"

# Language detection reads this many leading characters of a body.
BODY_PREFIX_CHARS = 4097

# Outer white space in the Unicode sense.
_OUTER_SPACE = r"(?U)^\s+|\s+$"

# White space a recipient item loses at both ends: spaces, tabs, CR and LF.
_ITEM_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Replace each run of non-word characters with one space; nothing is trimmed."""
    return F.regexp_replace(_col(c), NON_WORD_RUN, " ")


def body_prefix(c: Column | str, chars: int = BODY_PREFIX_CHARS) -> Column:
    """The first ``chars`` code points of a text (the whole text when shorter)."""
    return F.substring(_col(c), 1, chars)


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


# A comma followed by an even number of double quotes, that is, one outside quoted names.
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_recipients(c: Column | str, quote_aware: bool = False) -> Column:
    """Split a recipient header at every comma and strip each item; null stays null.

    With ``quote_aware``, commas inside double-quoted display names do not split.
    """
    separator = _COMMA_OUTSIDE_QUOTES if quote_aware else ","
    return F.transform(F.split(_col(c), separator, -1), lambda x: F.regexp_replace(x, _ITEM_SPACE, ""))


def reduce_address(c: Column | str) -> Column:
    """The address inside the last ``<...>`` of an item, else the item; trimmed, lower-cased."""
    c = _col(c)
    inner = F.regexp_extract(c, r"<([^<]*)>[^<]*$", 1)
    picked = F.when(c.rlike(r"<[^<]*>[^<]*$"), inner).otherwise(c)
    return F.lower(trim_space(picked))


def sender_of(from_col: Column | str = "from") -> Column:
    """The sender address of a message, reduced like a recipient item."""
    return reduce_address(_col(from_col) if not isinstance(from_col, str) else F.col(f"`{from_col}`"))


def recipients_of(*cols: str) -> Column:
    """Distinct non-empty reduced addresses over the given recipient lists of one row."""
    parts = [F.coalesce(F.col(f"`{c}`"), F.array().cast("array<string>")) for c in cols]
    items = F.transform(F.concat(*parts), reduce_address)
    return F.array_distinct(F.filter(items, lambda a: a != ""))


def percent_decode(c: Column | str) -> Column:
    """Decode %XX escapes; a literal '+' stays '+'."""
    return F.try_url_decode(F.replace(_col(c), F.lit("+"), F.lit("%2B")))


def mailbox_of(filepath: Column | str = "filepath") -> Column:
    """First path segment after ``maildir/``, percent-decoded; null without such a segment."""
    c = _col(filepath)
    seg = F.regexp_extract(c, r"maildir/([^/]*)", 1)
    return F.when(c.rlike(r"maildir/"), percent_decode(seg))


def month_of(ts: Column | str) -> Column:
    """First instant of the timestamp's calendar month in UTC, whatever the session time zone."""
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.make_timestamp(F.year(utc_wall), F.month(utc_wall), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def hour_of(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    hour_micros = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / hour_micros) * hour_micros)


def domain_of(address: Column | str) -> Column:
    """Text after the last '@', lower-cased; null when empty or without '@'."""
    c = _col(address)
    return F.when(c.contains("@"), F.lower(F.substring_index(c, "@", -1)))
