"""Column functions: native Spark expressions for message fields."""
from .text import (
    BODY_PREFIX_CHARS,
    body_prefix,
    clean_text,
    domain_of,
    hour_of,
    mailbox_of,
    month_of,
    percent_decode,
    recipients_of,
    reduce_address,
    sender_of,
    split_recipients,
    trim_space,
)

__all__ = [
    "BODY_PREFIX_CHARS",
    "clean_text",
    "domain_of",
    "hour_of",
    "mailbox_of",
    "month_of",
    "percent_decode",
    "recipients_of",
    "reduce_address",
    "sender_of",
    "trim_space",
]
