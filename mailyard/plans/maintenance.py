"""Store maintenance: rewrite tables made of many small segments.

Streaming jobs append one segment per micro-batch. ``compact`` rewrites a table as one
base segment with a chosen number of files, replaced rows left out. Stop the streams that write
the table first. Older segments stay on disk until an operator removes them.
"""

from __future__ import annotations

import argparse

from ..session import build_session
from ..store import TableStore


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Compact store tables.")
    ap.add_argument("--store", required=True)
    ap.add_argument("--table", action="append", default=[], help="table to rewrite (repeatable)")
    ap.add_argument("--files", type=int, default=None, help="number of files per rewritten table")
    args = ap.parse_args(argv)
    spark = build_session("mailyard-compact")
    store = TableStore(spark, args.store)
    for name in args.table:
        print(name, store.compact(name, args.files))


if __name__ == "__main__":
    main()
