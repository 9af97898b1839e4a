"""Command line for the streaming jobs: ``python -m mailyard stream <job> [options]``.

Each job watches a landing folder, keeps its progress in ``--checkpoint`` and writes into
the store at ``--store``. It runs until stopped, or with ``--available-now`` until every
landed file has been processed. ``current-entities`` is no stream: it replaces the store's
``entities`` by what the ``entities`` job with the same ``--checkpoint`` has gathered so far.
"""

from __future__ import annotations

import argparse

from ..operators.language import fit_language_model
from ..session import build_session
from ..store import TableStore
from . import jobs


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Run a streaming job over a landing folder.")
    ap.add_argument("job", choices=["ingest", "spam-flags", "entities", "current-entities", "language", "hourly-arrivals"])
    ap.add_argument("--landing", help="folder to watch; needed by every job but current-entities")
    ap.add_argument("--store", required=True)
    ap.add_argument("--checkpoint", required=True)
    ap.add_argument("--files-per-batch", type=int, default=None)
    ap.add_argument("--available-now", action="store_true")
    ap.add_argument("--training", help="language: Parquet table with text and lang columns")
    args = ap.parse_args(argv)
    if not args.landing and args.job != "current-entities":
        ap.error("--landing is required")
    spark = build_session(f"mailyard-stream-{args.job}")
    store = TableStore(spark, args.store)
    if args.job == "current-entities":
        store.overwrite("entities", jobs.current_entities(spark, args.checkpoint))
        return
    common = (args.checkpoint, args.files_per_batch, args.available_now)
    if args.job == "ingest":
        queries = jobs.start_ingest(spark, args.landing, store, *common)
    elif args.job == "spam-flags":
        queries = jobs.start_spam_flags(spark, args.landing, store, *common)
    elif args.job == "entities":
        queries = jobs.start_entities(spark, args.landing, store, *common)
    elif args.job == "language":
        if not args.training:
            raise SystemExit("language needs --training")
        model = fit_language_model(spark.read.parquet(args.training).select("text", "lang"))
        queries = jobs.start_language(spark, args.landing, model, store, *common)
    else:
        queries = jobs.start_hourly_arrivals(spark, args.landing, store, *common)
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
    if args.job == "entities":
        store.overwrite("entities", jobs.current_entities(spark, args.checkpoint))


if __name__ == "__main__":
    main()
