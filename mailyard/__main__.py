"""Command line: ``python -m mailyard <job> [options]``.

Jobs: ingest, new-mail, language, train-language, entities, spam, database, repair, compact, publish, stream. Under spark-submit, ship the package with
``--py-files`` and run this file.
"""

from __future__ import annotations

import sys

from mailyard.plans import database, entities, ingest, language, maintenance, new_mail, repair, spam, tables
from mailyard.streaming import cli as streaming_cli

JOBS = {"ingest": ingest.main, "new-mail": new_mail.main, "language": language.main,
        "train-language": language.train_main, "repair": repair.main, "entities": entities.main, "spam": spam.main,
        "database": database.main, "compact": maintenance.main, "publish": tables.main, "stream": streaming_cli.main}


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in JOBS:
        raise SystemExit(f"usage: python -m mailyard {{{','.join(JOBS)}}} [options]")
    JOBS[argv[0]](argv[1:])


if __name__ == "__main__":
    main()
