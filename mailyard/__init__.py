"""mailyard: turn directories of raw e-mail into a typed message store and enrich it with Spark.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column`` building blocks
(``functions``, ``operators``), readers for mail directories, labelled corpora and
databases (``sources``), batch jobs that read and write a table store (``plans``) and
Structured Streaming versions of the same jobs (``streaming``).

Importing the package starts no Spark session.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "store", "session", "schemas"]
