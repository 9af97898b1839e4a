"""Compare a Spark result with a DuckDB check query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["emails", "mail_files", "ner_output", "spam_scores", "training_mail", "stock_model_scores", "documents"]


def _norm(v, sort_lists: bool):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        items = [_norm(x, sort_lists) for x in v]
        return tuple(sorted(items, key=repr)) if sort_lists else tuple(items)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, sort_lists)) for k, x in v.items()))
    return v


def rows_of_spark(df, sort_lists: bool = False) -> list[tuple]:
    return sorted((tuple(_norm(x, sort_lists) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(folder: str, sql: str, sort_lists: bool = False) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(x, sort_lists) for x in r) for r in cur.fetchall()), key=repr)


def assert_same(df, folder: str, sql: str, sort_lists: bool = False) -> None:
    cols, expected = rows_of_sql(folder, sql, sort_lists)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df, sort_lists)
    missing = [r for r in expected if r not in got][:3]
    extra = [r for r in got if r not in expected][:3]
    assert got == expected, f"{len(got)} rows vs {len(expected)}; missing {missing}; extra {extra}"
