"""Physical plan checks: Python only where needed, pruned scans, bounded top-k."""

from __future__ import annotations

import contextlib
import io
from mailyard.plans import entities, language, reports
from mailyard.sources.tables import read_table


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _tree(df) -> str:
    """The physical operator tree only, one operator per line."""
    return _plan(df, "simple")


def test_language_scoring_reads_two_columns_without_python(spark, small):
    model = language.language_model_of_tables(spark, small)
    plan = _plan(language.languages_of(read_table(spark, small, "emails"), model))
    assert "EvalPython" not in plan and "Exchange" not in _tree(language.languages_of(
        read_table(spark, small, "emails"), model))
    assert "ReadSchema: struct<id:bigint,body:string>" in plan


def test_top_k_reports_limit_before_the_final_sort(spark, small):
    assert "TakeOrderedAndProject" in _tree(reports.top_senders(spark, small))
    assert "WindowGroupLimit" in _tree(entities.top_entities(spark, small))


def test_sender_reports_read_only_needed_columns(spark, small):
    plan = _plan(reports.top_senders(spark, small))
    assert "ReadSchema: struct<date:timestamp,from:string>" in plan
