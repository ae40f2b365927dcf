"""Plan shape: filters reach the scan, the redacted view joins nothing,
lookups are broadcast under their bound, and no plan runs Python per row."""

from __future__ import annotations

import pytest

from ferry.plans.orders import changes, extraction, governance, retention


def _plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def test_extraction_filters_are_pushed_down(spark, sf001, capsys):
    plan = _plan(extraction.extract_filter_head(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(change_ts), GreaterThanOrEqual(change_ts," in plan


def test_delta_window_bound_reaches_the_scan(spark, sf001, capsys):
    plan = _plan(changes.delta_window(spark, sf001), capsys)
    assert "GreaterThanOrEqual(change_ts," in plan


def test_retention_window_is_a_scan_filter(spark, sf001, capsys):
    plan = _plan(retention.retention_window_years(spark, sf001), capsys)
    assert "GreaterThanOrEqual(created_on,2024-01-01)" in plan and "LessThan(created_on,2027-01-01)" in plan


def test_column_trim_narrows_the_read(spark, sf001, capsys):
    plan = _plan(governance.mask_sha1_sold_to(spark, sf001), capsys)
    assert "ReadSchema: struct<client:string,doc_no:string,sold_to:string>" in plan


def test_redacted_view_joins_nothing(spark, sf001, capsys):
    plan = _plan(governance.redacted_view_head_frame(governance.specs.source(spark, sf001)), capsys)
    assert "Join" not in plan


def test_lookups_are_broadcast_when_bounded(spark, sf001, capsys):
    plan = _plan(governance.anonymized_view_head_frame(governance.specs.source(spark, sf001)), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [changes.latest_per_key, governance.docs_by_user_type_department,
                                 retention.purge_impact_by_client])
def test_no_python_in_plans(spark, sf001, capsys, job):
    plan = _plan(job(spark, sf001), capsys, "extended")
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan
