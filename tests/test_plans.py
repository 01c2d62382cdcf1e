"""Physical-plan checks: no job compares all pairs, evaluates Python row by row, or reads unneeded columns."""

from __future__ import annotations

import inspect

import pytest

from mendspark.plans import claims, insight, mart, master, quality, rollout, service


def _jobs():
    out = []
    for module in (claims, insight, mart, master, quality, rollout, service):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
                out.append(pytest.param(fn, id=name))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", _jobs())
def test_no_pairwise_or_row_at_a_time_operators(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def test_intake_window_reaches_the_scan(spark, sf0001):
    plan = _plan(rollout.intake_extract(spark, sf0001))
    assert "PushedFilters" in plan and "updated_at" in plan.split("PushedFilters")[1].split("]")[0]


def test_lookup_reads_only_the_columns_it_needs(spark, sf0001):
    plan = _plan(master.price_lookup_material_lines(spark, sf0001))
    line_scan = next(part for part in plan.split("Scan parquet")[1:] if "work_order_id" in part.split("ReadSchema")[1])
    read_schema = line_scan.split("ReadSchema: ")[1].split("\n")[0]
    assert "warehouse_code" not in read_schema and "uom" not in read_schema


def test_reference_check_reads_each_child_once_and_joins_once(spark, sf0001):
    plan = _plan(quality.referential_integrity_report(spark, sf0001))
    joins = sum(plan.count(kind) for kind in ("SortMergeJoin", "ShuffledHashJoin", "BroadcastHashJoin"))
    assert joins == 2  # child values to parent keys, then to the list of references
    assert plan.count("material_line.parquet") == 1  # two references, one scan
