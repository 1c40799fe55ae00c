"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from fxledger.jobs import JOBS
from fxledger.storage import files, scratch, warehouse
from tests.support.rows import get_executed_plan

RANGE_AND_AS_OF_JOBS = [
    "income_in_request_ranges",
    "book_rate_coverage",
    "missing_rate_islands",
    "history_as_of_batches",
    "restated_quarters",
    "price_lots_from_quotes",
    "overlapping_ledger_runs",
    "assign_lot_ids",
]


@pytest.fixture(scope="module")
def plan(spark, data_root):
    return lambda job: get_executed_plan(JOBS[job](spark, str(data_root / "sf0.001")))


def test_quarter_report_uses_one_pruned_scan_and_one_shuffle(plan, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan_text = plan("quarter_income")
    (scan,) = [
        line for line in plan_text.splitlines() if "income_history.parquet" in line
    ]
    assert (
        "IsNull(end_batch_id)" in scan
        and "GreaterThanOrEqual(date_id,20190101)" in scan
    )
    assert "created_at" not in scan and "exchange_rate" not in scan
    assert len(re.findall(r"\bExchange ", plan_text)) == 1


def test_unpriced_lots_requires_no_shuffle(plan):
    assert not re.search(r"\bExchange ", plan("unpriced_lots"))


@pytest.mark.parametrize("job", RANGE_AND_AS_OF_JOBS)
def test_range_joins_use_equi_joins_without_python_udfs(plan, job):
    assert not re.search("NestedLoop|Cartesian|EvalPython", plan(job))


@pytest.mark.parametrize("job", ["transform_income_history", "cascade_delete"])
def test_writes_use_equi_joins_and_scan_history_twice(
    spark, data_root, monkeypatch, job
):
    original_write = files.write_parquet
    plans = []
    history_scans = []

    def write_spy(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        history_scans.extend(
            file for file in df.inputFiles() if file.endswith("income_history.parquet")
        )
        return original_write(df, *args, **kwargs)

    for module in (scratch, warehouse):
        monkeypatch.setattr(module, "write_parquet", write_spy)
    JOBS[job](spark, str(data_root / "sf0.01"))
    assert not re.search("NestedLoop|Cartesian|EvalPython", "".join(plans))
    assert len(history_scans) == 2, "once to find what changes, and once to write it"
