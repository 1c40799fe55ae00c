"""Validate each job against its SQL definition, a reference implementation or its error bounds."""

import inspect
import math
import statistics
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from fxledger.definitions import has_sql_definition, read_sql_definition
from fxledger.jobs import JOBS
from tests.support.awkward import write_edge_case_tables, write_empty_tables
from tests.support.expected import REFERENCE_IMPLEMENTATIONS
from tests.support.rows import create_duckdb_database, to_sorted_tuples

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]
APPROXIMATE_JOBS = [
    "approx_income_quantiles",
    "approx_distinct_receipts",
    "forecast_quarter_income",
    "predict_lot_sale",
    "impute_bank_rates",
]

JOIN_HEAVY_JOBS = [
    "run_warehouse_load",
    "merge_partial_books",
    "dependency_impact",
    "cascade_delete",
    "bulk_delete",
    "repoint_references",
    "merge_ledgers",
    "maintain_named_key",
    "ordered_change_report",
    "group_quarter_income",
    "run_call_tree",
    "similar_ledgers",
]

# Results must not depend on the caller's SparkSession configuration.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.shuffle.partitions": "3",
}

CALENDAR_SUBQUERY = f"({read_sql_definition('calendar_days')})"
CALENDAR_LOTS_SUBQUERY = f"(FROM income_history JOIN {CALENDAR_SUBQUERY} USING (date_id) WHERE end_batch_id IS NULL)"


class JobRun(NamedTuple):
    folder: str
    sql: object
    results: dict
    is_realistic: bool


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def run(request, spark, data_root, tmp_path_factory):
    """Run the selected jobs concurrently against one dataset."""
    data_dir = (
        data_root / "sf0.01"
        if request.param == "generated"
        else tmp_path_factory.mktemp(request.param)
    )
    session = spark.newSession()
    if request.param == "generated":
        for name, value in NON_DEFAULT_SPARK_CONF.items():
            session.conf.set(name, value)
    elif request.param == "awkward":
        write_edge_case_tables(data_dir, seed=1)
    else:
        write_empty_tables(data_dir)
    module_tests = [item for item in request.session.items if item.path == request.path]
    selected_jobs = [
        item.callspec.params.get("job")
        for item in module_tests
        if "run" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                lambda job: job(session, str(data_dir)).toArrow(), JOBS[name]
            )
            for name in dict.fromkeys(selected_jobs)
        }
        yield JobRun(
            str(data_dir),
            create_duckdb_database(data_dir).sql,
            futures,
            request.param == "generated",
        )
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(run, job):
    return run.results[job].result()


def test_every_job_has_a_validation_method():
    assert sorted(
        [*JOBS_WITH_SQL_DEFINITION, *REFERENCE_IMPLEMENTATIONS, *APPROXIMATE_JOBS]
    ) == sorted(JOBS)


@pytest.mark.parametrize("job", ["fill_fact_income"])
def test_fact_ids_are_positive_and_unique(result):
    ids = result.column("fact_id").to_pylist()
    assert len({fact_id for fact_id in ids if fact_id > 0}) == len(ids)


@pytest.mark.parametrize("job", ["audit_warehouse_load"])
def test_logged_step_timestamps_fall_within_load_interval(result):
    steps = {step["step"]: step for step in result.to_pylist()}
    for step in steps.values():
        assert step["params"]
        assert (
            steps["load"]["started_at"]
            <= step["started_at"]
            <= step["ended_at"]
            <= steps["load"]["ended_at"]
        )


@pytest.mark.parametrize("job", ["approx_income_quantiles"])
def test_approx_quantiles_are_input_values_within_rank_error(run, result):
    quarters = run.sql(f"""
        SELECT calendar_year, calendar_quarter, count(*), list(income_usd ORDER BY income_usd)
        FROM {CALENDAR_LOTS_SUBQUERY} WHERE income_usd IS NOT NULL GROUP BY ALL ORDER BY ALL
    """).fetchall()
    for estimated, (*quarter, amounts) in zip(
        to_sorted_tuples(result), quarters, strict=True
    ):
        assert list(estimated[:3]) == quarter
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimated[3:]):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= len(amounts) / 1000 + 1
            )


@pytest.mark.parametrize("job", ["approx_distinct_receipts"])
def test_approx_distinct_counts_are_within_five_percent(run, result):
    periods = run.sql("""
        SELECT period, count(*), count(DISTINCT ledger_id), count(DISTINCT (ledger_id, income_date::DATE, income_usd))
        FROM income_book, unnest([strftime(income_date, '%Y-%m'), strftime(income_date, '%Y'), 'all']) AS _(period)
        WHERE year(income_date) BETWEEN 2019 AND 2022 GROUP BY ALL ORDER BY ALL
    """).fetchall()
    for estimated, exact in zip(to_sorted_tuples(result), periods, strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


@pytest.mark.parametrize("job", ["forecast_quarter_income"])
def test_forecast_beats_previous_quarter_baseline(run, result):
    expected_totals = run.sql(f"""
        SELECT ledger_id, sum(if(date_id BETWEEN 20211001 AND 20211231, income_usd, 0)),
               sum(if(date_id BETWEEN 20220101 AND 20220331, income_usd, 0))
        FROM {CALENDAR_LOTS_SUBQUERY} WHERE income_usd > 0 GROUP BY ALL HAVING bool_or(calendar_year = 2021) ORDER BY ALL
    """).fetchall()
    rows = to_sorted_tuples(result)
    assert [row[:3] for row in rows] == expected_totals
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    if run.is_realistic:
        absolute_error = sum(
            abs(forecast - float(actual)) for _, _, actual, forecast in rows
        )
        assert absolute_error < sum(
            abs(previous - actual) for _, previous, actual, _ in rows
        )


@pytest.mark.parametrize("job", ["predict_lot_sale"])
def test_sale_probabilities_beat_base_rate(run, result):
    lots_query = f"SELECT version_id, ledger_id, exchange_value IS NOT NULL AS sold FROM {CALENDAR_LOTS_SUBQUERY}"
    rows = to_sorted_tuples(result)
    assert [row[:3] for row in rows] == run.sql(
        f"{lots_query} WHERE calendar_year = 2022 ORDER BY ALL"
    ).fetchall()
    assert all(0 <= probability <= 1 for *_, probability in rows)
    if run.is_realistic:
        base_rate = statistics.mean(
            sold
            for *_, sold in run.sql(
                f"{lots_query} WHERE calendar_year < 2022"
            ).fetchall()
        )
        squared_error = sum((probability - sold) ** 2 for *_, sold, probability in rows)
        assert squared_error <= 0.85 * sum(
            (base_rate - sold) ** 2 for *_, sold, _ in rows
        )


@pytest.mark.parametrize("job", ["impute_bank_rates"])
def test_predicted_bank_rates_beat_official_rate_baseline(run, result):
    expected_sales = run.sql(f"""
        SELECT version_id, ledger_id, rate, exchange_rate
        FROM income_history
        JOIN (FROM daily_rates JOIN {CALENDAR_SUBQUERY} USING (date_id)) r ON r.date_id = exchange_date_id
        WHERE end_batch_id IS NULL AND exchange_value IS NOT NULL AND rate > 0
          AND (calendar_year = 2022 OR ifnull(exchange_rate, 0) <= 0)
        ORDER BY ALL
    """).fetchall()
    rows = to_sorted_tuples(result)
    assert [row[:4] for row in rows] == expected_sales
    assert all(0 < predicted < math.inf for *_, predicted in rows)
    if run.is_realistic:
        labeled_rows = [
            (float(official), float(bank), predicted)
            for *_, official, bank, predicted in rows
            if (bank or 0) > 0
        ]
        median_error = statistics.median(
            abs(predicted - bank) for _, bank, predicted in labeled_rows
        )
        assert median_error <= 0.5 * statistics.median(
            abs(official - bank) for official, bank, _ in labeled_rows
        )
