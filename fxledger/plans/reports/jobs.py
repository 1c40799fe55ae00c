"""Reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from fxledger.operators import reports, restatements, valuation
from fxledger.operators.calendar import Calendar
from fxledger.operators.ledger_trees import roll_up_group_totals
from fxledger.operators.tax import (
    EXAMPLE_TAX_SCHEDULE,
    TaxSchedule,
    tax_forms,
    build_tax_returns,
)
from fxledger.plans.calendar.store import resolve_calendar, get_stored_calendar
from fxledger.plans.loads import runs
from fxledger.plans.loads.facts import FACTS_TABLE
from fxledger.plans.loads.steps import LoadOptions
from fxledger.plans.views import QUARTER_INCOME_VIEW
from fxledger.sources.tables import read_optional_table, read_table, read_tables
from fxledger.storage.scratch import scratch_scope
from fxledger.storage.warehouse import Warehouse


def _read_history_and_rates(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "income_history", "daily_rates", *extra_tables)


def _overwrite_by_year(
    warehouse: Warehouse, table: str, df: DataFrame, year: int | None
) -> DataFrame:
    """Overwrite the partition for ``year``, or all partitions if it is None, and return the written rows."""
    years = None if year is None else [year]
    with warehouse.transaction() as transaction:
        transaction.replace_partitions(table, df, "calendar_year", years)
    return transaction.read(table, years)


def _build_statements(
    spark: SparkSession, data_dir: str, calendar: Calendar | None, year: int | None
) -> DataFrame:
    calendar = calendar or resolve_calendar(spark, data_dir)
    ledgers = read_optional_table(spark, data_dir, "ledgers")
    report_calendar = calendar if year is None else calendar.within_year(year)
    return reports.annual_statements(
        *_read_history_and_rates(spark, data_dir), ledgers, report_calendar
    )


def _write_tax_forms(
    warehouse: Warehouse, totals: DataFrame, tax_dir: str, year: int
) -> DataFrame:
    tax_tables = read_tables(
        warehouse.spark, tax_dir, "tax_regimes", "tax_brackets", "tax_entries"
    )
    with scratch_scope():
        return _overwrite_by_year(
            warehouse, "tax_forms", tax_forms(totals, *tax_tables, year), year
        )


def quarter_income(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Sum each ledger's ruble income and exchange gains by quarter, and register the ``quarter_income`` view.

    This is the figure a trader files. It is computed from the current lot versions and the stored rates, so no
    fact table is required. Quarters with no priced lots are omitted.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    totals = valuation.quarter_totals(
        valuation.build_fact_income(*_read_history_and_rates(spark, data_dir)), calendar
    )
    totals.createOrReplaceTempView(QUARTER_INCOME_VIEW)
    return totals


def annual_income_statement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
    year: int | None = None,
) -> DataFrame:
    """Store each ledger's quarterly and cumulative income for one year or all years, partitioned by year.

    Quarters without income show 0, and ``gain_value`` is the portion of annual income from exchange gains. The
    title is null unless the optional ``ledgers`` table provides one.
    """
    statements = _build_statements(spark, data_dir, calendar, year)
    return _overwrite_by_year(
        Warehouse(spark, output_dir), "annual_statements", statements, year
    )


def fill_tax_declarations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
    year: int | None = None,
    scale: TaxSchedule = EXAMPLE_TAX_SCHEDULE,
) -> DataFrame:
    """Store each ledger's income tax and advance payments under one tax schedule, for one year or all years.

    Each tax return contains the receipts, gains, tax base, tax, three advance payments and final payment. No
    deductions are applied; see :func:`fill_tax_forms` for regimes, expenses and payments. The default schedule
    is only an example.
    """
    tax_returns = build_tax_returns(
        _build_statements(spark, data_dir, calendar, year), scale
    )
    return _overwrite_by_year(
        Warehouse(spark, output_dir), "tax_declarations", tax_returns, year
    )


def fill_tax_forms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
    tax_dir: str | None = None,
) -> DataFrame:
    """Store one year's tax forms based on each ledger's regime, expenses and payments.

    ``year`` defaults to the calendar's last year; forms for other years are preserved. The three tax tables are
    read from ``tax_dir``, which defaults to ``data_dir``.
    """
    calendar = resolve_calendar(spark, data_dir)
    year = year or calendar.last_day.year
    facts = valuation.build_fact_income(*_read_history_and_rates(spark, data_dir))
    totals = valuation.quarter_totals(facts, calendar.within_year(year))
    return _write_tax_forms(
        Warehouse(spark, output_dir), totals, tax_dir or data_dir, year
    )


def declare_year_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
    year: int = 2021,
) -> DataFrame:
    """Bootstrap a warehouse from Excel uploads and feed responses, then generate one year's tax forms.

    The load covers every year in the calendar. If the warehouse is already loaded, the forms are generated from
    its stored facts, so selecting another year does not require a reload.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.snapshot().has(FACTS_TABLE):
        workbooks, payloads = read_tables(
            spark, data_dir, "workbook_files", "rate_payloads"
        )
        runs.bootstrap(warehouse, workbooks, payloads, options=LoadOptions(calendar))
    snapshot = warehouse.snapshot()
    facts = snapshot.read(FACTS_TABLE).filter(f"calendar_year = {year}")
    totals = valuation.quarter_totals(
        facts, get_stored_calendar(snapshot).within_year(year)
    )
    return _write_tax_forms(warehouse, totals, data_dir, year)


def income_calendar_rollup(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Roll up income across all ledgers at every level of the calendar hierarchy.

    A ``period`` is a day, month, quarter, year or all time. Distinct ledger counts are exact at every level.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return reports.build_calendar_rollup(
        *_read_history_and_rates(spark, data_dir), calendar
    )


def top_ledgers_per_quarter(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Rank the top ten ledgers by income in each quarter, with their share of the quarter's total.

    Ties are broken by ascending ledger ID.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return reports.rank_top_ledgers(
        reports.aggregate_ledger_quarters(
            *_read_history_and_rates(spark, data_dir), calendar
        )
    )


def group_quarter_income(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Roll up quarterly totals for each parent ledger across all its descendants.

    A group includes the parent itself. Groups can be nested, so summing their totals would double-count income.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    ledger_totals = reports.aggregate_ledger_quarters(
        *_read_history_and_rates(spark, data_dir), calendar
    )
    return roll_up_group_totals(ledger_totals, read_table(spark, data_dir, "ledgers"))


def exchange_results_by_sale_quarter(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Report exchange gains and losses by quarter of sale. Income totals exclude these losses.

    Both compare the official rates on the receipt and sale dates. Losses are negative; ``net_value`` is the net result.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return reports.compute_fx_gains_and_losses(
        *_read_history_and_rates(spark, data_dir), calendar
    )


def bank_rate_spread(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Compute each ledger's annual cost of the spread between the bank's rate and the official rate.

    A positive ``spread_value`` is a loss. Manually entered rates are used as is, including any data entry errors.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return reports.compute_bank_spreads(
        *_read_history_and_rates(spark, data_dir), calendar
    )


def unsold_usd_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger's running balance of unsold USD and its value in rubles.

    Returns one row per ledger and day with a receipt or sale. The ruble value is null on days with no rate.
    """
    return reports.compute_usd_balances(*_read_history_and_rates(spark, data_dir))


def unpriced_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current lots that cannot be fully priced because of missing data.

    Reports skip these silently. ``reason`` identifies the missing rate, amount or date.
    """
    return valuation.find_pricing_errors(*_read_history_and_rates(spark, data_dir))


def price_lots_from_quotes(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Price the current lots from published quotes, so that lots dated after the last stored rate are included.

    Each lot includes the quote used to price it; the quote's age indicates how reliable the value is.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return valuation.price_from_quotes(
        *read_tables(spark, data_dir, "income_history", "rate_quotes"), calendar
    )


def restated_quarters(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Find the quarters that changed after they were reported and may need an amended filing.

    A quarter is considered reported as of the first batch after it ends. Both totals use the current rates, so
    differences reflect only changes to the books.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return restatements.find_restated_totals(
        *_read_history_and_rates(spark, data_dir, "load_batches"), calendar
    )


def quarter_income_deltas(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Break down each ledger's quarterly total into per-batch deltas.

    ``income_value`` is the running total; its last value is the quarter's current income.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return restatements.compute_quarter_deltas(
        *_read_history_and_rates(spark, data_dir), calendar
    )


def rate_correction_impact(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """List the quarterly totals that would change if the stored rates were refreshed from all quotes.

    Stored rates are not modified. The corrected total includes lots that would be priced for the first time.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return restatements.compute_correction_impact(
        *_read_history_and_rates(spark, data_dir, "rate_quotes"), calendar
    )
