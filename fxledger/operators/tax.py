"""Calculations for a sole trader's annual income tax return."""

import json
from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.functions.money import TOTAL_TYPE, cast_to_total, total
from fxledger.operators.combine import lookup, with_runtime_stats


class TaxBracket(NamedTuple):
    """A marginal tax rate, in percent, that applies to annual income above a threshold in rubles."""

    above: int
    percent: Decimal


TaxSchedule = Mapping[int, Sequence[TaxBracket]]

# Example based on Russian personal income tax for residents, keyed by effective year; the last entry applies to
# all later years. It has not been verified against the law, so pass your own schedule before filing.
EXAMPLE_TAX_SCHEDULE: TaxSchedule = {
    2001: (TaxBracket(0, Decimal(13)),),
    2021: (TaxBracket(0, Decimal(13)), TaxBracket(5_000_000, Decimal(15))),
    2025: (
        TaxBracket(0, Decimal(13)),
        TaxBracket(2_400_000, Decimal(15)),
        TaxBracket(5_000_000, Decimal(18)),
        TaxBracket(20_000_000, Decimal(20)),
        TaxBracket(50_000_000, Decimal(22)),
    ),
}


def parse_scale(text: str) -> TaxSchedule:
    """Parse a JSON tax schedule of percentages by year and threshold: ``{"2021": {"0": 13, "5000000": 15}}``."""
    return {
        int(year): [
            TaxBracket(int(threshold), Decimal(percent))
            for threshold, percent in brackets.items()
        ]
        for year, brackets in json.loads(text, parse_float=Decimal).items()
    }


def income_tax(income: str, year: str, scale: TaxSchedule) -> str:
    """Return SQL for the tax on year-to-date income in whole rubles, or null before the schedule's first year."""

    def build_tax_expr(brackets: Sequence[TaxBracket]) -> str:
        prev_percents = [0, *[bracket.percent for bracket in brackets]]
        return " + ".join(
            f"greatest({income} - {bracket.above}, 0) * {(bracket.percent - prev_percent) / 100:f}"
            for bracket, prev_percent in zip(brackets, prev_percents)
        )

    schedule_desc = sorted(scale.items(), reverse=True)
    cases = " ".join(
        f"WHEN {year} >= {start_year} THEN {build_tax_expr(sorted(brackets))}"
        for start_year, brackets in schedule_desc
    )
    return cast_to_total(f"round(CASE {cases} END)")


def build_tax_returns(
    statements: DataFrame, scale: TaxSchedule = EXAMPLE_TAX_SCHEDULE
) -> DataFrame:
    """Compute the income, tax base, tax, and advance and final payments for each annual statement.

    Each payment is the tax on year-to-date income minus earlier payments, so a negative value is a
    refund. The books contain no expenses or allowances, so none are deducted.
    """
    periods = ("q1", "half_year", "nine_months", "full_year")
    return statements.selectExpr(
        "*",
        *[
            f"{income_tax(period, 'calendar_year', scale)} AS tax_{period}"
            for period in periods
        ],
    ).selectExpr(
        "ledger_id",
        "calendar_year",
        "title",
        f"{cast_to_total('full_year - gain_value')} AS receipts_value",
        "gain_value",
        f"{cast_to_total('greatest(full_year, 0)')} AS tax_base",
        "tax_full_year AS tax_value",
        "tax_q1 AS advance_q1",
        f"{cast_to_total('tax_half_year - tax_q1')} AS advance_half_year",
        f"{cast_to_total('tax_nine_months - tax_half_year')} AS advance_nine_months",
        f"{cast_to_total('tax_full_year - tax_nine_months')} AS final_payment",
    )


def tax_forms(
    totals: DataFrame,
    regimes: DataFrame,
    brackets: DataFrame,
    entries: DataFrame,
    year: int,
) -> DataFrame:
    """Build the tax form for each ledger with quarterly totals in ``year``, under the ledger's chosen regime.

    The tax base is income minus expenses, floored at zero. Each bracket taxes the portion of the base between its
    threshold and the next, rounded to four decimal places. The amount due is the tax minus payments, so a negative
    value is a refund. The tax and the amount due are null if the ledger has no regime or the regime has no brackets
    for that year. Regime names and entry kinds must match exactly.
    """
    quarter_exprs = [
        f"{total(f'IF(calendar_quarter = {n}, income_value, NULL)')} AS q{n}"
        for n in range(1, 5)
    ]
    grouped_totals = totals.filter(f"calendar_year = {year}").groupBy(
        "ledger_id", "calendar_year"
    )
    tax_bases = (
        grouped_totals.agg(
            *map(expr, quarter_exprs), expr(f"{total('income_value')} AS income_value")
        )
        .join(_get_effective_regimes(regimes, year), "ledger_id", "left")
        .join(_sum_entries_by_kind(entries, year), "ledger_id", "left")
        .withColumns(
            {
                name: expr(cast_to_total(f"coalesce({name}, 0)"))
                for name in ("expense_value", "paid_value")
            }
        )
        .selectExpr(
            "*",
            f"{cast_to_total('greatest(income_value - expense_value, 0)')} AS tax_base",
        )
    )
    # The amount has 4 decimal places and the rate is scaled to an integer, so the product is exact before rounding.
    bracket_amount = cast_to_total(
        "greatest(least(tax_base, bracket.to_value) - bracket.from_value, 0)"
    )
    bracket_tax = f"{cast_to_total(f'round({bracket_amount} * CAST(bracket.rate * 10000 AS DECIMAL(8,0)))')} * 0.0001"
    tax_expr = f"aggregate(scale, CAST(0 AS {TOTAL_TYPE}), (tax, bracket) -> {cast_to_total(f'tax + {bracket_tax}')}) AS tax_value"
    with_tax = lookup(
        with_runtime_stats(tax_bases), _scales(brackets, year), ["regime"], "left"
    ).selectExpr("*", tax_expr)
    return with_tax.selectExpr(
        "ledger_id",
        "calendar_year",
        "regime",
        *[f"q{quarter}" for quarter in range(1, 5)],
        "income_value",
        "expense_value",
        "tax_base",
        "tax_value",
        "paid_value",
        f"{cast_to_total('tax_value - paid_value')} AS due_value",
    )


def _get_effective_regimes(regimes: DataFrame, year: int) -> DataFrame:
    """Return each ledger's latest regime effective in ``year``, breaking ties by the highest ``choice_id``."""
    latest_regime = expr("max_by(regime, struct(from_year, choice_id)) AS regime")
    return (
        regimes.filter(f"from_year <= {year}").groupBy("ledger_id").agg(latest_regime)
    )


def _sum_entries_by_kind(entries: DataFrame, year: int) -> DataFrame:
    distinct_entries = (
        entries.filter(f"tax_year = {year}")
        .select("entry_id", "ledger_id", "kind", "amount")
        .distinct()
    )
    amount_exprs = {
        "expense_value": "IF(kind = 'expense', amount, NULL)",
        "paid_value": "IF(kind = 'payment', amount, NULL)",
    }
    return distinct_entries.groupBy("ledger_id").agg(
        *[expr(f"{total(amount)} AS {name}") for name, amount in amount_exprs.items()]
    )


def _scales(brackets: DataFrame, year: int) -> DataFrame:
    """Collect each regime's brackets into the array column ``scale``, keeping the latest rate for duplicates."""
    return (
        brackets.filter(f"tax_year = {year}")
        .groupBy("regime", "from_value")
        .agg(expr("max_by(rate, bracket_id) AS rate"))
        .selectExpr(
            "*",
            "lead(from_value) OVER (PARTITION BY regime ORDER BY from_value) AS to_value",
        )
        .groupBy("regime")
        .agg(expr("collect_list(struct(from_value, to_value, rate)) AS scale"))
    )
