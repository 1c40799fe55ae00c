"""Tests for similarity search, approximate quantiles, ML models and income tax."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import expr

from fxledger.models.bank_rates import predict_bank_rates
from fxledger.models.income_forecast import forecast_next_quarter
from fxledger.models.sale_likelihood import predict_sale_probabilities
from fxledger.operators import similarity
from fxledger.operators.calendar import BOOKKEEPING_YEARS
from fxledger.operators.estimates import estimate_amount_quantiles
from fxledger.operators.tax import TaxBracket, income_tax
from fxledger.sources.tables import read_table
from tests.support.rows import to_sorted_tuples

CUTOFF = date(2022, 1, 1)


@pytest.fixture(scope="module")
def history(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "income_history")


def overwrite_and_repartition(history_df, condition, **overrides):
    """Repartition the history and overwrite the given columns in rows that match the condition."""
    updated_columns = {
        name: expr(f"IF({condition}, {value}, {name})")
        for name, value in overrides.items()
    }
    return history_df.repartition(5).withColumns(updated_columns)


@pytest.mark.parametrize(
    ("threshold", "crowd"),
    [(Fraction(1, 2), 64), (Fraction(1, 2), 12), (Fraction(4, 5), 5)],
)
def test_similar_pairs_match_brute_force_jaccard(frame, monkeypatch, threshold, crowd):
    monkeypatch.setattr(similarity, "LEDGERS_PER_KEY", crowd)
    monkeypatch.setattr(similarity, "COPIES_PER_BLOCK", 4)
    rng = random.Random(7)
    receipt_sets = [
        {0, *rng.sample(range(16), rng.randint(2, 12))} for _ in range(80)
    ] + [set(range(1, 9))] * 15
    lots = [
        {"ledger_id": n, "date_id": item % 3, "income_usd": item}
        for n, items in enumerate(receipt_sets)
        for item in items
    ]
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            enumerate(receipt_sets), 2
        )
        if min(len(left), len(right)) >= 5
        and Fraction(len(left & right), len(left | right)) >= threshold
    ]
    assert (
        to_sorted_tuples(
            similarity.find_similar_pairs(frame("income_history", lots * 2), threshold)
        )
        == expected
    )


def test_ledgers_of_any_size_match_exactly_at_the_threshold(frame):
    receipt_sets, expected = [], []
    for size in range(5, 70):
        # Extra ledgers that match nothing make the shared half either more or less frequent than the other half.
        receipts = range(size * 1000, size * 1000 + size * 2)
        frequent_receipts = receipts[:size] if size % 2 else receipts[size:]
        expected.append((len(receipt_sets), len(receipt_sets) + 1, size, 0.5))
        receipt_sets += [receipts[:size], receipts]
        receipt_sets += [
            [
                *frequent_receipts,
                *range(receipts[0] + offset, receipts[0] + offset + size + 1),
            ]
            for offset in (300, 600)
        ]
    lots = [
        {"ledger_id": n, "date_id": 1, "income_usd": item}
        for n, items in enumerate(receipt_sets)
        for item in items
    ]
    assert (
        to_sorted_tuples(similarity.find_similar_pairs(frame("income_history", lots)))
        == expected
    )


@pytest.mark.parametrize("with_neighbour", [0, 1])
def test_shared_receipts_below_threshold_generate_no_candidate_pairs(
    spark, monkeypatch, with_neighbour
):
    # 2,000 ledgers have six of their ten receipts in common, and may share a seventh with one neighbour.
    amount_expr = f"CASE WHEN day < 6 THEN 0 WHEN day < {6 + with_neighbour} THEN id DIV 2 ELSE id END AS income_usd"
    days_df = spark.range(2_000).selectExpr("id", "explode(sequence(0, 9)) AS day")
    lots_df = days_df.selectExpr(
        "id AS ledger_id", "day AS date_id", amount_expr, "bigint(NULL) AS end_batch_id"
    )
    original_candidate_pairs = similarity.candidate_pairs
    candidate_dfs = []
    monkeypatch.setattr(
        similarity,
        "candidate_pairs",
        lambda *args: candidate_dfs.append(original_candidate_pairs(*args))
        or candidate_dfs[0],
    )
    assert (
        similarity.find_similar_pairs(lots_df).count()
        == candidate_dfs[0].count()
        == 1_000 * with_neighbour
    )


def test_rejects_settings_that_match_on_a_single_shared_receipt(frame):
    with pytest.raises(ValueError, match="single shared receipt"):
        similarity.find_similar_pairs(frame("income_history", []), min_receipts=1)


def test_quantiles_preserve_decimal_precision_of_large_amounts(frame):
    amounts = (
        ["-999999999999999.9999"] * 6
        + ["99999999999.9999"] * 3
        + ["999999999999999.9999"]
    )
    lots_df = frame(
        "income_history",
        [{"date_id": 20200101, "income_usd": amount} for amount in amounts],
    )
    assert to_sorted_tuples(estimate_amount_quantiles(lots_df, BOOKKEEPING_YEARS)) == [
        (2020, 1, 10, *map(Decimal, dict.fromkeys(amounts)))
    ]


def test_forecasts_beat_naive_baseline_by_ten_percent_on_large_dataset(
    spark, data_root
):
    lots_df = read_table(spark, str(data_root / "sf0.1"), "income_history")
    forecasts_df = forecast_next_quarter(lots_df, CUTOFF, BOOKKEEPING_YEARS)
    ledger_count, error_ratio = forecasts_df.selectExpr(
        "count(*)",
        "sum(abs(forecast_usd - actual_usd)) / sum(abs(previous_usd - actual_usd))",
    ).first()
    assert ledger_count >= 2000
    assert error_ratio <= 0.9


def test_forecasts_ignore_lots_after_cutoff(history):
    altered_df = overwrite_and_repartition(
        history, "date_id >= 20220101", income_usd="7", ledger_id="ledger_id + 1"
    )
    expected_df, actual_df = (
        forecast_next_quarter(lots_df, CUTOFF, BOOKKEEPING_YEARS)
        for lots_df in (history, altered_df)
    )
    assert to_sorted_tuples(
        expected_df, "ledger_id", "forecast_usd"
    ) == to_sorted_tuples(actual_df, "ledger_id", "forecast_usd")


def test_sale_probabilities_ignore_sales_after_cutoff(history):
    altered_df = overwrite_and_repartition(
        history,
        "date_id >= 20220101",
        exchange_value="NULL",
        exchange_date_id="NULL",
        batch_id="0",
    )
    expected_df, actual_df = (
        predict_sale_probabilities(lots_df, CUTOFF, BOOKKEEPING_YEARS)
        for lots_df in (history, altered_df)
    )
    assert to_sorted_tuples(
        expected_df, "version_id", "sale_probability"
    ) == to_sorted_tuples(actual_df, "version_id", "sale_probability")


def test_predicted_rates_ignore_bank_rates_after_cutoff(spark, data_root, history):
    rates_df = read_table(spark, str(data_root / "sf0.01"), "daily_rates")
    altered_df = overwrite_and_repartition(
        history, "exchange_date_id >= 20220101", exchange_rate="70"
    )
    expected_df, actual_df = (
        predict_bank_rates(lots_df, rates_df, CUTOFF, BOOKKEEPING_YEARS)
        for lots_df in (history, altered_df)
    )
    assert to_sorted_tuples(
        expected_df, "version_id", "predicted_rate"
    ) == to_sorted_tuples(actual_df, "version_id", "predicted_rate")


def test_tax_is_progressive_and_rounded_to_whole_rubles(frame):
    brackets_by_year = {
        2020: [TaxBracket(100, Decimal("20.5")), TaxBracket(0, Decimal(10))]
    }
    incomes_df = frame(
        "year INT, income DECIMAL(29,4)",
        [(2019, 5), (2020, -5), (2020, "4.9999"), (2020, 5), (2030, 300)],
    )
    taxes = to_sorted_tuples(
        incomes_df.selectExpr("*", income_tax("income", "year", brackets_by_year))
    )
    assert [tax for *_, tax in taxes] == [None, 0, 0, 1, 51]
