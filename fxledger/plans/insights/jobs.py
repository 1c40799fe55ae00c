"""Jobs for approximate aggregation, sampling, similarity search and prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fxledger.models.bank_rates import predict_bank_rates
from fxledger.models.income_forecast import forecast_next_quarter
from fxledger.models.sale_likelihood import predict_sale_probabilities
from fxledger.operators import estimates
from fxledger.operators.calendar import Calendar
from fxledger.operators.similarity import find_similar_pairs
from fxledger.plans.calendar.store import resolve_calendar
from fxledger.sources.tables import read_table, read_tables

# Train/test split date: models are trained on earlier days and evaluated on the rest.
DEFAULT_CUTOFF = date(2022, 1, 1)


def approx_income_quantiles(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile receipt amounts per quarter.

    Each estimate is an observed amount, with a relative rank error well below 0.1%.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return estimates.estimate_amount_quantiles(
        read_table(spark, data_dir, "income_history"), calendar
    )


def approx_distinct_receipts(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Estimate distinct ledger and receipt counts in the landed books, where rows repeat across batches.

    Returns one row per month, one per year and a grand total. The standard error is below 1%.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return estimates.estimate_distinct_receipts(
        read_table(spark, data_dir, "income_book"), calendar
    )


def similar_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ledgers that share at least half of their receipts, which suggests a duplicate trader.

    Receipts are matched on day and amount, and ledgers with fewer than five are excluded. The search has no false
    negatives.
    """
    return find_similar_pairs(read_table(spark, data_dir, "income_history"))


def audit_sample_lots(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Select lots for audit by monetary unit sampling, at an interval of 100,000 USD within each year.

    The sample is deterministic, and larger lots are more likely to be selected. ``hits`` is the number of sampled
    dollars that fall within a lot.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return estimates.monetary_unit_sample(
        read_table(spark, data_dir, "income_history"), calendar=calendar
    )


def forecast_quarter_income(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Forecast each ledger's USD income for the quarter starting at the cutoff, alongside the actuals.

    The model is trained only on lots before the cutoff. ``previous_usd`` is the naive baseline forecast.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return forecast_next_quarter(
        read_table(spark, data_dir, "income_history"), cutoff, calendar
    )


def predict_lot_sale(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Predict the probability that each lot dated on or after the cutoff was sold.

    A high probability with no recorded sale may indicate a missing entry. Predictions are based on the ledger's
    behavior before the cutoff, never on the lot's own sale columns.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return predict_sale_probabilities(
        read_table(spark, data_dir, "income_history"), cutoff, calendar
    )


def impute_bank_rates(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Predict bank rates to impute missing values and to validate the rates entered for recent sales.

    The prediction is the official rate times the ledger's typical bank-to-official ratio before the cutoff.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return predict_bank_rates(
        *read_tables(spark, data_dir, "income_history", "daily_rates"), cutoff, calendar
    )
