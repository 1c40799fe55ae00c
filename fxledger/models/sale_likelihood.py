"""Predict the probability that a receipt is sold for rubles.

Variation between traders far exceeds variation between receipts, so this uses a beta-binomial model: each
ledger's sale rate is shrunk towards the mean across ledgers, more strongly the fewer lots it has. Refunds are
rarely sold and are modelled separately.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fxledger.functions.dates import date_key
from fxledger.functions.literals import literal
from fxledger.operators.calendar import Calendar
from fxledger.operators.combine import lookup, with_runtime_stats
from fxledger.operators.history import get_current_versions


def predict_sale_probabilities(
    history: DataFrame, cutoff: date, calendar: Calendar
) -> DataFrame:
    """Return the ``sold`` label and predicted sale probability for current lots dated on or after the cutoff."""
    lots = (
        get_current_versions(history)
        .filter(calendar.holds_key("date_id"))
        .selectExpr(
            "*",
            "(income_usd <= 0) IS TRUE AS is_refund",
            "exchange_value IS NOT NULL AS sold",
        )
    )
    is_training = f"date_id < {date_key(literal(cutoff))}"
    ledger_counts = with_runtime_stats(
        lots.filter(is_training)
        .groupBy("ledger_id", "is_refund")
        .agg(expr("count(*) AS lots"), expr("count_if(sold) AS sales"))
    )
    posterior_mean = "(coalesce(sales, 0) + prior_lots * prior_share) / (coalesce(lots, 0) + prior_lots)"
    # Safe to broadcast: there are at most two priors.
    return (
        lookup(
            lots.filter(f"NOT {is_training}"),
            ledger_counts,
            ["ledger_id", "is_refund"],
            "left",
        )
        .join(broadcast(_fit_beta_priors(ledger_counts)), "is_refund", "left")
        .selectExpr(
            "version_id",
            "ledger_id",
            "sold",
            f"coalesce({posterior_mean}, 0.5) AS sale_probability",
        )
    )


def _fit_beta_priors(ledger_counts: DataFrame) -> DataFrame:
    """Estimate each beta prior's mean and effective sample size (in lots) by the method of moments."""
    decimal_type = "DECIMAL(13,12)"
    pair_sale_rate = (
        "try_divide(double(sales) * (sales - 1), double(lots) * (lots - 1))"
    )
    correlation = "coalesce(try_divide(pair_share - prior_share * prior_share, prior_share * (1 - prior_share)), 0.5)"
    return (
        ledger_counts.groupBy("is_refund")
        .agg(
            expr(f"double(avg(CAST(sales / lots AS {decimal_type}))) AS prior_share"),
            expr(
                f"double(avg(CAST({pair_sale_rate} AS {decimal_type}))) AS pair_share"
            ),
        )
        .selectExpr(
            "is_refund",
            "prior_share",
            f"1 / least(greatest({correlation}, 0.001), 0.9) - 1 AS prior_lots",
        )
    )
