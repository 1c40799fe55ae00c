"""The income fact table, which must be rebuilt whenever the history changes."""

from datetime import datetime

from fxledger.functions.dates import key_year
from fxledger.functions.literals import literal
from fxledger.operators.valuation import build_fact_income
from fxledger.plans.history.store import HISTORY_TABLE
from fxledger.storage.audit import utc_now
from fxledger.storage.files import Counts
from fxledger.storage.warehouse import Transaction

RATES_TABLE = "daily_rates"
FACTS_TABLE = "fact_income"


def write_facts(transaction: Transaction, now: datetime) -> Counts:
    """Overwrite the year-partitioned fact table from the current versions and rates, counting the ``priced`` lots."""
    # Generate ids in the write stage so that a retried task cannot duplicate another task's ids.
    facts_df = build_fact_income(
        transaction.read(HISTORY_TABLE), transaction.read(RATES_TABLE)
    ).selectExpr(
        "monotonically_increasing_id() + 1 AS fact_id",
        "version_id",
        "kind",
        "ledger_id",
        "date_id",
        "batch_id",
        "income_value",
        f"{literal(now)} AS created_at",
        f"{key_year('date_id')} AS calendar_year",
    )
    return transaction.replace(
        FACTS_TABLE, facts_df, ["calendar_year"], count={"priced": "kind = 'income'"}
    )


def refresh_facts(transaction: Transaction) -> None:
    """Rebuild the fact table if it exists."""
    if transaction.has(FACTS_TABLE):
        write_facts(transaction, utc_now())
