"""SQL views over the warehouse tables."""

from fxledger.functions.catalog import register_functions
from fxledger.operators.books import with_hash_keys
from fxledger.operators.calendar import Calendar
from fxledger.operators.valuation import quarter_totals
from fxledger.plans.calendar.store import get_stored_calendar
from fxledger.plans.history.store import HISTORY_TABLE
from fxledger.plans.loads.facts import FACTS_TABLE
from fxledger.storage.warehouse import Warehouse

QUARTER_INCOME_VIEW = "quarter_income"


def create_views(warehouse: Warehouse, calendar: Calendar | None = None) -> None:
    """Register temp views for the latest snapshot's tables and quarterly totals, plus the library's SQL functions."""
    snapshot = warehouse.snapshot()
    views = {name: snapshot.read(name) for name in snapshot.tables}
    if HISTORY_TABLE in views:
        # The hash keys are not stored; they are computed only for queries that select them.
        views[HISTORY_TABLE] = with_hash_keys(views[HISTORY_TABLE])
    if FACTS_TABLE in views:
        views[QUARTER_INCOME_VIEW] = quarter_totals(
            views[FACTS_TABLE], calendar or get_stored_calendar(snapshot)
        )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    register_functions(warehouse.spark)
