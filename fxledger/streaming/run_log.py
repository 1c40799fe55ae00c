"""Streaming aggregation of the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fxledger.operators.run_log import compute_daily_health
from fxledger.storage.warehouse import Transaction, Warehouse
from fxledger.streaming.runner import read_inbox_stream, start_stream

RUN_HEALTH_TABLE = "run_health"

# The state store holds one row per day and step, regardless of log size.
STATE_PARTITIONS = 2


def start_run_log_stream(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of calls, failures and unfinished calls per day and step."""

    def upsert_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        transaction.upsert(RUN_HEALTH_TABLE, updates_df, ["run_day", "step"])

    # The number of state partitions comes from the session config, so use a dedicated session for this query.
    session = warehouse.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    return start_stream(
        warehouse,
        "run_log",
        compute_daily_health(read_inbox_stream(session, inbox, "run_log")),
        upsert_batch,
        interval,
    )
