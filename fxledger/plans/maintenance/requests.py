"""Extract ledger keys and key mappings from pending maintenance requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.functions.text import parse_key
from fxledger.operators.lists import split_to_rows
from fxledger.operators.relations.preview import Operation


def get_report_keys(requests: DataFrame) -> DataFrame:
    """Return the ledger ids from report-only requests, which specify no change operation."""
    change_operations = ", ".join(str(operation) for operation in Operation)
    return requests.filter(
        f"operation IS NULL OR operation NOT IN ({change_operations})"
    ).selectExpr("old_ledger_id AS key")


def get_delete_keys(requests: DataFrame, with_lists: bool = False) -> DataFrame:
    """Return the ledger ids from delete requests, optionally including the ids in their key lists."""
    delete_requests = requests.filter(f"operation = {Operation.DELETE}")
    keys = delete_requests.selectExpr("old_ledger_id AS key")
    return (
        keys.unionByName(
            explode_key_lists(delete_requests).selectExpr("ledger_id AS key")
        )
        if with_lists
        else keys
    )


def explode_key_lists(requests: DataFrame) -> DataFrame:
    """Explode each key list into one row per item, with the parsed ``ledger_id`` or null if the item is invalid."""
    items = split_to_rows(requests.select("request_id", "key_list"), "key_list", ",")
    return items.selectExpr("*", f"{parse_key('item')} AS ledger_id")


def build_key_mapping(requests: DataFrame, operation: Operation) -> DataFrame:
    """Map each old ledger id to its new id, using the latest request per ledger."""
    return (
        requests.filter(f"operation = {operation} AND old_ledger_id <> new_ledger_id")
        .groupBy(expr("old_ledger_id AS old_key"))
        .agg(expr("max_by(new_ledger_id, request_id) AS new_key"))
    )
