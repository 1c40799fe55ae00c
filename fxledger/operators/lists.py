"""Explode delimited strings into rows."""

from pyspark.sql import DataFrame

from fxledger.functions.literals import literal
from fxledger.functions.text import split_items


def split_to_rows(df: DataFrame, column: str, separator: str | None) -> DataFrame:
    """Explode a delimited column into one row per trimmed, non-empty ``item``, with a 1-based ``item_no``.

    The separator is a single literal character; None yields no rows. Duplicate items are preserved.
    """
    items = split_items(column, f"string({literal(separator)})")
    return df.selectExpr(
        f"* EXCEPT ({column})", f"posexplode({items}) AS (_index, item)"
    ).selectExpr("* EXCEPT (_index, item)", "_index + 1 AS item_no", "item")
