"""Register the library's functions for use from Spark SQL.

They are defined as SQL UDFs, which Catalyst inlines, so they add no overhead to the underlying expressions.
"""

from pyspark.sql import SparkSession

from fxledger.functions import dates, money, text

_FUNCTION_DEFINITIONS = {
    "date_key": f"(day DATE) RETURNS BIGINT RETURN {dates.date_key('day')}",
    "key_date": f"(date_id BIGINT) RETURNS DATE RETURN {dates.key_date('date_id')}",
    "parse_dotted_date": f"(text STRING) RETURNS DATE RETURN {dates.parse_dotted_date('text')}",
    "parse_comma_decimal": f"(text STRING) RETURNS {money.MONEY_TYPE} RETURN {money.parse_comma_decimal('text')}",
    "money_product": (
        f"(amount {money.TOTAL_TYPE}, rate {money.MONEY_TYPE}) RETURNS {money.TOTAL_TYPE} "
        f"RETURN {money.multiply_money('amount', 'rate')}"
    ),
    "decimal_to_string": f"(value DECIMAL(36,16)) RETURNS STRING RETURN {money.decimal_to_string('value')}",
    "split_to_rows": (
        "(text STRING, separator STRING) RETURNS TABLE (item_no INT, item STRING) "
        f"RETURN SELECT pos + 1, col FROM posexplode({text.split_items('text', 'separator')})"
    ),
}


def register_functions(spark: SparkSession, *names: str) -> None:
    """Register the named functions (all by default) as temporary functions in this session."""
    for name in names or _FUNCTION_DEFINITIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{_FUNCTION_DEFINITIONS[name]}"
        )
