"""Exact money arithmetic, parsing and formatting. Rounding is always half away from zero (HALF_UP)."""

MONEY_TYPE = "DECIMAL(19,4)"
TOTAL_TYPE = "DECIMAL(29,4)"


def multiply_money(amount: str, rate: str) -> str:
    """Multiply two scale-4 decimals exactly, rounding once to 4 decimal places.

    A direct product exceeds the maximum precision of 38, so Spark would first round it to 7 places and turn
    0.0001 * 60.4996 into 0.0061. Scaling the rate to an integer number of ten-thousandths avoids double rounding.
    """
    scaled_rate = f"CAST({rate} * 10000 AS DECIMAL(19,0))"
    return f"CAST(round({amount} * {scaled_rate}) * 0.0001 AS {TOTAL_TYPE})"


def cast_to_total(amount: str) -> str:
    """Cast an amount to the decimal type used for totals."""
    return f"CAST({amount} AS {TOTAL_TYPE})"


def total(amount: str) -> str:
    """Sum a group's amounts exactly, returning 0 if all are null."""
    return cast_to_total(f"coalesce(sum({amount}), 0)")


def is_plain_amount(text: str) -> str:
    """Check that the text consists of ASCII digits with an optional minus sign and fractional part."""
    return rf"({text} RLIKE r'^-?\d+(\.\d+)?\z')"


def parse_amount(text: str) -> str:
    """Parse an amount such as ``-12.5``. Other formats and amounts that overflow yield null."""
    return f"IF({is_plain_amount(text)}, try_cast({text} AS {MONEY_TYPE}), NULL)"


def parse_comma_decimal(text: str) -> str:
    """Parse an amount with a decimal comma or point, such as ``66,1001``. Invalid input yields null."""
    return parse_amount(f"replace({text}, ',', '.')")


def decimal_to_string(value: str) -> str:
    """Format a decimal in plain notation, without trailing fractional zeros or a trailing decimal point."""
    # Adding 0.0 guarantees a decimal point. Unlike cast, try_cast avoids scientific notation regardless of ANSI mode.
    decimal_str = f"try_cast({value} + 0.0 AS STRING)"
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {decimal_str}))"
