"""Date keys, calendar attributes and strict date parsing."""

from fxledger.functions.literals import literal

# Spreadsheet serial dates count days since this epoch. The serial range covers the years 1 to 9999.
SERIAL_EPOCH = "1899-12-30"
FIRST_SERIAL, END_SERIAL = -693593, 2958466
SECONDS_PER_DAY = 86400


def date_key(day: str) -> str:
    """Convert a date or timestamp to a numeric yyyyMMdd key."""
    return f"(year({day}) * 10000L + month({day}) * 100 + day({day}))"


def _make_date_in_key_month(date_id: str, day: str) -> str:
    return (
        f"make_date(int({date_id} DIV 10000), int({date_id} DIV 100 % 100), int({day}))"
    )


def is_valid_date_key(date_id: str) -> str:
    """Check that a yyyyMMdd key is a valid date in the years 1 to 9999. Only days past 28 need date arithmetic."""
    day = f"{date_id} % 100"
    month_and_day = f"{date_id} % 10000"
    return f"""
        CASE WHEN {date_id} < 10000 OR {date_id} > 99991231 OR {month_and_day} < 100 OR {month_and_day} > 1231
             THEN false
             WHEN {day} <= 28 THEN {day} > 0
             ELSE {day} <= day(last_day({_make_date_in_key_month(date_id, "1")})) END
    """


def key_date(date_id: str) -> str:
    """Convert a yyyyMMdd key to a date, or null if the key is invalid."""
    return f"IF({is_valid_date_key(date_id)}, {_make_date_in_key_month(date_id, f'{date_id} % 100')}, NULL)"


def key_year(date_id: str) -> str:
    """Extract the year from a yyyyMMdd key."""
    return f"try_cast({date_id} DIV 10000 AS INT)"


def key_quarter(date_id: str) -> str:
    """Extract the quarter (1 to 4) from a yyyyMMdd key."""
    return f"int(({date_id} DIV 100 % 100 + 2) DIV 3)"


def quarter_columns(date_id: str) -> list[str]:
    """Derive the ``calendar_year`` and ``calendar_quarter`` columns from a yyyyMMdd key."""
    return [
        f"{key_year(date_id)} AS calendar_year",
        f"{key_quarter(date_id)} AS calendar_quarter",
    ]


def date_parts(day: str) -> list[str]:
    """Return columns for a date's position within its month, quarter and year, all 1-based."""
    return [
        f"dayofyear({day}) AS day_of_year",
        f"day({day}) AS day_of_month",
        f"datediff({day}, trunc({day}, 'quarter')) + 1 AS day_of_quarter",
        f"month({day}) AS month_of_year",
        f"(month({day}) - 1) % 3 + 1 AS month_of_quarter",
        f"quarter({day}) AS calendar_quarter",
        f"year({day}) AS calendar_year",
    ]


def period_boundaries(day: str) -> list[str]:
    """Return columns for a date's month end, quarter start and quarter end."""
    return [
        f"last_day({day}) AS last_of_month",
        f"trunc({day}, 'quarter') AS first_of_quarter",
        f"last_day(add_months(trunc({day}, 'quarter'), 2)) AS last_of_quarter",
    ]


def localized_date_names(day: str, locale: str) -> list[str]:
    """Return columns for the weekday name and capitalized, nominative month name in a locale such as ``ru-RU``."""

    # The CSV writer is Spark's only date formatter that takes a locale.
    def format_date(pattern: str) -> str:
        return f"to_csv(struct({day}), map('dateFormat', '{pattern}', 'locale', {literal(locale)}))"

    return [
        f"{format_date('EEEE')} AS day_name",
        f"initcap({format_date('LLLL')}) AS month_name",
    ]


def display_date_columns(day: str) -> list[str]:
    """Return columns for the week number, English month name and Russian short date.

    Weeks start on Sunday and week 1 contains 1 January, unlike the ISO weeks of ``weekofyear``.
    """
    return [
        f"int((dayofyear({day}) + dayofweek(trunc({day}, 'year')) - 2) DIV 7) + 1 AS week_of_year",
        f"date_format({day}, 'MMMM') AS english_month_name",
        f"{format_dotted_date(day)} AS russian_date",
    ]


def format_dotted_date(day: str) -> str:
    """Format a date or timestamp as dd.MM.yyyy."""
    return f"date_format(date({day}), 'dd.MM.yyyy')"


def parse_dotted_date(text: str) -> str:
    """Parse a dd.MM.yyyy date. Other formats and invalid dates yield null."""
    iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"
    return rf"IF({text} RLIKE r'^\d\d\.\d\d\.(?!0000)\d{{4}}\z', try_cast({iso_date} AS DATE), NULL)"


def parse_iso_time(text: str) -> str:
    """Parse yyyy-MM-dd with an optional HH:mm:ss as a timestamp. Any other input yields null."""
    pattern = r"r'^(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z'"
    return f"IF({text} RLIKE {pattern}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_serial_time(text: str) -> str:
    """Parse a spreadsheet serial date to the nearest second. Values outside the years 1 to 9999 yield null."""
    seconds = f"bigint(round(try_cast({text} AS DECIMAL(31,24)) * {SECONDS_PER_DAY}))"
    start_seconds = FIRST_SERIAL * SECONDS_PER_DAY
    end_seconds = END_SERIAL * SECONDS_PER_DAY
    timestamp = f"TIMESTAMP_NTZ'{SERIAL_EPOCH}' + INTERVAL '1' SECOND * {seconds}"
    return f"IF({seconds} >= {start_seconds} AND {seconds} < {end_seconds}, {timestamp}, NULL)"
