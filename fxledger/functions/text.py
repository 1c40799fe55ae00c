"""Parse delimited lists and integers from strings."""


def trim_to_null(text: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return f"IF(trim({text}) = '', NULL, trim({text}))"


def split_items(text: str, separator: str) -> str:
    """Split on a literal single-character separator into an array of space-trimmed, non-empty items.

    The result is null if the text is null or the separator is not exactly one character.
    """
    pattern = rf"concat(r'\x{{', hex(ascii({separator})), '}}')"
    items = (
        f"array_remove(transform(split({text}, {pattern}), piece -> trim(piece)), '')"
    )
    return f"IF(length({separator}) = 1, {items}, NULL)"


def parse_key(text: str) -> str:
    """Parse an id of 1 to 18 ASCII digits. Any other input yields null."""
    return rf"IF({text} RLIKE r'^\d{{1,18}}\z', try_cast({text} AS BIGINT), NULL)"


def parse_integer(text: str) -> str:
    """Parse a 32-bit integer from ASCII digits with an optional sign. Any other input yields null."""
    return rf"IF({text} RLIKE r'^[-+]?\d+\z', try_cast({text} AS INT), NULL)"
