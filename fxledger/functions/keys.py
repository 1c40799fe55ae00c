"""GUID-formatted hash keys that external systems use to identify a lot and its content."""

# The (start, length) byte ranges of the digest in each GUID group. The first three groups are little-endian.
_GUID_GROUPS = (
    ((4, 1), (3, 1), (2, 1), (1, 1)),
    ((6, 1), (5, 1)),
    ((8, 1), (7, 1)),
    ((9, 2),),
    ((11, 6),),
)


def format_guid(digest: str) -> str:
    """Format the first 16 bytes of a binary digest as an uppercase GUID."""
    groups = [
        ", ".join(f"substr({digest}, {start}, {length})" for start, length in group)
        for group in _GUID_GROUPS
    ]
    return f"concat_ws('-', {', '.join(f'hex(concat({group}))' for group in groups)})"


def key_digest(*parts: str) -> str:
    """Compute the binary SHA-256 of the parts joined by ``||``, encoding nulls as the string ``null``."""
    string_parts = ", ".join(
        f"coalesce(try_cast({part} AS STRING), 'null')" for part in parts
    )
    return f"unhex(sha2(concat_ws('||', {string_parts}), 256))"
