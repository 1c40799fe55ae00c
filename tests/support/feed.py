"""Helpers for building rate feed responses and parsing them in plain Python."""

import re
from datetime import date
from xml.etree import ElementTree

from tests.support.workbooks import parse_amount


def record(day, value, nominal=1):
    return f'<Record Date="{day}"><Nominal>{nominal}</Nominal><Value>{value}</Value></Record>'


def build_response(*records):
    return (
        f'<?xml version="1.0"?>\n<ValCurs name="made up">{"".join(records)}</ValCurs>'
    )


def _quote(element):
    raw_fields = (
        element.get("Date"),
        element.findtext("Nominal"),
        element.findtext("Value"),
    )
    day, nominal, value = ((text or "").strip() for text in raw_fields)
    return (
        (
            date(
                *map(
                    int,
                    reversed(re.fullmatch(r"(\d\d)\.(\d\d)\.(\d{4})", day).groups()),
                )
            )
            if day
            else None
        ),
        int(re.fullmatch(r"[-+]?\d{1,9}", nominal)[0]) if nominal else None,
        (
            parse_amount(re.fullmatch(r"-?\d+(\.\d+)?", value.replace(",", "."))[0])
            if value
            else None
        ),
    )


def parse_response(body):
    """Return the parse status and a list of (day, nominal, rate) quotes, which is None if parsing fails."""
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return "malformed", None
    try:
        return "loaded", [_quote(element) for element in root.findall(".//Record")]
    except (AttributeError, TypeError, ValueError):
        return "bad_field", None
