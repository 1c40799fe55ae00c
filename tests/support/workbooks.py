"""Helpers for building xlsx files and parsing them in plain Python."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape

HEADER = ["Date", "IncomeUsd", "ExchangeDate", "ExchangeValue", "ExchangeRate"]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """An XML fragment with a cell's type attribute and content, written to the sheet verbatim."""


def number(text):
    return RawCell(f"><v>{text}</v>")


def zip_parts(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook_parts(rows, header=HEADER, sheet="Sheet1", shared=True):
    """Build the XML parts of a workbook with the rows on its second sheet. Cells and rows that are None are omitted."""
    shared_strings = []

    def render_cell(value):
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return number(value)
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        shared_strings.append(f"<si>{text}</si>")
        return (
            f' t="s"><v>{len(shared_strings) - 1}</v>'
            if shared
            else f' t="inlineStr"><is>{text}</is>'
        )

    def render_row(row_no, values):
        cells = [
            f'<c r="{chr(65 + i)}{row_no}"{render_cell(v)}</c>'
            for i, v in enumerate(values)
            if v is not None
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    def render_relationships(*targets):
        items = [
            f'<Relationship Id="r{i}" Type="{_DOCUMENT_RELS_NS}/{k}" Target="{t}"/>'
            for i, (k, t) in enumerate(targets)
        ]
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(items)}</Relationships>'

    body = "".join(
        render_row(row_no, values)
        for row_no, values in enumerate([header, *rows], 1)
        if values is not None
    )
    sheets = f'<sheet name="Notes" sheetId="1" r:id="r0"/><sheet name="{sheet}" sheetId="2" r:id="r1"/>'
    return {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }


def build_workbook(rows, **options):
    return zip_parts(build_workbook_parts(rows, **options))


def parse_amount(text):
    amount = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=400))
    if abs(amount) >= 10**15:
        raise ValueError(text)
    return amount


def _parse_cell(header, text, is_number):
    if header.endswith("Date"):
        if is_number:
            seconds = (Decimal(text) * 86400).to_integral_value(ROUND_HALF_UP)
            return datetime(1899, 12, 30) + timedelta(seconds=int(seconds))
        return datetime.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII)[0]
        )
    return parse_amount(
        text if is_number else re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII)[0]
    )


def _read_sheet_cells(content):
    """Return the cells of Sheet1 keyed by row number and column letters, or None if the sheet is missing."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    rel_ids = [
        s.getAttribute("r:id")
        for s in find_elements("xl/workbook.xml", "sheet")
        if s.getAttribute("name") == "Sheet1"
    ]
    if not rel_ids:
        return None
    rel_targets = {
        r.getAttribute("Id"): r.getAttribute("Target")
        for r in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = (
        find_elements("xl/sharedStrings.xml", "si")
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    grid = {}
    for cell in find_elements(
        "xl/" + rel_targets[rel_ids[0]].removeprefix("/xl/"), "c"
    ):
        letters, row_no = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        cell_type = cell.getAttribute("t")
        value = (
            get_text(shared_strings[int(get_text(cell, "v"))], "t")
            if cell_type == "s"
            else get_text(cell, "t") + get_text(cell, "v")
        )
        grid.setdefault(int(row_no), {})[letters] = (
            "TRUE" if cell_type == "b" else value.strip(" "),
            not cell_type,
        )
    return grid


def read_workbook(content):
    """Parse a workbook and return its status, its rows as (row_no, five values) and the number of invalid cells."""
    try:
        grid = _read_sheet_cells(content)
    except Exception:
        return "unreadable", None, None
    if grid is None:
        return "no_sheet", None, None
    columns = {text.lower(): letters for letters, (text, _) in grid.pop(1, {}).items()}
    if any(header.lower() not in columns for header in HEADER):
        return "no_header", None, None
    rows, bad_cell_count = [], 0
    for row_no, cells in grid.items():
        selected_cells = [
            cells.get(columns[header.lower()], ("", False)) for header in HEADER
        ]
        values = [None] * 5
        for index, (text, is_number) in enumerate(selected_cells):
            try:
                values[index] = (
                    _parse_cell(HEADER[index], text, is_number) if text else None
                )
            except (TypeError, ValueError, ArithmeticError):
                bad_cell_count += 1
        if any(text for text, _ in selected_cells):
            rows.append((row_no, *values))
    return "bad_cell" if bad_cell_count else "accepted", rows, bad_cell_count
