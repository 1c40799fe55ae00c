"""Extract raw cells from an xlsx worksheet inside a Spark task.

This module only does what Spark has no built-in function for: unzipping and locating cells. Validation and
type conversion are left to Spark. The module is pickled by value for executors, so it must not import fxledger.
"""

import io
import posixpath
import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

ROWS_PER_BATCH = 10_000
BYTES_PER_READ = 65_536

# A cell's text, and whether the workbook stores it as a number.
Cell = tuple[str, bool]
Batches = Iterator[pa.RecordBatch]

# Exceptions raised by the zip and XML readers on truncated, encrypted or non-xlsx content.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class InvalidWorkbookError(Exception):
    """Raised when a workbook cannot be read as an income book. The message is the ``fault`` code."""


def unpack_batches(batches: Batches, sheet: str, headers: Mapping[str, str]) -> Batches:
    """Explode each file's ``content`` into its worksheet rows, followed by a status row with the ``fault``, if any.

    ``headers`` maps each output column to its header. The other input columns are repeated on every row.
    """
    cell_type = pa.struct([("text", pa.string()), ("is_number", pa.bool_())])
    for batch in batches:
        file_metadata = batch.drop_columns(["content"])
        rows = (
            (file_index, *row)
            for file_index, content in enumerate(batch.column("content"))
            for row in _iter_file_rows(content.as_py(), sheet, list(headers.values()))
        )
        for chunk in batched(rows, ROWS_PER_BATCH):
            file_indexes, faults, row_numbers, *cell_columns = zip(*chunk)
            yield pa.record_batch(
                [
                    *file_metadata.take(pa.array(file_indexes)).columns,
                    pa.array(faults, pa.string()),
                    pa.array(row_numbers, pa.int32()),
                    *[pa.array(column, cell_type) for column in cell_columns],
                ],
                [*file_metadata.schema.names, "fault", "row_no", *headers],
            )


def _iter_file_rows(
    content: bytes | None, sheet: str, headers: Sequence[str]
) -> Iterator[tuple]:
    fault = None
    try:
        with ZipFile(io.BytesIO(content or b"")) as archive:
            rows = _iter_sheet_rows(archive, sheet)
            columns = _find_header_columns(*next(rows, (1, {})), headers)
            for row_no, cells in rows:
                yield None, row_no, *map(cells.get, columns)
    except InvalidWorkbookError as error:
        fault = str(error)
    except _CORRUPT_FILE_ERRORS:
        fault = "unreadable"
    yield fault, None, *[None] * len(headers)


def _find_header_columns(
    row_no: int, cells: Mapping[int, Cell], headers: Sequence[str]
) -> list[int]:
    column_by_header = {
        text.strip(" ").lower(): column
        for column, (text, _) in sorted(cells.items(), reverse=True)
    }
    if row_no != 1 or any(header.lower() not in column_by_header for header in headers):
        raise InvalidWorkbookError("no_header")
    return [column_by_header[header.lower()] for header in headers]


def _iter_sheet_rows(
    archive: ZipFile, sheet: str
) -> Iterator[tuple[int, dict[int, Cell]]]:
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    part_paths = _read_relationships(archive, workbook_path)
    sheets = {
        entry.get("name"): entry
        for entry in _iter_elements(archive, workbook_path, "sheet", within="sheets")
    }
    if sheet not in sheets:
        raise InvalidWorkbookError("no_sheet" if sheets else "unreadable")
    attributes = {
        name.rpartition("}")[2]: value for name, value in sheets[sheet].items()
    }
    string_items = (
        _iter_elements(archive, part_paths["sharedStrings"], "si")
        if "sharedStrings" in part_paths
        else ()
    )
    shared_strings = [_parse_string(item) for item in string_items]

    row_no = 0
    for row in _iter_elements(
        archive, part_paths[attributes["id"]], "row", within="sheetData"
    ):
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no < 2**31:
            raise InvalidWorkbookError("unreadable")
        cells = {}
        column = 0
        namespace = _get_namespace(row)
        for cell in row.findall(namespace + "c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cells[column] = _parse_cell(cell, namespace, shared_strings)
        yield row_no, cells


def _read_relationships(archive: ZipFile, part_path: str) -> dict[str, str]:
    """Return the archive paths of a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    paths = {}
    for relationship in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        path = posixpath.normpath(
            posixpath.join("/", folder, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return paths


def _iter_elements(
    archive: ZipFile, part_path: str, tag: str, within: str | None = None
) -> Iterator[Element]:
    """Stream the ``tag`` elements under a part's root, or its ``within`` child, without loading the whole part."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)

    def drain_elements(end: int | None) -> Iterator[Element]:
        for parent in document.findall(f"*/{{*}}{within}" if within else "*"):
            yield from (
                child for child in parent[:end] if child.tag.rpartition("}")[2] == tag
            )
            del parent[:end]

    with archive.open(part_path) as stream:
        while chunk := stream.read(BYTES_PER_READ):
            # Hold back the last element, which may be only partially parsed.
            yield from drain_elements(-1)
            parser.feed(chunk)
    parser.close()
    yield from drain_elements(None)


def _get_namespace(element: Element) -> str:
    return element.tag[: element.tag.rfind("}") + 1]


def _parse_string(item: Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    namespace = _get_namespace(item)
    return "".join(
        run.findtext(namespace + "t", "")
        for run in [item, *item.findall(namespace + "r")]
    )


def _parse_cell(cell: Element, namespace: str, shared: Sequence[str]) -> Cell:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_parse_string, cell.findall(namespace + "is"))), False
    raw_value = cell.findtext(namespace + "v", "")
    if raw_value and cell_type == "s":
        return shared[int(raw_value)], False
    if raw_value and cell_type == "b":
        return "FALSE" if raw_value == "0" else "TRUE", False
    return raw_value, cell_type == "n"


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
