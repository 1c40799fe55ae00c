"""Parse rate feed responses: XML documents with one ``Record`` per quote date, at any nesting depth."""

from pyspark.sql import DataFrame, SparkSession

from fxledger.functions.dates import parse_dotted_date
from fxledger.functions.money import parse_comma_decimal
from fxledger.functions.text import parse_integer
from fxledger.storage.files import list_scan_files

# Read all fields as strings: with a decimal type, Spark would parse 61,9057 as 619057.
RESPONSE_SCHEMA = "Record ARRAY<STRUCT<_Date: STRING, Nominal: STRING, Value: STRING>>, _corrupt_record STRING"
_IS_MALFORMED = "_answer IS NULL OR _answer._corrupt_record IS NOT NULL"

# Maps each quote column to its source Record field and parser.
_FIELDS = {
    "quote_date": ("_Date", parse_dotted_date),
    "nominal": ("Nominal", parse_integer),
    "rate": ("Value", parse_comma_decimal),
}
QUOTE_COLUMNS = tuple(_FIELDS)

# Spark's parser stops at the root's closing tag and ignores trailing content, such as a second response.
# Renaming the first and last tags ensures the document parses only if they delimit the same element.
_XML_MISC = r"(?:\s++|<\?(?>.*?\?>)|<!--(?>.*?-->))*+"
_PROLOG = rf"\A\x{{FEFF}}?{_XML_MISC}(?:<!DOCTYPE[^>\[]*+(?:\[.*?\])?\s*>{_XML_MISC})?"
_TAG_BODY = r'(?:[^<>"\x27]++|"[^"]*+"|\x27[^\x27]*+\x27)*+'
_ROOT_WITH_CONTENT = (
    rf"(?s)({_PROLOG})<([^\s/>]++)({_TAG_BODY}(?<!/)>.*)</\2\s*>{_XML_MISC}\z"
)
_EMPTY_ROOT = rf"(?s){_PROLOG}<{_TAG_BODY}(?<=/)>{_XML_MISC}\z"

# Spark's parser only reads Records that are direct children of the root. Deeper ones are extracted into a flat list.
_NON_ELEMENT_MARKUP = r"<!--(?>.*?-->)|<!\[CDATA\[(?>.*?\]\]>)|<\?(?>.*?\?>)"
_RECORD_START = rf"(?s){_NON_ELEMENT_MARKUP}|(<Record)[\s/>]"
_WHOLE_RECORD = rf"(?s){_NON_ELEMENT_MARKUP}|(<Record(?=[\s/>]){_TAG_BODY}(?:(?<=/)>|>.*?</Record\s*>))"


def read_rate_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``payload_id`` and ``body`` of each file. Raise an error if the folder is missing.

    The ID is null unless the file is named ``<payload id>.xml`` or ``<payload id>``. Files are decoded as UTF-8.
    Quote data is ASCII, so it is also read correctly from files in a single-byte encoding.
    """
    payload_id_expr = r"try_cast(regexp_extract(path, r'/(-?\d+)(\.xml)?\z', 1) AS BIGINT) AS payload_id"
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    non_empty_files = files.selectExpr(
        "_metadata.file_path AS path", "make_valid_utf8(string(content)) AS body"
    )
    all_paths = list_scan_files(files).selectExpr(
        "regexp_replace(path, '^([^:/]+):///', '$1:/') AS path"
    )
    empty_files = all_paths.join(non_empty_files, "path", "left_anti").selectExpr(
        "path", "'' AS body"
    )
    return non_empty_files.union(empty_files).selectExpr(
        "path", payload_id_expr, "body"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each ``body`` into a ``quotes`` array, or set the ``reason`` for rejecting the entire response.

    The reason is ``no_body``, ``malformed`` or ``bad_field``. Missing and empty fields become null and are not errors.
    A response is also malformed if it nests one Record inside another or uses a custom entity, since entity
    expansion lets a small response exhaust memory.
    """
    document_expr = f"""
        CASE WHEN body RLIKE r'{_EMPTY_ROOT}' THEN body
             WHEN body RLIKE r'{_ROOT_WITH_CONTENT}'
             THEN regexp_replace(body, r'{_ROOT_WITH_CONTENT}', '$1<whole-answer$3</whole-answer>') END
    """
    flattened_xml = f"'<records>' || array_join(regexp_extract_all(body, r'{_WHOLE_RECORD}'), '') || '</records>'"
    has_all_records = "coalesce(array_size(_answer.Record), 0) = _record_count"
    all_records = f"IF({has_all_records} OR {_IS_MALFORMED}, _answer, from_xml({flattened_xml}, '{RESPONSE_SCHEMA}'))"
    record_count = f"size(array_remove(regexp_extract_all(body, r'{_RECORD_START}'), '')) AS _record_count"
    parsed_fields = ", ".join(
        f"{parse(f'record.{field}')} AS {name}"
        for name, (field, parse) in _FIELDS.items()
    )
    non_empty_count = " + ".join(
        f"int((record.{field} <> '') IS TRUE)" for field, _ in _FIELDS.values()
    )
    parsed_count = " + ".join(f"int(quote.{name} IS NOT NULL)" for name in _FIELDS)
    reason_expr = f"""
        CASE WHEN body IS NULL THEN 'no_body'
             WHEN {_IS_MALFORMED} OR NOT {has_all_records} THEN 'malformed'
             WHEN exists(_quotes, quote -> {parsed_count} < quote.filled_fields) THEN 'bad_field' END
    """
    return (
        responses.selectExpr(
            "*",
            f"from_xml({document_expr}, '{RESPONSE_SCHEMA}') AS _answer",
            record_count,
        )
        .selectExpr("* EXCEPT (_answer)", f"{all_records} AS _answer")
        .selectExpr(
            "*",
            f"transform(_answer.Record, record -> struct({parsed_fields}, {non_empty_count} AS filled_fields)) AS _quotes",
        )
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            *responses.columns,
            "reason",
            "IF(reason IS NULL, coalesce(_quotes, array()), NULL) AS quotes",
        )
    )


def explode_quotes(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per quote, with a 1-based ``record_no``."""
    return responses.selectExpr(
        "* EXCEPT (reason, quotes)", "posexplode(quotes) AS (_index, _quote)"
    ).selectExpr(
        "* EXCEPT (_index, _quote)",
        "_index + 1 AS record_no",
        *[f"_quote.{name}" for name in _FIELDS],
    )
