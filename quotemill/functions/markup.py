"""Column expressions that extract a single non-nested table from an HTML page.

Pages are parsed with regular expressions in the JVM. Only the few rows with uncommon HTML entities
go through a Python UDF. Quantifiers are possessive, so malformed markup cannot cause backtracking.
"""

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    when,
)

_ATTRIBUTE_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+')"""
_ATTRIBUTES = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE}|=)*+"
_NAME_END = r"(?=[\s/>])"

# Replacing matches with capture groups 2 to 4 preserves table tags, strips attributes from row and
# cell tags, and removes all other markup. Row and cell tags without attributes are skipped.
_BARE_TAG = r"</?t[rdh]>"
_COMMENT = r"<!--(?:-?>|.*?(?:-->|\z))"
_SCRIPT = rf"<(script|style){_NAME_END}.*?(?:</\1\s*>|\z)"
_TABLE_TAG = rf"(</?table{_NAME_END}{_ATTRIBUTES}>)"
_ROW_OR_CELL_TAG = rf"(</?t[rdh]){_NAME_END}{_ATTRIBUTES}(>)"
_OTHER_TAG = rf"<[/!?]?[a-z]{_ATTRIBUTES}(?:>|\z)"
_ANY_TAG = "|".join([_COMMENT, _SCRIPT, _TABLE_TAG, _ROW_OR_CELL_TAG, _OTHER_TAG])
_MARKUP = rf"(?is)(?=<)(?!{_BARE_TAG})(?:{_ANY_TAG})"


def extract_table_rows(page: Column, css_class: str) -> Column:
    """Extract the rows of the first table whose class is exactly ``css_class``; null if not found.

    Each row is a string with only attribute-free cell tags. Split it with ``extract_row_cells``.
    """
    cleaned_html = regexp_replace(page, _MARKUP, "$2$3$4")
    escaped_class = rf"\Q{css_class}\E"
    class_attr = r"""(?<=[\s"'/])(?i:class)\s*+=\s*+"""
    opening_tag = (
        rf"<(?i:table){_NAME_END}(?:(?!{class_attr})(?:{_ATTRIBUTE_VALUE}|[^>]))*+"
        rf"""{class_attr}(?:"{escaped_class}"|'{escaped_class}'){_ATTRIBUTES}>"""
    )
    table = regexp_substr(
        cleaned_html, lit(rf"{opening_tag}(?:[^<]++|<(?!/(?i:table)))*+")
    )
    return regexp_extract_all(table, lit(r"(?i)<tr>((?:[^<]++|<(?!/?tr>))*+)"))


def extract_row_cells(row: Column) -> Column:
    """Extract the ``td`` cells of a row from ``extract_table_rows``, leaving entities encoded."""
    return regexp_extract_all(row, lit(r"(?i)<td>((?:[^<]++|<(?!/?t[dh]>))*+)"))


def has_rare_entity(text: Column) -> Column:
    """Return true if the text may contain an HTML entity other than ``&amp;``."""
    return text.rlike(r"&(?!amp;| )")


def decode_cell_text(cell: Column, decode_all_entities: bool) -> Column:
    """Decode a cell's HTML entities and, for single-line cells only, strip trailing newlines.

    Other whitespace is preserved. Setting ``decode_all_entities`` uses a pandas UDF; otherwise
    only ``&amp;`` is decoded.
    """

    @pandas_udf("string")
    def decode(cells: pd.Series) -> pd.Series:
        return cells.map(html.unescape, na_action="ignore")

    decoded = (
        decode(cell) if decode_all_entities else replace(cell, lit("&amp;"), lit("&"))
    )
    trimmed = regexp_replace(decoded, r"\A([^\n]++)\n++\z", "$1")
    return when(decoded.endswith("\n"), trimmed).otherwise(decoded)
