"""Declared schemas of the input tables, used instead of schema inference."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

QUOTE_SCHEMA = (
    "call_at timestamp_ntz, ticker_symbol string, stock_name string, sector string, "
    "industry string, hq_location string, total_vol string, price double, change_point double, "
    "change_percentage double"
)

INPUT_SCHEMAS = {
    "raw_quotes": f"{QUOTE_SCHEMA}, loaded_at timestamp_ntz",
    "market_caps": "ticker_symbol string, market_cap double, call_at timestamp_ntz",
    "list_pages": "run_id bigint, started_at timestamp_ntz, url string, html string",
    "quote_replies": "run_id bigint, ticker_symbol string, called_at timestamp_ntz, body string",
    "cap_replies": "symbol string, called_at timestamp_ntz, body string",
    "firms": (
        "firm_id bigint, ticker_symbol string, sector string, feed_status string, "
        "x double, y double"
    ),
    "firm_links": "src bigint, dst bigint, link_type string, weight double",
    "link_lines": "file_name string, line_no bigint, line_text string",
    "holdings": "fund_id bigint, firm_id bigint, shares bigint",
    "tenders": (
        "tender_id bigint, held_on date, first_firm bigint, second_firm bigint, "
        "category string, outcome string"
    ),
    "desk_mail": (
        "message_id bigint, sent_at timestamp_ntz, sender string, to_list array<string>, "
        "cc_list array<string>, resent_to array<string>, resent_cc array<string>, subject string"
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has a different type."""


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the declared columns in schema order. Raise on a mismatch instead of casting."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name}: expected {dtype}, found {actual_types.get(name, 'no such column')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.selectExpr(*expected_types)


def empty_relation_sql(schema: str) -> str:
    """Build a SQL query that returns an empty relation with the given ``schema``."""
    return (
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) LIMIT 0"
    )
