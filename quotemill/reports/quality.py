"""Validation of raw quotes before they are staged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    col,
    count,
    expr,
    greatest,
    inline,
    struct,
    when,
)

from quotemill.functions.clock import is_outside_session
from quotemill.functions.fields import (
    has_volume_unit,
    is_incomplete_location,
    is_malformed_volume,
)
from quotemill.operators.joins import flag_bloom_matches, lookup_join
from quotemill.operators.scratch import materialize
from quotemill.operators.sizing import sortable_splits
from quotemill.sources.schemas import INPUT_SCHEMAS, enforce_schema
from quotemill.sources.tables import Table, TableSpec

# Each quarantined row represents ``copies`` identical rows in the raw table.
QUARANTINE = TableSpec(
    "quarantined_quotes",
    f"{INPUT_SCHEMAS['raw_quotes']}, reasons array<string>, copies bigint",
)
QUALITY_REPORT = TableSpec(
    "quality_report",
    "load_date date, quote_count bigint, no_price bigint, malformed_volume bigint, "
    "unscaled_volume bigint, bad_location bigint, after_hours bigint, repeated bigint",
)
_KEY = ["ticker_symbol", "call_at"]


def field_error_conditions() -> dict[str, Column]:
    """Return the row-level error conditions for raw quotes by name; none evaluates to null."""
    volume = col("total_vol")
    return {
        "no_price": expr("price IS NULL OR price <= 0"),
        "malformed_volume": is_malformed_volume(volume),
        "unscaled_volume": ~has_volume_unit(volume),
        "bad_location": is_incomplete_location(col("hq_location")),
        "after_hours": is_outside_session(col("call_at")),
    }


def validate_quotes(quotes: DataFrame, quarantine: Table) -> DataFrame:
    """Enforce the schema, quarantine invalid quotes, and count each error type per load date.

    For most quotes, duplicate detection shuffles only the key. Full rows are compared only for
    duplicate candidates; all other invalid quotes are written directly to the quarantine table.
    """
    quotes = enforce_schema(quotes, INPUT_SCHEMAS["raw_quotes"])
    duplicate_keys = quotes.groupBy(_KEY).count().filter("count > 1").select(_KEY)
    with sortable_splits(quotes):
        flagged = flag_bloom_matches(quotes, duplicate_keys, "may_repeat")
        grouped_candidates = flagged.filter("may_repeat").groupBy(quotes.columns)
        duplicate_candidates = materialize(
            grouped_candidates.agg(count("*").alias("equal_rows"))
        )
    invalid_unique_quotes = flagged.filter(
        ~col("may_repeat") & greatest(*field_error_conditions().values())
    ).select(
        *quotes.columns, _field_error_reasons().alias("reasons"), expr("1L AS copies")
    )
    invalid_quotes = quarantine.load(
        invalid_unique_quotes.unionByName(_find_invalid_quotes(duplicate_candidates)),
        "overwrite",
    )
    error_counts = [
        F.sum(when(array_contains("reasons", name), col("copies"))).alias(name)
        for name in (*field_error_conditions(), "repeated")
    ]
    return (
        quotes.groupBy(_load_date())
        .agg(count("*").alias("quote_count"))
        .join(
            invalid_quotes.groupBy(_load_date()).agg(*error_counts), "load_date", "left"
        )
        .fillna(0)
    )


def _field_error_reasons() -> Column:
    return array_compact(
        array(
            *(
                when(condition, name)
                for name, condition in field_error_conditions().items()
            )
        )
    )


def _find_invalid_quotes(duplicate_candidates: DataFrame) -> DataFrame:
    """Return the invalid quotes with their error ``reasons`` and number of identical ``copies``.

    In addition to ``field_error_conditions``, a quote is flagged as ``repeated`` unless it is the
    first loaded for its ticker and call time. The first version is found by aggregation, because
    a window would send all duplicates of a quote to a single task.
    """
    reasons = _field_error_reasons()
    columns = duplicate_candidates.drop("equal_rows").columns
    version = struct(
        "loaded_at", *(name for name in columns if name not in (*_KEY, "loaded_at"))
    )
    first_versions = duplicate_candidates.groupBy(_KEY).agg(
        F.min(version).alias("first")
    )
    original_count = (version == col("first")).cast("bigint")
    original_struct = struct(reasons.alias("reasons"), original_count.alias("copies"))
    duplicate_struct = struct(
        array_append(reasons, "repeated").alias("reasons"),
        (col("equal_rows") - original_count).alias("copies"),
    )
    return (
        lookup_join(duplicate_candidates, first_versions, _KEY, spread="loaded_at")
        .select(*columns, inline(array(original_struct, duplicate_struct)))
        .filter("copies > 0 AND size(reasons) > 0")
    )


def _load_date() -> Column:
    return col("loaded_at").cast("date").alias("load_date")
