"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = (1 << 63) - 1


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def has_word(text: Column | str) -> Column:
    """Check whether the text contains a word. False for null, empty and whitespace-only texts."""
    return null_to_empty(text).rlike(WORD_PATTERN)


def document_key() -> Column:
    """Build a non-null key that identifies a document and sorts by id, null ids last."""
    key = struct(coalesce("doc_id", lit(_MAX_ID)), xxhash64("text", isnull("doc_id")))
    # Match the type of a materialized key. Joining on mismatched types would reshuffle the texts.
    return key.cast("struct<id: bigint, variant: bigint>")


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    Exploding a single-element array prevents the optimizer from inlining the expression into every
    filter and projection that references a field.
    """
    name = unique_column_name(df, "result")
    exploded = df.withColumn(name, explode(array(struct_col)))
    fields = exploded.schema[name].dataType.names
    return exploded.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )
