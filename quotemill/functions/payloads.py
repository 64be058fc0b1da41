"""Strict parsing of JSON response bodies."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    from_json,
    lit,
    schema_of_variant,
    struct,
    transform,
    trim,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(
    body: Column, numeric_fields: Sequence[str] = (), string_fields: Sequence[str] = ()
) -> Column:
    """Parse the given top-level fields into a struct; null unless ``body`` is one valid JSON object.

    Fields that are missing or have the wrong JSON type are null.
    """
    fields = [f"`{name}` double" for name in numeric_fields] + [
        f"`{name}` variant" for name in string_fields
    ]
    parsed = from_json(body, ", ".join(fields), _STRICT_JSON_OPTIONS)

    def cast_string_fields(record: Column) -> Column:
        return struct(
            *(record[name].alias(name) for name in numeric_fields),
            *(_string_or_null(record[name]).alias(name) for name in string_fields),
        )

    # Wrap in a one-element array so the body is parsed once rather than once per field.
    return when(is_json_object(body), transform(array(parsed), cast_string_fields)[0])


def is_json_object(body: Column) -> Column:
    """Return true if ``body`` is a single valid JSON object with no trailing content.

    Spark's parser ignores content after the first value and recovers from errors in requested
    fields. The body is therefore parsed with an empty struct schema as the first of two array
    elements: the second is reached only if there is no trailing content. A body that closes the
    array itself is detected because it parses the same without the second element.
    """

    def parses_as_array(length: int) -> Column:
        array_json = concat(lit("["), body, lit(",{}" * (length - 1) + "]"))
        elements = from_json(array_json, "array<struct<>>", _STRICT_JSON_OPTIONS)
        return elements.eqNullSafe(array_repeat(struct(), length))

    return parses_as_array(2) & (~body.contains("]") | parses_as_array(1))


def parse_error_reason(body: Column, record: Column) -> Column:
    """Return the reason ``parse_json_object`` rejected ``body``, or null if parsing succeeded."""
    return when(body.isNull() | (trim(body) == ""), "empty_body").when(
        record.isNull(), "not_a_json_object"
    )


def _string_or_null(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
