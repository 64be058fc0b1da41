"""Read and write edge lists as delimited text: one edge per line, with ``#`` starting a comment."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    isnull,
    least,
    regexp_extract,
    regexp_replace,
)

log = logging.getLogger(__name__)

DELIMITERS = (" ", "\t", ":")
_TWO_FIELDS = r"\A[ \t:\r\n]*+([^ \t:\r\n#]++)[ \t:\r\n]++([^ \t:\r\n#]++)"


def parse_edge_lines(lines: DataFrame, text_col: str) -> DataFrame:
    """Parse lines' first two fields into distinct undirected edges (``node_a`` <= ``node_b``)."""
    endpoints = [regexp_extract(text_col, _TWO_FIELDS, group) for group in (1, 2)]
    return (
        lines.filter(col(text_col).rlike(_TWO_FIELDS))
        .select(least(*endpoints).alias("node_a"), greatest(*endpoints).alias("node_b"))
        .distinct()
    )


def count_skipped_lines(lines: DataFrame, text_col: str) -> int:
    """Count lines without an edge: null, blank, comment-only and single-field lines."""
    return lines.filter(isnull(text_col) | ~col(text_col).rlike(_TWO_FIELDS)).count()


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct undirected edges from the text files at ``path``."""
    return parse_edge_lines(spark.read.text(path), "value")


def write_edge_list(edges: DataFrame, path: str, delimiter: str = ":") -> None:
    """Write ``node_a`` and ``node_b`` as text files to a new directory at ``path``."""
    if delimiter not in DELIMITERS:
        raise ValueError(f"delimiter must be one of {DELIMITERS}, not {delimiter!r}")
    line = concat_ws(delimiter, "node_a", "node_b")
    # Readers strip a BOM at the start of a file, so prepend a space to preserve the node name.
    edges.select(regexp_replace(line, r"\A(?=\uFEFF)", " ")).write.text(path)


def clean_edge_list(lines: DataFrame, text_col: str, path: str) -> DataFrame:
    """Parse raw lines, write the cleaned edge list to ``path`` and read it back."""
    log.info("skipped %d lines that name no edge", count_skipped_lines(lines, text_col))
    write_edge_list(parse_edge_lines(lines, text_col), path)
    return read_edge_list(lines.sparkSession, path)
