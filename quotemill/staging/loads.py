"""Atomic full and incremental loads of the staged table."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from quotemill.functions.clock import wall_time
from quotemill.functions.fields import is_incomplete_location, is_malformed_volume
from quotemill.operators.ordering import add_preceding_max
from quotemill.operators.sizing import repartition_small_input
from quotemill.sources.tables import Batch, Table
from quotemill.staging.model import DEFAULT_RULES, StagingRules, stage_quotes

log = logging.getLogger(__name__)


class StagingReport(NamedTuple):
    """Counts of the rows staged by a load and of those with unparseable fields."""

    rows: int
    malformed_volumes: int
    incomplete_locations: int


class MalformedQuotesError(ValueError):
    """Raised when a strict load contains malformed volumes or incomplete locations."""


def load_staged(
    quotes: DataFrame,
    caps: DataFrame,
    table: Table,
    mode: str,
    rules: StagingRules = DEFAULT_RULES,
    batch: Batch | None = None,
) -> StagingReport:
    """Stage ``quotes`` into the table; ``overwrite`` mode replaces all existing rows.

    Unparseable fields are counted during the write to avoid a second pass over the quotes.
    """
    report = StagingReport(0, 0, 0)

    def validate_metrics(**counts: int) -> None:
        nonlocal report
        report = StagingReport(**counts)
        if rules.strict and (report.malformed_volumes or report.incomplete_locations):
            raise MalformedQuotesError(f"nothing was loaded: {report}")

    error_flags = {
        "malformed_volumes": is_malformed_volume(col("total_vol")),
        "incomplete_locations": is_incomplete_location(col("hq_location")),
    }
    staged_df = stage_quotes(
        repartition_small_input(quotes, "call_at"), caps, rules
    ).withColumns(error_flags)
    staged_df = staged_df.drop("total_vol", "hq_location", "loaded_at")
    metrics = {name: count_if(name) for name in error_flags}
    table.load(staged_df, mode, batch, validate_metrics, gather=False, **metrics)
    log.info("%s: %s", table.path, report)
    return report


def high_water_mark(table: Table) -> datetime | None:
    """Return the latest ``call_at``, scanning only the last day, or None if the table is empty."""
    return table.read_since(table.last_day()).agg(F.max("call_at")).first()[0]


def append_new_quotes(
    quotes: DataFrame,
    caps: DataFrame,
    table: Table,
    rules: StagingRules = DEFAULT_RULES,
) -> StagingReport:
    """Stage quotes strictly after the table's high-water mark, or all quotes if it is empty.

    Staged rows are immutable, so they retain the market caps they were loaded with. Quotes that
    arrive after newer ones were staged are dropped; ``quotemill.staging.upsert`` handles late data.
    """
    if max_call_at := high_water_mark(table):
        quotes = quotes.filter(col("call_at") > wall_time(max_call_at))
    return load_staged(quotes, caps, table, "append", rules)


def high_water_marks_by_load(quotes: DataFrame) -> DataFrame:
    """Return the high-water ``mark`` before each ``loaded_at``, as if every load were staged."""
    loads = quotes.groupBy("loaded_at").agg(F.max("call_at").alias("newest"))
    return add_preceding_max(loads, "mark", col("newest"), ["loaded_at"]).drop("newest")
