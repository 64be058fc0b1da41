"""Parse index members from the list page fetched by each poll run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    min_by,
    posexplode_outer,
    size,
    struct,
    when,
)

from quotemill.functions.markup import (
    decode_cell_text,
    has_rare_entity,
    extract_row_cells,
    extract_table_rows,
)
from quotemill.operators.ordering import add_preceding_max
from quotemill.operators.scratch import materialize, snapshot
from quotemill.operators.sizing import repartition_small_input
from quotemill.sources.tables import Batch, TableSpec, Warehouse

MEMBER_TABLE_CLASS = "wikitable sortable"
MEMBER_DETAILS = ("stock_name", "sector", "industry", "hq_location")
MEMBER_FIELDS = ("ticker_symbol", *MEMBER_DETAILS)

REJECTED_LIST_ROWS = TableSpec(
    "rejected_list_rows",
    "run_id bigint, row_no int, cells array<string>, reason string",
)


def parse_list_rows(pages: DataFrame) -> DataFrame:
    """Parse the rows below the header of each page's member table, numbered from 1.

    ``reason`` is null for valid members. A page with no data rows yields one row with a rejection
    reason. The parsed rows are materialized, so reusing the result does not reparse the pages.
    """
    rows, cells = col("rows"), col("cells")
    page_error = (
        when(col("html").isNull(), "no_page")
        .when(rows.isNull(), "no_member_table")
        .when(size(rows) < 2, "empty_member_table")
    )
    row_error = when(size(cells) < len(MEMBER_FIELDS), "too_few_cells")
    parsed = snapshot(
        repartition_small_input(pages, "run_id")
        .withColumn("rows", extract_table_rows(col("html"), MEMBER_TABLE_CLASS))
        .select("run_id", "rows", page_error.alias("reason"))
        .select(
            "run_id", "reason", posexplode_outer(F.slice(rows, 2, array_size(rows)))
        )
        .withColumn(
            "cells", F.slice(extract_row_cells(col("col")), 1, len(MEMBER_FIELDS))
        )
        .select(
            "run_id",
            (col("pos") + 1).alias("row_no"),
            *(
                get(cells, index).alias(name)
                for index, name in enumerate(MEMBER_FIELDS)
            ),
            coalesce("reason", row_error).alias("reason"),
            has_rare_entity(concat_ws(" ", cells)).alias("is_rare"),
        ),
        rare=count_if("is_rare"),
    )

    def decode_rows(is_rare: bool) -> DataFrame:
        decoded_columns = {
            name: decode_cell_text(col(name), is_rare) for name in MEMBER_FIELDS
        }
        return (
            parsed.rows.filter(col("is_rare") == is_rare)
            .withColumns(decoded_columns)
            .drop("is_rare")
        )

    common_rows = decode_rows(is_rare=False)
    return (
        common_rows.union(materialize(decode_rows(is_rare=True)))
        if parsed.measures["rare"]
        else common_rows
    )


def filter_valid_members(parsed_rows: DataFrame) -> DataFrame:
    """Return the valid members from the output of ``parse_list_rows``."""
    return parsed_rows.filter("reason IS NULL").drop("reason")


def extract_members(
    pages: DataFrame, warehouse: Warehouse, batch: Batch | None = None
) -> DataFrame:
    """Parse the pages once, quarantine invalid pages and rows, and return the valid members."""
    parsed_rows = parse_list_rows(pages)
    rejected = parsed_rows.filter("reason IS NOT NULL").withColumn(
        "cells", array_compact(array(*MEMBER_FIELDS))
    )
    warehouse.table(REJECTED_LIST_ROWS).load(rejected, batch=batch)
    return filter_valid_members(parsed_rows)


def detect_membership_changes(pages: DataFrame) -> DataFrame:
    """Return members added, removed or changed between successive fetches of the same list.

    Pages without members are skipped. Duplicate tickers on a page resolve to the first row.
    """
    members = filter_valid_members(parse_list_rows(pages))
    fetches = pages.select("url", "started_at", "run_id").join(
        members.select("run_id").distinct(), "run_id"
    )
    order_cols = ["url", "started_at", "run_id"]
    # Use the preceding max as a lag; a window partitioned by url would run as one task per list.
    run_pairs = (
        add_preceding_max(fetches, "previous", struct(order_cols), order_cols)
        .filter("previous.url = url")
        .selectExpr("url", "run_id", "previous.run_id AS previous_run_id")
    )
    comparison_pages = run_pairs.selectExpr(
        "*",
        "inline(array(named_struct('page', run_id, 'is_later', true),"
        " named_struct('page', previous_run_id, 'is_later', false)))",
    )
    details = struct(*MEMBER_DETAILS)
    is_later = col("is_later")
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        members.withColumnRenamed("run_id", "page")
        .join(comparison_pages, "page")
        .groupBy("url", "run_id", "previous_run_id", "ticker_symbol")
        .agg(
            min_by(details, when(~is_later, col("row_no"))).alias("old"),
            min_by(details, when(is_later, col("row_no"))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumns(
            {
                "change": change_type,
                "old_name": old["stock_name"],
                "new_name": new["stock_name"],
            }
        )
        .drop("old", "new")
    )
