"""Join quote responses to their run's members and append them to the raw quotes table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, localtimestamp, when

from quotemill.functions.clock import is_after_close, truncate_to_second
from quotemill.functions.payloads import parse_error_reason, parse_json_object
from quotemill.ingest import constituents
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import cached
from quotemill.operators.sizing import repartition_small_input
from quotemill.sources.schemas import INPUT_SCHEMAS, enforce_schema
from quotemill.sources.tables import Batch, TableSpec, Warehouse, validate_load_args

RAW_QUOTES = TableSpec("raw_quotes", INPUT_SCHEMAS["raw_quotes"], dated_by="call_at")
REJECTED_QUOTE_RESPONSES = TableSpec(
    "rejected_quote_replies",
    f"{INPUT_SCHEMAS['quote_replies']}, reason string",
    dated_by="called_at",
)


def get_pre_close_runs(pages: DataFrame) -> DataFrame:
    """Return the runs that started before market close. Later runs are not loaded."""
    return pages.filter(~is_after_close(col("started_at")))


def get_pre_close_members(pages: DataFrame) -> DataFrame:
    """Return the valid members of pre-close runs, parsed once for reuse."""
    return constituents.filter_valid_members(
        constituents.parse_list_rows(get_pre_close_runs(pages))
    )


def join_responses_to_members(responses: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per response and matching member, or one row with a ``reason`` if rejected."""
    body, quote = col("body"), col("quote")
    parsed = repartition_small_input(responses, "called_at").withColumn(
        "quote",
        parse_json_object(
            body, ["price", "change_point", "change_percentage"], ["total_vol"]
        ),
    )
    # An unparseable response matches no member, so it is rejected once even if members are duplicated.
    parsed = parsed.withColumn("readable", quote.isNotNull())
    candidates = members.withColumn("readable", lit(True))
    reason = coalesce(
        parse_error_reason(body, quote), when(col("row_no").isNull(), "not_a_member")
    )
    join_keys = ["run_id", "ticker_symbol", "readable"]
    return lookup_join(
        parsed, candidates, join_keys, spread="called_at", how="left"
    ).select(
        "run_id",
        "called_at",
        *constituents.MEMBER_FIELDS,
        "quote.*",
        when(reason.isNotNull(), body).alias("body"),
        reason.alias("reason"),
    )


def get_accepted_quotes(joined: DataFrame) -> DataFrame:
    """Return the accepted rows of ``join_responses_to_members`` with call and load timestamps."""
    timestamps = {
        "call_at": truncate_to_second(col("called_at")),
        "loaded_at": localtimestamp(),
    }
    return joined.filter("reason IS NULL").withColumns(timestamps)


def get_rejected_responses(joined: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the rejected responses from ``join_responses_to_members``, each with its ``reason``."""
    started_at = col("started_at")
    reason = (
        when(started_at.isNull(), "unknown_run")
        .when(is_after_close(started_at), "closed_run")
        .otherwise(col("reason"))
    )
    runs = pages.select("run_id", "started_at")
    rejected = lookup_join(
        joined.filter("reason IS NOT NULL"), runs, "run_id", "called_at", "left"
    )
    return enforce_schema(
        rejected.withColumn("reason", reason), REJECTED_QUOTE_RESPONSES.schema
    )


def ingest_quotes(
    pages: DataFrame,
    responses: DataFrame,
    warehouse: Warehouse,
    mode: str = "append",
    batch: Batch | None = None,
) -> DataFrame:
    """Load these runs' responses as raw quotes and return the loaded rows without ``loaded_at``."""
    for df in (pages, responses):
        validate_load_args(df, mode)
    members = constituents.extract_members(get_pre_close_runs(pages), warehouse, batch)
    with cached(join_responses_to_members(responses, members)) as joined:
        warehouse.table(REJECTED_QUOTE_RESPONSES).load(
            get_rejected_responses(joined, pages), mode, batch
        )
        loaded = warehouse.table(RAW_QUOTES).load(
            get_accepted_quotes(joined), mode, batch
        )
    return loaded.drop("loaded_at")
