"""Poller entry point: load each landed response exactly once and refresh stale market caps.

A file stream tracks processed files, so each poll reads only new ones. All table writes for those
files share one batch number, and a restart completes a partially written batch.

Pages and responses may arrive in any order. A response that arrives after its run was polled is
joined to the stored members. One that arrives before its page is quarantined as ``unknown_run``
until the page lands.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from quotemill.functions.clock import is_after_close
from quotemill.ingest.caps import MARKET_CAPS, replace_market_caps, get_stale_dates
from quotemill.ingest.constituents import MEMBER_FIELDS, extract_members
from quotemill.ingest.quotes import (
    RAW_QUOTES,
    REJECTED_QUOTE_RESPONSES,
    get_accepted_quotes,
    join_responses_to_members,
    get_pre_close_runs,
    get_rejected_responses,
)
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import cached, materialize
from quotemill.sources.inputs import Inputs
from quotemill.sources.schemas import INPUT_SCHEMAS
from quotemill.sources.tables import Batch, TableSpec, Warehouse, collect_distinct_days
from quotemill.streaming.runner import Schedule


def _merge_runs(entries: DataFrame) -> DataFrame:
    """Merge each run's initial entry, written when its page landed, with its per-batch quote counts."""
    return entries.groupBy("run_id").agg(
        *(F.max(name).alias(name) for name in ("started_at", "status", "members")),
        F.sum("quotes_loaded").alias("quotes_loaded"),
        *(F.max(name).alias(name) for name in ("caps_due", "batch")),
    )


POLL_JOURNAL = TableSpec(
    "poll_journal",
    "run_id bigint, started_at timestamp_ntz, status string, members bigint, "
    "quotes_loaded bigint, caps_due boolean, batch int",
    merge=_merge_runs,
)
RUN_MEMBERS = TableSpec(
    "run_members",
    "run_id bigint, started_at timestamp_ntz, row_no int, "
    + ", ".join(f"{name} string" for name in MEMBER_FIELDS),
    dated_by="started_at",
)
CAP_RESPONSES = TableSpec(
    "cap_replies", INPUT_SCHEMAS["cap_replies"], dated_by="called_at"
)

_LANDING_DATASETS = ("list_pages", "quote_replies", "cap_replies")


def poll(landing: Inputs, warehouse: Warehouse) -> DataFrame:
    """Process all files that have landed since the last poll; return the journal of all runs."""
    process_batch = partial(_load_files, landing, warehouse)
    Schedule.of(warehouse, "poll").start(
        landing.stream_files(_LANDING_DATASETS), process_batch
    ).awaitTermination()
    runs = warehouse.table(POLL_JOURNAL).read()
    due_dates = collect_distinct_days(runs.filter("caps_due"), "started_at")
    if stale_dates := get_stale_dates(warehouse.table(MARKET_CAPS).read(), due_dates):
        replace_market_caps(
            warehouse.table(CAP_RESPONSES).read(stale_dates), warehouse, stale_dates
        )
    return runs.drop("batch")


def _load_files(
    landing: Inputs, warehouse: Warehouse, listing: DataFrame, batch: Batch
) -> None:
    """Load one micro-batch of landed files into the warehouse.

    The rejects table is written last, so a retry of ``batch`` sees the same pending responses.
    """
    journal_table = warehouse.table(POLL_JOURNAL)
    members_table = warehouse.table(RUN_MEMBERS)
    rejects_table = warehouse.table(REJECTED_QUOTE_RESPONSES)
    if rejects_table.has(batch):
        return
    paths = [path for (path,) in listing.collect()]
    pages, responses, cap_responses = (
        landing.read_files(name, paths) for name in _LANDING_DATASETS
    )
    warehouse.table(CAP_RESPONSES).load(cap_responses, batch=batch)

    existing_runs = (
        journal_table.read()
        .filter(col("batch") < batch.number)
        .select("run_id", "started_at")
    )
    pages = pages.join(existing_runs, "run_id", "anti")
    new_runs = materialize(pages.select("run_id", "started_at"))
    members = extract_members(get_pre_close_runs(pages), warehouse, batch)
    members_table.load(
        lookup_join(members, new_runs, "run_id", spread="row_no"), batch=batch
    )

    pending_responses = (
        rejects_table.read().filter("reason = 'unknown_run'").drop("reason")
    )
    replayed_responses = materialize(
        lookup_join(
            pending_responses, new_runs, "run_id", spread="called_at", how="semi"
        )
    )
    responses = responses.unionByName(replayed_responses)
    runs = existing_runs.unionByName(new_runs)
    runs_with_responses = materialize(
        runs.join(responses.select("run_id").distinct(), "run_id")
    )
    with cached(
        join_responses_to_members(
            responses,
            members_table.read(
                collect_distinct_days(runs_with_responses, "started_at")
            ),
        )
    ) as joined_responses:
        journal_table.load(
            _build_journal_entries(
                new_runs, members, joined_responses, warehouse, batch
            ),
            batch=batch,
        )
        warehouse.table(RAW_QUOTES).load(
            get_accepted_quotes(joined_responses), batch=batch
        )
        rejected = get_rejected_responses(joined_responses, runs_with_responses)
        if replayed_days := collect_distinct_days(replayed_responses, "called_at"):
            affected_days = {
                *replayed_days,
                *collect_distinct_days(rejected, "called_at"),
            }
            remaining_rejects = lookup_join(
                rejects_table.read(affected_days),
                new_runs,
                "run_id",
                spread="called_at",
                how="anti",
            )
            rejects_table.replace_days(
                remaining_rejects.unionByName(rejected), affected_days, batch
            )
        else:
            rejects_table.load(rejected, batch=batch)


def _build_journal_entries(
    new_runs: DataFrame,
    members: DataFrame,
    joined_responses: DataFrame,
    warehouse: Warehouse,
    batch: Batch,
) -> DataFrame:
    status = (
        when(is_after_close(col("started_at")), "closed")
        .when(col("members") == 0, "no_list")
        .otherwise("loaded")
    )
    runs = (
        new_runs.join(
            members.groupBy("run_id").agg(count("*").alias("members")), "run_id", "left"
        )
        .fillna(0, "members")
        .withColumns(
            {"status": status, "quotes_loaded": lit(0), "batch": lit(batch.number)}
        )
    )
    runs = runs.withColumn(
        "caps_due", col("run_id").isin(_get_runs_needing_cap_refresh(runs, warehouse))
    )
    quotes_by_run = joined_responses.filter("reason IS NULL").groupBy("run_id")
    return runs.unionByName(quotes_by_run.agg(count("*").alias("quotes_loaded")), True)


def _get_runs_needing_cap_refresh(runs: DataFrame, warehouse: Warehouse) -> list[int]:
    """Return the first loaded run ID of each day with stale caps and no run yet marked ``caps_due``."""
    first_runs = (
        runs.filter("status = 'loaded'")
        .groupBy(col("started_at").cast("date"))
        .agg(min_by("run_id", struct("started_at", "run_id")))
    )
    first_run_by_day = dict(first_runs.collect())
    attempted_days = collect_distinct_days(
        warehouse.table(POLL_JOURNAL).read().filter("caps_due"), "started_at"
    )
    candidate_days = sorted(first_run_by_day.keys() - set(attempted_days))
    return [
        first_run_by_day[day]
        for day in get_stale_dates(warehouse.table(MARKET_CAPS).read(), candidate_days)
    ]
