"""Model each stock's expected volume by time of day and detect volume anomalies.

Log volume is modeled as a per-ticker level plus a time-of-day effect, since quoted volumes are
cumulative totals that follow a similar intraday curve for every stock.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, expr, lit, sqrt

from quotemill.functions.clock import minute_of_day, wall_time
from quotemill.functions.fields import parse_volume
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import materialize, snapshot

log = logging.getLogger(__name__)

_QUARTER_HOURS = 96
# Pseudo-count of zero-residual quotes that shrinks the effects of sparse time buckets toward zero.
_PRIOR_QUOTES = 1


@dataclass(frozen=True)
class VolumeModel:
    """A fitted volume model and a simple baseline to evaluate it against.

    The model has one effect per polling slot, and its levels are adjusted for the times at which
    each ticker was quoted. The baseline adds an hourly effect to each ticker's unadjusted mean.
    Effects are indexed by quarter hour; ``overall`` is the fallback level for unseen tickers.
    """

    levels: DataFrame
    overall: float | None
    slot_effects: list[float]
    hour_effects: list[float]

    @classmethod
    def fit(cls, quotes: DataFrame) -> "VolumeModel":
        """Fit the model in a single pass over the quotes with a positive volume."""
        # Window partitions are bounded: each ticker has at most one row per quarter hour.
        ticker_window = Window.partitionBy("ticker_symbol")
        bucket_stats = snapshot(
            quotes.withColumn("log_volume", _log_volume())
            .groupBy("ticker_symbol", _quarter_hour().alias("quarter_hour"))
            .agg(
                F.count("log_volume").alias("quotes"),
                F.sum("log_volume").alias("total"),
            )
            .filter("quotes > 0")
            .withColumn(
                "mean",
                F.sum("total").over(ticker_window)
                / F.sum("quotes").over(ticker_window),
            ),
            overall=F.sum("total") / F.sum("quotes"),
        )
        residuals = (
            bucket_stats.rows.groupBy("quarter_hour")
            .agg(F.sum("quotes"), expr("sum(total - quotes * mean)"))
            .collect()
        )
        slot_effects = _estimate_bucket_effects(
            residuals, lambda quarter: (quarter + 1) // 2, _PRIOR_QUOTES
        )
        hour_effects = _estimate_bucket_effects(
            residuals, lambda quarter: quarter // 4, 0
        )
        adjusted_total = (
            col("total")
            - col("quotes") * _double_array_literal(slot_effects)[col("quarter_hour")]
        )
        levels = bucket_stats.rows.groupBy("ticker_symbol").agg(
            (F.sum(adjusted_total) / F.sum("quotes")).alias("level"),
            F.max("mean").alias("mean"),
        )
        return cls(
            materialize(levels),
            bucket_stats.measures["overall"],
            slot_effects,
            hour_effects,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_volume`` and ``baseline_volume``. An untrained model returns no rows."""
        overall = lit(self.overall).cast("double")

        def predict_volume(level_col: str, effects: list[float]) -> Column:
            return exp(
                coalesce(level_col, overall)
                + _double_array_literal(effects)[_quarter_hour()]
            )

        return (
            lookup_join(
                df.filter(overall.isNotNull()),
                self.levels,
                "ticker_symbol",
                "call_at",
                "left",
            )
            .withColumn("predicted_volume", predict_volume("level", self.slot_effects))
            .withColumn("baseline_volume", predict_volume("mean", self.hour_effects))
            .drop("level", "mean")
        )

    def errors(self, quotes: DataFrame) -> DataFrame:
        """Return one row with the log-volume RMSE of the model and the baseline."""

        def rmse(prediction_col: str) -> Column:
            return sqrt(avg(F.pow(col("log_volume") - F.log(prediction_col), 2)))

        return self.predict(quotes.withColumn("log_volume", _log_volume())).agg(
            F.count("log_volume").alias("quote_count"),
            rmse("predicted_volume").alias("model_error"),
            rmse("baseline_volume").alias("baseline_error"),
        )


def forecast_volumes(quotes: DataFrame, split_date: date) -> DataFrame:
    """Train on quotes before ``split_date`` and predict each held-out ticker and call time.

    Logs the holdout errors of the model and the baseline.
    """
    model, holdout_df = _fit_with_holdout(quotes, split_date)
    log.info("held-out volume forecast: %s", model.errors(holdout_df).first().asDict())
    quote_keys = holdout_df.select("ticker_symbol", "call_at").distinct()
    return model.predict(quote_keys).drop("baseline_volume")


def unusual_volumes(
    quotes: DataFrame, split_date: date, factor: float = 2.0
) -> DataFrame:
    """Return quotes from ``split_date`` on with volume ``factor`` times above or below forecast."""
    model, holdout_df = _fit_with_holdout(quotes, split_date)
    volumes = holdout_df.select(
        "ticker_symbol", "call_at", parse_volume(col("total_vol")).alias("volume")
    )
    ratio = col("volume") / col("predicted_volume")
    return (
        model.predict(volumes.distinct())
        .filter((ratio >= factor) | (ratio <= 1 / factor))
        .select(
            "ticker_symbol",
            "call_at",
            "volume",
            "predicted_volume",
            ratio.alias("ratio"),
        )
    )


def _fit_with_holdout(
    quotes: DataFrame, split_date: date
) -> tuple[VolumeModel, DataFrame]:
    is_training = col("call_at") < wall_time(split_date)
    return VolumeModel.fit(quotes.filter(is_training)), quotes.filter(~is_training)


def _estimate_bucket_effects(
    residuals: Iterable[tuple[int, int, float]],
    bucket_fn: Callable[[int], int],
    prior_count: int,
) -> list[float]:
    """Return the smoothed mean residual of each quarter hour's bucket, or 0 if it has no quotes."""
    counts, totals = Counter(), Counter()
    for quarter, count, total in residuals:
        counts[bucket_fn(quarter)] += count
        totals[bucket_fn(quarter)] += total
    buckets = map(bucket_fn, range(_QUARTER_HOURS))
    return [totals[bucket] / max(counts[bucket] + prior_count, 1) for bucket in buckets]


def _double_array_literal(values: list[float]) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")


def _quarter_hour() -> Column:
    return (minute_of_day(col("call_at")) / 15).cast("int")


def _log_volume() -> Column:
    """Return the log volume, or null if the volume is unparseable or not positive."""
    return F.log(parse_volume(col("total_vol")))
