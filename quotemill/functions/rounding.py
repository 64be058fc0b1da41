"""Exact decimal rounding (half away from zero) with a fast path in double precision.

Ranks are computed on rounded metrics, so floating-point error at a rounding midpoint can change
a stock's leaderboard rank: 200.00 to 200.10 is exactly 0.05 percent, but 0.04999... in doubles.
Decimal arithmetic on every row is over ten times as expensive, so these expressions use doubles
and fall back to decimals only for values near a midpoint.

Arguments are the names of double columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_MEAN_PARTIAL_COLUMNS = ("sum_whole", "sum_millionths", "value_count")

# Extra digits of precision for sums, beyond the 17 significant digits of the largest value.
_GUARD_DIGITS = 8


def weighted_price(price: str, cap: str, total_cap: str, scale: int = 2) -> Column:
    """Return ``price * cap / total_cap``, rounded; null if an input is null or the total is 0."""

    def compare_to(midpoint: str) -> str:
        return _compare_quotient_sql([price, cap], total_cap, f"{midpoint} / 1e{scale}")

    return expr(
        _round_sql(f"try_divide({cap}, {total_cap}) * {price}", compare_to, scale)
    )


def point_change(start: str, end: str, scale: int = 2) -> Column:
    """Return ``end - start``, rounded to ``scale`` decimal places."""
    return expr(point_change_sql(start, end, scale))


def point_change_sql(start: str, end: str, scale: int = 2) -> str:
    """Build the SQL expression for ``point_change``."""
    delta = f"{_cast_decimal_sql(end, 37, 22)} - {_cast_decimal_sql(start, 37, 22)}"

    def compare_to(midpoint: str) -> str:
        return f"signum({_cast_decimal_sql(delta, 37, 22)} - {_cast_decimal_sql(f'{midpoint} / 1e{scale}', 18, 6)})"

    return _round_sql(f"({end} - {start})", compare_to, scale)


def percent_change(start: str, end: str, scale: int = 1) -> Column:
    """Return the rounded percent change from ``start`` to ``end``; null if ``start`` is zero."""
    return expr(percent_change_sql(start, end, scale))


def percent_change_sql(start: str, end: str, scale: int = 1) -> str:
    """Build the SQL expression for ``percent_change``."""
    scale_factor = f"1e{scale + 2}"

    def compare_to(midpoint: str) -> str:
        return _compare_quotient_sql(
            [end], start, f"({scale_factor} + {midpoint}) / {scale_factor}"
        )

    return _round_sql(f"try_divide({end} - {start}, {start}) * 100", compare_to, scale)


def exact_sum(df: DataFrame, value: str) -> Column:
    """Return the order-independent sum of ``value`` over ``df`` as a scalar subquery.

    Mantissas are summed as integers per base-10 exponent (doubles have about 630), and the partial
    sums are then aligned to the largest exponent.
    """
    mantissa = _cast_decimal_sql(f"replace({_mantissa_sql(value)}, '.')", 28, 0)
    by_exponent = df.groupBy(expr(f"{_exponent_sql(value)} AS power"))
    aligned = _cast_decimal_sql(
        f"concat(part.digits, 'e', part.power - top + {_GUARD_DIGITS})", 38, 0
    )
    term = f"if(part.digits = 0, 0, {aligned})"
    total = f"aggregate(parts, {_cast_decimal_sql('0', 38, 0)}, (total, part) -> total + {term})"
    return (
        by_exponent.agg(expr(f"sum({mantissa}) AS digits"))
        .filter("digits IS NOT NULL")
        .selectExpr(
            "collect_list(struct(*)) AS parts",
            "max(if(digits = 0, -400, power)) AS top",
        )
        .selectExpr(f"double(concat({total}, 'e', top - 16 - {_GUARD_DIGITS}))")
        .scalar()
    )


def exact_mean(value: str, scale: int) -> Column:
    """Aggregate non-null values with up to six decimals into a rounded mean; null if none exist."""
    return expr(exact_mean_sql(value, scale))


def exact_mean_sql(value: str, scale: int) -> str:
    """Build the SQL expression for ``exact_mean``."""
    return _round_mean_sql(*_mean_partials_sql(value), scale)


def mean_partials(value: str) -> list[Column]:
    """Return the partial aggregates of ``exact_mean``, so groups can be merged before rounding."""
    return [
        expr(f"{agg} AS {name}")
        for agg, name in zip(_mean_partials_sql(value), _MEAN_PARTIAL_COLUMNS)
    ]


def merge_mean_partials() -> list[Column]:
    """Return aggregates that roll up ``mean_partials`` to a coarser grain."""
    return [expr(f"sum({name}) AS {name}") for name in _MEAN_PARTIAL_COLUMNS]


def rounded_mean(scale: int) -> Column:
    """Compute the rounded mean from a row's ``mean_partials``; null if the count is zero."""
    return expr(_round_mean_sql(*_MEAN_PARTIAL_COLUMNS, scale))


def _mean_partials_sql(value: str) -> tuple[str, str, str]:
    """Build SQL for the sum of whole units, the sum of millionths and the count.

    Both sums add integer-valued doubles, which is exact up to 9e15.
    """
    return (
        f"sum(rint({value}))",
        f"sum(rint(({value} - rint({value})) * 1e6))",
        f"count({value})",
    )


def _round_mean_sql(sum_whole: str, sum_millionths: str, count: str, scale: int) -> str:
    fraction = f"{sum_millionths} / 1e6"
    total = (
        f"{_cast_decimal_sql(sum_whole, 28, 0)} + {_cast_decimal_sql(fraction, 22, 6)}"
    )

    def compare_to(midpoint: str) -> str:
        return f"signum({total} - {count} * {_cast_decimal_sql(f'{midpoint} / 1e{scale}', 17, scale + 1)})"

    return _round_sql(
        f"try_divide({sum_whole} + {fraction}, {count})", compare_to, scale
    )


def _round_sql(estimate: str, compare_to: Callable[[str], str], scale: int) -> str:
    """Build SQL that rounds the exact value approximated by the double ``estimate``.

    ``compare_to`` takes a midpoint in units of the last decimal place and returns SQL for the sign
    of the exact value minus that midpoint. The midpoint is offset in that direction, then rounded.
    """
    scaled = f"{estimate} * 1e{scale}"
    midpoint = f"(rint({scaled} * 2) * 0.5D)"
    offset = (
        f"coalesce({compare_to(midpoint)}, 0) * 0.25D + signum({estimate}) * 0.125D"
    )
    adjusted = (
        f"if(abs({scaled} - rint({scaled})) > 0.4999D, {midpoint} + {offset}, {scaled})"
    )
    # Adding zero normalizes -0.0 to 0.0.
    return f"rint({adjusted}) / 1e{scale} + 0"


def _compare_quotient_sql(factors: Sequence[str], divisor: str, threshold: str) -> str:
    """Build SQL for the sign of ``product(factors) / divisor - threshold``.

    ``threshold`` must be close to the quotient and have few significant digits. Comparing mantissas
    preserves the operands' full precision regardless of magnitude.
    """
    shift = " - ".join(map(_exponent_sql, [divisor, *factors]))
    *numerators, denominator = (
        _cast_decimal_sql(_mantissa_sql(value), 17, 16) for value in [*factors, divisor]
    )
    scaled = _cast_decimal_sql(f"{threshold} * power(10, {shift})", 15, 12)
    return f"signum({' * '.join(numerators)} - {denominator} * {scaled}) * signum({divisor})"


def _mantissa_sql(value: str) -> str:
    return f"substring_index(format_string('%.16e', {value}), 'e', 1)"


def _exponent_sql(value: str) -> str:
    return f"try_cast(substring_index(format_string('%.16e', {value}), 'e', -1) AS int)"


def _cast_decimal_sql(value: str, precision: int, scale: int) -> str:
    return f"try_cast({value} AS decimal({precision}, {scale}))"
