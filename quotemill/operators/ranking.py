"""Dense ranks over more rows than one task should sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, row_number

from quotemill.operators.sizing import get_shuffle_partitions

_BANDS_PER_DOUBLING = 32
_MAX_DOUBLINGS = 1024


def dense_rank(
    rows: DataFrame,
    ranks: Mapping[str, str],
    within: Sequence[str] = (),
    ascending: Sequence[str] = (),
) -> DataFrame:
    """Add dense ranks, highest value first and nulls last, per group of non-null ``within`` keys.

    ``ranks`` maps each new column to the rounded measure it ranks; those named in ``ascending``
    count from the lowest value.
    """
    statement = dense_rank_sql(
        "{rows}", ranks, get_shuffle_partitions(rows), within, ascending
    )
    return rows.sparkSession.sql(statement, rows=rows).select(*rows.columns, *ranks)


def dense_rank_sql(
    rows: str,
    ranks: Mapping[str, str],
    shards: int,
    within: Sequence[str] = (),
    ascending: Sequence[str] = (),
) -> str:
    """The statement behind ``dense_rank``, over the relation ``rows``.

    A plain window would pull every row of a group through one task. Here only distinct values are
    ranked, in parallel within narrow bands of magnitude, and then shifted by the number of values
    in the bands before. The range of doubles bounds a group's bands. Rows fetch their rank by a
    join that is salted over ``shards``, because most of them may tie.
    """
    band = ", ".join([*within, "_band"])
    per_group = f"PARTITION BY {', '.join(within)}" if within else ""
    # The branches below share one computation of ``rows`` only while their plans stay equal. So
    # the salt uses every column, and never-null keys and outer joins keep null filters out.
    steps = [
        f"salted AS (SELECT *, coalesce(pmod(hash(*), {shards}), 0) AS _shard FROM {rows})"
    ]
    ranked = "salted"
    for name, measure in ranks.items():
        position = ", ".join(_key_and_band(measure, name in ascending))
        steps.append(f"""
            with_{name} AS (
                WITH places AS (
                    SELECT *, dense_rank() OVER (PARTITION BY {band} ORDER BY _key) AS _place
                    FROM (SELECT DISTINCT {", ".join([*within, "_shard"])}, {position} FROM salted)
                ), bands AS (
                    SELECT {band},
                           sum(max(_place)) OVER ({per_group} ORDER BY _band) - max(_place) _before
                    FROM places GROUP BY {band}
                )
                SELECT * EXCEPT (_key, _band, _place, _before), _before + _place AS {name}
                FROM (SELECT *, {position} FROM {ranked})
                LEFT JOIN (SELECT * FROM places LEFT JOIN bands USING ({band}))
                USING ({band}, _key, _shard)
            )""")
        ranked = f"with_{name}"
    return f"WITH {', '.join(steps)} SELECT * EXCEPT (_shard) FROM {ranked}"


def top_n_per_group(
    rows: DataFrame, name: str, measure: str, within: Sequence[str], top: int
) -> DataFrame:
    """The rows whose non-null ``measure`` is among the ``top`` highest of their group, ranked.

    All ties stay. Each task passes on only its own ``top`` distinct values per group.
    """
    position = row_number().over(Window.partitionBy(*within).orderBy(desc(measure)))
    measured = rows.filter(col(measure).isNotNull())
    leaders = (
        measured.select(*within, measure)
        .distinct()
        .withColumn(name, position)
        .filter(col(name) <= top)
        .withColumn(name, col(name).cast("bigint"))
    )
    # ``within`` names periods or days, so this holds ``top`` rows for each of a calendar's worth.
    return measured.join(broadcast(leaders), [*within, measure])


def _key_and_band(measure: str, ascending: bool) -> tuple[str, str]:
    """Two numbers that ascend in rank order, nulls last: one per value, one per band of values."""
    signed = f"double({'' if ascending else '-'}{measure})"
    doublings = f"signum({signed}) * least(log2(abs({signed}) + 1), {_MAX_DOUBLINGS})"
    last_band = _MAX_DOUBLINGS * _BANDS_PER_DOUBLING
    return (
        f"coalesce({signed}, double('NaN')) AS _key",
        f"coalesce(try_cast({doublings} * {_BANDS_PER_DOUBLING} AS int), {last_band}) AS _band",
    )
