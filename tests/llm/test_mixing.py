import random
from collections import Counter, defaultdict

import pytest

from quotemill.llm import queries
from quotemill.llm.mixing import assign_cyclic_weights, plan_mix, apply_mix_plan
from tests.llm.corpus import collect_by_id, documents
from tests.support import create_dataframe, settings


def water_fill(sizes: dict, weights: dict, growth: float, max_epochs: float) -> dict:
    targets, weights = dict.fromkeys(sizes, 0.0), dict(weights)
    budget = growth * sum(sizes.values())
    while weights:
        targets |= {
            source: budget * weights[source] / sum(weights.values())
            for source in weights
        }
        if not (
            over_cap := [
                source
                for source in weights
                if targets[source] > max_epochs * sizes[source]
            ]
        ):
            break
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def assert_valid_mix(rows, weights: dict, growth: float, max_epochs: float) -> None:
    docs_by_source = defaultdict(list)
    for row in rows:
        docs_by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in docs)
        for source, docs in docs_by_source.items()
    }
    for source, target in water_fill(sizes, weights, growth, max_epochs).items():
        docs, epochs = docs_by_source[source], target / max(sizes[source], 1)
        assert all(row.source_size == sizes[source] for row in docs)
        assert all(row.target == pytest.approx(target) for row in docs)
        assert all(abs(row.copies - epochs) < 1 for row in docs)
        sampled_size = sum(row.copies * row["size"] for row in docs)
        assert abs(sampled_size - target) <= max(row["size"] for row in docs) / 2 + 1e-6


def skewed_docs(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["huge", "mid", "small", "tiny", None], [60, 20, 8, 2, 10], k=600
    )
    rows = [
        (n, "w " * rng.randint(0, 50), "aa", source) for n, source in enumerate(sources)
    ]
    return documents(spark, [*rows, (600, None, "aa", "void")])


def weight_table(spark, weights):
    return create_dataframe(spark, "source string, weight double", list(weights))


def test_source_mix_query_meets_targets(spark, data_root):
    rows = queries.source_mix(spark, str(data_root / "sf0.01")).collect()
    weights = {
        source: (3, 1, 2)[n % 3]
        for n, source in enumerate(sorted({x.source for x in rows}))
    }
    assert_valid_mix(rows, weights, 1.5, 2)
    assert all(row.taken == row.copies * row["size"] <= 2 * row["size"] for row in rows)


@pytest.mark.parametrize(
    ("growth", "max_epochs"), [(0.3, 1), (1.5, 2), (3, 4.5), (9, 2)]
)
def test_redistributes_excess_budget_until_feasible(
    spark, as_if_large, growth, max_epochs
):
    weights = {"huge": 1, "mid": 1, "small": 2, "tiny": 5, None: 0.5, "void": 3}
    plan_df = plan_mix(
        skewed_docs(spark), weight_table(spark, weights.items()), growth, max_epochs
    )
    assert_valid_mix(plan_df.collect(), weights, growth, max_epochs)


def test_ignores_invalid_weights_and_sums_duplicates(spark):
    weight_rows = [
        ("huge", 1),
        ("huge", 2),
        ("mid", 1),
        ("small", None),
        ("tiny", -1),
        ("absent", 9),
    ]
    plan_df = plan_mix(skewed_docs(spark), weight_table(spark, weight_rows), 1, 2)
    assert_valid_mix(plan_df.collect(), {"huge": 3, "mid": 1}, 1, 2)


def test_sampling_depends_only_on_seed(spark):
    docs_df = skewed_docs(spark)
    weights_df = assign_cyclic_weights(docs_df, (1,))
    plan_df = plan_mix(docs_df, weights_df, 1.2, 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_by_id(
            plan_mix(docs_df.repartition(5), weights_df, 1.2, 2)
        ) == collect_by_id(plan_df)
    assert collect_by_id(
        plan_mix(docs_df, weights_df, 1.2, 2, seed=1)
    ) != collect_by_id(plan_df)
    copy_counts = Counter(row.doc_id for row in apply_mix_plan(plan_df).collect())
    assert copy_counts == Counter(
        {doc_id: row.copies for doc_id, row in collect_by_id(plan_df).items()}
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "￮", "😀", None]
    docs_df = documents(spark, [(1, "x", "aa", source) for source in reversed(sources)])
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2, 7))
    assert dict(weights_df.collect()) == dict(zip(sources, (3, 1, 2, 7, 3, 1)))
