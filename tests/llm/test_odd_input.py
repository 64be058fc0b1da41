"""Tests that every operator handles edge-case rows, empty input and extra columns."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from quotemill.llm import bpe, language, queries
from quotemill.llm.licenses import scan_licenses
from quotemill.llm.line_chunks import remove_repeated_chunks
from quotemill.llm.minhash import add_fingerprints
from quotemill.llm.quality import apply_quality_rules
from quotemill.llm.sentence_spans import remove_repeated_spans
from quotemill.llm.simhash import near_duplicate_groups
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, edge_case_rows


def identify(docs):
    return language.identify_languages(docs, language.fit_language_model(docs))


def round_trip(docs):
    vocabulary = bpe.load_vocabulary(docs.sparkSession)
    return bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary)


COLUMN_ADDING_TRANSFORMS = [
    identify,
    remove_repeated_spans,
    add_fingerprints,
    queries.plan_source_mix,
    apply_quality_rules,
    round_trip,
    remove_repeated_chunks,
]
REPORT_TRANSFORMS = [near_duplicate_groups, scan_licenses]


@pytest.mark.parametrize("operator", COLUMN_ADDING_TRANSFORMS + REPORT_TRANSFORMS)
def test_edge_case_results_are_complete_and_unaffected_by_extra_columns(
    spark, operator
):
    docs = documents(spark, edge_case_rows())
    baseline_df = operator(docs)
    expected = baseline_df.collect()
    assert Counter(row.doc_id for row in expected) == Counter(
        row[0] for row in edge_case_rows()
    )
    first, second = (row for row in expected if row.doc_id == 5)
    assert first == second

    wide_rows = operator(
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    ).collect()
    actual = (tuple(row[name] for name in baseline_df.columns) for row in wide_rows)
    assert Counter(map(repr, actual)) == Counter(repr(tuple(row)) for row in expected)
    if operator in COLUMN_ADDING_TRANSFORMS:
        extra_columns = [
            name
            for name in CONFLICTING_COLUMNS
            if name.lower() not in baseline_df.columns
        ]
        assert {row[name] for row in wide_rows for name in extra_columns} == {"mine"}


@pytest.mark.parametrize("operator", COLUMN_ADDING_TRANSFORMS + REPORT_TRANSFORMS)
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.parametrize("operator", [apply_quality_rules, remove_repeated_chunks])
def test_line_operators_do_not_use_python_udfs(spark, operator, capsys):
    operator(documents(spark, ["a\nb"])).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
