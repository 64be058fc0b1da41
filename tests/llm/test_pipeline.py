from collections import Counter

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from quotemill.llm.bpe import decode_tokens, load_vocabulary
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, edge_case_rows, make_prose


def test_pipeline_applies_every_stage(spark, tmp_path):
    single_line_text = make_prose(1, lines=1, per_line=400)
    texts = {
        1: f"Home | News | Contact\n{make_prose(2)}",
        2: "Too short.",
        3: make_prose(2),
        4: single_line_text,
        5: single_line_text + " More.",
        6: None,
    }
    rows = [(doc_id, text, "aa", "a") for doc_id, text in texts.items()]
    rows += [(doc_id, make_prose(doc_id, 20), "aa", "b") for doc_id in range(100, 130)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    result = decode_tokens(run(spark, str(tmp_path)), load_vocabulary(spark)).collect()
    source_a_counts = Counter(
        (row.doc_id, row.decoded) for row in result if row.source == "a"
    )
    assert source_a_counts == {(1, make_prose(2)): 2, (4, single_line_text): 2}
    words_before_mix = 192 + 4800 + 30 * 480
    words_after_mix = sum(len(row.decoded.split()) for row in result)
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, abs=240)
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in result)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality_rules", 6),
        ("line_dedup", 13),
        ("near_dedup", 9),
        ("mix_sources", None),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, name, rows):
    docs = documents(spark, edge_case_rows()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    result_df = dict(STAGES)[name](spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    output_rows = result_df.collect()
    assert output_rows and rows in (None, len(output_rows))
    assert {row[column] for row in output_rows for column in CONFLICTING_COLUMNS} == {
        "mine"
    }
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in output_rows
    )


def test_tokenize_round_trips_all_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    result = dict(STAGES)["tokenize"](spark, docs, "").collect()
    assert [row.round_trips for row in result] == [True] * len(edge_case_rows())


def test_empty_input_returns_empty_result(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
