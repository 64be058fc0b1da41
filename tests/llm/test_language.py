import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotemill.llm import language, queries
from quotemill.llm.language import Vectorizer, fit_language_model, identify_languages
from tests.llm.corpus import collect_by_id, documents, make_prose


def make_labelled_docs(spark, labels: dict[str, str], each: int = 40):
    samples = [
        (make_prose(n, lang=lang), label)
        for lang, label in labels.items()
        for n in range(each)
    ]
    return documents(
        spark, [(n, text, label, "web") for n, (text, label) in enumerate(samples)]
    )


def test_predicts_language_of_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    result = collect_by_id(queries.document_languages(spark, str(data_dir)))
    ground_truth = pq.read_table(data_dir / "documents.parquet").to_pylist()
    held_out = [
        row for row in ground_truth if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    assert len(result) == len(ground_truth)
    assert {doc_id for doc_id, row in result.items() if row.held_out} == {
        x["doc_id"] for x in held_out
    }
    assert (
        np.mean([result[row["doc_id"]].lang_pred == row["lang"] for row in held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in result.values()]) < 0.02
    assert all(0 <= row.score <= 1 for row in result.values())


def test_rejects_unknown_languages_and_texts_without_letters(spark):
    model = fit_language_model(make_labelled_docs(spark, {"aa": "aa", "bb": "bb"}))
    texts = [
        make_prose(99, 20, "bb"),
        make_prose(99, 20, "cc"),
        "the quick brown fox " * 9,
        "12 + ́",
        None,
    ]
    result = collect_by_id(identify_languages(documents(spark, texts), model))
    assert [result[n].lang_pred for n in range(5)] == ["bb", "und", "und", "und", "und"]
    assert result[1].nearest_lang in ("aa", "bb") and result[1].score < result[0].score
    assert [(result[n].nearest_lang, result[n].score) for n in (3, 4)] == [
        ("und", 0.0)
    ] * 2


def test_detects_dominant_language_when_it_appears_last(spark):
    train_df = make_labelled_docs(spark, {"aa": "aa"}, each=300).union(
        make_labelled_docs(spark, {"bb": "bb"})
    )
    texts = [
        make_prose(1, 900, a) + make_prose(2, 3000, b)
        for a, b in (("bb", "aa"), ("aa", "bb"))
    ]
    result = collect_by_id(
        identify_languages(documents(spark, texts), fit_language_model(train_df))
    )
    assert [result[n].nearest_lang for n in (0, 1)] == ["aa", "bb"]


def test_multiple_centroids_improve_scores_for_language_with_two_scripts(spark):
    train_df = make_labelled_docs(spark, {"aa": "two", "cc": "two", "bb": "one"})
    test_df = documents(spark, [make_prose(99, lang="aa"), make_prose(99, lang="cc")])
    single_centroid, multi_centroid = (
        collect_by_id(
            identify_languages(
                test_df, fit_language_model(train_df, centroids_per_language=k)
            )
        )
        for k in (1, 4)
    )
    for n in (0, 1):
        assert (
            multi_centroid[n].nearest_lang == "two"
            and multi_centroid[n].score > single_centroid[n].score + 0.1
        )


def test_model_is_independent_of_partitioning(spark):
    train_df = make_labelled_docs(spark, {"aa": "aa", "bb": "bb"}, each=100)
    model_a, model_b = (fit_language_model(train_df.repartition(n), 10) for n in (1, 5))
    assert (
        np.array_equal(model_a.centroids, model_b.centroids)
        and model_a.floors == model_b.floors
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            make_labelled_docs(spark, {"aa": "aa", "bb": "bb"}),
            centroids_per_language=1024,
        )


def test_feature_counts_are_independent_of_block_size(monkeypatch):
    text = (make_prose(1) + " -- 12, 13 ...  " + make_prose(2, lang="cc")).encode()
    vectorizer = Vectorizer()
    expected = vectorizer.counts(text)
    for block_size in (1, 2, 7, 100):
        monkeypatch.setattr(language, "_BLOCK_CHARS", block_size)
        assert np.array_equal(vectorizer.counts(text), expected)
