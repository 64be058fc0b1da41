import random

from pyspark.sql.functions import avg, col

from quotemill.llm import queries
from quotemill.llm.quality import QualityRules, apply_quality_rules
from tests.llm.corpus import collect_by_id, documents, edge_case_rows, make_prose
from tests.llm.oracle import assert_matches_sql

# Synthetic web page lines, mapped to the rule each one violates (None if it passes).
LINES = {
    "Home | News | Sport | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "[Back to top!]": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Example. ALL RIGHTS RESERVED.": "boilerplate",
    "a heading without a stop": "punctuation",
    "Hi. then a long trail of words that never comes to any end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
    "Why?": None,
    'She said: "It costs $5 & tax."  ': None,
    "A long sentence may well be followed by a short tag. [1]": None,
    "今日は晴れです。": None,
    "Read more books than you did last year.": None,
    make_prose(1, 1, per_line=4) + " They discussed the privacy policy.": None,
    " \t": None,
}


def test_each_rule_flags_only_expected_lines(spark):
    lines_df = documents(spark, list(LINES))
    assert (
        dict(lines_df.select("text", QualityRules().broken_rule(col("text"))).collect())
        == LINES
    )


def test_removes_invalid_lines_and_rejects_documents_over_loss_threshold(spark):
    invalid_text = "\n".join(line for line, rule in LINES.items() if rule)
    texts = [
        f"{make_prose(1)}\n{invalid_text}\n\n{make_prose(2)}",
        f"{make_prose(3, 2)}\n{invalid_text}",
        make_prose(4),
        None,
        "",
    ]
    result = collect_by_id(apply_quality_rules(documents(spark, texts)))
    expected_texts = [
        f"{make_prose(1)}\n\n{make_prose(2)}",
        make_prose(3, 2),
        *texts[2:],
    ]
    assert [result[doc_id].text for doc_id in range(5)] == expected_texts
    assert [result[doc_id].kept for doc_id in range(5)] == [
        True,
        False,
        True,
        False,
        False,
    ]
    rejected = result[1]
    assert (
        rejected.navigation_lines,
        rejected.boilerplate_lines,
        rejected.punctuation_lines,
    ) == (3, 2, 4)
    assert rejected.lost_share == len(invalid_text.replace("\n", "")) / len(
        texts[1].replace("\n", "")
    )
    assert not rejected.base_failed


def test_edge_case_metrics_match_reference_sql(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#é  \n\r\x0b", k=rng.randint(0, 300))) for _ in range(60)
    ]
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[1:],
        unique_words[:25] + ["x"] * 25,
        unique_words[:24] + ["x"] * 26,
    ]
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            *random_texts,
            "a a a",
            "a a a a",
            *map(" ".join, boundary_cases),
        ],
    )
    assert_matches_sql(apply_quality_rules(docs), "quality_measures", documents=docs)


def test_quality_query_matches_reference_sql_and_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        result_df, "quality_measures", documents=queries.read_documents(spark, data_dir)
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labeled_df = result_df.filter("n_words >= 50").join(labels_df, "doc_id")
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
