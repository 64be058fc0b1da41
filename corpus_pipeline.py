"""Pipeline that turns raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUTS OUTPUT

Every stage except the last preserves its input columns, regardless of their names, and recomputes
``n_chars`` when ``text`` changes. All stages accept null ids, languages and sources, as well as
empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from quotemill.llm.bpe import encode_and_decode, load_vocabulary
from quotemill.llm.columns import has_word, null_to_empty, quoted
from quotemill.llm.line_chunks import remove_repeated_chunks
from quotemill.llm.mixing import apply_mix_plan
from quotemill.llm.quality import apply_quality_rules
from quotemill.llm.queries import plan_source_mix, read_documents
from quotemill.llm.simhash import drop_near_duplicates
from quotemill.operators.scratch import (
    clear_scratch,
    create_scratch_folder,
    scratch_scope,
)
from quotemill.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents and lines that fail the quality rules, including documents with null text."""
    return _apply_text_transform(
        docs, lambda df: apply_quality_rules(df).filter("kept")
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines and drop documents left with no words as a result."""
    keep_condition = (col("removed_lines") == 0) | has_word("text")
    return _apply_text_transform(
        docs, lambda df: remove_repeated_chunks(df).filter(keep_condition)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by the mix plan, emitting each document 0, 1 or 2 times with its original id."""
    return _apply_preserving_columns(
        docs, lambda df: apply_mix_plan(plan_source_mix(df))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with BPE and flag whether it round-trips. Null text yields no tokens."""
    return encode_and_decode(docs, load_vocabulary(spark)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == null_to_empty("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    Each intermediate result is written to the shared scratch folder and read back, and the previous
    one is deleted. Losing an executor therefore recomputes at most part of one stage.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in cleaning_stages:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(folder.path)
        previous_folder = folder
    return final_stage(spark, docs, sf_dir)


def _apply_preserving_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``step`` with pass-through columns packed into a struct so it cannot overwrite them."""
    input_cols = ("doc_id", "text", "source")
    passthrough = struct(
        *(quoted(name) for name in docs.columns if name not in input_cols)
    )
    return step(docs.select(*input_cols, passthrough.alias("others"))).select(
        *(
            name if name in input_cols else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def _apply_text_transform(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return _apply_preserving_columns(docs, step).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def main() -> None:
    """Run the pipeline and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument("inputs", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    try:
        run(build_session("corpus-pipeline"), args.inputs).write.parquet(args.output)
    finally:
        clear_scratch()


if __name__ == "__main__":
    main()
