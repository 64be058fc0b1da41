"""Predefined corpus jobs. Each takes a session and a data directory, and processes a full table."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from quotemill.llm import bpe, language, mixing, page_archives
from quotemill.llm.licenses import scan_licenses
from quotemill.llm.line_chunks import remove_repeated_chunks
from quotemill.llm.quality import apply_quality_rules
from quotemill.llm.sentence_spans import remove_repeated_spans
from quotemill.llm.simhash import near_duplicate_groups
from quotemill.operators.scratch import create_scratch_folder
from quotemill.operators.sizing import repartition_small_input

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

LANGUAGE_FOLDS = 5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_GROWTH = 1.5
MAX_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs to use all cores."""
    docs = spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")
    return repartition_small_input(docs, "doc_id")


def load_reference_sql(name: str) -> str:
    """Load the named DuckDB reference query, used to test the columns that must match exactly."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold (20%).

    Documents with a null id have no fold: they are excluded from training and ``held_out`` is null.
    """
    fold = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS
    docs = read_documents(spark, data_dir).withColumn("held_out", fold == 0)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).selectExpr(
        "doc_id", "held_out", "nearest_lang AS lang_pred", "score", "rejected"
    )


def texts_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occurred earlier in the corpus, and report what was removed."""
    return remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 3."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus (max 2 epochs)."""
    return plan_source_mix(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Run ``mixing.plan_mix`` with the production weights and limits."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, MIX_GROWTH, MAX_EPOCHS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "navigation_lines",
        "boilerplate_lines",
        "punctuation_lines",
        "lost_share",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences that match a document's full text or one of its paragraphs or lines."""
    return scan_licenses(read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, with revisits for duplicates, and list the archived records."""
    archive_dir = create_scratch_folder(spark, "archives").path
    pages = spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir}/pages.parquet")
    page_archives.archive_pages(pages, archive_dir)
    return page_archives.read_archived_pages(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode_and_decode(docs, bpe.load_vocabulary(spark)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occurred earlier in the corpus, and report what was removed."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
