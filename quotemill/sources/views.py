"""Helpers for managing views in the session catalog."""

import re
from hashlib import sha256

from pyspark.sql import SparkSession

from quotemill.sources.files import qualify_path


def replace_view(spark: SparkSession, view: str, query: str, base_dir: str) -> None:
    """Create or replace view ``SCHEMA.NAME``, creating the schema under ``base_dir`` if missing."""
    schema = view.rpartition(".")[0]
    location = f"{base_dir}/{schema}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location!r}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def schema_prefix_for(spark: SparkSession, base_dir: str) -> str:
    """Return a schema name prefix unique to ``base_dir``, such as ``quotes_5f0c81d2``."""
    path = qualify_path(spark, base_dir)
    name = re.sub("[^a-z0-9]+", "_", path.rpartition("/")[2].lower())
    return f"{name[:32]}_{sha256(path.encode()).hexdigest()[:8]}"
