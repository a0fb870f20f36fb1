"""Readers of the raw inputs with explicit schemas.

Columns are selected by name right at the scan, so Parquet column pruning
and filter pushdown reach the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from litigia.functions.text import capital_text, code_text
from litigia.schemas import COMPANY_REGISTRY_COLUMNS, ESTABLISHMENT_COLUMNS, RAW_CASES

ESTABLISHMENT_STATUS_COLUMNS = ("cnpj_basico", "cnpj_ordem", "situacao_cadastral")


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_cases(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Scraped case rows with the fixed all-text schema (plus lineage columns).

    Parsing the case text is CPU-bound, so the scan is spread over at least
    `min_partitions` tasks (default: the cluster's parallelism). A large
    input already scans as many more splits and is left as it is.
    """
    df = spark.read.schema(RAW_CASES).parquet(path)
    return at_least_partitions(df, min_partitions or spark.sparkContext.defaultParallelism)


def at_least_partitions(df: DataFrame, n: int) -> DataFrame:
    """Round-robin `df` over `n` partitions when it has fewer; otherwise keep its partitioning."""
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def read_company_registry(spark: SparkSession, path: str) -> DataFrame:
    """The company registry columns the enrichment uses, as text (numbers of numeric dumps included)."""
    df = spark.read.parquet(path)
    return df.select(*[(capital_text if c == "capital_social" else code_text)(c).alias(c) for c in COMPANY_REGISTRY_COLUMNS])


def read_establishment_registry(spark: SparkSession, path: str, columns: Sequence[str] = ESTABLISHMENT_COLUMNS) -> DataFrame:
    """Columns of the establishment registry as text; by default those the enrichment uses."""
    df = spark.read.parquet(path)
    return df.select(*[code_text(c).alias(c) for c in columns])


def scan_layer(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored layer (silver or gold) from Parquet, optionally with a fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
