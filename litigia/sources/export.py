"""Export of report rows as JSON Lines for downstream services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from litigia.sources.layers import LayerStore


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN in floating-point columns by null (JSON has no NaN)."""
    return df.select(
        *[
            F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def export_records(df: DataFrame, store: LayerStore, name: str) -> DataFrame:
    """Write `df` as JSON Lines, every column present even when null, and read the rows back.

    The folder is published atomically as a new version, so it is replaced
    whole on each run. The rows are read back with the report's own column
    names and types.
    """
    clean = nan_to_null(df)
    store.write(name, clean, fmt="json", options={"ignoreNullFields": "false"})
    return store.read(name, schema=clean.schema, fmt="json")
