"""Running a per-text Python function over a table in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 512


def map_texts(
    df: DataFrame, keep: Sequence[str], fields: str, start: Callable[[], Callable[[list], list]], text: str = "text"
) -> DataFrame:
    """The `keep` columns of every row with new columns computed from its text.

    `fields` declares the new columns ("name type, ..."). `start` runs once
    per task and returns the function that turns a list of texts (null as
    "") into a list of columns. Rows are handed over a few hundred at a
    time, so a worker holds little more than one Arrow batch.
    """
    source = df.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("text_to_map"))
    schema = StructType([source.schema[name] for name in keep] + StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                made = compute(batch.column(len(keep)).to_pylist())
                columns = [batch.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                columns += [pa.array(c, arrow.field(len(keep) + i).type) for i, c in enumerate(made)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return source.mapInArrow(run, schema)
