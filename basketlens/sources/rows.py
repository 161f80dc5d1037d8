"""Small driver-side rows as a DataFrame.

Commit records and one-row reports are a handful of rows the driver already
holds. Handing them to Spark as an Arrow table keeps the conversion in the
JVM, so no Python worker is started just to write or show them.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def rows_frame(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """DataFrame of ``rows`` (tuples in ``schema`` field order) with exactly ``schema``."""
    names = schema.fieldNames()
    table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=to_arrow_schema(schema))
    df = spark.createDataFrame(table)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
