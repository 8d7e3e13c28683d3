"""CSV reader and writer that preserve text exactly on a round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from growthmart.functions.numeric import null_if_nan

# Standard CSV. Spark's defaults would trim whitespace and treat backslashes as escapes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable, so cap each file at a size one task can handle.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder. Nulls, NaNs and empty strings become empty fields."""
    float_columns = {
        name: null_if_nan(col(name))
        for name, data_type in df.dtypes
        if data_type in ("double", "float")
    }
    writer = df.withColumns(float_columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, emptyValue="", lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read multiline CSV files with headers, failing on any malformed record.

    Without a ``schema`` the types are inferred, which takes a second pass and parses national IDs as
    numbers, dropping leading zeros. Pass ``line_end=None`` to auto-detect line endings in files from other tools.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None, lineSep=line_end)
