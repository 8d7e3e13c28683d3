"""Data quality and summary reports on uploaded files, for uploaders and operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    when,
)

from growthmart.functions.coerce import (
    parse_date_strict,
    parse_number_strict,
    is_integer_string,
)
from growthmart.functions.periods import month_start
from growthmart.functions.text import null_if_missing
from growthmart.operators.joins import skew_aware_join
from growthmart.plans.uploads import records
from growthmart.schemas import MONTH, REGISTER_COLUMNS
from growthmart.sources.scratch import stage

# Bit flags for the types a value can be parsed as. A bitwise AND over a column gives its compatible types.
_BIGINT, _DOUBLE, _DATE = 1, 2, 4


def summarize_imports(files: DataFrame) -> DataFrame:
    """Return each file's status, record counts by validation outcome and unparseable value count.

    ``first_file_id`` identifies the first file with the same content.
    """
    reason = records.rejection_reason()
    unparseable_count = sum(
        (null_if_missing(records.field(name)).isNotNull() & isnull(name)).cast("int")
        for name in (*records.DATE_COLUMNS, *records.NUMBER_COLUMNS)
    )
    count_exprs = {
        "wrong_width": count_if(reason == "wrong_width"),
        "no_nik": count_if(reason == "no_nik"),
        "accepted": count_if(reason.isNull()),
        "unreadable_values": F.sum(when(reason.isNull(), unparseable_count)),
    }
    typed_records = records.with_typed_columns(records.parse_records(files))
    counts_by_file = typed_records.groupBy("file_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )

    metadata_columns = records.file_status().alias(
        "verdict"
    ), records.content_hash().alias("digest")
    file_metadata = stage(files.select("file_id", *metadata_columns))
    first_uploads = file_metadata.groupBy("digest").agg(
        F.min("file_id").alias("first_file_id")
    )
    return (
        skew_aware_join(
            file_metadata, first_uploads, ["digest"], "left", spread_by=["file_id"]
        )
        .join(counts_by_file, "file_id", "left")
        .fillna(0, list(count_exprs))
        .select("file_id", "verdict", *count_exprs, "first_file_id")
    )


def detect_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each file and column from the non-empty values in valid records."""
    text = col("text")
    type_mask = (
        when(text == "", lit(None))
        .when(is_integer_string(text), _BIGINT | _DOUBLE)
        .when(parse_number_strict(text).isNotNull(), _DOUBLE)
        .when(parse_date_strict(text).isNotNull(), _DATE)
        .otherwise(0)
    )
    common_type_mask = bit_and(col("fits"))
    detected_type = when(common_type_mask.isNull(), "empty")
    for flag, type_name in ((_BIGINT, "bigint"), (_DOUBLE, "double"), (_DATE, "date")):
        detected_type = detected_type.when(
            common_type_mask.bitwiseAND(flag) != 0, type_name
        )
    return (
        records.parse_valid_records(files)
        .select("file_id", posexplode("fields").alias("place", "text"))
        .withColumn("fits", type_mask)
        .groupBy("file_id", "place")
        .agg(
            count("fits").alias("filled"),
            detected_type.otherwise("string").alias("detected_type"),
        )
        .withColumn("column_name", get(lit(list(REGISTER_COLUMNS)), "place"))
        .select("file_id", "column_name", "filled", "detected_type")
    )


def count_records_by_centre(register: DataFrame) -> DataFrame:
    """Count records and distinct national IDs per health centre and measurement month."""
    return register.groupBy("pukesmas", month_start().alias(MONTH)).agg(
        count("*").alias("records"), count_distinct("nik").alias("children")
    )
