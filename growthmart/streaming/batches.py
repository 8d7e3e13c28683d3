"""Read a landing folder as a stream and apply each micro-batch to a zone exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from growthmart.schemas import SCHEMAS, WEIGHING_TABLES
from growthmart.sources import folders
from growthmart.sources.scratch import staging_scope
from growthmart.sources.zone import Commit, Zone, create_empty_df

# High enough to keep a large cluster busy, but low enough that a long backlog is committed incrementally.
FILES_PER_BATCH = 10_000


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's base file or landing folder and all later appends, using its declared schema.

    Rows are read as originally ingested. Later corrections aren't streamed; the daily refresh picks them up.
    """
    paths = Zone(spark, data_dir).arrivals(table)
    if not paths:
        raise FileNotFoundError(
            f"there is no table or landing folder {table}.parquet in {data_dir}"
        )
    # By default Spark would skip a file whose timestamp is over a week older than that of the newest file.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # A file stream accepts only one path, which can't be a single file, but a glob can match many files or folders.
    return reader.option("recursiveFileLookup", table in WEIGHING_TABLES).parquet(
        folders.build_glob_pattern(spark, paths)
    )


def process_available_batches(
    stream_df: DataFrame,
    target: Zone,
    stream_name: str,
    batch_fn: Callable[[Commit, DataFrame], None],
) -> None:
    """Process all data that has arrived since the last run with ``batch_fn``, one commit per micro-batch.

    The checkpoint is stored under ``stream_name`` inside ``target``, alongside the output tables.
    Spark replays a batch if it stopped before checkpointing it; a batch that is already committed is skipped.
    """
    checkpoint_path = f"{target.root}/_streams/{stream_name}"
    if target.find(f"{stream_name}-0") and not folders.exists(
        target.spark, checkpoint_path
    ):
        raise FileNotFoundError(
            f"{checkpoint_path} is missing; without it, new batches would be mistaken for finished ones"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int | str) -> None:
        label = f"{stream_name}-{batch_id}"
        if not target.find(label):
            with staging_scope(), target.begin(label) as commit:
                batch_fn(commit, batch_df)

    writer = stream_df.writeStream.foreachBatch(process_batch_once).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=checkpoint_path).awaitTermination()
    if not target.find(f"{stream_name}-0"):
        # No data has ever arrived. Process an empty batch so that readers find empty tables rather than missing ones.
        process_batch_once(create_empty_df(target.spark, stream_df.schema), "empty")
