"""Idempotent ingestion of uploaded files into the typed register, and from there into the store."""

from __future__ import annotations

from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from growthmart.operators.joins import skew_aware_join
from growthmart.plans.loading.register import append_register
from growthmart.plans.uploads import records
from growthmart.schemas import SCHEMAS
from growthmart.session import run_concurrently
from growthmart.sources.scratch import stage, staging_scope
from growthmart.sources.zone import Zone

FILES_TABLE = "imported_files"


def import_files(files: DataFrame, imports: Zone) -> None:
    """Import files whose IDs are not yet in `FILES_TABLE`, in a single commit."""
    if imports.holds(FILES_TABLE):
        files = files.join(imports.read(FILES_TABLE), "file_id", "left_anti")
        if files.isEmpty():
            return
    with imports.begin("import") as commit:
        run_concurrently(
            imports.spark,
            partial(records.append_files, commit, files),
            partial(
                commit.append,
                FILES_TABLE,
                files.withColumn("digest", records.content_hash()).drop("content"),
            ),
        )


@staging_scope()
def load_imports(imports: Zone, store: Zone) -> None:
    """Load all imports since the last load as one batch, deduplicating re-uploaded files by content hash."""
    loaded_labels = {commit.label for commit in store.commits()}
    pending_commits = list(
        takewhile(
            lambda commit: f"upload-{commit.name}" not in loaded_labels,
            reversed(imports.commits()),
        )
    )
    if not pending_commits:
        return

    def read_pending(table: str) -> DataFrame:
        return imports.read_folders(
            table, [commit.folder(table, "append") for commit in pending_commits]
        )

    files = read_pending(FILES_TABLE)
    loaded_digests = (
        imports.read(FILES_TABLE)
        .join(files, "file_id", "left_anti")
        .select("digest")
        .distinct()
    )
    first_uploads = files.groupBy("digest").agg(
        F.min(struct("file_id", "received_on")).alias("first")
    )
    new_files = stage(
        first_uploads.join(loaded_digests, "digest", "left_anti").select("first.*")
    )
    batch = skew_aware_join(
        read_pending(records.REGISTER_TABLE),
        new_files,
        ["file_id"],
        spread_by=["record_no"],
        unique=True,
    )
    with store.begin(f"upload-{pending_commits[0].name}") as commit:
        append_register(commit, stage(batch.select(SCHEMAS["dataset"].names)))
