"""Track how many times a job scans the same files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def scans_of(path_part: str) -> Iterator[list[DataFrame]]:
    """Yield a list of DataFrames written, collected or counted in the block whose input paths contain ``path_part``."""
    scanned_dfs = []

    def track_scans(action):
        def wrapper(df: DataFrame):
            if any(path_part in path for path in df.inputFiles()):
                scanned_dfs.append(df)
            return action(df)

        return wrapper

    write, collect, count = map(
        track_scans, (DataFrame.write.fget, DataFrame.collect, DataFrame.count)
    )
    with patch.multiple(DataFrame, write=property(write), collect=collect, count=count):
        yield scanned_dfs
