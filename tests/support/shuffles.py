"""Capture the shuffles in the physical plans of a job's writes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def shuffles_of_writes() -> Iterator[list[set[str]]]:
    """Yield a list that is populated on exit with the column names of each shuffle planned by the block's writes."""
    original_write = DataFrame.write.fget
    shuffles = []

    def explain_and_write(df: DataFrame):
        df.explain("formatted")
        return original_write(df)

    with patch.object(DataFrame, "write", property(explain_and_write)), redirect_stdout(
        StringIO()
    ) as plans:
        yield shuffles
    shuffles += [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"\) Exchange\nInput (.*)", plans.getvalue())
    ]
