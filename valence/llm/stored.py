"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from valence.session import work_dir


def store(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` to a new table and read it back, so that a lost executor never repeats the work before it."""
    path = work_dir(rows.sparkSession, job)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
