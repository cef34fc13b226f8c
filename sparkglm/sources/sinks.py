"""Writers for the tables the jobs publish.

Every write replaces its whole target, so re-running a job never leaves a
second copy of a row, in its old partition or elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_small(df: DataFrame, path: str) -> None:
    """Model-sized results (coefficients, fit statistics): one file."""
    df.coalesce(1).write.mode("overwrite").parquet(path)
