"""Reading the source tables of one delivery folder.

Each source table is a Parquet dataset ``<base_dir>/<name>.parquet``. Reads are
lazy: Catalyst prunes unread columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import INPUT_TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table by name from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_inputs(spark: SparkSession, base_dir: str, names=INPUT_TABLES) -> dict[str, DataFrame]:
    """Read several source tables; returns name -> DataFrame."""
    return {n: read_input(spark, base_dir, n) for n in names}
