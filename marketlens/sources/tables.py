"""Reading the raw marketplace tables from a folder of Parquet files.

A folder holds one ``<table>.parquet`` per raw table.  Known tables are read
with their declared schema, so nothing is inferred from file footers; the
columns a job needs are chosen later and Spark prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SPECS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table from ``data_dir``, under its declared schema when known."""
    spec = SPECS.get(name)
    reader = spark.read.schema(spec.struct()) if spec is not None else spark.read
    return reader.parquet(table_path(data_dir, name))
