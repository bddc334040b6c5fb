"""Merge the rows of a micro-batch into a stored table.

The table is a plain Parquet table with one row per key, replaced by a new
version for each micro-batch. Every merge keeps the highest row of a key
under a total order, so a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.sources.store import TableStore


def merge_rows(table: TableStore, name: str, rows: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Keep of each key the highest row by ``order``, of those stored and the new ones; returns the stored table."""
    columns = rows.columns
    if table.exists(name):
        rows = table.read(name).select(*columns).unionByName(rows)
    values = F.struct(*[c for c in columns if c not in keys])
    latest = rows.groupBy(*keys).agg(F.max_by(values, order).alias("row"))
    return table.replace(name, latest.select(*keys, "row.*").select(*columns))


def read_or_empty(table: TableStore, name: str, schema: str) -> DataFrame:
    return table.read(name) if table.exists(name) else table.spark.createDataFrame([], schema)
