"""Shared helpers: reading documents, text columns, and Arrow batches cut by bytes."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions.workers import ship_by_value
from parcelworks.sources.store import new_run_id, shared_folder

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
BATCH_BYTES = 4 << 20
HEAVY_KEYS = 1000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_of(docs: DataFrame, column: str = "text") -> Column:
    """The whole text; a missing text counts as empty."""
    return F.coalesce(docs[column].cast("string"), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts the lineage at a table that outlives any executor. The files stay in
    the shared folder, under its own retention.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/parcelworks/llm/{name}-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_heavy_light(rows: DataFrame, keyed: DataFrame, keys: list[str], weight: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, which has one row for each key and, in ``weight``, how many of the ``total`` rows hold it.

    Keys with at least a thousandth of all rows are broadcast, so that their
    rows are joined where they lie; there can't be more than a thousand such
    keys. The other rows are joined by a shuffle.
    """
    heavy = F.col(weight) * HEAVY_KEYS >= total
    few = F.broadcast(keyed.where(heavy).drop(weight))
    light = rows.join(few.select(*keys), keys, "left_anti").join(keyed.where(~heavy).drop(weight), keys)
    return rows.join(few, keys).unionByName(light)


def byte_slices(batches: Iterator, column: str, limit: int = BATCH_BYTES) -> Iterator:
    """Cut Arrow batches so that each slice holds about ``limit`` bytes of ``column``."""
    import numpy as np
    import pyarrow.compute as pc

    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def kept_in_worker(name: str, source: bytes, build: Callable[[bytes], Any]) -> Any:
    """``build(source)``, made once for each Python worker and kept for its later tasks.

    Functions reach the workers by value, so their own globals last for one
    task; a module of this name lasts as long as the process. One value is
    kept for each name.
    """
    state = vars(sys.modules.setdefault("parcelworks_worker_state", ModuleType("parcelworks_worker_state")))
    if state.get(name, (None,))[0] != source:
        state[name] = source, build(source)
    return state[name][1]


ship_by_value(__name__)
