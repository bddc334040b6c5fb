"""Published assets: chart arrays, property histories and GeoJSON features.

Chart inputs are already aggregated (tens of rows), so a chart is built as
one array value by a global aggregate and written as one text file. Row-level
outputs (histories, features) are written by the executors, shard by shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.sources.store import TableStore
from parcelworks.functions.workers import ship_by_value

ship_by_value(__name__)


def export_chart(store: TableStore, name: str, bins: DataFrame, order_by: list[str]) -> int:
    """Write ``bins`` as one JSON array of objects ordered by ``order_by`` (NULLs first).

    Returns the number of records written; with no rows nothing is written.
    """
    n = bins.count()
    if n == 0:
        return 0
    rec = F.struct(*[F.col(c) for c in bins.columns])
    key = F.struct(*[F.col(c) for c in order_by])
    ordered = F.transform(F.sort_array(F.collect_list(F.struct(key.alias("k"), rec.alias("r")))), lambda e: e.r)
    text = bins.agg(F.to_json(ordered, {"ignoreNullFields": "false"}).alias("value"))
    store.replace(name, text.coalesce(1), fmt="text")
    return n


def read_chart(store: TableStore, name: str, schema: T.StructType) -> DataFrame:
    """Rows of a published chart array, in array order; empty when none was written."""
    spark = store.spark
    if not store.exists(name):
        return spark.createDataFrame([], schema)
    text = store.read(name, fmt="text")
    arr = F.from_json("value", T.ArrayType(schema))
    return text.select(F.posexplode(arr).alias("pos", "r")).orderBy("pos").select("r.*")


def export_histories(store: TableStore, histories: DataFrame) -> DataFrame:
    """One keyed table of compact JSON history arrays, one row per property."""
    table = histories.select("property_id", F.to_json("history").alias("history"))
    return store.replace("property_histories", table)


_COLLECTION_HEAD = '{"type":"FeatureCollection","features":['
_COLLECTION_TAIL = "]}"


def _as_collections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Wrap one partition's feature lines into a FeatureCollection, streaming."""
    first = True
    for batch in batches:
        if batch.empty:
            continue
        lines = batch["feature"].astype(str)
        sep = pd.Series([","] * len(lines), index=lines.index)
        if first:
            sep.iloc[0] = ""
            yield pd.DataFrame({"value": [_COLLECTION_HEAD]})
            first = False
        yield pd.DataFrame({"value": sep + lines})
    if not first:
        yield pd.DataFrame({"value": [_COLLECTION_TAIL]})


def feature_json(geometry_text: str, properties: list[str]):
    """GeoJSON Feature text: the geometry as given and the listed properties (nulls kept)."""
    props = F.to_json(F.struct(*[F.col(c) for c in properties]), {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"type":"Feature","geometry":'), F.col(geometry_text), F.lit(',"properties":'), props, F.lit("}"))


def export_features(store: TableStore, name: str, features: DataFrame) -> DataFrame:
    """Write features (column ``feature``) as sharded FeatureCollection files.

    Each output file is a complete FeatureCollection; row order within a
    shard is kept, so the collection is assembled without a shuffle.
    """
    wrapped = features.select("feature").mapInPandas(_as_collections, "value string")
    return store.replace(name, wrapped, fmt="text")
