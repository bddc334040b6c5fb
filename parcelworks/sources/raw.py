"""Landed source files: the raw CSV extract, GeoJSON features, and the prepared layer.

Raw files arrive as a header CSV (every column text, blanks as '') and as
GeoJSON FeatureCollections. A single multi-line CSV or FeatureCollection
file is read by one task, so readers take many files and spread the rows
over the cluster straight after reading; line-delimited features are
splittable and need no spreading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GENERIC_FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StringType()),
    ]
)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names (values are untouched)."""
    return df.toDF(*[c.lower() for c in df.columns])


def read_raw_csv(spark: SparkSession, path: str, columns: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Header CSV with every column as text; empty cells stay '' and names are lower-cased.

    ``columns`` declares the columns to read, found by their header names
    whatever their order in the file. Quoted fields may hold commas, doubled
    quotes and line breaks.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    df = normalize_columns(reader.csv(path))
    if columns is not None:
        df = df.select(*[c.lower() for c in columns])
    df = df.fillna("", subset=df.columns)
    return df.repartition(partitions) if partitions else df


def read_features(
    spark: SparkSession,
    path: str,
    feature_schema: T.StructType = GENERIC_FEATURE,
    line_delimited: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """One row per GeoJSON feature: id, properties and the geometry as JSON text (NULL kept).

    ``path`` holds FeatureCollection files, or one feature per line when
    ``line_delimited``. Properties are read with ``feature_schema`` (a map of
    text by default), never inferred.
    """
    if line_delimited:
        return spark.read.schema(feature_schema).json(path)
    collection = T.StructType([T.StructField("type", T.StringType()), T.StructField("features", T.ArrayType(feature_schema))])
    rows = spark.read.option("multiLine", True).schema(collection).json(path).select(F.inline("features"))
    return rows.repartition(partitions) if partitions else rows


def write_prepared(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Write prepared rows as JSON Lines with explicit nulls, or as Parquet, into a new folder."""
    writer = df.write.mode("errorifexists")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    else:
        writer.format(fmt).save(path)


def read_source(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json", view: str | None = None) -> DataFrame:
    """An external table: a declared schema over prepared files, optionally registered as a view."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    df = reader.load(path)
    if view:
        df.createOrReplaceTempView(view)
    return df
