"""Declared schemas of the landed input tables and their readers.

Inputs are read with explicit schemas (no inference), so a changed upstream
file fails loudly instead of silently retyping a column. Every property
extract column stays text, as in the source CSV; typing happens later with
lenient casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Source columns of the property extract, in file order (all text).
PROPERTY_TEXT_COLUMNS = [
    "objectid", "assessment_date", "basements", "beginning_point", "book_and_page", "building_code",
    "building_code_description", "category_code", "category_code_description", "census_tract", "central_air",
    "cross_reference", "date_exterior_condition", "depth", "exempt_building", "exempt_land", "exterior_condition",
    "fireplaces", "frontage", "fuel", "garage_spaces", "garage_type", "general_construction", "geographic_ward",
    "homestead_exemption", "house_extension", "house_number", "interior_condition", "location",
    "mailing_address_1", "mailing_address_2", "mailing_care_of", "mailing_city_state", "mailing_street",
    "mailing_zip", "market_value", "market_value_date", "number_of_bathrooms", "number_of_bedrooms",
    "number_of_rooms", "number_stories", "off_street_open", "other_building", "owner_1", "owner_2",
    "parcel_number", "parcel_shape", "quality_grade", "recording_date", "registry_number", "sale_date",
    "sale_price", "separate_utilities", "sewer", "site_type", "state_code", "street_code", "street_designation",
    "street_direction", "street_name", "suffix", "taxable_building", "taxable_land", "topography", "total_area",
    "total_livable_area", "type_heater", "unfinished", "unit", "utility", "view_type", "year_built",
    "year_built_estimate", "zip_code", "zoning", "pin", "building_code_new", "building_code_description_new",
]

PROPERTY_RECORDS = T.StructType(
    [T.StructField(c, T.StringType()) for c in PROPERTY_TEXT_COLUMNS]
    + [T.StructField("shape", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)

PARCEL_PROPERTIES = T.StructType(
    [
        T.StructField("OBJECTID", T.LongType()),
        T.StructField("PARCELID", T.LongType()),
        T.StructField("TENCODE", T.StringType()),
        T.StructField("ADDRESS", T.StringType()),
        T.StructField("OWNER1", T.StringType()),
        T.StructField("OWNER2", T.StringType()),
        T.StructField("BLDG_CODE", T.StringType()),
        T.StructField("BLDG_DESC", T.StringType()),
        T.StructField("BRT_ID", T.StringType()),
        T.StructField("NUM_BRT", T.LongType()),
        T.StructField("NUM_ACCOUNTS", T.LongType()),
        T.StructField("GROSS_AREA", T.DoubleType()),
        T.StructField("PIN", T.LongType()),
        T.StructField("PARCEL_ID", T.LongType()),
        T.StructField("Shape__Area", T.DoubleType()),
        T.StructField("Shape__Length", T.DoubleType()),
    ]
)

PARCEL_FEATURES = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("feature_type", T.StringType()),
        T.StructField("properties", PARCEL_PROPERTIES),
        T.StructField("geometry", T.StringType()),
    ]
)

ASSESSMENT_ROWS = T.StructType(
    [
        T.StructField("property_id", T.StringType()),
        T.StructField("market_value", T.StringType()),
        T.StructField("market_value_date", T.StringType()),
        T.StructField("assessment_date", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

ZIP_CENSUS = T.StructType(
    [
        T.StructField("zip_code", T.LongType()),
        T.StructField("median_hh_incomeE", T.DoubleType()),
        T.StructField("pct_college_educated", T.DoubleType()),
        T.StructField("pct_labor_forceE", T.DoubleType()),
    ]
)

AREA_BOUNDARIES = T.StructType(
    [
        T.StructField("boundary_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StringType()),
    ]
)

GEOCODE_CANDIDATES = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("address", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("parcel_number", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("surface", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "property_records": PROPERTY_RECORDS,
    "parcel_features": PARCEL_FEATURES,
    "assessment_rows": ASSESSMENT_ROWS,
    "zip_census": ZIP_CENSUS,
    "area_boundaries": AREA_BOUNDARIES,
    "geocode_candidates": GEOCODE_CANDIDATES,
    "lookup_requests": LOOKUP_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, landing_dir: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Read landed drop files of one input table as a stream, oldest file first."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
