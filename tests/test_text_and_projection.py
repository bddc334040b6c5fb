"""Lenient text parsing, money and title-case formatting, and the state-plane projection."""

import math

from pyspark.sql import functions as F

from parcelworks.functions.projection import forward, inverse_columns
from parcelworks.functions.text import integer_prefix, money_text, number, parse_date, standard_id, title_case


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_number_accepts_plain_decimals_only(spark):
    cases = {" 84100 ": 84100.0, "-12.5": -12.5, "1,250,000": None, "NaN": None, "12d": None, "": None, "abc": None,
             "N/A": None, "12.": None, None: None}
    for text, want in cases.items():
        assert _one(spark, number, text) == want, text


def test_parse_date_requires_a_full_valid_date_prefix(spark):
    import datetime as dt

    cases = {"2024-03-01": dt.date(2024, 3, 1), "2024-03-01T00:00:00": dt.date(2024, 3, 1),
             "2024-03-01 00:00:00": dt.date(2024, 3, 1), "2024": None, "01/15/2024": None, "": None,
             "not assessed": None, "2023-02-30": None}
    for text, want in cases.items():
        assert _one(spark, parse_date, text) == want, text


def test_standard_id_pads_short_digit_ids(spark):
    cases = {" 1234 ": "000001234", "880214300": "880214300", "": None, "   ": None, "12AB": "12AB"}
    for text, want in cases.items():
        assert _one(spark, standard_id, text) == want, text


def test_integer_prefix_truncates_like_parse_int(spark):
    cases = {"12.9": 12, "-5x": -5, " 100 ": 100, "": None, "abc": None, "-": None}
    for text, want in cases.items():
        assert _one(spark, integer_prefix, text) == want, text


def test_money_text_groups_thousands(spark):
    cases = {-1234: "-$1,234", 0: "$0", None: "—", 1500000: "$1,500,000"}
    for n, want in cases.items():
        assert _one(spark, money_text, n, "bigint") == want


def test_title_case_starts_words_after_non_word_characters(spark):
    assert _one(spark, title_case, "O'NEIL-SMITH 3RD ST") == "O'Neil-Smith 3rd St"
    assert _one(spark, title_case, "MUÑOZ") == "MuñOz"
    assert _one(spark, title_case, "") == ""


def test_projection_round_trips_and_places_the_city_centre(spark):
    x, y = forward(-75.1652, 39.9526)
    assert abs(x - 2693060.2165) < 1.0 and abs(y - 236194.9163) < 1.0
    lon, lat = inverse_columns(F.lit(x), F.lit(y))
    row = spark.range(1).select(lon.alias("lon"), lat.alias("lat")).first()
    assert math.isclose(row["lon"], -75.1652, abs_tol=1e-9)
    assert math.isclose(row["lat"], 39.9526, abs_tol=1e-9)
