"""Address search: ranking geocoder answers, parsing them and matching properties.

Matching a candidate to a property needs an equal house number and the
candidate's street name inside the property's location text. House numbers
repeat heavily across a city, so joining on the house number alone fans out
quadratically. The join key therefore also carries a trigram: every location
is indexed by its distinct 3-character substrings, and a candidate looks up
the first three characters of its street name. Containment implies the
trigram, so no match is lost; the exact ``contains`` test runs after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.text import integer_prefix, null_to_empty
from parcelworks.operators.geo import PARCEL_CELL_DEG, first_polygon
from parcelworks.operators.review import owner_value_summary

# Directional tokens removed from a parsed street name.
DIRECTIONS = ("N", "S", "E", "W", "NE", "NW", "SE", "SW")
_WS = "[ \\t\\u00A0]+"
GRAM = 3


def rank_candidates(
    candidates: DataFrame, considered: int = 8, min_score: float | None = 50.0, enrich: int = 3
) -> DataFrame:
    """Confident, located candidates among the first ``considered`` of each search.

    location is the street part (else the address before its first comma);
    position is the 0-based order of kept candidates; the first ``enrich``
    are marked for enrichment with property details. The owner view passes
    ``min_score=None`` (no score test) and its own ``considered``.
    """
    by_rank = Window.partitionBy("query_id").orderBy("rank")
    first = candidates.withColumn("_n", F.row_number().over(by_rank)).where(F.col("_n") <= considered)
    kept = first.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    if min_score is not None:
        kept = kept.where(F.col("score") >= min_score)
    before_comma = F.substring_index("address", ",", 1)
    location = (
        F.when(F.col("street").isNotNull() & (F.col("street") != ""), F.col("street"))
        .when(before_comma != "", before_comma)
        .otherwise(F.col("address"))
    )
    position = (F.row_number().over(by_rank) - 1).cast("int")
    return kept.select(
        "query_id",
        "rank",
        position.alias("position"),
        (position < enrich).alias("enrich"),
        location.alias("location"),
        null_to_empty("zip_code").alias("zip_code"),
        "score",
        "lat",
        "lng",
    )


def located_suggestions(candidates: DataFrame, considered: int = 8) -> DataFrame:
    """The owner view's suggestions: every located one of the first candidates, whatever its score."""
    by_rank = Window.partitionBy("query_id").orderBy("rank")
    first = candidates.withColumn("_n", F.row_number().over(by_rank)).where(F.col("_n") <= considered)
    before_comma = F.substring_index("address", ",", 1)
    location = F.when(before_comma != "", before_comma).otherwise(F.col("address")).alias("location")
    return first.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("query_id", "rank", location, "lat", "lng")


def owner_answers(suggestions: DataFrame, shown: DataFrame, polygons: DataFrame) -> DataFrame:
    """The property under each suggestion, with its predicted value against its assessed value.

    ``shown`` has property_id, feature_id, predicted_value and market_value
    (numbers) of the properties on the map, ``polygons`` their parcels. A point
    in several parcels takes the smallest feature_id; one in none has no property.
    """
    places = suggestions.withColumn("place", F.struct("lng", "lat"))
    points = places.select("place", F.col("lng").alias("lon"), "lat").distinct()
    shapes = polygons.join(shown.select("feature_id"), "feature_id", "left_semi")
    found = first_polygon(points, shapes, "place", "feature_id", PARCEL_CELL_DEG, PARCEL_CELL_DEG / 4).join(shown, "feature_id")
    gaps = owner_value_summary(shown.select("property_id", "predicted_value", "market_value").distinct()).select("property_id", "position", "gap", "gap_pct")
    return places.join(found.join(gaps, "property_id", "left"), "place", "left").select(
        "query_id", "rank", "location", "property_id", "predicted_value", "market_value", "position", "gap", "gap_pct"
    )


def parse_addresses(df: DataFrame, col: str = "location") -> DataFrame:
    """Adds house_number and street_name parsed from a street address.

    A first token starting with a digit is the house number. If more than one
    token remains the last (a designation such as ST) is dropped, always;
    directionals are then removed unless that leaves nothing.
    """
    trimmed = F.regexp_replace(F.col(col), f"^{_WS}|{_WS}$", "")
    tokens = F.filter(F.split(trimmed, _WS), lambda t: t != "")
    has_house = F.coalesce(F.get(tokens, 0).rlike("^[0-9]"), F.lit(False))
    house = F.when(has_house, F.get(tokens, 0)).otherwise(F.lit(""))
    rest = F.when(has_house, F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))).otherwise(tokens)
    rest = F.when(F.size(rest) > 1, F.slice(rest, 1, F.size(rest) - 1)).otherwise(rest)
    no_dir = F.filter(rest, lambda t: ~F.upper(t).isin(*DIRECTIONS))
    street = F.upper(F.array_join(F.when(F.size(no_dir) > 0, no_dir).otherwise(rest), " "))
    return df.withColumn("house_number", F.coalesce(house, F.lit(""))).withColumn(
        "street_name", F.coalesce(street, F.lit(""))
    )


def _grams(text) -> Column:
    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1))), lambda i: F.substring(text, i, GRAM))
    )


def match_candidates(parsed: DataFrame, current: DataFrame) -> DataFrame:
    """Match count and best parcel for each parsed candidate.

    Best: a property in the candidate's (non-empty) ZIP first, then the
    smallest parcel number. Candidates with an empty house number or street
    name match nothing but still get a row.
    """
    searched = ["house_number", "street_name", "cand_zip"]
    cands = parsed.select("query_id", "rank", "house_number", "street_name", null_to_empty("zip_code").alias("cand_zip"))
    # An address is matched once, however many searches ask for it.
    usable = cands.where((F.col("house_number") != "") & (F.col("street_name") != "")).select(*searched).distinct()
    props = current.select(
        F.col("property_id").alias("parcel_number"),
        F.col("house_number"),
        F.col("location"),
        F.col("zip_code").alias("prop_zip"),
    ).where(F.col("location").isNotNull() & F.col("house_number").isNotNull())
    props = props.join(usable.select("house_number").distinct(), "house_number", "left_semi")

    long_names = usable.where(F.length("street_name") >= GRAM).withColumn("gram", F.substring("street_name", 1, GRAM))
    indexed = props.withColumn("gram", F.explode(_grams(F.col("location"))))
    by_gram = long_names.join(indexed, ["house_number", "gram"]).drop("gram")
    by_house = usable.where(F.length("street_name") < GRAM).join(props, "house_number")
    matched = by_gram.unionByName(by_house).where(F.col("location").contains(F.col("street_name")))

    same_zip = (F.col("cand_zip") != "") & (F.col("prop_zip") == F.col("cand_zip"))
    zip_first = F.coalesce(same_zip, F.lit(False)).cast("int")
    best = matched.groupBy(*searched).agg(
        F.count(F.lit(1)).alias("matches"),
        F.min(F.struct((F.lit(1) - zip_first).alias("z"), F.col("parcel_number"))).parcel_number.alias("parcel_number"),
    )
    return cands.join(best, searched, "left").select(
        "query_id", "rank", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"), "parcel_number"
    )


def search_results(ranked: DataFrame, matches: DataFrame, current: DataFrame) -> DataFrame:
    """Every ranked candidate; enriched ones with a match take the property's details."""
    rec = current.select(
        F.col("property_id").alias("parcel_number"),
        F.col("location").alias("r_location"),
        F.col("zip_code").alias("r_zip"),
        F.col("owner_1").alias("r_owner_1"),
        F.col("building_code_description").alias("r_bcd"),
        F.col("market_value").alias("r_mv"),
        F.col("sale_price").alias("r_sp"),
        F.col("sale_date").alias("r_sd"),
        F.col("year_built").alias("r_yb"),
    )
    best = matches.where(F.col("parcel_number").isNotNull()).select("query_id", "rank", "parcel_number")
    joined = ranked.join(best, ["query_id", "rank"], "left").join(rec, "parcel_number", "left")
    hit = F.col("enrich") & F.col("parcel_number").isNotNull()

    def text(rec_col: str, fallback=None):
        chain = [F.when(F.col(rec_col) != "", F.col(rec_col))]
        if fallback is not None:
            chain.append(F.when(F.col(fallback) != "", F.col(fallback)))
        return F.coalesce(*chain, F.lit(""))

    def nonempty(rec_col: str):
        return F.when(F.col(rec_col) != "", F.col(rec_col))

    return joined.select(
        "query_id",
        "rank",
        "position",
        F.when(hit, text("parcel_number")).otherwise(F.lit("")).alias("parcel_number"),
        F.when(hit, text("r_location", "location")).otherwise(F.col("location")).alias("location"),
        F.when(hit, text("r_zip", "zip_code")).otherwise(F.col("zip_code")).alias("zip_code"),
        F.when(hit, text("r_owner_1")).otherwise(F.lit("")).alias("owner_1"),
        F.when(hit, text("r_bcd")).otherwise(F.lit("")).alias("building_code_description"),
        F.when(hit, integer_prefix("r_mv")).alias("market_value"),
        F.when(hit, integer_prefix("r_sp")).alias("sale_price"),
        F.when(hit, nonempty("r_sd")).alias("sale_date"),
        F.when(hit, nonempty("r_yb")).alias("year_built"),
    )


# ------------------------------------------------------------ typed addresses


def _one_blank(text) -> Column:
    return F.trim(F.regexp_replace(F.upper(text), _WS, " "))


def _half_keys(text: Column) -> Column:
    """Keys of which two texts have one in common if they differ by at most one character.

    Such a difference leaves the first or the second half of the longer text as it is.
    """
    keys = []
    for more in (0, 1):
        longer = F.length(text) + more
        half = F.floor(longer / 2).cast("int")
        keys += [F.concat_ws("|", longer, F.lit("<"), text.substr(F.lit(1), half)), F.concat_ws("|", longer, F.lit(">"), text.substr(half - more + 1, longer))]
    return F.explode(F.array(*keys))


def typed_addresses(candidates: DataFrame) -> DataFrame:
    """House number and street of what was typed in each search."""
    typed = candidates.groupBy("query_id").agg(F.min_by("query_text", "rank").alias("typed"))
    words = F.split(_one_blank("typed"), " ")
    numbered = words[0].rlike("^[0-9]")
    street = F.when(numbered, F.array_join(F.slice(words, 2, F.size(words)), " ")).otherwise(F.array_join(words, " "))
    return typed.select("query_id", F.when(numbered, words[0]).otherwise("").alias("house_number"), street.alias("street"))


def resolve_typed(typed: DataFrame, current: DataFrame) -> DataFrame:
    """The properties that each typed address means, forgiving one wrong, missing or extra character other than a digit.

    A property's street may be typed with or without its direction and its
    designation. Addresses meet in a join on the house number and half of the
    street, so a house number alone never pairs them.
    """
    parts = [_one_blank(F.coalesce(F.col(c), F.lit(""))) for c in ("street_direction", "street_name", "street_designation")]
    named = current.select("property_id", "house_number", *[p.alias(n) for p, n in zip(parts, ("before", "name", "after"))]).where("name != ''")
    forms = F.array_distinct(F.array(*[_one_blank(F.concat_ws(" ", *columns)) for columns in (["name"], ["before", "name"], ["name", "after"], ["before", "name", "after"])]))
    streets = named.select("property_id", "house_number", F.explode(forms).alias("form"))
    wanted = typed.where("house_number != '' and street != ''").select("house_number", "street").distinct()
    met = wanted.withColumn("key", _half_keys(F.col("street"))).join(streets.withColumn("key", _half_keys(F.col("form"))), ["house_number", "key"])

    def digits(c: str) -> Column:
        return F.regexp_replace(c, "[^0-9]", "")

    errors = F.levenshtein("street", "form", 1)
    close = met.withColumn("errors", errors).where((F.col("errors") == 0) | ((F.col("errors") == 1) & (digits("street") == digits("form"))))
    found = close.groupBy("house_number", "street", "property_id").agg(F.min("errors").alias("errors"))
    by_errors = found.groupBy("house_number", "street", "errors").agg(F.count(F.lit(1)).alias("matches"), F.min("property_id").alias("parcel_number"))
    best = by_errors.groupBy("house_number", "street").agg(F.min(F.struct("errors", "matches", "parcel_number")).alias("best"))
    return typed.join(best, ["house_number", "street"], "left").select(
        "query_id", "house_number", "street", F.col("best.errors").alias("errors"),
        F.coalesce("best.matches", F.lit(0)).cast("bigint").alias("matches"), F.col("best.parcel_number").alias("parcel_number"),
    )
