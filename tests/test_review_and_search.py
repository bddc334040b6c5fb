"""Review tables and address search on small made-up rows."""

from parcelworks.operators import properties as P
from parcelworks.operators import publish as PB
from parcelworks.operators import review as R
from parcelworks.operators import search as S
from parcelworks.sources.tables import PROPERTY_RECORDS


def records(spark, rows):
    """Property rows with the named columns filled and the rest blank (made up for the test)."""
    import datetime as dt

    out = []
    for i, r in enumerate(rows):
        base = {c.name: "" for c in PROPERTY_RECORDS.fields}
        base.update({"objectid": str(500 + i), "landed_at": dt.datetime(2025, 1, 6)})
        base.update(r)
        out.append(tuple(base[c.name] for c in PROPERTY_RECORDS.fields))
    return spark.createDataFrame(out, PROPERTY_RECORDS)


def test_parse_addresses_token_rules(spark):
    df = spark.createDataFrame([("1500 Market St",), ("12 N Spring Garden St",), ("1500 N Broad",), ("Market",),
                                ("  77\tw  elm ave ",), ("",)], "location string")
    got = [(r.house_number, r.street_name) for r in S.parse_addresses(df).collect()]
    assert got == [("1500", "MARKET"), ("12", "SPRING GARDEN"), ("1500", "N"), ("", "MARKET"), ("77", "ELM"), ("", "")]


def test_value_classes_and_owner_summary(spark):
    preds = spark.createDataFrame([("a", 0.9, 1.0), ("b", 49999.9, 1.0), ("c", 50000.0, 1.0), ("d", 600000.0, 1.0), ("e", None, 1.0),
                                   ("f", 250000.0, 200000.0), ("g", 175.0, 200.0)], "property_id string, predicted_value double, market_value double")
    classes = {r.property_id: r.value_class for r in R.value_classes(preds).collect()}
    assert [classes[k] for k in "abcde"] == [0, 1, 2, 6, 0]
    summary = {r.property_id: (r.position, r.gap, r.gap_pct) for r in R.owner_value_summary(preds).collect()}
    assert summary["f"] == ("above", 50000.0, 25) and summary["g"] == ("below", 25.0, 12)
    assert "e" not in summary


def test_value_change_cards(spark):
    preds = spark.createDataFrame([("a", 250000.0), ("b", 0.0)], "property_id string, predicted_value double")
    latest = spark.createDataFrame([("a", 200000.0), ("b", 5.0)], "property_id string, value double")
    (r,) = R.value_change_cards(preds, latest).collect()
    assert (r.delta, r.pct_change, r.direction) == (-50000.0, -20.0, "down")


def test_result_stats_count_unparsable_as_zero(spark):
    cur = P.current_records(records(spark, [{"parcel_number": "1", "market_value": "100", "zip_code": "19104"},
                                            {"parcel_number": "2", "market_value": "", "zip_code": " 19104"},
                                            {"parcel_number": "3", "market_value": "201.9", "zip_code": "19104 "}]))
    (r,) = R.result_stats(cur).collect()
    assert (r.zip_code, r.properties, r.avg_market_value) == ("19104", 3, 100)


def test_cards_building_type(spark):
    cur = P.current_records(records(spark, [{"parcel_number": "1", "market_value": "-1234.9", "location": "O'NEIL-SMITH 3RD ST",
                                             "building_code_description": "ROW B/GAR 2 STY"},
                                            {"parcel_number": "2", "market_value": "", "building_code_description": "(x)"}]))
    got = {r.parcel_number: (r.market_value_text, r.address, r.building_type) for r in R.property_cards(cur).collect()}
    assert got == {"1": ("-$1,234", "O'Neil-Smith 3rd St", "ROW B"), "2": ("—", "", "Unknown")}


def test_current_record_is_latest_landing_then_larger_objectid(spark):
    import datetime as dt

    df = records(spark, [{"parcel_number": "1", "objectid": "9", "market_value": "a", "landed_at": dt.datetime(2025, 2, 1)},
                         {"parcel_number": " 1", "objectid": "10", "market_value": "b", "landed_at": dt.datetime(2025, 2, 1)},
                         {"parcel_number": "1", "objectid": "11", "market_value": "c", "landed_at": dt.datetime(2025, 1, 1)},
                         {"parcel_number": " ", "objectid": "12", "market_value": "d"}])
    got = [(r.property_id, r.market_value) for r in P.current_records(df).collect()]
    assert got == [("1", "b")]


def test_zip_peers_match_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [{"parcel_number": f"{i:09d}", "zip_code": rnd.choice(["19104", "19103", " 19103", ""]),
             "market_value": str(rnd.choice([0, 100, 200, 200, 300, 5000, 7000])), "location": f"{i} ELM ST"} for i in range(60)]
    cur = P.current_records(records(spark, rows))
    subjects = spark.createDataFrame([("19103", "000000001"), ("19104", "5"), ("19104", ""), ("", "000000002")],
                                     "zip_code string, parcel_number string")
    got = [(r.zip_code, r.parcel_number, r.peer_rank, r.peer_parcel_number) for r in R.zip_peers(subjects, cur).collect()]
    want = []
    for z, p in [("19103", "000000001"), ("19104", "000000005"), ("19104", "")]:
        cands = sorted(((-int(r["market_value"]), r["parcel_number"]) for r in rows
                        if r["zip_code"].strip() == z and int(r["market_value"]) > 0 and r["parcel_number"] != p))
        want += [(z, p, k + 1, c[1]) for k, c in enumerate(cands[:5])]
    assert sorted(got) == sorted(want)


def test_match_prefers_candidate_zip_then_smallest_parcel(spark):
    cur = P.current_records(records(spark, [
        {"parcel_number": "000000003", "house_number": "12", "location": "12 N SPRING GARDEN ST", "zip_code": "19104"},
        {"parcel_number": "000000002", "house_number": "12", "location": "12 SPRING GARDEN ST", "zip_code": "19103"},
        {"parcel_number": "000000001", "house_number": "13", "location": "13 SPRING GARDEN ST", "zip_code": "19104"},
        {"parcel_number": "000000004", "house_number": "12", "location": "12 ELM ST", "zip_code": "19104"},
    ]))
    cands = spark.createDataFrame([(1, 0, "12 Spring Garden St", "19104"), (2, 0, "12 Spring Garden St", ""),
                                   (3, 0, "Spring Garden", "19104"), (4, 0, "12 N Broad", "")],
                                  "query_id bigint, rank int, location string, zip_code string")
    got = {r.query_id: (r.matches, r.parcel_number) for r in S.match_candidates(S.parse_addresses(cands), cur).collect()}
    # Street "N" (the last token is always dropped) is a substring of SPRING GARDEN as well.
    assert got == {1: (2, "000000003"), 2: (2, "000000002"), 3: (0, None), 4: (2, "000000002")}


def test_repeated_searches_all_get_the_match(spark):
    cur = P.current_records(records(spark, [{"parcel_number": "000000001", "house_number": "12", "location": "12 ELM ST", "zip_code": "19104"}]))
    cands = spark.range(1000).selectExpr("id AS query_id", "0 AS rank", "'12 Elm St' AS location", "IF(id % 2 = 0, '19104', NULL) AS zip_code")
    got = S.match_candidates(S.parse_addresses(cands), cur).groupBy("matches", "parcel_number").count().collect()
    assert [tuple(r) for r in got] == [(1, "000000001", 1000)]


def test_sales_ratios_match_brute_force(spark):
    import random
    from statistics import mean, median

    rnd = random.Random(5)
    rows = [(b, float(rnd.randint(1, 900)), float(rnd.randint(100, 900))) for b, n in ((1, 1), (2, 2), (3, 301), (4, 20_000)) for _ in range(n)]
    rows += [(5, 100.0, 200.0)] * 40 + [(5, 300.0, 200.0)] * 40  # ties around the median
    got = {r.boundary_id: r for r in R.sales_ratios(spark.createDataFrame(rows, "boundary_id bigint, assessed double, sale_price double")).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for b, r in got.items():
        own = [(v, s) for o, v, s in rows if o == b]
        ratios = [v / s for v, s in own]
        mid = median(ratios)
        prd = mean(ratios) / (sum(v for v, _ in own) / sum(s for _, s in own))
        cod = 100 * mean(abs(x - mid) for x in ratios) / mid
        assert r.sales == len(own) and r.median_ratio == mid
        assert abs(r.cod - cod) < 1e-9 * max(1, cod) and abs(r.prd - prd) < 1e-9


def test_change_log_lists_changed_fields_once(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 6)
    first = {"parcel_number": "1", "objectid": "9", "market_value": "12", "zoning": None, "landed_at": t}
    second = {"parcel_number": " 1", "objectid": "10", "market_value": "12.0", "landed_at": t}
    log = P.change_log(records(spark, [second, first, second, first, {"parcel_number": " ", "objectid": "11"}]))
    got = sorted((r.property_id, r.objectid, r.column_name, r.old_value, r.new_value) for r in log.collect())
    assert got == [("1", "10", "market_value", "12", "12.0"), ("1", "10", "parcel_number", "1", " 1")]


def test_upsert_is_idempotent_and_keeps_the_latest_version(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 6)
    early = records(spark, [{"parcel_number": "1", "objectid": "10", "market_value": "a", "landed_at": t},
                            {"parcel_number": "2", "objectid": "20", "market_value": "b", "landed_at": t}])
    drop = records(spark, [{"parcel_number": "1", "objectid": "11", "market_value": "c", "landed_at": t + dt.timedelta(days=7)},
                           {"parcel_number": "1", "objectid": "9", "market_value": "old", "landed_at": t - dt.timedelta(days=7)},
                           {"parcel_number": "3", "objectid": "30", "market_value": "d", "landed_at": t + dt.timedelta(days=7)}])
    merged = P.merge_versions(P.record_versions(early), drop)
    assert sorted(map(tuple, P.merge_versions(merged, drop).collect())) == sorted(map(tuple, merged.collect()))
    got = {r.property_id: (r.objectid, r.market_value, len(r.objectids), r.first_landed_at) for r in merged.collect()}
    assert got == {"1": ("11", "c", 3, t - dt.timedelta(days=7)), "2": ("20", "b", 1, t), "3": ("30", "d", 1, t + dt.timedelta(days=7))}


def test_area_search_keeps_the_first_matches_and_pads_their_extent(spark):
    rows = [("zipcode", "A", f"{i:03d}", "1 ELM ST", str(100000 + i), -75.0 - i / 1000, 40.0 + i / 1000) for i in range(5)]
    rows += [("zipcode", "A", "000x", None, "99999", 0.0, 0.0), ("zipcode", "A", "000y", None, "", 0.0, 0.0)]
    members = spark.createDataFrame(rows, "kind string, name string, property_id string, location string, market_value string, lon double, lat double")
    results = R.search_areas(members, 100000, 500000, limit=3)
    assert sorted(r.property_id for r in results.collect()) == ["000", "001", "002"]
    catalog = spark.createDataFrame([("zipcode", "A"), ("zipcode", "B")], "kind string, name string")
    a, b = R.area_overview(catalog, results).orderBy("name").collect()
    assert (a.results, a.avg_market_value) == (3, 100001) and abs(a.min_lon + 75.0023) < 1e-9 and abs(a.max_lat - 40.0023) < 1e-9
    assert (b.results, b.avg_market_value, b.min_lon) == (0, None, None)


def test_changed_features_are_those_shown_differently(spark):
    schema = "property_id string, feature_id bigint, predicted_value double, market_value string"
    before = spark.createDataFrame([("a", 1, 1.0, "5"), ("b", 2, None, "5"), ("c", 3, 1.0, None), ("d", 4, 1.0, "5")], schema)
    after = spark.createDataFrame([("a", 1, 1.0, "5"), ("b", 2, None, "5"), ("c", 3, 1.0, "5"), ("e", 5, None, None)], schema)
    assert sorted(r.feature_id for r in PB.changed_features(before, after).collect()) == [3, 4, 5]
