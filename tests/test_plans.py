"""Plan shapes that must hold at scale: no pairwise joins, Python only where Spark has no operator."""

import pytest

from parcelworks.plans import jobs

PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")

JOINS = ["match_address_candidates", "address_search_results", "zip_value_peers", "locate_points_in_parcels",
         "locate_properties_in_boundaries", "lookup_property_details", "lookup_property_histories", "census_join_coverage"]
JVM_ONLY = ["tax_year_assessment_bins", "latest_assessments", "tax_year_assessments", "year_over_year_change",
            "export_property_histories", "assessment_corrections", "training_population", "assessment_inputs",
            "zip_value_peers", "match_address_candidates", "locate_points_in_parcels", "assign_parcel_tiles",
            "property_cards", "search_result_stats", "boundary_catalog", "screen_price_features"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOINS)
def test_no_pairwise_join(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(p in plan for p in PAIRWISE), plan


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(p in plan for p in PYTHON), plan


def test_pruned_scan_for_a_narrow_query(spark, sf001):
    plan = _plan(jobs.search_result_stats(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "owner_1" not in scan and "zip_code" in scan
