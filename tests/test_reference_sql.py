"""Ready-made queries against their reference SQL on an embedded engine."""

import pytest

from sitelens.plans import over_tables as q
from sitelens.plans.reference_sql import reference_sql
from tests.oracle import compare

PAIRS = {
    "site_counts": "site_counts",
    "site_coordinates": "site_coordinates",
    "carrier_site_counts": "carrier_site_counts",
    "site_coordinates_all_carriers": "site_coordinates_all_carriers",
    "site_coordinate_tuples": "site_coordinate_tuples",
    "site_coordinate_pairs": "site_coordinate_pairs",
    "site_counts_deduplicated": "site_counts_deduplicated",
    "complete_site_rows": "complete_site_rows",
    "incomplete_site_rows": "incomplete_site_rows",
    "carrier_rows": "carrier_rows",
    "renamed_count_columns": "renamed_count_columns",
    "flag_states": "flag_states",
    "flag_indicators": "flag_indicators",
    "coordinate_texts": "coordinate_texts",
    "site_row_count": "site_row_count",
    "carrier_name_count": "carrier_name_count",
    "distinct_site_rows": "distinct_site_rows",
    "site_preview": "site_preview",
    "site_counts_csv": "site_counts_csv",
    "message_fields": "message_fields",
    "message_codes": "message_codes",
    "parsed_records": "parsed_records",
    "message_validity": "message_validity",
    "keyed_records": "keyed_records",
    "catalog_shaped_records": "catalog_shaped_records",
    "deduplicated_log": "deduplicated_log",
    "latest_per_carrier_department": "latest_per_carrier_department",
    "message_counts_per_carrier": "message_counts_per_carrier",
    "carrier_info_backfill": "carrier_info_current",
    "sitecount_upsert": "sitecount_current",
    "latest_puts": "latest_puts",
    "sitecount_append": "sitecount_records",
    "sitecount_replace": "sitecount_last_batch",
    "conformed_records": "sitecount_records",
    "site_counts_by_department": "site_counts_by_department",
    "flag_quality": "flag_quality",
    "message_quality": "message_quality",
    "carrier_info_snapshot": "carrier_info_current",
    "site_updates_per_month": "site_updates_per_month",
    "site_coordinate_chunks": "site_coordinate_chunks",
    "carrier_name_check": "carrier_name_check",
    "coverage_islands": "coverage_islands",
    "extract_changes": "extract_changes",
    "messages_with_site_counts": "messages_with_site_counts",
    "sitecount_lookup": "sitecount_lookup",
    "sitecount_versions": "sitecount_versions",
    "refreshed_site_counts": "refreshed_site_counts",
    "site_registry": "site_registry",
}
#: distances in metres, which two formulas give alike to a hundredth of a millimetre
MEASURED = ["nearest_4g_sites", "position_conflicts"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", MEASURED)
def test_measured_query_matches_reference_sql(spark, data_dir, scale, query):
    base = f"{data_dir}/{scale}"
    msg = compare(getattr(q, query)(spark, base), base, reference_sql(query), digits=5)
    assert msg is None, msg


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approximate_counts_within_five_percent(spark, data_dir, scale):
    from pyspark.sql import functions as F

    base = f"{data_dir}/{scale}"
    est = q.approx_carrier_codes(spark, base).first()["distinct_codes"]
    exact = q.keyed_records(spark, base).agg(F.count_distinct("code_op")).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    est = q.approx_poi_names(spark, base).first()["distinct_names"]
    pois = q.load(spark, base, "poi_records")
    exact = pois.select("Nom_du_POI").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_strict_parse_fails_over_the_log(spark, data_dir):
    with pytest.raises(Exception, match="malformed carrier message"):
        q.strictly_parsed_records(spark, f"{data_dir}/sf0.001").collect()
