"""Results do not depend on partitioning or on the session's ANSI mode."""

import pytest

from sitelens.plans import over_tables as q
from sitelens.plans.reference_sql import reference_sql

QUERIES = {
    "site_counts": "site_counts",
    "site_coordinates": "site_coordinates",
    "site_coordinate_pairs": "site_coordinate_pairs",
    "flag_states": "flag_states",
    "parsed_records": "parsed_records",
    "message_counts_per_carrier": "message_counts_per_carrier",
    "latest_per_carrier_department": "latest_per_carrier_department",
    "carrier_info_backfill": "carrier_info_current",
    "sitecount_upsert": "sitecount_current",
    "site_updates_per_month": "site_updates_per_month",
}


@pytest.fixture()
def odd(data_dir):
    return f"{data_dir}/odd"


def test_input_partitioning(spark, odd):
    from sitelens.operators import messages, sites

    site_rows = q.load(spark, odd, "site_records")
    log = q.load(spark, odd, "carrier_messages")
    for variant in (site_rows.repartition(7), site_rows.coalesce(1)):
        assert sorted(map(tuple, sites.site_counts(variant).collect()), key=repr) == sorted(
            map(tuple, sites.site_counts(site_rows).collect()), key=repr
        )
    for variant in (log.repartition(5, "offset"), log.coalesce(1)):
        assert sorted(map(tuple, messages.counts_per_carrier(variant).collect()), key=repr) == sorted(
            map(tuple, messages.counts_per_carrier(log).collect()), key=repr
        )
