"""Physical-plan properties the design relies on: filters reach the scan, only needed columns
are read, partition directories are pruned, and no query pairs rows by a cartesian product."""

import pytest

from strata.operators import entities, geo, history, summary
from strata.plans import jobs
from strata.schemas import CONTENT_FIELDS


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_run_filter_and_columns_reach_the_scan(spark, tables):
    p = plan(summary.run_count_by_type_location(spark, tables))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in p
    read = p[p.index("ReadSchema: "):].split("\n", 1)[0]
    assert "latitude" not in read and "website_url" not in read and "brewery_type" in read


def test_location_lookup_prunes_partitions(spark, tables):
    p = plan(jobs.run_location_filter(spark, tables))
    assert "PartitionFilters: [isnotnull(state_province" in p and "(state_province#" in p
    assert "EqualTo(brewery_type,micro)" in p


def test_pair_queries_use_no_cartesian_product(spark, tables):
    for df in (geo.run_nearby_pairs(spark, tables), entities.run_entity_clusters(spark, tables), geo.run_listing_twins(spark, tables)):
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize("job", [history.change_counts, history.current_table, history.scd2_history])
def test_history_is_shuffled_once(spark, job):
    """Rows with all their fields go to one task for each id, and no join sends them on."""
    fields = ", ".join(f"{f} string" for f in ("id", *CONTENT_FIELDS))
    entries = spark.createDataFrame([(1, 1, 1, None, *"a" * 16)], f"run_id long, page int, position int, fetched_at timestamp, {fields}")
    p = plan(job(entries))
    assert p.count("Exchange hashpartitioning(id#") == 1 and "SortMergeJoin" not in p
