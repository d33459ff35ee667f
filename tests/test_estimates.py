"""Test that sketch-based estimates stay within their documented error bounds."""

import math

import pytest

from pollhouse.jobs.summaries import approx_reporting_interfaces
from pollhouse.plans.estimates import (
    approx_heavy_nodes,
    approx_response_percentiles,
    find_heavy_hitters,
)
from tests.comparing import run_sql


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_half_a_percent(spark, tables):
    _, groups = run_sql(
        """
        SELECT customer_name, date_trunc('hour', sample_ts), list_sort(list(avg_response_time))
        FROM response_samples JOIN node_properties USING (node_id)
        WHERE isfinite(avg_response_time) AND sample_ts IS NOT NULL AND customer_name IS NOT NULL
        GROUP BY ALL
        """,
        tables,
    )
    exact_values = {(tenant, hour): values for tenant, hour, values in groups}
    for tenant, hour, sample_count, *estimates in approx_response_percentiles(
        spark, tables
    ).collect():
        values = exact_values.pop((tenant, hour))
        assert sample_count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * sample_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * sample_count), sample_count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not exact_values


def test_distinct_interface_counts_are_within_five_percent(spark, tables):
    _, groups = run_sql(
        """
        SELECT customer_name, grain, date_trunc(grain, sample_ts),
            count(*), count(DISTINCT interface_id)
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM traffic_samples)
        JOIN node_properties USING (node_id)
        WHERE interface_id IS NOT NULL AND sample_ts IS NOT NULL AND customer_name IS NOT NULL
        GROUP BY ALL
        """,
        tables,
    )
    exact_counts = {group[:3]: group[3:] for group in groups}
    for row in approx_reporting_interfaces(spark, tables).collect():
        sample_count, interface_count = exact_counts.pop(row[:3])
        assert row.samples == sample_count
        assert abs(row.interfaces - interface_count) <= max(2, 0.05 * interface_count)
    assert not exact_counts


def assert_heavy_nodes(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {row.node_id for row in heavy_hitters} >= {
        n for n in exact_counts if exact_counts[n] >= 0.002 * total
    }
    for row in heavy_hitters:
        assert row.feed_rows == total
        assert exact_counts[row.node_id] >= 0.001 * total
        assert abs(row.estimated_rows - exact_counts[row.node_id]) <= 0.001 * total


def test_finds_heavy_hitters_per_feed(spark, tables):
    heavy_hitters = approx_heavy_nodes(spark, tables).collect()
    for feed, table_name in (
        ("traffic", "traffic_samples"),
        ("errors", "error_samples"),
    ):
        sql = f"SELECT node_id, count(*) FROM {table_name} WHERE node_id IS NOT NULL GROUP BY 1"
        exact_counts = dict(run_sql(sql, tables)[1])
        assert_heavy_nodes(
            [row for row in heavy_hitters if row.feed == feed], exact_counts
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    node_id_expr = """
        CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3
        ELSE id END AS node_id
    """
    samples_df = spark.range(300_000, numPartitions=6).selectExpr(node_id_expr)
    heavy_hitters = find_heavy_hitters({"traffic": samples_df}).collect()
    assert sorted(row.node_id for row in heavy_hitters) == [-2, -1]
    assert_heavy_nodes(
        heavy_hitters, dict(samples_df.groupBy("node_id").count().collect())
    )
