"""Joins with the tenant dimension, the catalogs and stored state.

Dimensions and catalogs grow with the network, so none has a broadcast hint. Spark broadcasts a
side that is small at runtime; otherwise it shuffles, and adaptive query execution (AQE) splits
skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.filters import filled, filter_by_tenant
from pollhouse.operators.projection import default_rows, union_by_name

PLACEHOLDER = "placeholder"

# A prime, so that ids allocated with a fixed stride still spread across all buckets.
_NODE_HASH_BUCKETS = 4_194_301


def _reset_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Recompute the key with a no-op expression so the planner drops the known partitioning."""
    return df.withColumn(key, F.greatest(key, key))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, in a way that lets AQE split hot keys.

    AQE skips skew join optimisation if the operator before or after the join shares its
    partitioning, as an aggregation on the same key does. Resetting the partitioning prevents both.
    """
    return _reset_partitioning(
        df.join(_reset_partitioning(lookup_df, keys[0]), list(keys), how), keys[0]
    )


def tenant_join(
    samples: DataFrame, node_properties: DataFrame, tenant: str
) -> DataFrame:
    """Keep the rows of one tenant's nodes. Input already aggregated by node is not reshuffled."""
    nodes = filter_by_tenant(node_properties, "customer_name", [tenant]).select(
        "node_id"
    )
    return samples.join(nodes, "node_id", "left_semi")


def tenant_prefilter(
    samples: DataFrame, node_properties: DataFrame, tenant: str
) -> DataFrame:
    """Prefilter samples to one tenant's nodes without shuffling them, allowing false positives.

    Only the hash buckets of the tenant's node ids are broadcast, and their number is bounded
    regardless of network size. Node ids can collide, so :func:`tenant_join` must be applied after.
    """
    bucket = F.pmod("node_id", F.lit(_NODE_HASH_BUCKETS))
    nodes = filter_by_tenant(node_properties, "customer_name", [tenant])
    tenant_buckets = nodes.select(bucket.alias("_slot")).distinct()
    return samples.join(
        F.broadcast(tenant_buckets), bucket == F.col("_slot"), "left_semi"
    )


def with_tenant(df: DataFrame, node_properties: DataFrame) -> DataFrame:
    """Add each node's tenant as ``customer_name``, dropping rows of nodes without a tenant."""
    return lookup_join(df, filled(node_properties, "customer_name"), ["node_id"])


def catalog_join(interface_catalog: DataFrame, node_catalog: DataFrame) -> DataFrame:
    """Return the interfaces expected to report: those whose node is in the node catalog."""
    return lookup_join(interface_catalog, node_catalog, ["node_id"], "left_semi")


def find_missing_entities(
    catalog: DataFrame, observed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return catalog entries absent from ``observed``. Catalog keys are unique, so none is hot."""
    return catalog.join(observed.select(*keys).distinct(), list(keys), "left_anti")


def gap_fill(
    observed: DataFrame,
    catalog: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object],
    observed_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the observed rows unchanged, plus a row of defaults for each missing catalog entry.

    The added ``placeholder`` column flags the default rows. Pass ``observed_keys`` if they are
    cheaper to compute than ``observed``, which is otherwise evaluated twice.
    """
    missing = find_missing_entities(
        catalog, observed if observed_keys is None else observed_keys, keys
    )
    return union_by_name(
        observed.withColumn(PLACEHOLDER, F.lit(False)),
        default_rows(missing, {**defaults, PLACEHOLDER: True}),
    )


def previous_state_join(
    current: DataFrame, previous: DataFrame, key: str, column: str
) -> DataFrame:
    """Add each key's previous value of ``column`` as ``previous_<column>``; null for new keys."""
    previous_values = previous.select(key, F.col(column).alias(f"previous_{column}"))
    return lookup_join(current, previous_values, [key], "left")


def with_membership_flag(
    df: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column for whether the row's key is in ``members``, ignoring duplicates."""
    member_keys = members.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, member_keys, [key], "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
