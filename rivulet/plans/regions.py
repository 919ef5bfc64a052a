"""Nation-to-region joins with ordinary and null-safe key equality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.operators.joins import bounded_broadcast, null_safe_join


def nations_with_regions(nation: DataFrame, region: DataFrame, null_safe: bool) -> DataFrame:
    """(n_nationkey, n_name, r_name) per matching pair.  With ``null_safe`` a
    null region key meets a null region key; otherwise a null key matches
    nothing.  The region table is broadcast after a size check."""
    right = bounded_broadcast(region)
    if null_safe:
        joined = null_safe_join(nation, right, ["n_regionkey"], ["r_regionkey"])
    else:
        joined = nation.join(right, nation["n_regionkey"] == right["r_regionkey"], "inner")
    return joined.select("n_nationkey", "n_name", "r_name")
