"""Plan shape: pruning, pushdown, broadcast and pre-shuffle aggregation."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from rivulet.plans import purchases, telemetry, text


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def test_lookup_join_does_not_shuffle_telemetry(spark, sf01):
    plan = executed(telemetry.telemetry_vehicle_lookup(spark, sf01))
    assert "BroadcastHashJoin" in plan
    join_and_below = plan[plan.index("BroadcastHashJoin"):]
    probe_side = join_and_below.split("BroadcastExchange")[0]
    assert "Exchange" not in probe_side
    assert "telemetry_records.parquet" in probe_side


def test_scans_read_only_needed_columns(spark, sf01):
    plan = executed(telemetry.telemetry_key_skew(spark, sf01))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<key:binary>" in schemas
    plan = executed(telemetry.telemetry_partition_offsets(spark, sf01))
    assert "value" not in " ".join(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))


def test_json_parse_is_pruned_to_used_fields(spark, sf01):
    df = telemetry.telemetry_campaign_counts(spark, sf01)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in optimized and "signals" not in optimized


def test_counts_aggregate_before_the_shuffle(spark, sf01):
    plan = executed(text.word_count(spark, sf01))
    assert "partial_count" in plan
    assert plan.index("Exchange hashpartitioning(word") < plan.index("partial_count")


def test_copy_removal_is_a_hash_aggregate(spark, sf01):
    plan = executed(purchases.region_sales_totals(spark, sf01))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_top_purchases_limit_per_group_before_shuffle(spark, sf01):
    plan = executed(purchases.top_purchases_per_region(spark, sf01))
    assert "WindowGroupLimit" in plan


def test_upsert_reads_only_touched_partitions(spark, tmp_path):
    from rivulet.plans import keyed

    table = keyed.keyed_table(spark, str(tmp_path / "t"))
    rows = spark.createDataFrame(
        [(str(i), f"2024-03-{d:02d}", "2024-03-01T00:00:00Z", 1, "s", 1.0)
         for i in range(20) for d in (1, 2, 3)],
        "id string, creation_date string, last_update_time string, batch int, status string, "
        "amount double")
    table.upsert(rows, 1)
    winners = rows.filter("creation_date = '2024-03-02'").withColumn("_order", F.lit(1))
    stored = table._within(table.snapshot(), winners.select(*table.partition_by).distinct())
    plan = executed(stored)
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "2024-03-02" in partition_filters
    assert stored.count() == 20
