"""Keyed change records loaded into a copy-on-write table.

Change rows carry ``id`` (record key), ``creation_date`` (partition value),
``last_update_time`` (ISO-8601 ordering value), ``batch`` (commit number),
``status`` and ``amount``.  A key is unique within its partition, so one id
under two dates is two rows.  Each batch value is one commit, applied in
ascending order; the first commit starts the table afresh.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import parse_instant
from rivulet.operators.dedupe import deduplicate, latest_per_key
from rivulet.operators.upsert import KeyedTable
from rivulet.schemas import KEYED_COLUMNS
from rivulet.session import scratch_path, use_utc
from rivulet.sinks.tables import ensure_table
from rivulet.sources.tables import read_table
from rivulet.streaming.runner import run

KEYED_TABLE_DDL = ("id string, last_update_time string, status string, amount double, "
                   "batch int, creation_date string")


def ordering():
    """The ordering value: last_update_time as an instant."""
    return parse_instant(F.col("last_update_time"))


TIE_BREAKERS = ["status", "amount"]
RETAINED_COMMITS = 3


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed change rows (session pinned to UTC)."""
    use_utc(spark)
    return read_table(spark, data_dir, "keyed_updates")


def keyed_exact_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows with exact repeats removed (nulls compare equal; case and spaces count)."""
    return deduplicate(changes(spark, data_dir))


def keyed_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest change per id across all dates: greatest instant (null lowest),
    then batch, status, amount, creation_date."""
    rows = changes(spark, data_dir).filter(F.col("id").isNotNull())
    latest = latest_per_key(rows, ["id"], [ordering(), "batch", "status", "amount", "creation_date"])
    return latest.select(*KEYED_COLUMNS)


def keyed_table(spark: SparkSession, path: str, catalog_table: str | None = None,
                retain: int = RETAINED_COMMITS) -> KeyedTable:
    """The keyed change table at ``path``: key id, partition creation_date,
    ordering last_update_time, ties to status then amount, ``retain`` commits kept.
    With ``catalog_table`` it is also registered in the catalog (created if
    missing) and read through it."""
    if catalog_table:
        ensure_table(spark, catalog_table, KEYED_TABLE_DDL, ["creation_date"], f"{path}/data")
    return KeyedTable(spark, path, KEYED_TABLE_DDL, keys=["id"], order_by=ordering(),
                      partition_by=["creation_date"], tie_breakers=TIE_BREAKERS,
                      retain=retain, catalog_table=catalog_table)


def commit_numbers(rows: DataFrame) -> list[int]:
    """Distinct commit numbers in order (one small row per commit)."""
    return [r[0] for r in rows.select("batch").distinct().orderBy("batch").collect()
            if r[0] is not None]


def load_commits(table: KeyedTable, rows: DataFrame, first_overwrites: bool = True) -> KeyedTable:
    """Apply every batch of ``rows`` as one commit, in ascending order. The source is split by
    commit once, so that each commit reads its own rows only."""
    spark = table.spark
    source = scratch_path(spark, "keyed_source")
    rows.where("batch is not null").hint("rebalance", "batch").write.partitionBy("batch").parquet(source)
    split = spark.read.schema(rows.schema).parquet(source)
    for i, c in enumerate(commit_numbers(split)):
        table.upsert(split.filter(F.col("batch") == c), c, overwrite=(i == 0 and first_overwrites))
    return table


def _loaded(spark: SparkSession, data_dir: str, since: int | None = None) -> KeyedTable:
    """A new table with every batch as one commit; with ``since`` all commits from that one on
    stay readable."""
    rows = changes(spark, data_dir)
    later = 0 if since is None else sum(c >= since for c in commit_numbers(rows)) + 1
    table = keyed_table(spark, scratch_path(spark, "keyed_table"), f"keyed_changes_{uuid.uuid4().hex[:10]}",
                        max(RETAINED_COMMITS, later))
    return load_commits(table, rows)


def keyed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch as one commit into a fresh keyed table and return its current snapshot."""
    return _loaded(spark, data_dir).snapshot().select(*KEYED_COLUMNS)


def keyed_snapshot_as_of(spark: SparkSession, data_dir: str, commit: int = 8) -> DataFrame:
    """Load every batch as one commit and read the table as it stood after ``commit``."""
    return _loaded(spark, data_dir, since=commit).snapshot_as_of(commit).select(*KEYED_COLUMNS)


def keyed_retain_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch as one commit and return the row versions kept for the last three
    commits."""
    return _loaded(spark, data_dir).versions().select(*KEYED_COLUMNS)


def changes_since(table: KeyedTable, commit: int) -> DataFrame:
    """Current rows that a commit after ``commit`` wrote, with what they replaced.

    ``change`` is ``insert`` where the table had no such row at ``commit``, else
    ``update`` with the status and amount it had then.  ``commit`` must still be
    retained.
    """
    now = table.snapshot().filter(F.col("batch") > commit)
    before = table.snapshot_as_of(commit).select(
        F.col("id").alias("_id"), F.col("creation_date").alias("_date"),
        F.col("status").alias("previous_status"), F.col("amount").alias("previous_amount"))
    same = (now["id"] == before["_id"]) & now["creation_date"].eqNullSafe(before["_date"])
    change = F.when(F.col("_id").isNull(), "insert").otherwise("update").alias("change")
    return now.join(before, same, "left").select(*KEYED_COLUMNS, change, "previous_status", "previous_amount")


def keyed_changes_since(spark: SparkSession, data_dir: str, commit: int = 8) -> DataFrame:
    """Load every batch as one commit and return only what changed after ``commit``."""
    return changes_since(_loaded(spark, data_dir, since=commit), commit)


def erase_closed(table: KeyedTable, commit: int) -> None:
    """Erase, as one commit, every id that has a row with status ``closed`` now."""
    table.erase(table.snapshot().where("status = 'closed'"), commit)


def keyed_erase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch as one commit, erase all data of closed records and return what is left."""
    table = _loaded(spark, data_dir)
    erase_closed(table, max(table.retained(), default=0) + 1)
    return table.snapshot().select(*KEYED_COLUMNS)


def keyed_undo_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch as one commit, take the last but one back out and return what the table
    then holds: the changes of the last commit stay. With fewer than two commits nothing is undone."""
    table = _loaded(spark, data_dir)
    if len(done := table.retained()) > 1:
        table.undo(done[1], changes(spark, data_dir))
    return table.snapshot().select(*KEYED_COLUMNS)


def expected_snapshot(rows: DataFrame, upto: int | None = None) -> DataFrame:
    """The snapshot the load rules produce, computed in one aggregate: per
    (id, creation_date) the row with the greatest (instant, batch, status,
    amount) among valid rows of commits up to ``upto``.  Used to check the
    commit-by-commit table."""
    valid = rows.filter(F.col("id").isNotNull() & ordering().isNotNull())
    if upto is not None:
        valid = valid.filter(F.col("batch") <= upto)
    return latest_per_key(valid, ["id", "creation_date"],
                          [ordering(), "batch", "status", "amount"]).select(*KEYED_COLUMNS)


def upsert_batches(table: KeyedTable):
    """foreachBatch function: apply the micro-batch's commits in order.  A
    replayed micro-batch re-applies the same commits and changes nothing."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        for c in commit_numbers(batch):
            table.upsert(batch.filter(F.col("batch") == c), c)
    return apply


def upsert_stream(spark: SparkSession, source: DataFrame, table: KeyedTable, checkpoint: str,
                  trigger: str | None = "drain"):
    """Upsert a stream of change rows, one commit per batch value."""
    return run(source.writeStream.foreachBatch(upsert_batches(table)), checkpoint, trigger)


# Reference SQL (DuckDB) over keyed_updates.

KEYED_EXACT_DEDUPE_SQL = "SELECT DISTINCT * FROM keyed_updates"

KEYED_LATEST_PER_KEY_SQL = """
WITH r AS (SELECT *, row_number() OVER (
             PARTITION BY id
             ORDER BY TRY_CAST(last_update_time AS TIMESTAMPTZ) DESC NULLS LAST, batch DESC,
                      status DESC NULLS LAST, amount DESC NULLS LAST,
                      creation_date DESC NULLS LAST) AS rn
           FROM keyed_updates WHERE id IS NOT NULL)
SELECT id, creation_date, last_update_time, status, amount, batch FROM r WHERE rn = 1
"""

_KEYED_SNAPSHOT = """
WITH v AS (SELECT * FROM keyed_updates
           WHERE id IS NOT NULL AND TRY_CAST(last_update_time AS TIMESTAMPTZ) IS NOT NULL
             AND batch <= {upto}),
r AS (SELECT *, row_number() OVER (
        PARTITION BY id, creation_date
        ORDER BY TRY_CAST(last_update_time AS TIMESTAMPTZ) DESC, batch DESC,
                 status DESC NULLS LAST, amount DESC NULLS LAST) AS rn FROM v)
SELECT id, creation_date, last_update_time, status, amount, batch FROM r WHERE rn = 1
"""

KEYED_TABLE_LOAD_SQL = _KEYED_SNAPSHOT.format(upto=2147483647)

KEYED_ERASE_SQL = f"""
WITH s AS ({KEYED_TABLE_LOAD_SQL})
SELECT * FROM s WHERE id NOT IN (SELECT id FROM s WHERE status = 'closed')
"""

KEYED_UNDO_COMMIT_SQL = KEYED_TABLE_LOAD_SQL.replace("FROM keyed_updates", """FROM (
  SELECT * FROM keyed_updates WHERE batch IS DISTINCT FROM (
    SELECT DISTINCT batch FROM keyed_updates ORDER BY batch DESC LIMIT 1 OFFSET 1))""")

KEYED_SNAPSHOT_AS_OF_SQL = _KEYED_SNAPSHOT.format(upto=8)

KEYED_CHANGES_SINCE_SQL = f"""
SELECT n.*, CASE WHEN b.id IS NULL THEN 'insert' ELSE 'update' END AS change,
       b.status AS previous_status, b.amount AS previous_amount
FROM ({KEYED_TABLE_LOAD_SQL}) n LEFT JOIN ({KEYED_SNAPSHOT_AS_OF_SQL}) b
  ON b.id = n.id AND b.creation_date IS NOT DISTINCT FROM n.creation_date
WHERE n.batch > 8
"""

KEYED_RETAIN_COMMITS_SQL = """
WITH v AS (SELECT *, TRY_CAST(last_update_time AS TIMESTAMPTZ) AS ts FROM keyed_updates
           WHERE id IS NOT NULL AND TRY_CAST(last_update_time AS TIMESTAMPTZ) IS NOT NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY id, creation_date, batch
        ORDER BY ts DESC, status DESC NULLS LAST, amount DESC NULLS LAST) AS rn FROM v)
      WHERE rn = 1),
a AS (SELECT *, max(ts) OVER (PARTITION BY id, creation_date ORDER BY batch
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM w),
acc AS (SELECT * FROM a WHERE prev_max IS NULL OR ts >= prev_max),
s AS (SELECT *, lead(batch) OVER (PARTITION BY id, creation_date ORDER BY batch) AS superseded
      FROM acc),
c AS (SELECT min(batch) AS oldest FROM (SELECT DISTINCT batch FROM keyed_updates
                                         ORDER BY batch DESC LIMIT 3))
SELECT id, creation_date, last_update_time, status, amount, batch
FROM s, c WHERE superseded IS NULL OR superseded > oldest
"""
