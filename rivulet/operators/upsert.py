"""Keyed upserts into a partitioned Parquet table, with a retained version log.

Layout under the table path::

    data/<partition>=<value>/...   current rows (copy-on-write per partition)
    versions/batch=<commit>/...    row versions written by each commit

Rules, per commit:

* rows with a null record key are rejected, and so are rows with a null
  ordering value unless the table ranks null orderings lowest instead; a null
  partition value is a partition of its own;
* within the commit, the greatest ordering wins per (keys, partition), ties go
  to the caller's tie-breaker columns (identical rows are one);
* against the stored row, the incoming row replaces it when its ordering is
  greater or equal, else the stored row stays;
* only the partitions the commit touches are read and rewritten; a table that mostly
  gets new keys can add files instead, and rewrites a partition only where a stored row changes.

    commits/...                    the number of every applied commit

The version log keeps what is needed to read each of the last ``retain``
commits, those without an accepted row included: reads apply the retention
rule, and the log is compacted on disk once it holds three times as many commits.
Re-applying the latest commit is idempotent (the same rows win again and its version
partition is overwritten, not appended).  :meth:`KeyedTable.erase` removes a key from
the current rows and from all of the log; :meth:`KeyedTable.undo` takes one commit back
out.  Writes are not atomic across partitions
and assume a single writer per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.dedupe import latest_per_key
from rivulet.operators.joins import matching_rows
from rivulet.sinks.tables import sync_partitions

COMMIT = "batch"


def commit_winners(incoming: DataFrame, keys: Sequence[str], order_by: Column,
                   tie_breakers: Sequence[str] = (), reject_null_order: bool = True,
                   required: Sequence[str] | None = None) -> DataFrame:
    """One row per key of one commit: valid rows only, greatest ordering wins
    (a null ordering ranks lowest when it is not rejected).  ``required`` are
    the columns that must be non-null (the record key; default all ``keys``);
    a null partition value is a partition of its own."""
    valid = incoming
    for k in (keys if required is None else required):
        valid = valid.filter(F.col(k).isNotNull())
    valid = valid.withColumn("_order", order_by)
    if reject_null_order:
        valid = valid.filter(F.col("_order").isNotNull())
    return latest_per_key(valid, keys, ["_order", *tie_breakers])


def merge_commit(stored: DataFrame | None, winners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows and this commit's winners, one row per key: the incoming row
    wins when its ordering is greater or equal.  Both sides carry ``_order``."""
    inc = winners.withColumn("_incoming", F.lit(1))
    if stored is None:
        return inc
    both = stored.withColumn("_incoming", F.lit(0)).unionByName(inc)
    return latest_per_key(both, keys, ["_order", "_incoming"])


def retain_commits(history: DataFrame, keys: Sequence[str], commit_col: str = COMMIT,
                   n: int = 3, oldest: int | None = None) -> DataFrame:
    """Keep the row versions needed to read each of the last ``n`` commits.

    A version written at commit b and superseded (for its key) at commit s is
    visible at commits b <= c < s; it is kept when it is visible at some
    retained commit, i.e. when it is never superseded or superseded after the
    oldest retained commit.  ``oldest`` names that commit; without it, it is the
    last but ``n - 1`` of the commits in ``history``.  The per-key step sees at
    most one row per commit of that key.
    """
    if oldest is None:
        commits = [r[0] for r in history.select(commit_col).distinct()
                   .orderBy(F.col(commit_col).desc()).limit(n).collect()]
        if not commits:
            return history
        oldest = min(commits)
    w = Window.partitionBy(*keys).orderBy(commit_col)
    return (history.withColumn("_superseded", F.lead(commit_col).over(w))
            .filter(F.col("_superseded").isNull() | (F.col("_superseded") > F.lit(oldest)))
            .drop("_superseded"))


def as_of(history: DataFrame, keys: Sequence[str], commit: int,
          commit_col: str = COMMIT) -> DataFrame:
    """Rows visible after ``commit``: the newest version per key written at or
    before it."""
    return latest_per_key(history.filter(F.col(commit_col) <= commit), keys, [commit_col])


class KeyedTable:
    """A keyed, partitioned Parquet table at ``path``.

    ``catalog_table`` names an external catalog table over ``path/data``
    (partitioned like it); reads then go through the catalog and every commit
    registers the partitions it wrote.

    With ``mostly_new``, for records that seldom change once stored, a commit adds files to the
    partitions in which it changes no stored row, so what it writes is in proportion to the commit.
    Such a table has no version log.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str,
                 keys: Sequence[str], order_by: Column, partition_by: Sequence[str],
                 tie_breakers: Sequence[str] = (), retain: int = 3,
                 reject_null_order: bool = True, catalog_table: str | None = None,
                 mostly_new: bool = False):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = (spark.createDataFrame([], schema).schema
                       if isinstance(schema, str) else schema)
        self.columns = self.schema.fieldNames()
        self.keys, self.order_by = list(keys), order_by
        self.partition_by = list(partition_by)
        self.tie_breakers, self.retain = list(tie_breakers), retain
        self.reject_null_order = reject_null_order
        self.catalog_table = catalog_table
        if mostly_new and COMMIT in self.columns:
            raise ValueError(f"a table with the column {COMMIT} keeps a version log and can't be mostly_new")
        self.mostly_new = mostly_new
        self.key_cols = list(dict.fromkeys([*self.keys, *self.partition_by]))
        self._logged: int | None = None  # commits in the version log, once known

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def versions_path(self) -> str:
        return f"{self.path}/versions"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/commits"

    def retained(self) -> list[int]:
        """The last ``retain`` applied commits, newest first."""
        if not self._readable(self.commits_path):
            return []
        rows = self.spark.read.schema("commit int").parquet(self.commits_path)
        return [r[0] for r in rows.distinct().orderBy(F.desc("commit")).limit(self.retain).collect()]

    def _readable(self, path: str) -> bool:
        try:
            self.spark.read.schema(self.schema).parquet(path)
            return True
        except AnalysisException:
            return False

    def _exists(self) -> bool:
        """Whether the data folder holds a table (checked on storage once,
        then remembered, so a long stream does not re-list it every batch)."""
        if not getattr(self, "_data_written", False):
            self._data_written = self._readable(self.data_path)
        return self._data_written

    def snapshot(self) -> DataFrame:
        """Current rows (the copy-on-write data folder).  Through a catalog
        table, partition filters are resolved against the catalog, so only
        the selected partition folders are listed."""
        if self.catalog_table:
            return self.spark.table(self.catalog_table).select(*self.columns)
        return self.spark.read.schema(self.schema).parquet(self.data_path).select(*self.columns)

    def _raw_versions(self) -> DataFrame:
        if not self._readable(self.versions_path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.versions_path).select(*self.columns)

    def versions(self) -> DataFrame:
        """Row versions needed to read each of the last ``retain`` commits."""
        return retain_commits(self._raw_versions(), self.key_cols, COMMIT, oldest=min(self.retained(), default=0))

    def snapshot_as_of(self, commit: int) -> DataFrame:
        """Rows as they stood after a retained earlier commit; other commits raise.
        A table without commits has no rows at any time."""
        kept = self.retained()
        if kept and commit < min(kept):
            raise ValueError(f"commit {commit} is no longer retained; retained are {sorted(kept)}")
        return as_of(self.versions(), self.key_cols, commit).select(*self.columns)

    def _within(self, stored: DataFrame, touched: DataFrame) -> DataFrame:
        """Stored rows of the partitions in ``touched``.

        The least and greatest value of each partition column go to the driver
        and become filters, so the scan leaves out folders beyond them; a
        null-safe semi join then keeps the exact partitions.
        """
        parts = self.partition_by
        ends = touched.agg(*(f(p).alias(f"{n}_{p}") for p in parts for n, f in (("min", F.min), ("max", F.max))),
                           *(F.count_if(F.col(p).isNull()).alias(f"null_{p}") for p in parts)).first()
        for p in parts:
            near = F.lit(False) if ends[f"min_{p}"] is None else F.col(p).between(ends[f"min_{p}"], ends[f"max_{p}"])
            stored = stored.filter(near | F.col(p).isNull() if ends[f"null_{p}"] else near)
        return matching_rows(stored, touched, parts, "left_semi")

    def _replace(self, rows: DataFrame) -> None:
        """Write whole partitions in place of those stored. ``rows`` must not depend on the
        table's files any more."""
        (rows.select(*self.columns).hint("rebalance", *self.partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_by).parquet(self.data_path))

    def _add(self, winners: DataFrame, stored: DataFrame) -> None:
        """Add winners as new files, except for those that the table holds as they are. Partitions
        in which another one has the key of a stored row are rewritten."""
        keys, parts, new = self.key_cols, self.partition_by, winners
        if not matching_rows(stored.select(*keys), winners, keys, "left_semi").isEmpty():
            # Maps can't be compared, but their texts can.
            exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
            row = F.sha2(F.to_json(F.struct(*self.columns), exact), 256).alias("_row")
            same = matching_rows(winners.select(*keys, row), stored.select(*keys, row), [*keys, "_row"], "left_semi")
            new = matching_rows(winners, same, keys, "left_anti").checkpoint(eager=True)
            changed = (matching_rows(stored.select(*keys), new, keys, "left_semi").select(*parts).distinct()
                       .checkpoint(eager=True))
            if not changed.isEmpty():
                old, incoming = (matching_rows(rows, changed, parts, "left_semi") for rows in (stored, new))
                self._replace(merge_commit(old, incoming, keys).checkpoint(eager=True))
                new = matching_rows(new, changed, parts, "left_anti")
        (new.select(*self.columns).hint("rebalance", *parts).write.mode("append").partitionBy(*parts)
         .parquet(self.data_path))

    def upsert(self, incoming: DataFrame, commit: int, overwrite: bool = False) -> None:
        """Apply one commit. ``overwrite`` starts the table afresh."""
        key_cols = self.key_cols
        stamped = incoming.withColumn(COMMIT, F.lit(commit).cast("int")) if COMMIT in self.columns else incoming
        winners = (commit_winners(stamped, key_cols, self.order_by, self.tie_breakers,
                                  self.reject_null_order, required=self.keys)
                   .select(*self.columns, "_order")).persist()
        fresh = overwrite or not self._exists()
        stored = None
        if not fresh:
            touched = winners.select(*self.partition_by).distinct()
            stored = self._within(self.snapshot(), touched).withColumn("_order", self.order_by)
            if self.mostly_new:
                self._add(winners, stored)
                if self.catalog_table:
                    sync_partitions(self.spark, self.catalog_table, touched)
                winners.unpersist()
                return
        # Cut lineage before writing over the folder the rows were read from.
        merged = merge_commit(stored, winners, key_cols).checkpoint(eager=True)
        winners.unpersist()
        if fresh:
            (merged.select(*self.columns).hint("rebalance", *self.partition_by).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").partitionBy(*self.partition_by).parquet(self.data_path))
        else:
            self._replace(merged)
        self._data_written = True
        if self.catalog_table:
            sync_partitions(self.spark, self.catalog_table,
                            None if fresh else merged.select(*self.partition_by).distinct())
        accepted = merged.filter(F.col("_incoming") == 1).select(*self.columns)
        self._log_versions(accepted, commit, fresh)

    def erase(self, ids: DataFrame, commit: int) -> None:
        """Remove every row whose record key is in ``ids`` (the columns ``keys``), as one commit.

        The rows go from every partition and from the version log, so earlier commits no longer
        show them either and no data file of the table holds them; all other rows stay as they are.
        Only partitions that hold such a row are rewritten. Ids that the table lacks, null ids and a
        second erasure change nothing. Scratch copies in the checkpoint folder go when Spark cleans it.
        """
        if not self._exists():
            return
        gone = ids.select(*self.keys).distinct().checkpoint(eager=True)
        self._exchange(gone, self.keys)
        if COMMIT in self.columns:
            self._note(commit, fresh=False)
            self._rewrite_log(matching_rows(self.versions(), gone, self.keys, "left_anti"))

    def undo(self, commit: int, later: DataFrame) -> None:
        """Take a commit back out, as if the next one had followed the one before it.

        ``later`` holds the change rows of the commits that came after, with their numbers in
        ``batch``: the table itself doesn't keep those that lost against a row of the undone commit,
        and they may count now. Rows that only this commit wrote go, replaced ones come back, erased
        ones stay away. Only partitions that it wrote to are rewritten, and of the version log only
        its own commit and later ones. The commit before must still be retained, else this raises. An
        unknown commit and a second undo change nothing; an undo that was cut short can be repeated.
        """
        kept = self.retained()
        if not kept:
            return
        first = self.spark.read.schema("commit int").parquet(self.commits_path).agg(F.min("commit")).first()[0]
        if first < commit <= min(kept):
            raise ValueError(f"the commit before {commit} is no longer retained; retained are {sorted(kept)}")
        log = self._raw_versions()
        wrote = log.filter(F.col(COMMIT) == commit).select(*self.key_cols).checkpoint(eager=True)
        if wrote.isEmpty():
            return
        changes = commit_winners(later.filter(F.col(COMMIT) > commit), [*self.key_cols, COMMIT], self.order_by,
                                 self.tie_breakers, self.reject_null_order, required=self.keys)
        before = as_of(log, self.key_cols, commit - 1).withColumn("_order", self.order_by)
        # A key has one row for each commit here; one counts unless an earlier one is greater.
        earlier = Window.partitionBy(*self.key_cols).orderBy(COMMIT).rowsBetween(Window.unboundedPreceding, -1)
        columns = [*self.columns, "_order"]
        counted = (matching_rows(before.select(*columns).unionByName(changes.select(*columns)), wrote, self.key_cols, "left_semi")
                   .withColumn("_before", F.max("_order").over(earlier))
                   .filter(F.col("_before").isNull() | (F.col("_order") >= F.col("_before")))
                   .select(*self.columns).checkpoint(eager=True))
        self._exchange(wrote, self.key_cols, latest_per_key(counted, self.key_cols, [COMMIT]))
        after = F.col(COMMIT) > commit
        rows = matching_rows(log.filter(after), wrote, self.key_cols, "left_anti").unionByName(counted.filter(after))
        (rows.checkpoint(eager=True).hint("rebalance", COMMIT).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(COMMIT).parquet(self.versions_path))
        # The commit's own versions go last: they tell a repeated undo what to do.
        self._no_rows(COMMIT).write.mode("overwrite").parquet(f"{self.versions_path}/{COMMIT}={commit}")

    def _no_rows(self, *partition_by: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).drop(*partition_by).coalesce(1)

    def _exchange(self, gone: DataFrame, by: Sequence[str], added: DataFrame | None = None) -> None:
        """Put ``added`` in place of the stored rows whose columns ``by`` are in ``gone``, rewriting
        only the partitions that hold such rows; ``added`` has rows of these partitions only."""
        # The folder of a row's file, for partitions that lose all their rows.
        path = F.regexp_replace(F.regexp_replace("_metadata.file_path", "/[^/]*$", ""), r"\+", "%2B")
        stored = (self.spark.read.schema(self.schema).parquet(self.data_path)
                  .select(*self.key_cols, F.url_decode(path).alias("_folder")))
        found = (matching_rows(stored, gone, by, "left_semi").select(*self.partition_by, "_folder").distinct()
                 .checkpoint(eager=True))
        touched = found.select(*self.partition_by).distinct()
        kept = matching_rows(self._within(self.snapshot(), touched), gone, by, "left_anti")
        kept = (kept if added is None else kept.unionByName(added)).checkpoint(eager=True)
        self._replace(kept)
        empty = matching_rows(found, kept.select(*self.partition_by).distinct(), self.partition_by, "left_anti")
        for row in empty.select("_folder").distinct().toLocalIterator():
            self._no_rows(*self.partition_by).write.mode("overwrite").parquet(row[0])
        if self.catalog_table:
            self.spark.catalog.refreshTable(self.catalog_table)

    def _note(self, commit: int, fresh: bool) -> None:
        """Add a commit to the list of applied ones."""
        (self.spark.range(0, 1, 1, 1).select(F.lit(commit).cast("int").alias("commit"))
         .write.mode("overwrite" if fresh else "append").parquet(self.commits_path))

    def _rewrite_log(self, rows: DataFrame) -> None:
        rows = rows.checkpoint(eager=True)
        (rows.hint("rebalance", COMMIT).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(COMMIT).parquet(self.versions_path))
        self._logged = self.retain

    def _log_versions(self, accepted: DataFrame, commit: int, fresh: bool) -> None:
        """Write the commit's versions into its own partition (overwriting it,
        so a replayed commit changes nothing) and note its number; compact the
        log once it holds three times as many commits as are retained."""
        if COMMIT not in self.columns:
            return
        self._note(commit, fresh)
        (accepted.hint("rebalance").write.mode("overwrite")
         .option("partitionOverwriteMode", "static" if fresh else "dynamic")
         .partitionBy(COMMIT).parquet(self.versions_path))
        if fresh:
            self._logged = 1
            return
        if self._logged is None:  # the table was opened anew
            self._logged = self._raw_versions().select(COMMIT).distinct().count()
        else:
            self._logged += 1
        if self._logged > 3 * self.retain:
            self._rewrite_log(self.versions())


def upsert(spark: SparkSession, incoming: DataFrame, table: KeyedTable, commit: int,
           mode: str = "upsert") -> KeyedTable:
    """Functional form of :meth:`KeyedTable.upsert`; ``mode`` is ``upsert``
    or ``overwrite``."""
    table.upsert(incoming, commit, overwrite=(mode == "overwrite"))
    return table
