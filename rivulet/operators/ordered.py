"""Ordered per-group computations that stay parallel when one group is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
key holding a third of the rows becomes a third of the job in one task.  The
operators here range-partition the rows on ``(group, order)`` instead: Spark
samples the keys and cuts the sorted sequence into ``chunks`` ranges of similar
size, so a hot group is split over many contiguous chunks.  Each chunk is
computed locally, and the only cross-chunk information (running totals of the
earlier chunks, the few rows on either side of a chunk boundary) is carried in
tables whose size is bounded by the number of chunks, never by the data; those
are broadcast.

The chunked input is referenced more than once in each plan, and range
bounds come from sampling, so two evaluations could cut the chunks
differently.  The chunked rows are therefore written once with a reliable
``checkpoint()`` to the session's checkpoint folder: every later reference,
and any recomputation after a lost executor, reads the same chunk ids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

CHUNK = "_chunk"


def default_chunks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


OrderSpec = Sequence["str | tuple[str, bool]"]


def sort_columns(order: OrderSpec, reverse: bool = False) -> list[Column]:
    """``order`` items are a column name (ascending) or ``(name, ascending)``.
    Ascending puts nulls first and descending puts them last, so reversing the
    direction reverses the order exactly."""
    out = []
    for item in order:
        name, asc = (item, True) if isinstance(item, str) else item
        asc = asc != reverse
        out.append(F.col(name).asc_nulls_first() if asc else F.col(name).desc_nulls_last())
    return out


def _chunked(df: DataFrame, by: Sequence[str], order: OrderSpec, chunks: int) -> DataFrame:
    from rivulet.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    keys = [F.col(b).asc_nulls_first() for b in by]
    return (df.repartitionByRange(chunks, *keys, *sort_columns(order))
            .withColumn(CHUNK, F.spark_partition_id())
            .checkpoint(eager=True))


def _key_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``cols`` where null equals null; ``right`` holds renamed copies
    ``_k_<col>`` which are dropped afterwards."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[f"_k_{c}"])
        cond = e if cond is None else cond & e
    return left.join(right, cond, how).drop(*[f"_k_{c}" for c in cols])


def _renamed(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(f"_k_{c}") for c in cols]


def prefix_sums(df: DataFrame, by: Sequence[str], order: OrderSpec,
                values: Mapping[str, Column], chunks: int | None = None,
                chunked: bool = False) -> DataFrame:
    """Running sums from the first row of each group through the current row.

    ``order`` must be a total order within each group (add a unique tie
    breaker).  Nulls count as zero; track a non-null count alongside when a
    sum over only nulls must read as null.  ``chunked`` reuses the chunk ids
    an earlier pass over the same groups and order left in ``_chunk``.
    """
    by = list(by)
    vcols = {k: f"_v_{k}" for k in values}
    base = df.withColumns({vcols[k]: F.coalesce(v, F.lit(0)) for k, v in values.items()})
    c = base if chunked else _chunked(base, by, order, chunks or default_chunks(df))

    w_local = (Window.partitionBy(*by, CHUNK).orderBy(*sort_columns(order))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = c.withColumns({f"_l_{k}": F.sum(vcols[k]).over(w_local) for k in values})

    totals = c.groupBy(*by, CHUNK).agg(*[F.sum(vcols[k]).alias(f"_t_{k}") for k in values])
    w_prev = (Window.partitionBy(*by).orderBy(CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    first = next(iter(values))
    # Only chunks that continue a group started in an earlier chunk get an
    # offset: at most chunks - 1 rows, so the broadcast is bounded.
    offsets = (totals.select(*_renamed(totals, [*by, CHUNK]),
                             *[F.sum(f"_t_{k}").over(w_prev).alias(f"_o_{k}") for k in values])
               .filter(F.col(f"_o_{first}").isNotNull()))
    joined = _key_join(local, F.broadcast(offsets), [*by, CHUNK])
    out = joined.withColumns({k: F.col(f"_l_{k}") + F.coalesce(F.col(f"_o_{k}"), F.lit(0))
                              for k in values})
    return out.drop(CHUNK, *vcols.values(), *[f"_l_{k}" for k in values],
                    *[f"_o_{k}" for k in values])


def carry_maps_forward(df: DataFrame, by: Sequence[str], order: str, changes: str, out: str,
                       chunks: int | None = None) -> DataFrame:
    """For each row, the map of every key's last value in this or an earlier row of its group.

    ``changes`` holds what a row sets, text by text; a null value replaces like any other, and a
    null map sets nothing.  ``order`` is unique and not null within a group, ``by`` columns are
    not null.  A task keeps one map in memory and reads its rows once, in order; a chunk in the
    middle of a group starts from a row that holds what earlier chunks leave, which is at most
    one value for each key.
    """
    by = list(by)
    chunks = chunks or default_chunks(df)
    rows = _chunked(df, by, [order], chunks)
    # Groups in several chunks: fewer than there are chunks.
    wide = (rows.groupBy(*by).agg(F.min(CHUNK).alias("_first"), F.max(CHUNK).alias("_last"))
            .where("_first < _last").drop("_first"))
    last = (rows.join(F.broadcast(wide), by).select(*by, CHUNK, "_last", order, F.explode(changes).alias("_k", "_v"))
            .groupBy(*by, CHUNK, "_last", "_k").agg(F.max_by(F.struct("_v"), order).alias("_s")))
    until = F.coalesce(F.lead(CHUNK).over(Window.partitionBy(*by, "_k").orderBy(CHUNK)), F.col("_last"))
    starts = (last.withColumn("_until", until).where(F.col("_until") > F.col(CHUNK))
              .withColumn(CHUNK, F.explode(F.sequence(F.col(CHUNK) + 1, "_until")))
              .groupBy(*by, CHUNK)
              .agg(F.map_from_entries(F.collect_list(F.struct("_k", "_s._v"))).alias(changes)))
    both = rows.unionByName(starts, allowMissingColumns=True)
    spread = both.repartition(chunks, CHUNK).sortWithinPartitions(CHUNK, *by, F.col(order).asc_nulls_first())
    schema = StructType([*spread.schema.fields, StructField(out, MapType(StringType(), StringType()))])
    places = [spread.columns.index(c) for c in (CHUNK, *by)]
    at = spread.columns.index(changes)

    def carry(batches):
        group, state = None, {}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # maps repeat their keys, so results go out in small parts
                part = batch.slice(start, 256)
                states = []
                for *key, new in zip(*(part.column(i).to_pylist() for i in (*places, at))):
                    if key != group:
                        group, state = key, {}
                    state.update(new or ())
                    states.append(list(state.items()))
                column = pa.array(states, pa.map_(pa.string(), pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, out])

    return spread.mapInArrow(carry, schema).where(F.col(order).isNotNull()).drop(CHUNK)


def neighbors(df: DataFrame, by: Sequence[str], order: OrderSpec,
              cols: Sequence[str], back: int = 1, ahead: int = 0,
              chunks: int | None = None, keep_chunks: bool = False) -> DataFrame:
    """Values of the rows before and after each row within its group.

    Adds ``_prev{i}_{col}`` for i in 1..back and ``_next{i}_{col}`` for i in
    1..ahead (null where the group has no such row).  ``order`` must be a
    total order within each group.  ``keep_chunks`` leaves ``_chunk`` in the
    result for a following :func:`prefix_sums` with ``chunked=True``.
    """
    by = list(by)
    chunks = chunks or default_chunks(df)
    c = _chunked(df, by, order, chunks)
    asc, desc = sort_columns(order), sort_columns(order, reverse=True)

    # Chunks of groups that span several chunks: at most 2 * chunks rows.
    spans = c.groupBy(*by, CHUNK).agg(F.count(F.lit(1)).alias("_rows"))
    wg = Window.partitionBy(*by)
    spans = (spans.withColumn("_nchunks", F.count(F.lit(1)).over(wg))
             .withColumn("_idx", F.row_number().over(wg.orderBy(CHUNK)))
             .filter(F.col("_nchunks") > 1))
    b = spans.select(*_renamed(spans, [*by, CHUNK]), "_idx")

    ghosts = []
    for span, rank_order, near in ((back, desc, "before"), (ahead, asc, "after")):
        if span <= 0:
            continue
        # Rows at the edge of each multi-chunk span: `span` per chunk.  The
        # broadcast filter comes first, and the row_number limit plans as a
        # partial group limit before its shuffle, so only edge rows move.
        edge_rank = F.row_number().over(Window.partitionBy(*by, CHUNK).orderBy(*rank_order))
        edges = _key_join(c, F.broadcast(b), [*by, CHUNK], "inner")
        edges = edges.withColumn("_er", edge_rank).filter(F.col("_er") <= span).drop("_er")
        # Pair each chunk with the edge rows of the chunks just before/after it.
        targets = b.select(*[F.col(f"_k_{x}") for x in by],
                           F.col(f"_k_{CHUNK}").alias("_target"), F.col("_idx").alias("_tidx"))
        cond = None
        for x in by:
            e = edges[x].eqNullSafe(targets[f"_k_{x}"])
            cond = e if cond is None else cond & e
        if near == "before":
            cond = cond & (edges["_idx"] < targets["_tidx"]) & (edges["_idx"] >= targets["_tidx"] - span)
        else:
            cond = cond & (edges["_idx"] > targets["_tidx"]) & (edges["_idx"] <= targets["_tidx"] + span)
        pairs = edges.join(targets, cond, "inner")
        keep = F.row_number().over(Window.partitionBy(*by, "_target").orderBy(*rank_order))
        g = (pairs.withColumn("_gr", keep).filter(F.col("_gr") <= span)
             .drop(CHUNK, "_idx", "_gr", "_tidx", *[f"_k_{x}" for x in by])
             .withColumnRenamed("_target", CHUNK))
        ghosts.append(g)

    rows = c.withColumn("_ghost", F.lit(False))
    for g in ghosts:
        rows = rows.unionByName(g.withColumn("_ghost", F.lit(True)))
    w = Window.partitionBy(*by, CHUNK).orderBy(*asc)
    added = {}
    for col in cols:
        for i in range(1, back + 1):
            added[f"_prev{i}_{col}"] = F.lag(col, i).over(w)
        for i in range(1, ahead + 1):
            added[f"_next{i}_{col}"] = F.lead(col, i).over(w)
    out = rows.withColumns(added).filter(~F.col("_ghost")).drop("_ghost")
    return out if keep_chunks else out.drop(CHUNK)


def row_numbers(df: DataFrame, by: Sequence[str], order: OrderSpec,
                out: str = "row_num", chunks: int | None = None) -> DataFrame:
    """1-based position of each row in its group (``order`` must be total)."""
    res = prefix_sums(df, by, order, {out: F.lit(1)}, chunks)
    return res.withColumn(out, F.col(out).cast("int"))


def ranks(df: DataFrame, by: Sequence[str], value: str, out: str = "rank",
          dense: bool = False, chunks: int | None = None) -> DataFrame:
    """Rank rows in each group by ``value`` ascending, nulls first and tied.

    ``rank`` is 1 + rows with a strictly smaller value; ``dense`` counts
    distinct smaller values instead.  The rows are first folded to one row per
    (group, value) by a partial aggregate, the running count runs over those,
    and the ranks are joined back; the join is skew-safe through adaptive
    skew-join splitting (or a size-checked broadcast).
    """
    from rivulet.operators.joins import bounded_broadcast

    by = list(by)
    per_value = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    order = [value]
    step = F.lit(1) if dense else F.col("_n")
    run = prefix_sums(per_value, by, order, {"_run": step}, chunks)
    rank = (F.col("_run") if dense else F.col("_run") - F.col("_n") + 1).cast("int")
    table = run.select(*_renamed(run, [*by, value]), rank.alias(out))
    return _key_join(df, bounded_broadcast(table), [*by, value], "inner")
