"""Hard negatives: rows of another label that come close to an anchor, but not as close as a
row of its own label.

Anchors and rows meet in tiles of integer inner products.  A first pass finds each anchor's
positives.  A window of scores belongs to each positive, and the windows of an anchor overlap.
Their upper limits cut the scores into disjoint slots, so a second pass only keeps the best few
rows of each slot, whatever the number of rows.  Merging the slots from the lowest up answers
every window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "block int, size int, ids binary, labels binary, kind string, data binary"
_TOGETHER = 8  # row blocks whose answers one task combines


def integer_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two integer matrices' rows, exactly; what exceeds 64 bits
    counts as the nearest number that doesn't."""
    # No partial sum is larger than the product of the vectors' lengths.
    reach = np.prod([np.sqrt((x.astype(float) ** 2).sum(1)).max(initial=0) for x in (a, b)])
    for kind, exact in ((np.float32, 2 ** 24), (np.float64, 2 ** 53)):
        if reach < exact:
            return (a.astype(kind) @ b.T.astype(kind)).astype(np.int64)
    most = np.iinfo(np.int64).max
    return np.clip(a.astype(object) @ b.T.astype(object), -most, most).astype(np.int64)


def share(scores: np.ndarray, percent: int) -> np.ndarray:
    """The largest whole number that isn't above ``percent`` hundredths of each score."""
    whole, rest = np.divmod(scores, 100)
    return whole * percent + rest * percent // 100


def first_of_each(groups: list[np.ndarray], score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, -score, *reversed(groups)))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for g in groups:
        new[1:] |= g[order][1:] != g[order][:-1]
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[rank < k]


def _packed(rows: DataFrame, blocks: int, values: Column) -> DataFrame:
    """Rows as integer matrices, one for each block and vector length."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        size = len(rows["values"].iloc[0])
        data = np.array(rows["values"].tolist(), np.int64).reshape(len(rows), size)
        most = max(int(data.max(initial=0)), -int(data.min(initial=0)) - 1)
        kind = next(k for k in ("<i2", "<i4", "<i8") if most <= np.iinfo(k).max)
        return pd.DataFrame({"block": [rows.block.iloc[0]], "size": [size], "ids": [rows.vec_id.to_numpy("<i8").tobytes()],
                             "labels": [rows.label.to_numpy("<i8").tobytes()], "kind": [kind],
                             "data": [data.astype(kind).tobytes()]})

    return (rows.select("vec_id", "label", values.alias("values"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
            .groupBy("block", F.size("values").alias("size")).applyInPandas(pack, BLOCK))


def _opened(tile: dict, prefix: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of one side of a tile."""
    ids, labels = (np.frombuffer(tile[prefix + name], "<i8") for name in ("ids", "labels"))
    return ids, labels, np.frombuffer(tile[prefix + "data"], tile[prefix + "kind"]).reshape(len(ids), tile["size"])


def _search(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], limits: DataFrame | None, k: int,
            choose: Callable) -> DataFrame:
    """The ``k`` best rows for each anchor and slot: ``anchor_id``, ``slot``, ``vec_id``, ``score``.

    ``choose`` gets anchors, rows and their scores, and returns pairs of places with their slots.
    """
    named = [F.col(c).alias("anchor_" + c) for c in ("ids", "labels", "kind", "data")]
    left = anchors.select("block", "size", *named)
    if limits is not None:
        left = left.join(limits, ["block", "size"])
    groups = -(-blocks[1] // _TOGETHER)
    tiles = (rows.withColumnRenamed("block", "part")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks[0] - 1))))
             .join(left, ["block", "size"]).withColumn("part", F.col("part") % groups)
             .repartition(blocks[0] * groups, "block", "part"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {}
        for batch in batches:
            for tile in batch.to_dict("records"):
                a, b = _opened(tile, "anchor_"), _opened(tile, "")
                i, j, slot, score = choose(tile, a, b, integer_scores(a[2], b[2]))
                found = np.stack([a[0][i], slot, b[0][j], score])
                held = np.concatenate([best.get((tile["block"], tile["size"]), found[:, :0]), found], 1)
                best[tile["block"], tile["size"]] = held[:, first_of_each([held[0], held[1]], held[3], held[2], k)]
        for held in best.values():
            yield pd.DataFrame(dict(zip(["anchor_id", "slot", "vec_id", "score"], held, strict=True)))

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return (tiles.mapInPandas(run, "anchor_id long, slot long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def mine_hard_negatives(table: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256, anchor_block: int = 512,
                        row_block: int = 4096) -> DataFrame:
    """Up to ``negatives`` rows of another label for each anchor and each of its ``positives``
    nearest rows of the same label.

    Both tables hold ``vec_id``, ``label`` and ``embedding``.  A component x counts as
    floor(scale * x), a score is the inner product of such integers, and higher scores come first,
    ties by smaller id.  A negative's score lies between ``low`` and ``high`` hundredths of its
    positive's, so a negative positive score allows none.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows take no part if their id, label or vector is null or a component is null or not finite.
    Of rows with one id the smallest label and vector count.  Vectors of different length aren't
    compared.  Anchors without a positive or a fitting negative give no rows, nor does an empty
    table; other columns are ignored.  Scores beyond 64 bits count as the largest or smallest long.
    """
    def usable(rows: DataFrame) -> DataFrame:
        doubles = F.col("embedding").cast("array<double>")
        odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (rows.select("vec_id", F.col("label").cast("long").alias("label"), doubles.alias("embedding"))
                .where("vec_id is not null and label is not null and embedding is not null").where(~odd)
                .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))

    blocks = max(1, -(-anchors.count() // anchor_block)), max(1, -(-table.count() // row_block))
    values = F.transform("embedding", lambda x: F.floor(x * scale))
    left = _packed(usable(anchors), blocks[0], values).checkpoint()
    right = _packed(usable(table), blocks[1], values).checkpoint()

    def same_label(tile: dict, a: tuple, b: tuple, score: np.ndarray) -> tuple:
        i, j = np.nonzero((a[1][:, None] == b[1]) & (a[0][:, None] != b[0]))
        return i, j, np.zeros(len(i), np.int64), score[i, j]

    near = (_search(left, right, blocks, None, positives, same_label)
            .select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
            .checkpoint())

    def limits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The positives' scores as a matrix for each block of anchors, highest first."""
        for batch in batches:
            out = []
            for raw, found in zip(batch.ids, batch.found, strict=True):
                place = {anchor: k for k, anchor in enumerate(np.frombuffer(raw, "<i8").tolist())}
                scores = np.full((len(place), positives), -1, np.int64)
                for f in found:
                    if f["anchor_id"] in place:  # else a vector of another length
                        scores[place[f["anchor_id"]], f["rank"] - 1] = f["positive_score"]
                out.append(scores.tobytes())
            yield batch[["block", "size"]].assign(scores=out)

    placed = (near.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks[0])).cast("int").alias("block"))
              .agg(F.collect_list(F.struct("anchor_id", "rank", "positive_score")).alias("found")))
    bounds = (left.select("block", "size", "ids").join(placed, "block")
              .mapInPandas(limits, "block int, size int, scores binary"))

    def other_label(tile: dict, a: tuple, b: tuple, score: np.ndarray) -> tuple:
        tops = np.frombuffer(tile["scores"], "<i8").reshape(-1, positives)
        upper = np.where(tops < 0, -1, share(tops, high))
        lowest = np.where(tops < 0, np.iinfo(np.int64).max, -share(-tops, low)).min(1)
        i, j = np.nonzero((a[1][:, None] != b[1]) & (score <= upper[:, :1]) & (score >= lowest[:, None]))
        found = score[i, j]
        # The lowest limit that isn't below a score names its slot.
        slot = np.where(upper[i] >= found[:, None], upper[i], np.iinfo(np.int64).max).min(1)
        return i, j, slot, found

    slots = _search(left, right, blocks, bounds, negatives, other_label)
    best = slots.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "score", "vec_id")).alias("slots"))
    wanted = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for anchor, slots, found in zip(batch.anchor_id, batch.slots, batch.positives, strict=True):
                # The best rows up to each slot, from the lowest slot up.
                merged = [(-1, [])]
                for slot, rows in groupby(sorted((s["slot"], -s["score"], s["vec_id"]) for s in slots), lambda r: r[0]):
                    merged.append((slot, [*rows, *merged[-1][1]][:negatives]))
                for p in found:
                    top = p["positive_score"]
                    inside = next(rows for slot, rows in reversed(merged) if slot < 0 or 100 * slot <= high * top)
                    out += [(anchor, p["positive_id"], n, vec_id, top, -score)
                            for n, (_, score, vec_id) in enumerate(inside, 1) if -100 * score >= low * top]
            yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                             "negative_score"])

    return best.join(wanted, "anchor_id").mapInPandas(
        merge, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
