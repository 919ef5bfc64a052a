"""Groups of documents whose sets of word n-grams overlap, found exactly.

Two sets with a Jaccard similarity of t must share an element among the first
(1 - t) n + 1 of either, whatever one order both follow.  Documents that share
such an element form a tile.  Within a tile, hashed bitmap signatures bound each
overlap from above, and what stays possible is gathered into clusters.  A
cluster is dealt into tiles of neighbouring size bands. There, bitmaps as wide
as each text needs split it once more, and sorted arrays are intersected, unless
the two documents are already linked through others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import salted_join
from ..session import scratch_path
from .components import connected_components
from .groups import borders, whole_groups
from .memory import tidy
from .words import find_words, in_chunks

BITS = 2048        # of the signatures that travel with a document
WIDEST = 1 << 18   # bits of the signature that a very long text has
TILE = 2048        # documents of one tile that a task compares at a time
SLOTS = 1 << 27        # of the bitmap of ids whose texts are read again
DEALT = ["component", "band", "i", "j"]  # what names a tile of a cluster


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words (A-Z as a-z), one
    text after the other, and where each text's begin. A text with fewer words
    has its whole sequence as one element."""
    words = find_words(texts, fold_case=True)
    owner, counts = words.owner, words.counts
    at, hashes = words.windows(size)
    docs = owner[at]
    for k in range(1, size):
        if (counts == k).any():
            more, h = words.windows(k)
            short = counts[owner[more]] == k
            docs, hashes = np.append(docs, owner[more[short]]), np.append(hashes, h[short])
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(docs[new], np.arange(len(counts) + 1))


def set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit key for each set; equal sets have equal keys."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * (hashes >> np.uint64(7) | np.uint64(1)), dtype=np.uint64)])
    return (sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def signatures(hashes: np.ndarray, first: np.ndarray, bits: int) -> np.ndarray:
    """Bitmaps with one hashed bit for each element: a row of 64-bit words for each set."""
    out = np.zeros((len(first) - 1, bits), bool)
    out[np.repeat(np.arange(len(first) - 1), np.diff(first)), (hashes % np.uint64(bits)).astype(np.int64)] = True
    return np.packbits(out, axis=1).view(np.uint64)


def wide_signatures(hashes: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """Bitmaps with four bits or more for each element, for sets that ``BITS`` are too few for."""
    out: list[bytes | None] = [None] * (len(first) - 1)
    for k in np.flatnonzero(np.diff(first) * 4 > BITS):
        bits = min(1 << int(4 * (first[k + 1] - first[k]) - 1).bit_length(), WIDEST)
        out[k] = signatures(hashes[first[k]:first[k + 1]], np.array([0, first[k + 1] - first[k]]), bits).tobytes()
    return out


def fold_signatures(marks: list[bytes]) -> np.ndarray:
    """Bitmaps of several widths as rows of the least of these widths."""
    words = min(map(len, marks)) // 8
    return np.stack([np.bitwise_or.reduce(np.frombuffer(m, np.uint64).reshape(-1, words)) for m in marks])


def may_link(n: np.ndarray, marks: np.ndarray, m: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """False where sizes and bitmaps rule out a similarity of ``percent`` or more: each
    bit that one set lacks stands for an element that it lacks."""
    over = np.minimum(n - np.bitwise_count(marks & ~others).sum(-1, dtype=np.int64),
                      m - np.bitwise_count(others & ~marks).sum(-1, dtype=np.int64))
    return (100 + percent) * over >= percent * (n + m)


def _spread(links: list[tuple[int, int]], rows: np.ndarray, n: np.ndarray, marks: np.ndarray,
            percent: int) -> None:
    """Walk from row to row over possible links; every row is reached once."""
    rest = rows
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            i = front.pop()
            hit = may_link(n[i], marks[i], n[rest], marks[rest], percent)
            found = rest[hit].tolist()
            links += [(i, j) for j in found]
            front += found
            rest = rest[~hit]


def _possible_links(tiles: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes that connect all possible links within each tile."""
    node, n = tiles["node"].to_numpy(), tiles["n"].to_numpy()
    marks = np.frombuffer(b"".join(tiles["marks"].to_pylist()), np.uint64).reshape(len(node), -1)
    cuts = borders(tiles, ["tile", "i", "j"])
    sizes = np.diff(cuts)
    tile = np.repeat(np.arange(len(sizes)), sizes)
    left, right = [], []
    small = np.repeat(sizes <= 8, sizes)
    for step in range(1, 8):
        a = np.flatnonzero(small[:-step] & (tile[step:] == tile[:-step]))
        a = a[may_link(n[a], marks[a], n[a + step], marks[a + step], percent)]
        left.append(node[a])
        right.append(node[a + step])
    links: list[tuple[int, int]] = []
    for k in np.flatnonzero(sizes > 8):
        _spread(links, np.arange(cuts[k], cuts[k + 1]), n, marks, percent)
    if links:
        a, b = np.array(links).T
        left.append(node[a])
        right.append(node[b])
    pairs = np.stack([np.concatenate(left), np.concatenate(right)], 1)
    pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], 1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def exact_links(hashes: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets that connect every pair with a similarity of ``percent`` or
    more; a pair that earlier links connect isn't intersected again."""
    n = np.diff(first)
    bits = 1 << int(np.clip(np.ceil(np.log2(max(n.max(), 1) * 8)), 9, 15))
    marks = signatures(hashes, first, bits)
    label, links = np.arange(len(n)), []
    for i in range(len(n) - 1):
        rest = np.arange(i + 1, len(n))
        rest = rest[label[rest] != label[i]]
        for j in rest[may_link(n[i], marks[i], n[rest], marks[rest], percent)]:
            if label[j] == label[i]:
                continue
            a, b = hashes[first[i]:first[i + 1]], hashes[first[j]:first[j + 1]]
            both = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
            if 100 * both >= percent * (len(a) + len(b) - both):
                links.append((i, int(j)))
                label[label == label[j]] = label[i]
    return links


def _common_ngrams(docs: DataFrame, size: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that more than ``share`` of all documents hold, and their counts.

    There are at most the mean number of n-grams over ``share`` of them. They
    only set an order, so what a batch misses costs time and no result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in in_chunks(b, "text", 12 << 20)):
            found = [ngram_sets(chunk["text"], size)[0] for chunk in in_chunks(batch, "text", 1 << 20)]
            hashes, counts = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            keep = counts >= max(2, share * batch.num_rows / 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[keep].view(np.int64)), pa.array(counts[keep])], ["shingle", "n"])

    least = max(20, share * docs.count())
    rows = (docs.select("text").mapInArrow(tidy(run), "shingle long, n long").groupBy("shingle")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least).toPandas().sort_values("shingle"))
    order = np.argsort(rows.shingle.to_numpy(np.int64).view(np.uint64))
    return rows.shingle.to_numpy(np.int64).view(np.uint64)[order], rows.n.to_numpy(np.int64)[order]


def _nodes(docs: DataFrame, size: int, percent: int, share: float) -> DataFrame:
    """One row for each distinct set: key, size, first elements in order of rarity, bitmaps,
    and the id of a document that has it."""
    shared = docs.sparkSession.sparkContext.broadcast(_common_ngrams(docs, size, share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = shared.value
        for batch in batches:
            for chunk in in_chunks(batch, "text", 1 << 20):
                hashes, first = ngram_sets(chunk["text"], size)
                n = np.diff(first)
                marks = signatures(hashes, first, BITS)
                owner = np.repeat(np.arange(len(n)), n)
                weight = np.zeros(len(hashes), np.int64)
                if len(common):
                    k = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                    weight = np.where(common[k] == hashes, counts[k], 0)
                # Rare ones first, in the order of their hashes; then common ones by count.
                order = np.argsort(owner * (weight.max(initial=0) + 1) + weight, kind="stable")
                wanted = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
                head = order[np.arange(len(hashes)) - np.repeat(first[:-1], n) < np.repeat(wanted, n)]
                offsets = np.concatenate([[0], np.cumsum(wanted)]).astype(np.int32)
                out = pa.RecordBatch.from_arrays(
                    [pa.array(set_keys(hashes, first)), pa.array(n),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[head].view(np.int64))),
                     pa.array([m.tobytes() for m in marks], pa.binary()),
                     pa.array(wide_signatures(hashes, first), pa.binary()), chunk["doc_id"]],
                    ["node", "n", "head", "marks", "wide", "doc_id"])
                yield out.filter(pa.array(n > 0))

    found = docs.select("doc_id", "text").mapInArrow(
        tidy(run), "node long, n long, head array<long>, marks binary, wide binary, doc_id long")
    return found.dropDuplicates(["node"])


def _tiles(nodes: DataFrame) -> DataFrame:
    """Nodes by the elements that they share with others, the largest tiles as pairs
    (i, j) of blocks so that none is too large for a task.

    Near copies share many elements. A tile is named after its nodes, so those of
    all elements with the same nodes are one.
    """
    def shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["shingle"], 1 << 16):
            cuts = borders(table, ["shingle"])
            sizes = np.diff(cuts)
            place = np.arange(table.num_rows) - np.repeat(cuts[:-1], sizes)
            node = table["node"].to_numpy().view(np.uint64)
            names = np.add.reduceat(node * (node >> np.uint64(7) | np.uint64(1)), cuts[:-1])
            shared = np.repeat(sizes > 1, sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(names, sizes)[shared].view(np.int64)), pa.array(node[shared].view(np.int64)),
                 pa.array((place[shared] // (TILE // 2)).astype(np.int32))], ["tile", "node", "block"])

    spark = nodes.sparkSession
    rows = (nodes.select(F.explode("head").alias("shingle"), "node").repartition("shingle")
            .sortWithinPartitions("shingle", "node").mapInArrow(tidy(shared_only), "tile long, node long, block int").distinct())
    rows.write.parquet(folder := scratch_path(spark, "ngram-tiles"))
    rows = spark.read.parquet(folder)
    large = rows.where("block > 0").groupBy("tile").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("last", F.lit(0)))).alias("other")
    return (rows.join(large, "tile", "left").select("tile", "node", "block", other)
            .select("tile", "node", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))


def _clusters(nodes: DataFrame, percent: int) -> DataFrame:
    """Nodes in groups that possible links connect: ``node`` and ``component``."""
    keys = ["tile", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in whole_groups(batches, keys, 1 << 15):
            a, b = _possible_links(tiles, percent)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    marked = _tiles(nodes).join(nodes.select("node", "n", "marks"), "node")
    return connected_components(marked.select(*keys, "node", "n", "marks").repartition(*keys)
                                .sortWithinPartitions(*keys).mapInArrow(tidy(run), "a long, b long"))


def _dealt(clusters: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Clusters as tiles in which all pairs of similar size meet: ``DEALT``, ``node``, ``doc_id``, ``n``."""
    # Sizes of linked sets differ by less than one band, so each band meets the one below.
    # Without sets of its own, a band has no pair that the one below lacks.
    band = F.floor(F.log("n") / float(np.log(100 / percent))).cast("int")
    own = ["node", "doc_id", "n", "component", "band"]
    members = (clusters.join(nodes.select("node", "n", "doc_id"), "node")
               .select(*own[:-1], band.alias("own_band"), F.explode(F.array(band, band + 1)).alias("band")))
    sizes = (members.groupBy("component", "band")
             .agg(F.ceil(F.count("*") / (TILE // 2)).cast("int").alias("blocks"),
                  F.count("*").alias("sets"), F.max("own_band").alias("top"))
             .where("sets > 1 and top = band").select("component", "band", "blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (members.join(sizes, ["component", "band"])
            .select(*own, block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select(*own, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def _split_clusters(clusters: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The clusters that remain when long texts are compared by their wide bitmaps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, DEALT, 1024):
            node, n, marks = table["node"].to_numpy(), table["n"].to_numpy(), table["marks"].to_pylist()
            links: list[tuple[int, int]] = []
            cuts = borders(table, DEALT)
            for a, b in zip(cuts, cuts[1:], strict=False):
                _spread(found := [], np.arange(b - a), n[a:b], fold_signatures(marks[a:b]), percent)
                links += [(node[a + i], node[a + j]) for i, j in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    marks = nodes.select("node", F.coalesce("wide", "marks").alias("marks"))
    return connected_components(_dealt(clusters, nodes, percent).drop("doc_id").join(marks, "node").repartition(*DEALT)
                                .sortWithinPartitions(*DEALT).mapInArrow(tidy(run), "a long, b long"))


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of those whose ``doc_id`` isn't among ``ids``, so that a join
    needs not move their texts. The bitmap that tells them has ``SLOTS`` bits at any size."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    marked = (ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(marked), "bucket")
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*docs.columns))


def _links(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of nodes whose similarity is high enough, enough to connect all such pairs."""
    dealt = _dealt(_split_clusters(_clusters(nodes, percent), nodes, percent), nodes, percent).drop("n").checkpoint()
    docs = with_ids(docs.select("doc_id", "text"), dealt)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, DEALT, 1024):
            # Long texts gather in one cluster; only their sets are held together.
            sets = [ngram_sets(chunk["text"], size) for batch in table.to_batches() for chunk in in_chunks(batch, "text", 1 << 20)]
            hashes = np.concatenate([h for h, _ in sets])
            first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in sets]))])
            found = set_keys(hashes, first)
            node, cuts = table["node"].to_numpy(), borders(table, DEALT)
            links = []
            for a, b in zip(cuts, cuts[1:], strict=False):
                # Another text may have the same id; each set counts once.
                rows = a + np.flatnonzero(found[a:b] == node[a:b])
                rows = rows[np.unique(node[rows], return_index=True)[1]]
                if len(rows) > 1:
                    parts = [hashes[first[r]:first[r + 1]] for r in rows]
                    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
                    links += [(node[rows[i]], node[rows[j]])
                              for i, j in exact_links(np.concatenate(parts), starts, percent)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (docs.join(dealt, "doc_id")
            .select(*DEALT, "node", "text").repartition(*DEALT).sortWithinPartitions(*DEALT)
            .mapInArrow(tidy(run), "a long, b long"))


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80, share: float = 0.001) -> DataFrame:
    """Components of documents (``doc_id``, ``text``) linked by a Jaccard similarity of at
    least ``percent`` in 100 between their sets of ``size``-word runs.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set) and ``component_id`` (the smallest id reachable by links, itself
    included).  No link is missed.  Words are runs of characters other than ASCII
    white space, with A-Z as a-z; a text with fewer words than ``size`` has them as
    its one element; null and empty texts, and those of white space, link with
    nothing.  Rows with equal texts are linked, rows that only share an id aren't;
    null ids are kept and other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # A set finds its text by the id; texts without one go by their hash.
    named = docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "text")
    _nodes(named, size, percent, share).write.parquet(folder := scratch_path(spark, "ngram-sets"))
    linked = connected_components(_links(named, spark.read.parquet(folder), size, percent))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, "text", 1 << 20):
                hashes, first = ngram_sets(chunk["text"], size)
                n = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [chunk["doc_id"], pa.array(n), pa.array(set_keys(hashes, first), mask=n == 0)],
                    ["doc_id", "n_shingles", "node"])

    rows = docs.mapInArrow(tidy(keys), "doc_id long, n_shingles long, node long").join(linked, "node", "left")
    rows = rows.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component")).checkpoint()
    least = (rows.where("component is not null").groupBy(F.col("component").alias("group"))
             .agg(F.min("doc_id").alias("least")))
    # One component may hold a large share of all rows.
    return (salted_join(rows, least, "component", "group", ["doc_id"], how="left")
            .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")))
