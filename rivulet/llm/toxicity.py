"""Toxicity scores from a small convolutional text classifier in numpy.

A word is the sum of hashed embeddings of itself and of its first letters, so
unseen forms of a known stem are recognised.  Filters one to three words wide
run over the whole text, the largest answer of each goes into a logistic
layer.  Decision thresholds are calibrated for each language, which the model
guesses from the words.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .jaccard import with_ids
from .memory import tidy
from .words import NOT_ALNUM, find_words, in_chunks

PREFIXES = (4, 5, 6)   # bytes of a word's start that have embeddings of their own
WIDTHS = (1, 2, 3)     # words that a filter sees
BUCKETS, SIZE, FILTERS = 1 << 15, 8, 8
CUT = 0.3              # a calibrated score from here on means toxic
STEPS = 1000           # of a score, when thresholds are set
SLICE = 1 << 14        # numbers that are added up at a time
SCORES = "doc_id long, score double"


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word, a column for the word and each prefix; first word of each text.
    The texts are hashed a part at a time."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [_some_features(chunk["text"]) for chunk in in_chunks(batch, "text", 1 << 19)]
    if not parts:
        return np.empty((0, 1 + len(PREFIXES)), np.int32), np.zeros(1, np.int64)
    counts = np.concatenate([np.diff(first) for _, first in parts])
    return np.concatenate([words for words, _ in parts]), np.concatenate([[0], np.cumsum(counts)])


def _some_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, starts = find_words(texts, NOT_ALNUM, fold_case=True, prefixes=PREFIXES)
    cols = [(h % np.uint64(BUCKETS)).astype(np.int32) + k * BUCKETS
            for k, h in enumerate([words.hashes, *starts])]
    return np.stack(cols, 1), words.first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Model:
    """Parameters by name, and what is done with them."""

    def __init__(self, params: dict[str, np.ndarray]):
        self.p = params

    def to_bytes(self) -> bytes:
        np.savez(out := io.BytesIO(), **self.p)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Model:
        with np.load(io.BytesIO(data)) as f:
            return cls({k: f[k] for k in f.files})

    def pooled(self, words: np.ndarray, first: np.ndarray, places: bool = False):
        """For each text the largest answer of each filter, 0 at least; with
        ``places`` also the word at which it begins (-1: none)."""
        table, n = self.p["words"], len(first) - 1
        x = table[words[:, 0]]
        for k in range(1, words.shape[1]):
            x = x + table[words[:, k]]
        best = np.zeros((n, len(WIDTHS) * FILTERS), np.float32)
        where = np.full(best.shape, -1, np.int64)
        for j, width in enumerate(WIDTHS):
            # Texts shorter than the filter have no answer.
            full = np.flatnonzero(np.diff(first) >= width)
            if not len(full):
                continue
            m = len(x) - width + 1
            out = x[:m] @ self.p[f"filter{width}"][0]
            for t in range(1, width):
                out += x[t:t + m] @ self.p[f"filter{width}"][t]
            out += self.p[f"bias{width}"]
            for t in range(1, width):  # windows that run into the next text
                over = first[1:-1] - t
                out[over[(over >= 0) & (over < m)]] = 0
            cols = slice(j * FILTERS, (j + 1) * FILTERS)
            top = np.maximum.reduceat(out, first[full])
            best[full, cols] = np.maximum(top, 0)
            if places:
                for i, a, b in zip(full, first[full], first[full + 1], strict=True):
                    where[i, cols] = np.where(best[i, cols] > 0, a + out[a:min(b, m)].argmax(0), -1)
        return (best, where) if places else best

    def raw_scores(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _sigmoid(self.pooled(words, first) @ self.p["out"] + self.p["bias"][0])

    def languages(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Index of the likeliest language of each text."""
        table = self.p["languages"]
        total = np.zeros((len(first) - 1, table.shape[1]))
        full = np.flatnonzero(np.diff(first) > 0)
        if len(full):
            total[full] = np.add.reduceat(table[words[:, 0]], first[full])
        return total.argmax(1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores moved so that each language's threshold lies at ``CUT``."""
        words, first = _features(texts)
        raw, cut = self.raw_scores(words, first), self.p["cuts"][self.languages(words, first)]
        return np.where(raw < cut, CUT * raw / cut, CUT + (1 - CUT) * (raw - cut) / (1 - cut))


def _best_cut(scores: np.ndarray, counts: np.ndarray, fallback: float) -> float:
    """The threshold with the highest F1; the middle of the gap it lies in. ``counts`` has
    the number of clean and of toxic texts with each score."""
    if counts.sum() < 20 or not counts.sum(0).all():
        return fallback
    order = np.argsort(-scores)
    s, found, hit = scores[order], np.cumsum(counts[order].sum(1)), np.cumsum(counts[order, 1])
    k = int((2 * hit / (found + hit[-1])).argmax())
    return float(np.clip((s[k] + (s[k + 1] if k + 1 < len(s) else 0)) / 2, 0.02, 0.98))


def _start(seen: np.ndarray, size: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    """Parameters to begin with: how much more often toxic texts have a feature than clean ones.
    ``seen`` counts the clean and toxic texts with each feature, ``size`` all of them."""
    rng = np.random.default_rng(seed)
    odds = np.log((seen[1] + 0.5) / (size[1] + 1)) - np.log((seen[0] + 0.5) / (size[0] + 1))
    odds *= seen.sum(0) >= 3
    p = {"words": rng.normal(0, 0.02, (seen.shape[1], SIZE)).astype(np.float32),
         "out": rng.uniform(0.1, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
         "bias": np.full(1, -2, np.float32)}
    p["words"][:, 0] = np.clip(odds, -3, 3) / 3
    for width in WIDTHS:
        p[f"filter{width}"] = rng.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32)
        p[f"filter{width}"][:, 0] += 0.7 / width
        p[f"bias{width}"] = np.full(FILTERS, -0.5, np.float32)
    return p


class Trainer:
    """Moves a model's parameters in place, by the texts that it is given."""

    def __init__(self, model: Model, rng: np.random.Generator):
        self.model, self.rng, self.step = model, rng, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.p.items() if k != "words"}
        self.power = np.zeros(len(model.p["words"]), np.float32)

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int) -> None:
        words, first = _features(texts)
        for _ in range(epochs):
            for rows in np.array_split(self.rng.permutation(len(labels)), max(1, len(labels) // 64)):
                if len(rows):
                    own = np.concatenate([np.arange(first[i], first[i + 1]) for i in rows])
                    ends = np.concatenate([[0], np.cumsum(np.diff(first)[rows])])
                    self._descend(words[own], ends, labels[rows])

    def _descend(self, w: np.ndarray, first: np.ndarray, labels: np.ndarray) -> None:
        p = self.model.p
        self.step += 1
        best, where = self.model.pooled(w, first, places=True)
        error = (_sigmoid(best @ p["out"] + p["bias"][0]) - labels).astype(np.float32) / len(labels)
        grads = {"out": best.T @ error, "bias": error.sum(keepdims=True)}
        back = error[:, None] * p["out"] * (where >= 0)
        touched, pull = [], []
        for j, width in enumerate(WIDTHS):
            cols = slice(j * FILTERS, (j + 1) * FILTERS)
            g = back[:, cols]
            grads[f"bias{width}"] = g.sum(0)
            grads[f"filter{width}"] = np.zeros_like(p[f"filter{width}"])
            i, c = np.nonzero(where[:, cols] >= 0)
            for t in range(width):
                feats = w[where[i, cols.start + c] + t]
                x = p["words"][feats].sum(1)
                np.add.at(grads[f"filter{width}"][t].T, c, g[i, c][:, None] * x)
                touched.append(feats)
                pull.append(g[i, c][:, None] * p[f"filter{width}"][t].T[c])
        for k, g in grads.items():  # Adam
            m, v = self.moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p[k] -= 0.01 * (m / (1 - 0.9 ** self.step)) / (np.sqrt(v / (1 - 0.99 ** self.step)) + 1e-6)
        # Adagrad for the few embeddings that took part
        feats = np.concatenate(touched)
        g = np.repeat(np.concatenate(pull), feats.shape[1], 0)
        ids, at = np.unique(feats.ravel(), return_inverse=True)
        total = np.zeros((len(ids), SIZE), np.float32)
        np.add.at(total, at, g)
        self.power[ids] += (total ** 2).mean(1)
        p["words"][ids] -= 0.03 * total / (np.sqrt(self.power[ids])[:, None] + 1e-6)


def _sums(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """The sum, by name, of the arrays that ``work`` makes of each partition, as flat arrays.
    Many tasks add them up, each some slices; only the sums come back."""
    fields = "name string, at int, part int, numbers binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for name, array in work(batches).items():
            flat = array.astype(np.float32).ravel()
            at = range(0, len(flat), SLICE)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at)), pa.array(at, pa.int32()), pa.array([part] * len(at), pa.int32()),
                 pa.array([flat[k:k + SLICE].tobytes() for k in at], pa.binary())], ["name", "at", "part", "numbers"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, at, numbers in zip(*(batch[k].to_pylist() for k in ("name", "at", "numbers")), strict=True):
                total[name, at] = total.get((name, at), 0) + np.frombuffer(numbers, np.float32).astype(float)
        for (name, at), numbers in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([at], pa.int32()), pa.array([numbers.astype(np.float32).tobytes()])],
                ["name", "at", "numbers"])

    # In one order, so that rounding is the same each time.
    found = (rows.mapInArrow(tidy(cut), fields).repartition("name", "at").sortWithinPartitions("name", "at", "part")
             .mapInArrow(tidy(add), "name string, at int, numbers binary").collect())
    slices: dict[str, list[np.ndarray]] = {}
    for row in sorted(found, key=lambda r: (r.name, r.at)):
        slices.setdefault(row.name, []).append(np.frombuffer(row.numbers, np.float32))
    return {name: np.concatenate(parts) for name, parts in slices.items()}


def _count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Texts by label; those not held back by label and feature; words by language."""
    seen, size, total = np.zeros((2, BUCKETS * (1 + len(PREFIXES)))), np.zeros((2, 2)), {}
    for chunk in (c for batch in batches for c in in_chunks(batch, "text", 1 << 20)):
        words, first = _features(chunk["text"])
        held, labels = chunk["held"].to_numpy(zero_copy_only=False), chunk["toxic"].to_numpy()
        np.add.at(size, (held.astype(int), labels), 1)
        for i in np.flatnonzero(~held):
            seen[labels[i], np.unique(words[first[i]:first[i + 1]])] += 1
        langs = chunk["lang"].dictionary_encode()
        speaks = np.repeat(langs.indices.to_numpy(), np.diff(first))
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            total[f"in {lang}"] = total.get(f"in {lang}", 0) + np.bincount(words[speaks == k, 0], minlength=BUCKETS)
    return {"seen": seen, "size": size, **total} if size.any() else {}


def _improve(rows: DataFrame, p: dict[str, np.ndarray], epochs: int, seed: int) -> dict[str, np.ndarray]:
    """Each partition trains the model on its own texts; a parameter then moves by the mean of
    the partitions that moved it."""
    shared = rows.sparkSession.sparkContext.broadcast(Model(p).to_bytes())

    def work(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        start, model = Model.from_bytes(shared.value).p, Model.from_bytes(shared.value)
        trainer = Trainer(model, np.random.default_rng((seed, TaskContext.get().partitionId())))
        for chunk in (c for batch in batches for c in in_chunks(batch, "text", 16 << 20)):
            trainer.fit(chunk["text"], chunk["toxic"].to_numpy(), epochs)
        moves = {k: v - start[k] for k, v in model.p.items()} if trainer.step else {}
        return {f"{what} {k}": v for k, m in moves.items() for what, v in (("sum", m), ("number", m != 0))}

    found = _sums(rows.where("not held"), work)
    shared.destroy()
    return {k: v + (found[f"sum {k}"] / np.maximum(found[f"number {k}"], 1)).reshape(v.shape) if found else v
            for k, v in p.items()}


def _cuts(rows: DataFrame, model: Model) -> np.ndarray:
    """The threshold of each language, from the texts that were held back."""
    shared = rows.sparkSession.sparkContext.broadcast(model.to_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model.from_bytes(shared.value)
        for chunk in (c for batch in batches for c in in_chunks(batch, "text", 1 << 20)):
            words, first = _features(chunk["text"])
            raw = np.round(model.raw_scores(words, first) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(model.languages(words, first)), pa.array(raw), chunk["toxic"]],
                                             ["lang", "score", "toxic"])

    found = (rows.where("held").mapInArrow(tidy(run), "lang long, score long, toxic int")
             .groupBy("lang", "score", "toxic").count().collect())  # STEPS scores of a language at most
    shared.destroy()
    counts = np.zeros((model.p["languages"].shape[1], STEPS + 1, 2))
    for lang, score, toxic, n in found:
        counts[lang, score, toxic] = n

    def best(n: np.ndarray, fallback: float) -> float:
        some = np.flatnonzero(n.any(1))
        return _best_cut(some / STEPS, n[some], fallback)

    overall = best(counts.sum(0), 0.5)
    return np.array([best(n, overall) for n in counts])


def labelled_texts(docs: DataFrame, labels: DataFrame, part: int) -> DataFrame:
    """Texts with their label (``toxic``), in partitions of some ``part`` texts; ``held`` marks those held back."""
    marked = (labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg((F.max("toxic") > 0).cast("int").alias("toxic")))
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    parts = max(1, round(marked.count() / part))
    # Labels travel with the texts: a join would move large tables once more before they are dealt.
    return (with_ids(texts, marked).unionByName(marked, allowMissingColumns=True).repartition(parts, "doc_id")
            .withColumn("toxic", F.max("toxic").over(Window.partitionBy("doc_id")))
            .where("text is not null and toxic is not null")
            .withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4)
            .sortWithinPartitions("doc_id", F.xxhash64("text")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rounds: int = 3, epochs: int = 2, part: int = 4096,
                 seed: int = 7) -> Model:
    """Fit on all texts that ``labels.toxic`` marks; a fifth of them, by a hash of the id, sets the
    thresholds and the others train.

    Rows with a null id, label or text are left out; a document with several labels counts as
    toxic if one says so. ``lang`` only serves to calibrate. Partitions of some ``part`` texts
    train side by side, and after each of the ``rounds`` their models become one; only that comes
    back. Without both kinds of labels every score is 0.
    """
    checkpoint_root(docs.sparkSession)
    rows = labelled_texts(docs, labels, part).checkpoint()
    found = _sums(rows, _count)
    size = found.pop("size", np.zeros(4)).reshape(2, 2)
    if not size.sum(0).all():
        return Model({})
    p = _start(found.pop("seen").reshape(2, -1), size[0], seed)
    for k in range(rounds):
        p = _improve(rows, p, epochs, seed + k)
    table = np.stack([found[k] for k in sorted(found)], 1) + 0.1
    model = Model({**p, "languages": np.log(table / table.sum(0)).astype(np.float32)})
    model.p["cuts"] = _cuts(rows, model)
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """A score from 0 to 1 for every whole text (``doc_id``, ``text``); from
    ``CUT`` on the text counts as toxic.

    Null and empty texts score low; repeated rows and null ids are kept; an
    empty table gives no rows; other columns are ignored.
    """
    score = _scorer(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score(batch))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCORES)


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``CUT``.

    Null and empty texts stay, and so do clean rows without an id; repeated rows share one
    fate; an empty table gives no rows; other columns may have any name.
    """
    score = _scorer(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score(batch) < CUT))

    return docs.mapInArrow(tidy(run), docs.schema)


def _scorer(docs: DataFrame, model: Model) -> Callable[[pa.RecordBatch], np.ndarray]:
    """A function for tasks that scores the texts of a batch."""
    shared = docs.sparkSession.sparkContext.broadcast(model.to_bytes())  # of fixed size

    def score(batch: pa.RecordBatch) -> np.ndarray:
        model = Model.from_bytes(shared.value)
        if not model.p:
            return np.zeros(batch.num_rows)
        return np.concatenate([np.empty(0), *(model.scores(chunk["text"])
                                              for chunk in in_chunks(batch, "text", 1 << 20))])

    return score
