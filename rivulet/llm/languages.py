"""Language identification by compression.

A text is compressed with one zstandard dictionary for each language, made of
raw text in that language.  The language whose dictionary gives the fewest
bytes shares the most with the text.  When the second best is nearly as good,
the answer is marked as rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .memory import tidy

UNKNOWN = "und"
PREDICTED = "doc_id long, lang_pred string, score double, margin double, rejected boolean"
LEAST_MARGIN = 0.001  # rejects little more than ties
# For prose: on labelled texts 0.2 % of the right answers have a smaller margin, and so have
# three of four texts in a language that was not learned.
PROSE_MARGIN = 0.02
LEAST_BYTES = 100    # shorter texts give too little evidence to be rejected for a narrow margin
_BLOCK = 4096  # bytes compressed at a time, so that the dictionary counts throughout a long text


def sample_languages(docs: DataFrame, per_language: int = 1500, snippet: int = 240) -> dict[str, bytes]:
    """Raw dictionary content for each value of ``lang``, the most frequent first: snippets of up to
    ``per_language`` texts, chosen and cut at places given by a hash.

    This is the bounded sample that the classifier is fitted on. Copies of a text count once, so
    a language keeps its share however many there are. Rows with a null text or language are left out.
    """
    known = docs.select("text", "lang").where("text is not null and lang is not null and length(text) > 0")
    key = F.xxhash64("text")
    counts = known.groupBy("lang").agg(F.approx_count_distinct(key).alias("n"))
    room = F.greatest(F.length("text") - snippet, F.lit(0)) + 1
    # Twice the wanted share, so that the first of them in hash order suffice.
    chosen = (known.join(F.broadcast(counts), "lang")  # a row for each language
              .where(F.pmod(key, F.lit(1_000_003)) * F.col("n") < 2 * per_language * 1_000_003)
              .select("lang", "n", key.alias("key"),
                      F.substr("text", F.pmod(F.xxhash64("text", F.lit(1)), room).cast("int") + 1,
                               F.lit(snippet)).alias("part"))
              .distinct().toPandas()
              .sort_values(["n", "lang", "key", "part"], ascending=[False, True, True, True]))
    return {lang: "\n".join(rows.part.head(per_language)).encode() for lang, rows in chosen.groupby("lang", sort=False)}


class _Judge:
    """Compressors for all languages, made in each task."""

    def __init__(self, dictionaries: dict[str, bytes], level: int, sharpness: float):
        import zstandard as zstd

        self.names, self.sharpness = list(dictionaries), sharpness
        self.coders = []
        for name in self.names:
            content = zstd.ZstdCompressionDict(dictionaries[name], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.coders.append(zstd.ZstdCompressor(level=level, dict_data=content, write_content_size=False))

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        """Language, score and margin of one text."""
        if not self.names or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        raw = text.encode()
        blocks = [raw[k:k + _BLOCK] for k in range(0, len(raw), _BLOCK)]
        sizes = [sum(len(coder.compress(b)) for b in blocks) for coder in self.coders]
        least = min(sizes)
        ratios = [s / least - 1 for s in sizes]
        margin = sorted(ratios)[1] if len(ratios) > 1 else 1.0
        return (self.names[sizes.index(least)],
                1 / sum(math.exp(-self.sharpness * r) for r in ratios), margin)

    @staticmethod
    def rejects(text: str | None, name: str, margin: float, least_margin: float) -> bool:
        """Whether the language of a text stays in doubt."""
        return name == UNKNOWN or (margin < least_margin and len(text.encode()) >= LEAST_BYTES)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], level: int = 6,
                       sharpness: float = 40.0, least_margin: float = LEAST_MARGIN) -> DataFrame:
    """The language of every whole text (``doc_id``, ``text``).

    Returns ``lang_pred``, ``score`` (0 to 1, from the relative sizes),
    ``margin`` (how much larger the second smallest size is, as a share) and
    ``rejected`` (the answer is ``und``, or the margin of a text of at least
    ``LEAST_BYTES`` bytes is under ``least_margin``).
    Null texts, texts without a letter, and all texts where no language was
    learned are ``und`` with score 0. Equal sizes go to the language first in
    ``dictionaries``. Repeated rows are kept, an empty table gives no rows,
    other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(dictionaries, level, sharpness)
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [(*(f := judge(text)), judge.rejects(text, f[0], f[2], least_margin)) for text in texts]
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds))],
                ["doc_id", "lang_pred", "score", "margin", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PREDICTED)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = LEAST_MARGIN,
                    level: int = 6) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`identify_languages` would not reject.

    Null and empty texts and those without a letter go. Repeated rows share one fate, rows
    without an id are judged like others, an empty table gives no rows, other columns may
    have any name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(dictionaries, level, 1.0)
        for batch in batches:
            keep = []
            for text in batch["text"].to_pylist():
                name, _, margin = judge(text)
                keep.append(not judge.rejects(text, name, margin, least_margin))
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(tidy(run), docs.schema)
