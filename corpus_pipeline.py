"""From raw documents to packed training sequences.

``run`` drops toxic documents and those without a clear language, keeps one of
each group of near duplicates, removes passages that earlier documents hold,
and packs the rest.  Each stage takes the table that the one before it wrote.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.jaccard import link_documents
from rivulet.llm.languages import PROSE_MARGIN, keep_identified, sample_languages
from rivulet.llm.memory import release_memory
from rivulet.llm.packing import pack_documents
from rivulet.llm.queries import tokenizer
from rivulet.llm.repeats import remove_repeats
from rivulet.llm.toxicity import drop_toxic, fit_toxicity
from rivulet.session import scratch_path
from rivulet.sources.tables import read_table


def _clear() -> None:
    """Let go of what earlier stages left on the driver: plans, models, bitmaps."""
    gc.collect()
    release_memory()


UNNAMED = 1 << 62  # documents without an id are told apart by numbers from here on


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, finds clean. Null and empty
    texts and rows without an id are judged like others."""
    _clear()
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_unclear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts, those without a letter and those in
    a language that no row of ``docs`` names go. Rows without an id are judged like others."""
    _clear()
    return keep_identified(docs, sample_languages(docs), PROSE_MARGIN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word runs: the one with the
    smallest id. Documents without an id rank last, by a hash of their text. Equal rows count
    as one; null and empty texts stay; an empty table stays empty; other columns may have any name."""
    _clear()
    own = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseAND(F.lit(UNNAMED - 1)) + UNNAMED)
    rows = docs.select(own.alias("doc_id"), F.hash("text").alias("mark"), F.struct(*docs.columns).alias("row"))
    groups = link_documents(docs.select(own.alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return rows.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "mark"]).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 13 words or more that an earlier one holds. Null texts
    become empty; rows without an id count as the last ones; other columns stay as they are."""
    _clear()
    left = remove_repeats(docs)
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return left.select(*(new.get(c, F.col("rest")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 token ids; a null text is a lone end id."""
    _clear()
    return pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("language", drop_unclear_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result, which the next one reads."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
