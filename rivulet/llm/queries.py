"""The operators applied to the tables of a corpus folder.

Each function reads whole tables and returns one row for each document, piece,
vector or neighbour, with digests in place of long values so that results stay
small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from .graph_links import link_vectors
from .jaccard import link_documents
from .languages import PROSE_MARGIN, identify_languages, sample_languages
from .licences import PHRASES, scan_licences
from .neighbours import nearest_neighbours
from .packing import pack_documents
from .piece_coding import encode_and_decode
from .repeats import remove_repeats
from .token_files import read_token_files, write_token_files
from .toxicity import CUT, fit_toxicity, score_toxicity


def tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return link_documents(read_table(spark, sf_dir, "documents"), size=4, percent=85)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from four of five folds."""
    docs = read_table(spark, sf_dir, "documents")
    learned = sample_languages(docs.where(fold("doc_id", 5) != 0))
    return identify_languages(docs, learned, least_margin=PROSE_MARGIN).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "margin", "rejected")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from three of four folds."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(fold("doc_id", 4) != 2))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and detected licences of each document."""
    found = scan_licences(read_table(spark, sf_dir, "documents"))
    names = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    base = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: names[p])))
    more = F.transform("detections", lambda d: d["label"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), "first_word", "last_word",
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.greatest(F.when(F.size("phrases") > 0, 0.7).otherwise(0.0),
                   F.array_max(F.transform("detections", lambda d: d["confidence"]))).alias("score"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words or more that a
    document with a smaller id holds."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.95 or more."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document as read back from token files written in ascending id order."""
    folder = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer("word_bpe_49k.json"))
    return read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text that they decode to."""
    coded = encode_and_decode(read_table(spark, sf_dir, "documents"), tokenizer("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
