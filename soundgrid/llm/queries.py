"""Corpus jobs over a folder with documents.parquet, embeddings.parquet and their companions.

Each takes a session and the folder. The vocabulary of token jobs lies in the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundgrid.llm.byte_pairs import count_tokens
from soundgrid.llm.decontamination import find_leaks
from soundgrid.llm.language import identify_language, train_language_models
from soundgrid.llm.licenses import scan_licenses
from soundgrid.llm.packing import pack_documents
from soundgrid.llm.repeats import without_repeats
from soundgrid.llm.scoring import learn_corpus, score_texts
from soundgrid.llm.similar import similar_groups
from soundgrid.llm.simhash import near_duplicates
from soundgrid.llm.vector_search import nearest_by_inner_product


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))


def fold(folds: int):
    """The fold of a document for training and testing: CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by models learnt from two of three folds; held_out marks the third."""
    documents = read_documents(spark, data_dir)
    model = train_language_models(documents.where(fold(3) != 1))
    return identify_language(documents, model).select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_documents(spark, data_dir), vocabulary_file())


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every document in bytes and tokens."""
    return count_tokens(read_documents(spark, data_dir), vocabulary_file())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine of ten three-word n-grams."""
    return similar_groups(read_documents(spark, data_dir), words=3, percent=90)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more from before, and a digest of what is left."""
    left = without_repeats(read_documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, and with how many errors."""
    return find_leaks(read_documents(spark, data_dir), spark.read.parquet(posixpath.join(data_dir, "benchmark.parquet")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document by a model learnt from six of seven folds; held_out marks the seventh."""
    documents = read_documents(spark, data_dir)
    scores = score_texts(documents, learn_corpus(documents.where(fold(7) != 2)))
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(posixpath.join(data_dir, "embeddings.parquet"))
    return nearest_by_inner_product(vectors, F.col("vec_id") % 20 == 0)


def documents_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of four-word n-grams are near each other."""
    return near_duplicates(read_documents(spark, data_dir), words=4)
