"""Preparation of a training corpus: every stage reads what the one before it kept.

Documents are told apart by doc_id. The stages that drop whole documents name them by it, so the first of them, which keeps
documents in a known language, leaves out rows without doc_id.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundgrid.llm.decontamination import find_leaks
from soundgrid.llm.language import identify_language, train_language_models
from soundgrid.llm.packing import pack_documents
from soundgrid.llm.queries import fold, read_documents, vocabulary_file
from soundgrid.llm.repeats import cut_repeats
from soundgrid.llm.similar import similar_groups
from soundgrid.session import job_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language the models recognise."""
    found = identify_language(docs, train_language_models(docs.where(fold(3) != 1)))
    return docs.join(found.where("accepted").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four of five five-word n-grams."""
    groups = similar_groups(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def passages_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier; a document of which nothing is left goes."""
    cut = cut_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(posixpath.join(sf_dir, "benchmark.parquet")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all remaining texts in training sequences."""
    return pack_documents(docs, vocabulary_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("suffix-array dedup", passages_once),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored and read again."""
    folder = job_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
