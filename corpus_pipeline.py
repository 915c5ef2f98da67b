"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns token ids. Between stages the
documents are written as Parquet, so a lost executor costs a re-read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import byte_pairs, decontamination, passages, quality, shingle_join
from ratewise.llm.tables import read_documents, read_table, split_by_ids
from ratewise.session import JobTables, lasting_folder, small_batches, write_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# About forty words: every repeated passage of more than fifty words is longer.
PASSAGE_BYTES = 250


def change_listed(docs: DataFrame, listed: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` after a ``change`` that concerns only those whose doc_id is ``listed``.

    The texts of all others stay where they are.
    """
    concerned, others = split_by_ids(docs, listed)
    return change(concerned).union(others)


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality draw keeps."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "quality", "toxic")
    with JobTables(spark, "stage-quality") as tables:
        drawn = quality.select_documents(docs, labels, tables)
        refused = tables.result(drawn.where("not kept").select("doc_id", "text_hash"))
    same = F.expr("own.doc_id <=> refused.doc_id and xxhash64(own.text) = refused.text_hash")
    return change_listed(docs, refused, lambda some: some.alias("own").join(refused.alias("refused"), same, "left_anti"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    with JobTables(spark, "stage-near-copies") as tables:
        linked = shingle_join.link_documents(docs, tables, SHINGLE_WORDS, SIMILAR_PERCENT)
        copies = tables.result(linked.where("component_id != doc_id").select("doc_id"))
    return change_listed(docs, copies, lambda some: some.join(copies, "doc_id", "left_anti").select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    with JobTables(spark, "stage-passages") as tables:
        spans = tables.result(passages.find_repeats(docs, tables, PASSAGE_BYTES))
    cut = change_listed(docs, spans, lambda some: passages.remove_spans(some, spans))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark", "item_id", "text")
    with JobTables(spark, "stage-benchmark") as tables:
        hits = tables.result(
            decontamination.find_windows(docs, decontamination.benchmark_windows(benchmark), tables)
        )
    return change_listed(docs, hits, lambda some: decontamination.remove_hits(some, hits))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token_ids of every document."""
    return byte_pairs.encode_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality selection", select_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_documents(spark, sf_dir, "doc_id", "text", "lang", "source", "n_chars")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = write_table(stage(spark, docs, sf_dir), lasting_folder(spark, name.replace(" ", "-")))
    return docs
