"""A corpus from raw documents to training sequences, one stored table after each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontaminate, ngram_join, packing, sentence_spans, store, toxicity
from pitwall.llm.jobs import table, vocabulary

#: Documents that score this much or more are left out.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic by a model of all labels."""
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    return docs.filter(toxicity.probability(model, F.col("text")) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return ngram_join.keep_first(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that an earlier document holds; documents left empty go."""
    cut, removed = sentence_spans.remove_repeats(docs), store.unused("removed", docs.columns)
    kept = cut.filter(F.isnull(removed) | (F.trim("text") != "")).drop(removed)
    return with_lengths(kept, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of test items."""
    found, passages = decontaminate.find_passages(docs, table(spark, folder, "benchmark")), store.unused("found", docs.columns)
    return with_lengths(found.withColumn("text", F.col(passages)["clean_text"]).drop(passages), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary())


def with_lengths(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Bring n_chars, where there is one, in line with the text; columns as in docs."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store.stored(stage(spark, docs, folder), name)
    return docs
