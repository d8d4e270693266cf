"""Jobs over the tables of one folder, each applying one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import cross_tokens, decontaminate, html_text, license_scan, near_copies, ngram_join, packing, sentence_spans, store, syncmers, token_files, toxicity, warc


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and read them back: place, length and checksum of each."""
    target = store.new_folder(spark, "token-files")
    manifest = token_files.write_token_files(table(spark, folder, "documents"), target, vocabulary())
    return token_files.read_token_files(manifest).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary())


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of test items, and the items found."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, table(spark, folder, "benchmark"))
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity by a model of the labels outside the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, folder, "labels").filter(~held_out))
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.probability(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of all documents that share at least 0.8 of their five-word runs, and each one's links."""
    found = ngram_join.join_similar(table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "n_links", "is_first")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share at least 0.85 of their three-word runs, and the one to keep of each."""
    return near_copies.group_copies(table(spark, folder, "documents"))


def cross_tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece vocabulary in all documents, and how usual the links are."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return cross_tokens.score_links(cross_tokens.align(table(spark, folder, "documents"), vocabulary(), pieces))


def shared_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier one holds."""
    return sentence_spans.remove_repeats(table(spark, folder, "documents"))


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and compare each with its successor and with a mixture of both."""
    return syncmers.compare_with_next(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, with how much of each template they match and where."""
    found = license_scan.scan(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licenses", F.size("licenses").alias("n_licenses"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read them back through the index: each one's payload and kind of record."""
    target = store.new_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), target, date="2027-01-01T00:00:00Z")
    return warc.read_archives(spark, target).drop("url", "payload")
