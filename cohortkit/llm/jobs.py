"""Corpus jobs: each reads its tables below a folder and returns one report of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.centroids import cluster_vectors
from cohortkit.llm.common import documents
from cohortkit.llm.decontamination import find_test_passages
from cohortkit.llm.mixing import mix_sources, smoothed_shares
from cohortkit.llm.near_duplicates import near_duplicates
from cohortkit.llm.neighbours import nearest_neighbours
from cohortkit.llm.packing import pack_sequences
from cohortkit.llm.page_language import identify_languages
from cohortkit.llm.page_text import extract_main_text
from cohortkit.llm.records import read_token_records, write_token_records
from cohortkit.llm.repeated_strings import remove_repeated_strings
from cohortkit.llm.source_audit import source_divergence
from cohortkit.llm.toxicity import learn_insults, score_toxicity
from cohortkit.session import new_run_dir

VOCABULARY = "word_bpe_49k.json"


def vocabulary() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records in id order and read them back: place, size and checksum of each."""
    files = new_run_dir(spark, "records")
    index = write_token_records(documents(spark, folder), vocabulary(), 1, files)
    records = read_token_records(index, files)
    return records.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens: each piece's place, size and checksum."""
    pieces = pack_sequences(documents(spark, folder), vocabulary(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "boundary")


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that strings of 400 bytes found elsewhere cover, and a digest of the rest."""
    cut = remove_repeated_strings(documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles are at least 80 percent alike."""
    return near_duplicates(documents(spark, folder))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Order all documents so that sources keep to shares smoothed by a square root."""
    docs = documents(spark, folder)
    mixed = mix_sources(docs, smoothed_shares(docs))
    return mixed.select("doc_id", "source", F.length("text").alias("n_chars"), "mix_slot", "mix_block")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, from its text, markup, address and host."""
    return identify_languages(spark.read.parquet(f"{folder}/pages.parquet"), documents(spark, folder))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, held out by a checksum of the id, teaches nothing."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    scores = score_toxicity(docs, learn_insults(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "clauses")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item, with the items found in each."""
    found = find_test_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all whole vectors of 64 components around 16 centroids, after three rounds."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    clustered = cluster_vectors(vectors, components=64, clusters=16, rounds=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's use of terms lies from that of the other sources and of its language."""
    return source_divergence(documents(spark, folder))
