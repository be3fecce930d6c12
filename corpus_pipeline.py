"""From raw documents to packed training sequences, in five steps.

Each step is written as Parquet and read back before the next one starts, so
a lost executor or a restarted job never repeats more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents, materialise
from cohortkit.llm.jobs import vocabulary
from cohortkit.llm.mixing import mix_sources, smoothed_shares
from cohortkit.llm.near_duplicates import near_duplicates
from cohortkit.llm.packing import pack_sequences
from cohortkit.llm.repeated_strings import remove_repeated_strings
from cohortkit.llm.toxicity import drop_toxic, learn_insults

# Shared passages of this many words are cut; they hold this many bytes at least.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 200


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score lies under 0.7; labels beside the documents teach the insults."""
    return drop_toxic(docs, learn_insults(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is linked by shared five-word shingles; rows without an id all stay."""
    kept = near_duplicates(docs, words=5).filter("kept and doc_id is not null").select("doc_id")
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionByName(docs.filter("doc_id is null")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of fifty words or more that also stand elsewhere."""
    others = [c for c in docs.columns if c != "text"]
    cut = remove_repeated_strings(docs.withColumn("no_text", F.isnull("text")), PASSAGE_BYTES, [*others, "no_text"], PASSAGE_WORDS)
    text = F.when(~F.col("row.no_text"), F.col("kept").cast("string"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in an order that keeps each source to its smoothed share; the files keep that order."""
    return mix_sources(docs, smoothed_shares(docs)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their ids and places in sequences of 4096 tokens, in the order of the mix."""
    return pack_sequences(docs, vocabulary(), end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the documents below ``folder``."""
    docs = documents(spark, folder)
    for name, step in STAGES:
        docs = materialise(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
