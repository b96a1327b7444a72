"""Corpus jobs over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.llm import (decontamination, fill_middle, jaccard_join, language, line_dedup, packing, passages, quality, secrets,
                           suffix_dedup, token_store, toxicity)
from cellspark.llm.samples import held_out
from cellspark.llm.token_ids import default_tokenizer_path
from cellspark.session import output_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies inside benchmark passages, and of which items."""
    found = decontamination.contamination(table(spark, folder, "documents").select("doc_id", "text"),
                                          table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token-id shards and list every document's place in them."""
    path = token_store.write_store(table(spark, folder, "documents"),
                                   output_path(spark, f"token-store-{uuid.uuid4().hex}"), default_tokenizer_path())
    return token_store.read_index(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of up to 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), default_tokenizer_path())


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a network trained on the other four fifths of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out())
    network = language.train(docs.where(~F.col("held_out")))
    return (language.identify(docs.select("doc_id", "held_out", "text"), network)
            .select("doc_id", "held_out", "lang_pred", "score"))


def toxicity_grammar(spark: SparkSession, folder: str) -> toxicity.Grammar:
    """A grammar learned from the labelled documents that are not held out."""
    labelled = (table(spark, folder, "documents").select("doc_id", "text")
                .join(table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id"))
    return toxicity.learn(labelled.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is."""
    docs = table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), "text")
    return (toxicity.score(docs, toxicity_grammar(spark, folder))
            .select("doc_id", "held_out", "score", "predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to keep, with the counts that tell."""
    judged = quality.judge(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *quality.STATISTICS, "base_failed", "kept", "quality")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts by kind, a digest of the known forms, and all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda x: x == kind)).cast("long").alias(f"n_{secrets.KINDS[kind]}")
              for kind in range(3)]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text(known), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("secrets")).alias("spans"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies or near copies of each other."""
    return jaccard_join.components(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that documents share, word for word or nearly so."""
    return passages.shared_passages(table(spark, folder, "documents"))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that occur earlier in the corpus."""
    cleaned = suffix_dedup.remove_repeats(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the long lines that at least five documents share."""
    cleaned = line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def fill_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut and ordered for fill-in-the-middle training, with digests of the output and of the text it restores."""
    made = fill_middle.transform(table(spark, folder, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
