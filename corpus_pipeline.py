"""A corpus from raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote. All but the last return rows of
the documents table, with its columns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.llm import decontamination, jaccard_join, jobs, packing, secrets, toxicity
from cellspark.llm.token_ids import default_tokenizer_path
from cellspark.session import output_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity grammar rejects."""
    scored = toxicity.score(docs.withColumnsRenamed({c: f"doc_{c}" for c in docs.columns}),
                            jobs.toxicity_grammar(spark, folder), "doc_text")
    return scored.where("predicted = 0").select(*[F.col(f"doc_{c}").alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = jaccard_join.components(docs.select("doc_id", "text"))
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with a notable share of benchmark passages."""
    renamed = docs.withColumnsRenamed({c: f"doc_{c}" for c in docs.columns})
    found = decontamination.contamination(renamed, jobs.table(spark, folder, "benchmark"), text_col="doc_text")
    return found.where("NOT contaminated").select(*[F.col(f"doc_{c}").alias(c) for c in docs.columns])


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in each text; the document stays."""
    return secrets.mask(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        *docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the remaining documents into training sequences."""
    return packing.pack(docs, default_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs, home = jobs.table(spark, folder, "documents"), output_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(home, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
