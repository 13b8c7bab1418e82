"""The corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, language_id, near_dedup, packing, quality
from tessera.llm.common import stored, table

#: The score from which a text is good enough to train on.
LEAST_QUALITY = 0.5

#: The most documents that Spark hands to Python at once.  Python workers outlive a stage, so
#: what one stage needs at a time adds to what the others left behind.
BATCH_ROWS = 250


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the documents' own labels name."""
    text, prototypes = F.col("text"), language_id.learn_languages(docs)
    return docs.where(language_id.language_of(text, prototypes)["score"] >= language_id.least_score(docs, text, prototypes))


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as good text."""
    model = quality.learn_from_labels(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_of(F.col("text"), model) >= LEAST_QUALITY)


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    return exact_dedup.drop_copies(docs)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of token ids, as one row for each piece of a document."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", keep_words=False)


STAGES = [
    ("language", language_stage),
    ("quality", quality_stage),
    ("exact dedup", exact_dedup_stage),
    ("near dedup", near_dedup_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each works on what the one before it wrote."""
    docs, batch = table(spark, sf_dir, "documents"), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, str(BATCH_ROWS))
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set(batch, before)
    return docs
