"""Prepares a document corpus for training, stage by stage.

Each stage takes (spark, docs, tables folder), where docs has the columns of the
documents table, and works on all that the stage before it kept. The last one gives
the training sequence of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm import language_id, mixing, packing, secrets, simhash
from shoplane.llm.storage import saved


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a language, those that hold no text in letters, and labels those that lack a label.

    Without any labelled text no language can be told, and every text with a letter stays.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.predict(docs.select(F.struct("*").alias("document"), "text"), model, ["document"])
    judged = judged.where(F.col("lang_pred") != language_id.UNKNOWN)
    label = F.coalesce("document.lang", "lang_pred")
    return judged.select(F.col("document").withField("lang", label).alias("document")).select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints link."""
    return simhash.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts and keeps all documents.

    Owners are counted in the whole documents table, so that an example which many had
    doesn't look like one owner's secret after the near duplicates went.
    """
    return secrets.redact(docs, corpus=_documents(spark, tables_dir)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each document as often as its source's share of the mix asks for, in the order of the mix."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Gives each document its place in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", without_near_duplicates),
    ("secret scans", without_secrets),
    ("source mix", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = _documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
