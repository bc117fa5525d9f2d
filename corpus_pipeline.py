"""From raw documents to a training mix: each stage works on what the one
before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmetrics.llm import decontamination, mixing, pii, simhash, toxicity
from panelmetrics.llm.common import read
from panelmetrics.llm.jobs import TOXIC_SCORE, is_held_out
from panelmetrics.session import fresh_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    toxic = toxicity.score_toxicity(docs, labels).filter(F.col("score") >= TOXIC_SCORE)
    return docs.join(toxic.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark")).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents stay; personal data in them is replaced by its kind."""
    clean = pii.sanitise(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The texts that are left, and how often each enters the mix."""
    return mixing.mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each written to the
    shared folder and read again by the next."""
    folder = fresh_root(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
