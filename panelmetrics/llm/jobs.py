"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmetrics.llm import cells, decontamination, mixing, neighbours, passages, pii, repeats, resampling, simhash, tokens, toxicity, urls, whitening
from panelmetrics.llm.common import read

#: Documents that score this much count as toxic.
TOXIC_SCORE = 0.3


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of the sources by weight."""
    return mixing.mix_to_weights(read(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(read(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans as text."""
    found = pii.find_personal_data(read(spark, data_dir, "documents"))
    kinds = F.array(*(F.lit(kind) for kind in pii.KINDS))

    def listed(spans: Column) -> Column:
        named = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"]))
        return F.array_join(named, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] < pii.KINDS.index("term"))
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, whose labels no model sees."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    scored = toxicity.score_toxicity(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place."""
    return decontamination.find_benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, by the vocabulary in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.count_tokens(read(spark, data_dir, "documents"), model)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when repeated strings of 200 bytes go."""
    kept = repeats.remove_repeats(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones, small changes included."""
    return passages.shared_passages(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every embedding, one row each, with the fit's figures."""
    found = whitening.whiten(read(spark, data_dir, "embeddings"))
    shares = F.array(*map(F.lit, found.explained)).cast("array<double>")
    each = found.rows.select("vec_id", F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.fitted).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts."""
    return resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, and the one that is kept."""
    return cells.near_duplicate_vectors(read(spark, data_dir, "embeddings"))
