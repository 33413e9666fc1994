"""Text preparation jobs over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creasekit.llm import (
    byte_bpe, collocations, decontamination, licenses, neighbours, quality, sharding, simhash, substrings, toxicity,
    whitening,
)
from creasekit.sources.tables import read_parquet_table

TOXIC_FROM = 0.7
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def is_held_out(doc_id: Column) -> Column:
    """The third of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A toxicity model trained on the labels that are not held out."""
    labels = read_parquet_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    return toxicity.train_model(read_parquet_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model trained on two thirds of the labels."""
    model = toxicity_model(spark, folder)
    scored = read_parquet_table(spark, folder, "documents").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
        toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    documents = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_overlap(documents, read_parquet_table(spark, folder, "benchmark")).select(
        "row.doc_id", F.col("overlap").alias("o"))
    overlap = F.col("o")
    return found.select(
        "doc_id", "o.n_words", decontamination.matched_words(overlap).alias("n_hit"),
        F.size("o.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "o.items").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(overlap).alias("contaminated"), "o.longest")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that decide."""
    return quality.judge(read_parquet_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    documents = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    n_words = F.size(quality.words(F.col("text"))).cast("long")
    kept = substrings.drop_repeated_passages(documents.withColumn("n_words", n_words))
    left = kept.select("doc_id", "n_words", quality.words(F.col("text")).alias("left"))
    return left.select(
        "doc_id", "n_words", (F.col("n_words") - F.size("left")).alias("n_removed"),
        F.sha2(F.array_join("left", " ").cast("binary"), 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of what they decode to."""
    path = vocabulary_path(tokenizers)
    ids = read_parquet_table(spark, folder, "documents").select("doc_id", byte_bpe.encoder(path)(F.col("text")).alias("ids"))
    decoded = ids.select("doc_id", "ids", byte_bpe.decoder(path)(F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(read_parquet_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document with their coverage and place."""
    found = read_parquet_table(spark, folder, "documents").select("doc_id", licenses.license_notices(F.col("text")).alias("notices"))
    return found.select("doc_id", F.size("notices").alias("n_notices"), "notices")


def document_shards(spark: SparkSession, folder: str, max_bytes: int = 64 << 20) -> DataFrame:
    """The output shard of every document, at most 64 MiB of text each."""
    return sharding.assign_shards(read_parquet_table(spark, folder, "documents"), max_bytes)


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """Coordinates of every embedding on the leading components, scaled to unit variance."""
    embeddings = read_parquet_table(spark, folder, "embeddings")
    fit = whitening.fit_whitening(embeddings, components)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], columns)
    found = embeddings.select("vec_id", whitening.whiten(F.col("embedding"), fit).alias("w")).where("w is not null")
    error = whitening.identity_error(found.select("w.whitened"), len(fit.variances))
    shares = F.array(*(F.lit(float(v / fit.trace)) for v in fit.variances))
    return found.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def phrase_ranking(spark: SparkSession, folder: str, limit: int = 2000) -> DataFrame:
    """The strongest phrases of every language."""
    scored = collocations.phrase_scores(read_parquet_table(spark, folder, "documents"))
    return collocations.top_phrases(scored, limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 50, count: int = 5) -> DataFrame:
    """The nearest other embeddings of each embedding whose id is divisible by ``every``."""
    embeddings = read_parquet_table(spark, folder, "embeddings")
    found = neighbours.nearest_neighbours(embeddings, F.col("vec_id") % every == 0, count)
    return found.select(F.col("query_id").cast("long"), "rank", F.col("id").cast("long").alias("vec_id"), "score")
