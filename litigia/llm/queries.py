"""The corpus operators as jobs over a folder of tables: `documents`, `labels` and `embeddings` as Parquet.

Each job applies its operator to all rows and whole texts and returns one
row per document (or vector), with digests in place of long results.
Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litigia.llm import byte_pairs, credentials, exact_copies, filter_audit, languages, mixing, near_copies
from litigia.llm import token_counts, toxicity, vectors
from litigia.session import ensure_checkpoint_dir

#: The longest text, in tokens, that a training context takes.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    if spark.sparkContext.getCheckpointDir() is None:
        ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> Column:
    """Splits documents into fixed parts by their id, for training and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training context."""
    docs = _table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    counted = token_counts.token_counts(sized, _tokenizer_file("word_bpe_49k.json"), ("doc_id", "n_bytes"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE of every document: token counts, and digests of the ids and of what they decode to."""
    encoded = byte_pairs.encode(_table(spark, tables_dir, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    mix = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = languages.learn(docs.where(_remainder(4) != 2))
    return languages.predict(docs, model).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "languages")


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, with a digest of every text."""
    docs = _table(spark, tables_dir, "documents").withColumn("text_sha256", F.sha2(exact_copies.normalized(), 256))
    found = exact_copies.find_copies(docs, keep=("text_sha256",))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    grouped = near_copies.group_near_copies(_table(spark, tables_dir, "documents"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scored = toxicity.score(docs, toxicity.learn(docs, labels.where(_remainder(3) != 1)))
    return scored.select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "terms"
    )


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return vectors.link_vectors(_table(spark, tables_dir, "embeddings"))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, in every order."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets: how many of each pattern, a digest of their places, and all spans."""
    found = credentials.scan(_table(spark, tables_dir, "documents"))
    matched = F.filter("secrets", lambda s: s["kind"].isin(*credentials.PATTERN_KINDS))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) AS bigint) AS n_{kind}") for kind in credentials.PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(matched), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
