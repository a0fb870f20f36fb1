"""From raw documents to token ids: language, copies, near copies, mix and encoding, each stage stored.

Every stage takes (spark, docs, tables_dir), works on all that the stage
before it kept, and returns a DataFrame. All but the last return the
columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litigia.llm import byte_pairs, exact_copies, languages, mixing, near_copies
from litigia.session import ensure_checkpoint_dir, new_run_dir


#: The languages to train on, as `lang` names them; None for all that the labelled documents teach.
LANGUAGES = None


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents written mainly in one of LANGUAGES and labels those that have no `lang`."""
    return languages.keep_languages(docs, languages.learn(docs), LANGUAGES)


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources reach their target weights."""
    return mixing.take(docs, mixing.mix_sources(docs))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, source, ids, n_tokens, text): packed token ids, and the text that decoding them gives back."""
    encoded = byte_pairs.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), ("doc_id", "source"))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return encoded.select("doc_id", "source", "ids", n_tokens.alias("n_tokens"), F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", one_of_each_text),
    ("near deduplication", one_of_each_near_copy),
    ("source mixing", weighted_mix),
    ("byte-pair encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all stages over `documents`; each result is stored in the shared folder and read by the next stage."""
    if spark.sparkContext.getCheckpointDir() is None:
        ensure_checkpoint_dir(spark)
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
