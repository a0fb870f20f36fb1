"""Mixing the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litigia.llm.ranks import with_position

WORD = r"[^\x20\x09-\x0D]+"


def _text_key() -> Column:
    """What tells rows without doc_id apart: a digest of source and text; null for all others."""
    return F.when(F.col("doc_id").isNull(), F.sha2(F.to_json(F.struct("source", "text")), 256)).alias("text_key")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(source, source_size, target, source_start) for a stored table of (source, size, position).

    Sources in code-point order, null last, take the weights in turn. All
    words of the corpus are shared by weight; where a share exceeds `most`
    times its source, it stops there and the excess is shared anew among
    the others, until no share is too high.
    """
    sources = with_position(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("position").alias("source_start")),
        F.col("source").asc_nulls_last(),
        name="turn",
    )
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        capped = F.col("source_size") * most <= F.col("weight") * share
        row = sources.agg(
            F.count_if(capped),
            F.sum(F.when(capped, F.col("source_size") * most).otherwise(0)),
            F.sum(F.when(capped, 0).otherwise(F.col("weight"))),
        ).first()
        if row[0] == full or not row[2]:
            break
        full, share = row[0], (total - row[1]) / row[2]
    target = F.least(F.col("source_size") * float(most), F.col("weight") * share)
    return sources.select("source", "source_size", target.alias("target"), "source_start")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: (doc_id, text_key, source, size, source_size, target, copies).

    `size` counts the words of the whole text; `text_key` stands in for a
    missing doc_id. Every document of a source
    is expected target / source_size times; these expectations are summed
    along the source, from long to short documents, one random offset is
    added, and a document is taken once for every integer that its part of
    the sum crosses. Because neighbours in that order are about equally
    long, the words taken differ from the target by at most one of the
    source's longest documents. The same rows give the same mix on every
    run. A null text has size 0; documents without words are taken at the
    rate of their source; in an empty table nothing is taken; repeated rows
    count each.
    """
    sizes = with_position(
        docs.select("doc_id", _text_key(), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        F.col("source").asc_nulls_last(), F.desc("size"), F.xxhash64("doc_id"), "doc_id", "text_key",
    )
    sources = source_targets(sizes, weights, most)
    unit = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    before = (F.col("position") - F.col("source_start")) * rate + unit
    after = (F.col("position") - F.col("source_start") + 1) * rate + unit
    copies = F.least(F.floor(after) - F.floor(before), F.lit(most)).cast("long")
    mixed = sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    return mixed.select("doc_id", "text_key", "source", "size", "source_size", "target", copies.alias("copies"))


def take(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it; rows that share a doc_id as often as any of them.

    Rows without doc_id count as one if source and text are equal.
    """

    def repeated(key: str) -> DataFrame:
        copies = mix.where(F.col(key).isNotNull() & (F.col("copies") > 0)).groupBy(key).agg(F.max("copies").cast("int").alias("copies"))
        return copies.select(key, F.explode(F.array_repeat(key, F.col("copies"))).alias("copy")).select(key)

    named = docs.join(repeated("doc_id"), "doc_id").select(*docs.columns)
    unnamed = docs.where("doc_id IS NULL")
    if unnamed.isEmpty():
        return named
    rows = unnamed.select(_text_key(), F.struct(*docs.columns).alias("row"))
    return named.unionByName(rows.join(repeated("text_key"), "text_key").select("row.*"))
