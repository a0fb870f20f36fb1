"""Exact duplicates by progressive refinement: length, then a prefix hash, then a hash of the full text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 256
#: Bits of the filter that tells a scan which texts to read in full, and bits per row of it.
FILTER_BITS, WORD_BITS = 1 << 22, 63


def normalized(text: Column | str = "text") -> Column:
    """The text without white space; null as empty."""
    return F.coalesce(F.regexp_replace(text, WHITE_SPACE, ""), F.lit(""))


def _crowded(signatures: DataFrame) -> DataFrame:
    """A bit filter of the (length, prefix) groups with several rows: (slot, bits), a few MB at most."""
    groups = signatures.groupBy("length", "prefix").count().where("count > 1")
    bit = F.pmod(F.xxhash64("length", "prefix"), F.lit(FILTER_BITS))
    return (
        groups.select(F.floor(bit / WORD_BITS).alias("slot"), F.expr("1L").alias("one"), (bit % WORD_BITS).cast("int").alias("bit"))
        .groupBy("slot")
        .agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
    )


def find_copies(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, `keep` columns, keep_id, group_size) for every row; texts are equal when equal without white space.

    One scan takes the length of every text and a hash of its first
    characters. A second scan hashes the full content only of texts that
    share both with another; it knows them by a bit filter of fixed size
    that every task can hold, so no text is shuffled. A wrong bit only costs
    a needless hash. Of equal texts the one with the most characters stays,
    then the one with the smallest doc_id; one without doc_id only if none
    has any. A null text equals an empty one;
    repeated rows are copies of each other; an empty table gives no rows.
    """
    carried = [F.col(name).alias(f"carried_{name}") for name in keep]
    text = docs.select("doc_id", *carried, F.length(F.coalesce("text", F.lit(""))).alias("chars"), normalized().alias("content"))
    prefix = F.xxhash64(F.substring("content", 1, PREFIX_CHARS))
    carried = [f"carried_{name}" for name in keep]
    read = text.select("doc_id", *carried, "chars", "content", F.length("content").alias("length"), prefix.alias("prefix"))
    crowded = _crowded(read.select("length", "prefix"))
    bit = F.pmod(F.xxhash64("length", "prefix"), F.lit(FILTER_BITS))
    marked = read.withColumn("slot", F.floor(bit / WORD_BITS)).join(F.broadcast(crowded), "slot", "left")
    marked = marked.withColumn("bit", (bit % WORD_BITS).cast("int"))
    shared = F.expr("shiftright(bits, bit) & 1L = 1L")
    hashed = marked.select("doc_id", *carried, "chars", F.when(shared, F.sha2("content", 256)).alias("digest")).checkpoint()

    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), (-F.col("chars")).alias("rank"), F.col("doc_id").alias("id"))
    groups = (
        hashed.where("digest IS NOT NULL").groupBy("digest")
        .agg(F.min(order)["id"].alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
        .checkpoint()  # a stored side lets adaptive execution split the copies of a very common text in the join
    )
    # texts without a copy meet the join under keys of their own, not under one null
    key = F.coalesce("digest", F.col("doc_id").cast("string"))
    return hashed.select("doc_id", *carried, key.alias("digest")).join(groups, "digest", "left").select(
        "doc_id", *[F.col(f"carried_{name}").alias(name) for name in keep],
        F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")
    )


def _unnamed_texts(docs: DataFrame) -> DataFrame:
    """Of the rows without doc_id, one of each text that no row with a doc_id has."""
    digest = F.sha2(normalized(), 256).alias("digest")
    rows = docs.where("doc_id IS NULL").select(digest, F.struct(*docs.columns).alias("row"))
    longest = F.max_by("row", F.struct(F.length("row.text"), F.col("row.text")))
    single = rows.groupBy("digest").agg(F.coalesce(longest, F.first("row")).alias("row"))
    named = docs.where("doc_id IS NOT NULL").select(digest).distinct()
    return single.join(named, "digest", "left_anti").select("row.*")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay when one of each group of equal texts stays.

    doc_id names one document: a row that is there several times stays once.
    Rows without doc_id are told apart by their texts.
    """
    if not docs.where("doc_id IS NULL").isEmpty():
        return drop_copies(docs.where("doc_id IS NOT NULL")).unionByName(_unnamed_texts(docs))
    found = find_copies(docs)
    kept = docs.join(found.where("doc_id <> keep_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    stays = found.where("doc_id = keep_id AND group_size > 1")
    repeated = stays.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)
