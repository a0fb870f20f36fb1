"""What each of a row of quality filters removes, in every order they can be applied in.

How much a filter seems to remove depends on the filters before it. A
document's fate under every order follows from which filters it fails, so
documents are first counted by that set of failures. The orders are then
replayed on these few counts, as folds within Spark SQL.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The filters in the order of their bits in a set of failures.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits.

    A: fewer than 50 words. B: under 65% of its words are distinct. C: over
    5% of its characters are ASCII capitals. D: it holds any of `#$%&*|`.
    """
    # splitting at one plain sign needs no pattern
    spaced = reduce(lambda t, sign: F.replace(t, F.lit(sign), F.lit(" ")), "\t\n\v\f\r", text)
    words = F.array_remove(F.split(spaced, " ", -1), "")
    signs = F.regexp_replace(text, "[^A-Z#$%&*|]+", "")

    def judge(read: Column) -> Column:
        words, signs = F.size(read["words"]).cast("long"), F.length(read["signs"])
        capitals = F.length(F.regexp_replace(read["signs"], "[^A-Z]+", "")).cast("long")
        failed = (words < 50, F.size(F.array_distinct(read["words"])).cast("long") * 100 < words * 65, capitals * 100 > F.length(text).cast("long") * 5, signs > capitals)
        return sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failed)), F.lit(0))

    # a list of one, so that a text is read once
    return F.transform(F.array(F.struct(words.alias("words"), signs.alias("signs"))), judge)[0]


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, documents, good, toxic): how many documents of each source fail exactly these filters.

    To the failures of the text itself comes E: a smaller doc_id has the
    same text. Copies of a text fail the same other filters, so they are
    counted by text and source first; only then is the smallest doc_id of
    each text looked up among these counts. A very common text is thereby a
    few rows, not one task's load.

    `labels` says of some documents that they are good (quality 1) or toxic
    (1); if it names one several times, any such row counts. A null text is
    empty and a null source "". Repeated rows count each. Rows without
    doc_id come before and after none, so they neither fail E nor make
    others fail it.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("fails")
    )
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    cell = ("digest", "part", "fails", "good", "toxic")
    marked = read.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    rows = marked.groupBy("doc_id", *cell).agg(F.count("*").alias("n"))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))
    texts = rows.groupBy(*cell).agg(F.min(named).alias("first"), F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"))
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    alone = F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0)
    texts = texts.withColumn("least", least).select("part", "fails", "good", "toxic", "n", alone.alias("alone"))
    copied = F.struct((F.col("fails") + (1 << 4)).alias("fails"), (F.col("n") - F.col("alone")).alias("n"))
    split = F.explode(F.array(F.struct("fails", F.col("alone").alias("n")), copied)).alias("cell")
    return texts.select("part", "good", "toxic", split).where("cell.n > 0").groupBy("part", "cell.fails").agg(
        F.sum("cell.n").alias("documents"), F.sum(F.col("cell.n") * F.col("good")).alias("good"), F.sum(F.col("cell.n") * F.col("toxic")).alias("toxic")
    )


def replay(fails: Column, documents: Column, good: Column, toxic: Column, order: Column) -> Column:
    """What every step of one order of filters (an array of bits) does to documents with the same failures."""
    step_type = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"
    start = F.struct(F.lit(0).alias("passed"), F.array().cast(f"array<{step_type}>").alias("steps"))

    def apply(state: Column, bit: Column) -> Column:
        there, failing = fails.bitwiseAND(state["passed"]) == 0, fails.bitwiseAND(bit) != 0
        conditions = {
            "kept": (there & ~failing, documents), "removed": (there & failing, documents), "redundant": (~there & failing, documents),
            "unique_fails": (fails == bit, documents), "good_lost": (there & failing, good), "toxic_lost": (there & failing, toxic),
        }
        step = F.struct(*[F.when(holds, weight).otherwise(F.lit(0).cast("long")).alias(name) for name, (holds, weight) in conditions.items()])
        return F.struct(state["passed"].bitwiseOR(bit).alias("passed"), F.concat(state["steps"], F.array(step)).alias("steps"))

    return F.aggregate(order, start, apply)["steps"]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).

    One row for every source, order of the five filters and step, zeros
    included. Counts are documents: `kept` after the step, `removed` by it,
    `redundant` where an earlier filter had already removed what it fails,
    `unique_fails` where it alone fails. `shapley` adds up what the step's
    filter removes over all orders: its share of the blame, free of any
    order. See `count_failures` for the filters and odd rows; an empty table
    gives no rows.
    """
    orders = [list(order) for order in permutations(range(len(FILTERS)))]
    names, bits = F.lit(["".join(FILTERS[i] for i in order) for order in orders]), F.lit([[1 << i for i in order] for order in orders])
    cells = count_failures(docs, labels).checkpoint()
    steps = F.flatten(F.transform(bits, lambda order: replay(F.col("fails"), F.col("documents"), F.col("good"), F.col("toxic"), order)))
    summed = cells.select("part", F.posexplode(steps).alias("place", "of")).groupBy("part", "place").agg(*[F.sum(f"of.{name}").alias(name) for name in COUNTS])
    placed = summed.select(
        "part", F.get(names, F.floor(F.col("place") / len(FILTERS)).cast("int")).alias("filter_order"),
        (F.col("place") % len(FILTERS) + 1).cast("int").alias("step"), *COUNTS,
    )
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return placed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
