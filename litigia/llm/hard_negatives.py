"""Hard negatives for contrastive training: for an anchor and a positive, the rows of other labels that score nearly as high.

Scores are inner products of whole-number vectors, so they are exact and
ties are real ties. Anchors and candidates are dealt into tiles of bounded
size, one task each, whose products are computed by Strassen's recursion.
Two passes over the tiles are needed, because which negatives count depends
on the positive's score: the first finds the best positives, the second the
best negatives inside each positive's window. A tile returns only its best
few rows for each anchor; the best of all tiles are the best of these.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows of a tile on either side, about, and anchors multiplied at once. They bound the memory of a task.
TILE_ROWS, ANCHORS_AT_ONCE = 4096, 256
#: Below this many rows, columns or components a product is computed directly.
LEAF = 16
#: Squared lengths stay below this, so that a hundred times a score fits into 64 bits.
LONGEST = float(1 << 55)
_NONE = np.iinfo(np.int64).min


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A small product; in floating point, which is faster, where all its sums are whole numbers that it holds exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    if largest * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices of any shape, with seven half-size products a level.

    Odd sides are padded with a zero row or column. Sums that pass 64 bits
    wrap around and back again, so every entry that fits is exact.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _leaf_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.zeros((2 * m, 2 * n), np.int64)
    top, low = out[:m], out[m:]
    # each product with the quarters of the result that it is added to or taken from
    for left, right, plus, minus in (
        (a11 + a22, b11 + b22, (top[:, :n], low[:, n:]), ()),
        (a21 + a22, b11, (low[:, :n],), (low[:, n:],)),
        (a11, b12 - b22, (top[:, n:], low[:, n:]), ()),
        (a22, b21 - b11, (top[:, :n], low[:, :n]), ()),
        (a11 + a12, b22, (top[:, n:],), (top[:, :n],)),
        (a21 - a11, b11 + b12, (low[:, n:],), ()),
        (a12 - a22, b21 + b22, (top[:, :n],), ()),
    ):
        product = strassen(left, right)
        for quarter in plus:
            quarter += product
        for quarter in minus:
            quarter -= product
    return out[:rows, :columns]


def best(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the highest `most` entries of each row, the first column first among equals; overwrites them."""
    every, found = np.arange(len(scores)), []
    for _ in range(min(most, scores.shape[1])):
        column = scores.argmax(axis=1)
        score = scores[every, column]
        scores[every, column] = _NONE
        found.append((every[score > _NONE], column[score > _NONE], score[score > _NONE]))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (every[:0],) * 3


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector): usable rows with each component x as floor(scale * x).

    Rows take no part whose id, label or vector is null, whose vector is
    empty or holds null or non-finite components, or is so long that scores
    would not fit into 64 bits. Rows that share a vec_id count once: the one
    with the smallest label and vector.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * float(scale))
    length = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    rows = vectors.select("vec_id", "label", scaled.alias("scaled")).where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND size(scaled) > 0 AND forall(scaled, x -> x IS NOT NULL AND NOT isnan(x))"
    )
    rows = rows.where(length < LONGEST).select("vec_id", F.struct("label", F.transform("scaled", lambda x: F.floor(x)).alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")


def _matrix(table: pa.Table) -> np.ndarray:
    return np.asarray(table.column("vector").combine_chunks().flatten(), np.int64).reshape(table.num_rows, -1)


def _over_tiles(anchors: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Runs `search` on every tile of anchors and candidates; either side comes sorted by vec_id.

    An anchor is sent once to each block of candidates and a candidate once
    to each block of anchors. Only vectors of the same size meet.
    """
    anchor_blocks, row_blocks = (max(1, -(-side.count() // TILE_ROWS)) for side in (anchors, rows))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own)
        # renamed to itself, a column of one side is not taken for that of the other
        return side.select(*[F.col(name).alias(name) for name in side.columns], F.size("vector").alias("components"), block, copies)

    key = ("components", "anchor_block", "row_block")
    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(*key)
    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*key)

    nothing = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def run(some: pa.Table, others: pa.Table) -> pa.Table:
        if not some.num_rows or not others.num_rows:
            return nothing
        return search(some.sort_by("vec_id"), others.sort_by("vec_id"))

    return left.cogroup(right).applyInArrow(run, schema)


def _ranked(rows: DataFrame, per: tuple[str, ...], score: str, name: str, most: int) -> DataFrame:
    """The best `most` rows of each group, numbered from 1: higher scores first, then smaller ids."""
    place = F.row_number().over(Window.partitionBy(*per).orderBy(F.desc(score), name))
    return rows.withColumn("rank", place).where(F.col("rank") <= most)


def best_positives(anchors: DataFrame, rows: DataFrame, most: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score): for every anchor its best other rows of the same label."""

    def search(some: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        a, b = _matrix(some), _matrix(others)
        names, other_names = np.asarray(some.column("vec_id")), np.asarray(others.column("vec_id"))
        labels, other_labels = np.array(some.column("label").to_pylist()), np.array(others.column("label").to_pylist())
        for label in np.unique(labels):
            same, columns = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)
            for first in range(0, len(same) if len(columns) else 0, ANCHORS_AT_ONCE):
                chosen = same[first : first + ANCHORS_AT_ONCE]
                scores = strassen(a[chosen], b[columns].T)
                scores[names[chosen][:, None] == other_names[columns]] = _NONE
                i, j, score = best(scores, most)
                found.append((names[chosen[i]], other_names[columns[j]], score))
        parts = [np.concatenate(part) for part in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), parts)))

    found = _over_tiles(anchors, rows, search, "anchor_id long, positive_id long, positive_score long")
    return _ranked(found, ("anchor_id",), "positive_score", "positive_id", most).drop("rank")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for (vec_id, label, embedding).

    Each row that `is_anchor` chooses by its vec_id is scored against all
    rows. Its positives are its best other rows of the same label. For each
    of them the best rows of other labels are returned whose score lies
    within `window`, in percent of the positive's score: hard, but not so
    close that they may be positives without a label. Equal scores go by the
    smaller vec_id. Anchors without a positive, and positives whose window
    is empty, give no rows; an empty table gives none. See `whole_numbers`
    for the rows that take no part.
    """
    rows = whole_numbers(vectors).checkpoint()
    anchors = rows.where(is_anchor)
    pairs = best_positives(anchors, rows, positives).checkpoint()
    listed = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = anchors.join(listed.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    lowest, highest = window

    def search(some: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        a, b = _matrix(some), _matrix(others)
        names, other_names = np.asarray(some.column("vec_id")), np.asarray(others.column("vec_id"))
        labels, other_labels = np.array(some.column("label").to_pylist()), np.array(others.column("label").to_pylist())
        listed = some.column("positives").to_pylist()
        for first in range(0, len(a), ANCHORS_AT_ONCE):
            some_rows = slice(first, first + ANCHORS_AT_ONCE)
            scores = strassen(a[some_rows], b.T)
            scores[labels[some_rows][:, None] == other_labels] = _NONE
            for number in range(positives):
                at = np.array([i for i, pairs in enumerate(listed[some_rows]) if number < len(pairs)], np.int64)
                pairs = [listed[first + i][number] for i in at]
                positive, reached = (np.array([pair[k] for pair in pairs], np.int64) for k in ("positive_id", "positive_score"))
                least, greatest = -(-lowest * reached // 100), highest * reached // 100
                within = scores[at]
                within[(within < least[:, None]) | (within > greatest[:, None])] = _NONE
                i, j, score = best(within, negatives)
                found.append((names[first + at[i]], positive[i], other_names[j], reached[i], score))
        parts = [np.concatenate(part) for part in zip(*found)] or [np.empty(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), parts)))

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _ranked(_over_tiles(paired, rows, search, schema), ("anchor_id", "positive_id"), "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
