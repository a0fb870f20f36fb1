"""Near-duplicate embeddings: exact threshold pairs by a dual traversal of a cover tree.

The unit vectors of a label form a tree of nested balls. A ball with too many
vectors is divided among centres chosen from them, each vector going to the
nearest one, until every ball fits into one task. Then the tree is walked
in pairs of balls from the root: a pair is dropped, with all below it, when
its centres are farther apart than both radii and the threshold. Only what
is left is brought together and compared exactly.

Equal vectors are one vector with several copies, so a large group of copies
costs no more than a single row. Tasks return link counts and one edge per
linked vector, never the pairs themselves.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litigia.llm.components import connected_components
from litigia.plans.medallion import broadcast_if_bounded

#: Vectors of a ball, about, and at most twice as many. Bounds the memory of a task.
BALL_ROWS = 2048
#: Smaller balls that a ball is divided into at once, at most, and vectors dealt to them by one task, about.
MOST_CENTRES, DEALT_ROWS = 64, 8192
#: Rows of a ball that are multiplied with another ball at once.
ROWS_AT_ONCE = 512
#: Counted facts about labels or balls go to every task if there are at most so many; they are a few dozen bytes each.
SHARED_ROWS = 100_000
_ROUNDING = 1e-6


def _matrix(table: pa.Table, name: str = "unit") -> np.ndarray:
    return np.asarray(table.column(name).combine_chunks().flatten(), np.float64).reshape(table.num_rows, -1)


def close_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (i, j) of all pairs of unit vectors a[i], b[j] with at least that cosine."""
    likely = [np.nonzero(a[k : k + ROWS_AT_ONCE] @ b.T >= cosine - _ROUNDING) for k in range(0, len(a), ROWS_AT_ONCE)]
    i = np.concatenate([rows + k * ROWS_AT_ONCE for k, (rows, _) in enumerate(likely)] or [np.empty(0, np.int64)])
    j = np.concatenate([rows for _, rows in likely] or [np.empty(0, np.int64)])
    steps = range(0, len(i), 1 << 16)
    # a matrix product may round in another order than a single one, which decides
    found = [np.einsum("ij,ij->i", a[i[k : k + (1 << 16)]], b[j[k : k + (1 << 16)]]) for k in steps]
    close = np.concatenate([*found, np.empty(0)]) >= cosine
    return i[close], j[close]


def _smallest_reachable(i: np.ndarray, j: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each row the smallest name it reaches through the links (i, j)."""
    least = names.copy()
    while True:
        new = least.copy()
        np.minimum.at(new, i, least[j])
        np.minimum.at(new, j, least[i])
        if (new == least).all():
            return least
        least = new


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit): one usable vector per id, at length one; the label holds the number of components too."""
    values = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", F.struct("label", F.size("embedding").alias("components")).alias("label"), values.alias("unit")).where(
        "vec_id IS NOT NULL AND label.label IS NOT NULL AND size(unit) > 0"
        " AND forall(unit, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(unit, x -> x <> 0)"
    )
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "unit")).alias("row")).select("vec_id", "row.*")

    def divided(by: Column) -> Column:
        # the divisor stands in a list of one, so that it is not computed anew for every component
        return F.transform(F.array(by), lambda by: F.transform("unit", lambda x: x / by))[0]

    scaled = rows.withColumn("unit", divided(F.array_max(F.transform("unit", lambda x: F.abs(x)))))
    return scaled.withColumn("unit", divided(F.sqrt(F.aggregate("unit", F.lit(0.0), lambda total, x: total + x * x))))


def _divide(balls: DataFrame, level: int) -> DataFrame | None:
    """The vectors with every ball that is too large divided once more; None if there is none."""
    sizes = balls.groupBy("ball").agg(F.count("*").alias("n"), F.min("point").alias("first")).where(F.col("n") > 2 * BALL_ROWS).checkpoint()
    if sizes.isEmpty():
        return None
    sizes = broadcast_if_bounded(sizes, SHARED_ROWS)
    large = balls.join(sizes, "ball")
    wanted = F.least(F.ceil(F.col("n") / BALL_ROWS), F.lit(MOST_CENTRES))
    is_centre = (F.pmod(F.xxhash64("point", F.lit(level)), F.col("n")) < wanted) | (F.col("point") == F.col("first"))
    parts = F.ceil(F.col("n") / DEALT_ROWS)
    centres = large.where(is_centre).select(
        F.col("ball").alias("ball"), F.col("point").alias("centre"), F.col("unit").alias("unit"), F.explode(F.sequence(F.lit(1), parts)).alias("part")
    )
    rows = large.withColumn("part", F.pmod(F.xxhash64("point"), parts) + 1).select("part", *balls.columns)

    columns = balls.columns

    def deal(some: pa.Table, centres: pa.Table) -> pa.Table:
        if not some.num_rows:  # centres may be sent to parts that hold no vector
            return some.drop_columns(["part"])
        alike = _matrix(some) @ _matrix(centres).T
        nearest = alike.argmax(axis=1)
        apart = np.sqrt(np.maximum(0, 2 - 2 * alike[np.arange(len(alike)), nearest]))
        new = {"parent": some.column("ball"), "ball": centres.column("centre").take(pa.array(nearest)), "apart": pa.array(apart)}
        return pa.table({name: new.get(name, some.column(name)) for name in columns})

    divided = rows.groupBy("ball", "part").cogroup(centres.groupBy("ball", "part")).applyInArrow(deal, balls.schema)
    others = balls.join(sizes, "ball", "left_anti").withColumn("parent", F.col("ball"))
    return divided.unionByName(others.select(*balls.columns)).checkpoint()


def near_balls(points: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """Deals (point, label, copies, unit) into balls and returns them with the pairs (a, b) of balls that may hold links."""
    root = F.min("point").alias("ball")
    roots = points.groupBy("label").agg(root).checkpoint()
    columns = ("point", "copies", "unit", "parent", "ball", "apart")
    balls = points.join(broadcast_if_bounded(roots, SHARED_ROWS), "label").withColumn("parent", F.col("ball")).withColumn("apart", F.lit(0.0)).select(*columns).checkpoint()
    pairs = roots.select(F.col("ball").alias("a"), F.col("ball").alias("b"))
    threshold, level = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + _ROUNDING, 0
    while (divided := _divide(balls, level)) is not None:
        balls, level = divided, level + 1
        centre = F.max(F.when(F.col("point") == F.col("ball"), F.col("unit")))
        made = balls.groupBy("parent", "ball").agg(F.max("apart").alias("reach"), centre.alias("centre")).checkpoint()
        a, b = (made.select(*[F.col(name).alias(f"{name}_{side}") for name in made.columns]) for side in "ab")
        alike = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
        gap = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * alike))
        near = (F.col("ball_a") == F.col("ball_b")) | (gap <= F.col("reach_a") + F.col("reach_b") + threshold)
        walked = pairs.join(a, F.col("a") == F.col("parent_a")).join(b, F.col("b") == F.col("parent_b"))
        once = (F.col("a") != F.col("b")) | (F.col("ball_a") <= F.col("ball_b"))
        pairs = walked.where(once & near).select(F.col("ball_a").alias("a"), F.col("ball_b").alias("b")).checkpoint()
    return balls, pairs


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Two vectors link when their labels are equal and not null, they have as
    many components, and their cosine in double precision is at least
    `cosine`. Vectors that are null, empty or zero, or hold null or
    non-finite components, link with nothing. `component_id` is the
    smallest vec_id reachable by links and is kept. Rows that share a
    vec_id are one vector, the one with the smallest label and components,
    and get the same result. A row without vec_id links with nothing, has no
    component and is not kept. An empty table gives no rows.
    """
    usable = _usable(vectors).checkpoint()
    points = usable.groupBy("label", "unit").agg(F.min("vec_id").alias("point"), F.count("*").alias("copies")).checkpoint()
    balls, pairs = near_balls(points, cosine)

    def compare(table: pa.Table) -> pa.Table:
        names, copies, ball = (np.asarray(table.column(name), np.int64) for name in ("point", "copies", "ball"))
        unit, a, b = _matrix(table), table.column("a")[0].as_py(), table.column("b")[0].as_py()
        left, right = np.flatnonzero(ball == a), np.flatnonzero(ball == b)
        i, j = close_pairs(unit[left], unit[right], cosine)
        i, j = left[i], right[j]
        if a == b:
            i, j = i[i < j], j[i < j]
        links = reduce(np.add, (np.bincount(x, copies[y], len(names)) for x, y in ((i, j), (j, i)))).astype(np.int64)
        linked = links > 0
        near = _smallest_reachable(i, j, names)
        return pa.table({"point": names[linked], "links": links[linked], "near": near[linked]})

    sides = F.explode(F.array_distinct(F.array("a", "b"))).alias("ball")
    dealt = pairs.select("a", "b", sides).join(balls.select("point", "copies", "unit", "ball"), "ball")
    found = dealt.groupBy("a", "b").applyInArrow(compare, "point long, links long, near long").checkpoint()
    counts = found.groupBy("point").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("point").alias("a"), F.col("near").alias("b"))).withColumnRenamed("id", "point")
    results = points.join(counts, "point", "left").join(parts, "point", "left").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "point").alias("component")
    )
    linked = usable.join(results, ["label", "unit"]).select("vec_id", "links", "component")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
