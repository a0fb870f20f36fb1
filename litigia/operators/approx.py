"""Approximate answers with stated error bounds, and reproducible sampling.

Sketches keep the shuffle independent of the number of rows: each task
sends a fixed-size summary per group instead of its rows or its distinct
values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_defendants_by_state(gold: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct defendant roots per state from an HLL sketch.

    With lgConfigK = 16 the relative standard error is about 0.4 %, so 5 %
    is more than ten standard errors; below a few thousand distinct values
    the sketch is still in its exact list/set mode (26-bit coupons), so
    small counts come out exact. Duplicates and row order do not change
    the sketch.
    """
    return (
        gold.where(F.col("cnpj_base_passivo").isNotNull())
        .groupBy("estado")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("cnpj_base_passivo", lg_config_k)).cast("double").alias("raizes_aprox"))
    )


def approx_duration_quantiles_by_subject(gold: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of closed-case durations per subject.

    `percentile_approx` returns values of the data with a rank error of at
    most n / accuracy (0.01 % by default, against the 1 % allowed).
    """
    d = F.col("tempo_processo_dias")
    q = F.percentile_approx(d, [0.5, 0.9], accuracy)
    return (
        gold.where(F.col("finalizado") & d.isNotNull())
        .groupBy("assunto_especifico")
        .agg(F.count(d).alias("n"), q.alias("_q"))
        .select(
            "assunto_especifico",
            "n",
            F.col("_q")[0].cast("long").alias("p50_dias"),
            F.col("_q")[1].cast("long").alias("p90_dias"),
        )
    )


def approx_top_defendants(gold: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Defendant roots holding at least `share` of all gold rows, with counts at most `error` * N too high.

    One frequent-items sketch: every task sends at most a few thousand
    counters. A sketch with room for m counters overstates a count by at most
    3.5 * N / m, so m follows from `error`; since no count is understated,
    every root at or above `share` is found and none below `share - error`.
    """
    room = 1 << math.ceil(math.log2(3.5 / error))
    most = int(1 / (share - error)) + 1
    # the sketch fills three quarters of its room
    top = F.expr(f"approx_top_k(cnpj_base_passivo, {most + 1}, {room * 3 // 4})")
    found = gold.agg(top.alias("top"), F.count(F.lit(1)).alias("rows")).select(F.explode("top").alias("t"), "rows")
    return found.where(F.col("t.item").isNotNull() & (F.col("t.count") >= share * F.col("rows"))).select(
        F.col("t.item").alias("cnpj_base_passivo"), F.col("t.count").cast("double").alias("casos_aprox")
    )


def stratified_case_sample(
    gold: DataFrame,
    fraction: float = 0.01,
    seed: int = 42,
    row_id: tuple[str, ...] = ("arquivo_origem", "linha_planilha"),
) -> DataFrame:
    """A reproducible Bernoulli sample: each row kept with probability `fraction`, the same in every state.

    The draw is a seeded 64-bit hash of the row's scrape identity and of its
    number among the copies of that scrape, so rows are drawn independently
    and the result does not depend on partitioning, task order or retries.
    """
    columns = ("numero_processo", "estado", "assunto_especifico", "finalizado")
    copies = gold.groupBy(*row_id, *columns).agg(F.count(F.lit(1)).alias("copies"))

    def drawn(number: Column) -> Column:
        h = F.xxhash64(F.lit(seed), *[F.col(c) for c in row_id], number)
        return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53) < fraction

    return copies.select(*columns, F.explode(F.filter(F.sequence(F.lit(1), "copies"), drawn)).alias("copy")).drop("copy")
