"""Upserts of scraped case batches into a current table keyed by case number.

The store keeps, per case key, the silver columns of the latest scrape seen
so far (by extraido_em, then arquivo_origem, then linha_planilha). A latest
scrape that the bronze or silver rules reject is kept too, without a
defendant id, so an older scrape can never come back once a newer one was
seen. Merging is a max per key, hence idempotent and order-insensitive:
applying a batch twice, or in pieces, changes nothing.

A merge stores only the batch's own cases, as one more part of the table
(see `PartedTable`). The list of parts and the ids of the applied batches are
published in one atomic swap, so a restart skips exactly the batches already
committed. The status history of all cases is stored in the same way.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litigia import rules
from litigia.functions.times import utc_day
from litigia.operators import cases as C
from litigia.operators import history as H
from litigia.plans import medallion as M
from litigia.schemas import RAW_CASES, SILVER_COLUMNS
from litigia.sources.layers import LayerStore
from litigia.sources.parts import PartedTable

CURRENT, HISTORY = "current_cases", "status_history"
_AGE = ("extraido_em", "arquivo_origem", "linha_planilha")


def _newest_of_each(rows: DataFrame) -> DataFrame:
    """The newest stored row of every case key."""
    values = [c for c in rows.columns if c not in ("case_key", *_AGE)]
    newest = rows.groupBy("case_key").agg(F.max(F.struct(*_AGE, F.struct(*values).alias("values"))).alias("r"))
    return newest.select("case_key", *[f"r.{c}" for c in _AGE], "r.values.*")


def latest_as_silver(batch: DataFrame) -> DataFrame:
    """The latest scrape of every case with its silver columns; rejected ones have no defendant id."""
    latest = H.latest_rows(batch.select(*[f.name for f in RAW_CASES.fields]), count_versions=False)
    return scrapes_as_silver(latest.withColumnRenamed("_key", "case_key"), ("case_key", *_AGE))


def scrapes_as_silver(scrapes: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Raw scrapes with their silver columns and those to keep; rejected ones have no defendant id.

    The parties of a scrape without a filing date or outside the region are
    not parsed.
    """
    placed = C.with_state(scrapes)
    taken = F.col("data_distribuicao_raw").isNotNull() & F.col("estado").isin(list(rules.LEGAL_AMAZON_STATES))
    sides = {side: F.when(taken, F.col(side)) for side in ("polo_ativo", "polo_passivo")}
    numbered = placed.withColumns({**sides, "numero_processo": C.normalize_case_number("numero_processo")})
    return M.parse_silver(numbered, keep=keep)


class CaseUpsertStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = LayerStore(spark, root)
        self.table = PartedTable(self.store, CURRENT, _newest_of_each)

    def applied_batches(self) -> set[str]:
        """Ids of the batches already merged, as committed with the current table."""
        return set(self.store.metadata(CURRENT).get("batches", []))

    def merge(self, batch_rows: DataFrame, batch_id: str) -> bool:
        """Merge one batch of raw scrapes; returns False when the batch was already applied."""
        return bool(self.merge_all([(batch_id, batch_rows)]))

    def merge_all(self, batches: list[tuple[str, DataFrame]]) -> list[str]:
        """Merge several batches in one commit, as a run that catches up does; returns the ids not applied before."""
        after = self.store.number(CURRENT)
        applied = self.store.metadata(CURRENT).get("batches", [])
        pending = dict(batch for batch in batches if batch[0] not in applied)
        if not pending:
            return []
        rows = latest_as_silver(reduce(DataFrame.unionByName, pending.values()))
        self.table.add(rows, after, {"batches": [*applied, *pending]})
        return list(pending)

    def latest(self) -> DataFrame:
        """The latest scrape of every case, rejected ones included."""
        return self.table.read()

    def current_silver(self) -> DataFrame:
        """The silver row and extraido_em of every case whose latest scrape passes the bronze and silver rules."""
        return self.latest().where("empresa_polo_passivo_cnpj IS NOT NULL").select(*[n for n, _ in SILVER_COLUMNS], "extraido_em")


def _last_written(rows: DataFrame) -> DataFrame:
    """The versions of every case as the newest part with that case has them."""
    newest = F.max("parte").over(Window.partitionBy("numero_processo"))
    return rows.withColumn("newest", newest).where("parte = newest").drop("newest")


class StatusHistoryStore:
    """The dated versions of every case's status, kept current by batches of scrapes in any order."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = LayerStore(spark, root)
        self.table = PartedTable(self.store, HISTORY, _last_written)

    def merge(self, scrapes: DataFrame) -> None:
        """Writes the versions of the cases that the scrapes touch anew; all others stay as stored."""
        after = self.store.number(HISTORY)
        stored = self.table.read() if after else H.case_versions(scrapes.limit(0))
        self.table.add(H.renumber_touched(stored, scrapes).withColumn("parte", F.lit(after + 1)), after)

    def read(self) -> DataFrame:
        return self.table.read().select(*H.HISTORY_COLUMNS)


def monthly_batches(raw: DataFrame, months: int = 1) -> list[tuple[str, DataFrame]]:
    """Raw rows split by UTC calendar month of extraido_em, in time order; rows without one come first, together.

    With `months` a batch spans that many of the months that have rows.
    """
    found = raw.select(F.trunc(utc_day("extraido_em"), "month").alias("m")).distinct().collect()
    starts = sorted(r.m for r in found if r.m is not None)
    spans = [(starts[i], starts[min(i + months, len(starts)) - 1]) for i in range(0, len(starts), months)]
    batches = [(a.strftime("%Y-%m"), raw.where(_within(a, (b + dt.timedelta(days=32)).replace(day=1)))) for a, b in spans]
    undated = raw.where("extraido_em IS NULL")
    return [("undated", undated), *batches] if undated.limit(1).count() else batches


def _within(first: dt.date, end: dt.date) -> Column:
    """Rows scraped in [first, end) UTC, as a range of timestamps that the Parquet scan can skip row groups by."""
    start, stop = (F.lit(dt.datetime(d.year, d.month, 1, tzinfo=dt.timezone.utc)) for d in (first, end))
    return (F.col("extraido_em") >= start) & (F.col("extraido_em") < stop)
