"""Case counts kept current by what each month's scrapes change, so that reports need no recount.

The store remembers for every case the group it counts in: state, subject
and whether it is closed. A batch touches its own cases only: those that
left one group for another change the counts, and all others leave them as
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litigia.functions.text import case_key
from litigia.plans.upserts import scrapes_as_silver
from litigia.sources.layers import LayerStore
from litigia.sources.parts import PartedTable

CASES, CHANGES = "case_groups", "group_changes"
GROUP = ("estado", "assunto_especifico", "finalizado")
_AGE = ("extraido_em", "arquivo_origem", "linha_planilha")


def groups_by_month(scrapes: DataFrame) -> DataFrame:
    """The group in which the last scrape of every batch `mes` puts each case; null where silver drops that scrape.

    Groups are read from the texts before the cases are brought together, so
    that no text is shuffled.
    """
    keyed = scrapes.withColumn("case_key", case_key("numero_processo")).where("case_key IS NOT NULL")
    silver = scrapes_as_silver(keyed, ("case_key", "mes", *_AGE))
    grouped = silver.withColumn("grupo", F.when(F.col("empresa_polo_passivo_cnpj").isNotNull(), F.struct(*GROUP)))
    last = grouped.groupBy("case_key", "mes").agg(F.max(F.struct(*_AGE, "grupo")).alias("ultima"))
    return last.select("case_key", "mes", "ultima.*")


def newest_groups(cases: DataFrame) -> DataFrame:
    """The group of each case's newest scrape."""
    newest = cases.groupBy("case_key").agg(F.max(F.struct(*_AGE, "grupo")).alias("ultima"))
    return newest.select("case_key", "ultima.*")


def group_moves(before: DataFrame, fresh: DataFrame) -> DataFrame:
    """(mes, group, entradas, saidas): how many cases each batch moved into and out of each group.

    `before` holds the stored group of the cases. A scrape older than the one
    by which a case is known changes nothing.
    """
    known = before.withColumn("mes", F.lit(None).cast("date")).unionByName(fresh)
    case = Window.partitionBy("case_key").orderBy("mes")
    so_far = known.withColumn("agora", F.max(F.struct(*_AGE, "grupo")).over(case)["grupo"])
    moved = so_far.withColumn("antes", F.lag("agora").over(case)).where("mes IS NOT NULL AND NOT agora <=> antes")
    moves = F.array(
        F.struct(F.col("agora").alias("grupo"), F.lit(1).alias("entrada"), F.lit(0).alias("saida")),
        F.struct(F.col("antes").alias("grupo"), F.lit(0).alias("entrada"), F.lit(1).alias("saida")),
    )
    return (
        moved.select("mes", F.inline(moves)).where("grupo IS NOT NULL").select("mes", "grupo.*", "entrada", "saida")
        .groupBy("mes", *GROUP).agg(F.sum("entrada").alias("entradas"), F.sum("saida").alias("saidas"))
    )


class CaseCountStore:
    """Counts per group after every monthly batch, with the changes that led there.

    The counts (a row per batch and changed group) are written first; they
    take effect in the step that publishes the groups of the batch's cases.
    A run that stops before it leaves everything as it was, and the next one
    resumes after the last batch published.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = LayerStore(spark, root)
        self.cases = PartedTable(self.store, CASES, newest_groups)

    def changes(self) -> DataFrame:
        """(mes, group, entradas, saidas, casos) of every batch and group that it changed."""
        version = self.store.metadata(CASES)["changes"]
        return self.spark.read.parquet(f"{self.store.root}/{CHANGES}/{version}")

    def merge(self, scrapes: DataFrame) -> None:
        """Counts the raw scrapes of one or more batches, which `mes` names by the first day of their month.

        Batches up to the last one counted, and scrapes without a batch, are
        skipped. Scrapes that arrive after their month was counted belong
        to the next batch.
        """
        after, published = self.store.number(CASES), self.store.metadata(CASES)
        pending = scrapes.where(F.col("mes") > F.lit(published.get("last", "0001-01-01")).cast("date"))
        fresh = groups_by_month(pending).checkpoint()
        last = fresh.agg(F.max("mes")).first()[0]
        if last is None:
            return
        stored = self.cases.read() if after else newest_groups(fresh.limit(0))
        moves = group_moves(stored.join(fresh.select("case_key").distinct(), "case_key", "left_semi"), fresh)
        so_far = F.sum(F.col("entradas") - F.col("saidas")).over(Window.partitionBy(*GROUP).orderBy("mes"))
        if after:
            counted = self.changes()
            moves = moves.join(counted.groupBy(*GROUP).agg(F.max_by("casos", "mes").alias("antes")), list(GROUP), "left")
            so_far = so_far + F.coalesce("antes", F.lit(0))
        changed = moves.select("mes", *GROUP, "entradas", "saidas", so_far.alias("casos"))
        version = self.store.write(CHANGES, (counted.unionByName(changed) if after else changed).coalesce(1))
        self.cases.add(newest_groups(fresh), after, {"last": last.isoformat(), "changes": version})
