"""Structured Streaming jobs over newly scraped case rows.

The source is a folder where scraped rows land as Parquet files. Every job
keeps its progress and state in a checkpoint folder, so stopping it and
starting it again with the same folders resumes where it stopped, without
loss and without duplicates:

* Row sinks (bronze, the medallion layers) are Parquet file sinks or
  per-batch folders; a re-run batch overwrites its own folder.
* Aggregating jobs run in update mode and keep a table with one row per key
  (`KeyedTable`). Values only move one way (counts grow, "latest" gets later,
  "first" gets earlier), so a key's current row is the extreme of all that
  were written for it.
* Daily volumes keep the scrapes themselves, sorted into months, and count
  again the days that a batch touches, so no row can come too late.

State stores hold one entry per key (scrape, case, root); the recommended
provider is RocksDB, which keeps large state on local disk of each executor
and snapshots it to the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from litigia.functions.text import case_key, cnpj_root
from litigia.functions.times import DAY_MICROS, day_start, utc_day
from litigia.operators import cases as C
from litigia.operators import lifecycle as L
from litigia.operators import registry as R
from litigia.plans import medallion as M
from litigia.schemas import BRONZE, RAW_CASES, SILVER_COLUMNS, enrichment_columns
from litigia.sources.layers import SharedFiles
from litigia.streaming.tables import KeyedTable

SCRAPE_KEY = ["arquivo_origem", "linha_planilha"]


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    output: str
    checkpoint: str


def raw_case_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Scraped case rows arriving as Parquet files in `source_dir`, with the raw schema."""
    reader = spark.readStream.schema(RAW_CASES).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def _keep(changes: DataFrame, table: KeyedTable, paths: StreamPaths, available_now: bool, wait: bool) -> StreamingQuery:
    """Runs an aggregation in update mode into a table with one row per key."""
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).foreachBatch(table.write)
    return _run(_trigger(writer, available_now).start(), wait)


# Bronze ------------------------------------------------------------------------------


def bronze_stream(stream: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """Bronze rules applied row by row, each scrape kept once however often it arrives.

    By default every scrape key stays in state, so a repeat is dropped however
    late it comes. With `dedup_horizon` (for example "90 days") keys expire
    once the event-time watermark has moved that far past them, which bounds
    the state when repeats are known to arrive within that horizon; rows
    older than the watermark are then dropped as late.
    """
    bronze = M.build_bronze(stream)
    if dedup_horizon is None:
        return bronze.dropDuplicates(SCRAPE_KEY)
    return bronze.withWatermark("extraido_em", dedup_horizon).dropDuplicatesWithinWatermark(SCRAPE_KEY)


def start_bronze_ingest(
    stream: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
    wait: bool = True,
    dedup_horizon: str | None = None,
) -> StreamingQuery:
    """Append new bronze rows to a Parquet table exactly once per scrape."""
    writer = (
        bronze_stream(stream, dedup_horizon)
        .writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    return _run(_trigger(writer, available_now).start(), wait)


def read_bronze_ingest(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(BRONZE).parquet(paths.output)


# Running counts per state ----------------------------------------------------------------


def _state_counts(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("estado").agg(F.max("total").alias("total"))

    return KeyedTable(spark, paths.output, "estado string, total long", merge)


def start_cases_by_state(stream: DataFrame, paths: StreamPaths, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Running count of distinct bronze scrapes per state."""
    counts = bronze_stream(stream).groupBy("estado").agg(F.count(F.lit(1)).alias("total"))
    return _keep(counts, _state_counts(stream.sparkSession, paths), paths, available_now, wait)


def read_cases_by_state(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _state_counts(spark, paths).read()


# Latest status per case --------------------------------------------------------------------


def _latest_scrapes(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    schema = "numero_processo string, r struct<extraido_em:timestamp,arquivo_origem:string,linha_planilha:long,status_raw:string>"

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("numero_processo").agg(F.max("r").alias("r"))

    return KeyedTable(spark, paths.output, schema, merge)


def start_latest_status(stream: DataFrame, paths: StreamPaths, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Each case's latest scrape (by extraido_em, then arquivo_origem, linha_planilha), late rows included."""
    latest = (
        stream.withColumn("numero_processo", case_key("numero_processo"))
        .where(F.col("numero_processo").isNotNull())
        .groupBy("numero_processo")
        .agg(F.max(F.struct("extraido_em", "arquivo_origem", "linha_planilha", "status_raw")).alias("r"))
    )
    return _keep(latest, _latest_scrapes(stream.sparkSession, paths), paths, available_now, wait)


def read_latest_status(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _latest_scrapes(spark, paths).read().select(
        "numero_processo",
        F.col("r.extraido_em").alias("extraido_em"),
        F.col("r.status_raw").alias("status_raw"),
        C.flag_closed("r.status_raw").alias("finalizado"),
    )


# Daily scrape volume by event time ---------------------------------------------------------------

_SCRAPE_DAYS = "arquivo_origem string, linha_planilha long, caso string, dia date, extraido_em timestamp, mes string"
_VOLUMES = "dia date, linhas long, casos long, newest long, final boolean"


def _volumes(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    """The volume of every day as each batch left it: a newer row of a day has seen later or corrected scrapes."""

    def merge(rows: DataFrame) -> DataFrame:
        # counts only grow, and a final day stays final
        return rows.groupBy("dia").agg(*[F.max(name).alias(name) for name in ("linhas", "casos", "newest", "final")])

    return KeyedTable(spark, f"{paths.output}/days", _VOLUMES, merge)


def start_scrape_volume(
    stream: DataFrame,
    paths: StreamPaths,
    lateness_days: int = 30,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Distinct scrapes and cases per UTC day of extraction, late rows included.

    A day is final once an event `lateness_days` past its end has been seen.
    Each micro-batch stores its scrapes by month, counts again only the days
    it holds rows of, and publishes the days that have become final, and
    final days that a still later row corrects (`read_final_volumes`).
    `read_scrape_volume` gives every day as it stands, open ones included.
    Rows without a time of extraction belong to no day.
    """
    slack = lateness_days * DAY_MICROS
    spark = stream.sparkSession
    scrapes = KeyedTable(spark, f"{paths.output}/scrapes", _SCRAPE_DAYS, lambda rows: rows.distinct(), partition_by=("mes",))
    volumes = _volumes(spark, paths)

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where("extraido_em IS NOT NULL").withColumn("dia", utc_day("extraido_em"))
        rows = dated.select(
            *SCRAPE_KEY, case_key("numero_processo").alias("caso"), "dia", "extraido_em", F.trunc("dia", "month").cast("string").alias("mes")
        )
        # one value per calendar day, which lets the scan skip the other months
        touched = rows.select("mes", "dia").distinct().collect()
        months, days = {row.mes for row in touched}, {row.dia for row in touched}
        scrapes.write(rows, batch_id)
        counted = (
            scrapes.up_to(batch_id, batch.sparkSession).where(F.col("mes").isin(months) & F.col("dia").isin(days))
            .groupBy("dia")
            .agg(
                F.count_distinct(*SCRAPE_KEY).alias("linhas"),
                F.count_distinct("caso").alias("casos"),
                F.max(F.unix_micros("extraido_em")).alias("newest"),
            )
        )
        before = volumes.merge(volumes.up_to(batch_id - 1, batch.sparkSession))
        now = F.coalesce("now", F.struct("linhas", "casos", "newest"))
        changed = F.col("now").isNotNull() & ~F.struct("linhas", "casos").eqNullSafe(F.struct("now.linhas", "now.casos"))
        days_now = (
            before.join(counted.select("dia", F.struct("linhas", "casos", "newest").alias("now")), "dia", "full")
            .select("dia", now.alias("now"), F.coalesce("final", F.lit(False)).alias("was_final"), changed.alias("changed"))
            .checkpoint()
        )
        newest = days_now.agg(F.max("now.newest")).first()[0]
        final = (F.unix_date("dia") + 1) * F.lit(DAY_MICROS) + slack <= F.lit(newest).cast("long")
        days_now = days_now.select("dia", "now.*", F.coalesce(final, F.lit(False)).alias("final"), "was_final", "changed")
        published = days_now.where("final AND (changed OR NOT was_final)").select("dia", "linhas", "casos")
        if not published.isEmpty():
            published.coalesce(1).write.mode("overwrite").parquet(f"{paths.output}/final/batch={batch_id}")
        moved = days_now.where("changed OR final <> was_final").select("dia", "linhas", "casos", "newest", "final")
        volumes.write(moved.coalesce(1), batch_id)

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    return _run(_trigger(writer, available_now).start(), wait)


def _as_windows(volumes: DataFrame, *more: str) -> DataFrame:
    return volumes.select(day_start("dia").alias("inicio"), day_start(F.date_add("dia", 1)).alias("fim"), "linhas", "casos", *more)


def read_scrape_volume(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every day as it stands now; days still open are provisional."""
    return _as_windows(_volumes(spark, paths).read())


def read_final_volumes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each day as published when it became final, and once more for every later correction, with the batch."""
    schema, folder = "dia date, linhas long, casos long, batch long", f"{paths.output}/final"
    any_final = SharedFiles(spark, folder).names(folder)
    published = spark.read.schema(schema).parquet(folder) if any_final else spark.createDataFrame([], schema)
    return _as_windows(published, "batch")


# First appearance of each defendant root -----------------------------------------------------------


def _first_scrapes(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    schema = (
        "cnpj_base string, r struct<extraido_em:timestamp,arquivo_origem:string,linha_planilha:long,"
        "numero_processo:string,estado:string>"
    )

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("cnpj_base").agg(F.min("r").alias("r"))

    return KeyedTable(spark, paths.output, schema, merge)


def start_new_defendant_alerts(stream: DataFrame, paths: StreamPaths, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """First scrape (by event time) of each defendant root among rows that silver keeps."""
    silver = M.build_silver(M.build_bronze(stream), keep=("arquivo_origem", "linha_planilha", "extraido_em"))
    first = (
        silver.withColumn("cnpj_base", cnpj_root("empresa_polo_passivo_cnpj"))
        .groupBy("cnpj_base")
        .agg(F.min(F.struct("extraido_em", "arquivo_origem", "linha_planilha", "numero_processo", "estado")).alias("r"))
    )
    return _keep(first, _first_scrapes(stream.sparkSession, paths), paths, available_now, wait)


def read_new_defendant_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _first_scrapes(spark, paths).read().select(
        "cnpj_base",
        F.col("r.extraido_em").alias("primeira_extracao"),
        F.col("r.numero_processo").alias("numero_processo"),
        F.col("r.estado").alias("estado"),
    )


# Runs of lawsuits against each company ------------------------------------------------------------


def _filings(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    schema = "cnpj_base string, numero_processo string, data_distribuicao date"
    return KeyedTable(spark, f"{paths.output}/filings", schema, lambda rows: rows.distinct())


def _runs(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    """All runs of a company in one row, with the batch that found them; the latest batch counts."""
    schema = "cnpj_base string, lote long, runs array<struct<inicio:date,fim:date,processos:long>>"

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("cnpj_base").agg(F.max("lote").alias("lote"), F.max_by("runs", "lote").alias("runs"))

    return KeyedTable(spark, f"{paths.output}/runs", schema, merge)


def start_filing_bursts(stream: DataFrame, paths: StreamPaths, gap_days: int = 30, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Keeps each company's runs of lawsuits filed at most `gap_days` apart.

    A batch finds the runs of the companies it names anew, from all their
    filings, so a late row extends a run or joins two whenever it comes.
    """
    spark = stream.sparkSession
    filings, runs = _filings(spark, paths), _runs(spark, paths)

    def write(batch: DataFrame, batch_id: int) -> None:
        silver = M.build_silver(M.build_bronze(batch), keep=("data_distribuicao_raw",))
        new = silver.select(
            cnpj_root("empresa_polo_passivo_cnpj").alias("cnpj_base"), "numero_processo", C.parse_filing_date("data_distribuicao_raw").alias("data_distribuicao")
        )
        new = new.where("numero_processo IS NOT NULL AND data_distribuicao IS NOT NULL").distinct().checkpoint()
        filings.write(new, batch_id)
        touched = filings.up_to(batch_id, batch.sparkSession).join(new.select("cnpj_base").distinct(), "cnpj_base", "left_semi").distinct()
        found = L.filing_runs(touched, gap_days).groupBy("cnpj_base").agg(F.sort_array(F.collect_list(F.struct("inicio", "fim", "processos"))).alias("runs"))
        runs.write(found.select("cnpj_base", F.lit(batch_id).cast("long").alias("lote"), "runs"), batch_id)

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    return _run(_trigger(writer, available_now).start(), wait)


def read_filing_bursts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _runs(spark, paths).read().select("cnpj_base", F.inline("runs"))


# Continuous medallion ------------------------------------------------------------------------------


def registry_profiles(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """Profiles of every registry root: the same profile a litigating root gets, for any root that may appear."""
    roots = companies.select(R.registry_root("cnpj_base").alias("cnpj_base")).distinct()
    return R.company_profiles(roots, companies, establishments)


def start_medallion(
    stream: DataFrame,
    profiles: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
    wait: bool = True,
    broadcast_max_rows: int = M.PROFILE_BROADCAST_MAX_ROWS,
) -> StreamingQuery:
    """Bronze, silver and gold written per micro-batch, each scrape once, joined to static registry profiles.

    `profiles` should be materialized (checkpointed or stored) by the caller.
    Silver is parsed once per batch: gold reads it back as stored, with the
    profiles of the batch's own roots, broadcast when they are few. Gold runs
    in the caller's session, where adaptive execution (switched off inside
    micro-batches) splits a hot root in the join of a batch with many roots.
    """
    lineage = ("arquivo_origem", "linha_planilha")
    spark = profiles.sparkSession
    bronze = bronze_stream(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        folders = {layer: f"{paths.output}/{layer}/batch={batch_id}" for layer in ("bronze", "silver", "gold")}
        batch.write.mode("overwrite").parquet(folders["bronze"])
        M.build_silver(spark.read.schema(BRONZE).parquet(folders["bronze"]), keep=lineage).write.mode("overwrite").parquet(folders["silver"])
        silver = spark.read.parquet(folders["silver"])
        own = profiles.join(R.litigant_roots(silver), "cnpj_base", "left_semi").checkpoint()
        own = M.broadcast_if_bounded(own, broadcast_max_rows)
        M.build_gold(silver, None, None, keep=lineage, profiles=own).write.mode("overwrite").parquet(folders["gold"])

    writer = bronze.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    return _run(_trigger(writer, available_now).start(), wait)


def read_medallion_gold(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    gold_cols = [n for n, _ in SILVER_COLUMNS] + [c for s in ("ativo", "passivo") for c in enrichment_columns(s)]
    return spark.read.parquet(f"{paths.output}/gold").select(*SCRAPE_KEY, *gold_cols)

