"""Case history over the raw scrapes: repeats, versions, latest state and staleness.

A case is identified by its normalized number (digits left-padded to 20);
rows without a digit in the number have no case key and are left out.
Rows equal in (arquivo_origem, linha_planilha) are copies of one workbook
row, so "distinct scrapes" means distinct values of that pair.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litigia.functions.text import case_key
from litigia.functions.times import utc_day
from litigia.operators import cases as C
from litigia.schemas import RAW_CASES

SCRAPE = ("arquivo_origem", "linha_planilha")
HISTORY_COLUMNS = ("numero_processo", "versao", "status_raw", "valido_de", "valido_ate", "atual")


def with_case_key(raw: DataFrame, name: str = "_key") -> DataFrame:
    return raw.withColumn(name, case_key("numero_processo")).where(F.col(name).isNotNull())


def duplicate_case_numbers(raw: DataFrame) -> DataFrame:
    """Case keys held by two or more raw rows, with rows, distinct scrapes, spellings and scrape time span."""
    keyed = with_case_key(raw)
    return (
        keyed.groupBy(F.col("_key").alias("numero_processo"))
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_distinct("arquivo_origem", "linha_planilha").alias("linhas_distintas"),
            F.count_distinct("numero_processo").alias("grafias"),
            F.min("extraido_em").alias("primeira_extracao"),
            F.max("extraido_em").alias("ultima_extracao"),
        )
        .where(F.col("linhas") >= 2)
    )


def _latest_struct(columns: list[str]):
    """Ordering struct for "latest scrape": extraido_em, then arquivo_origem, then linha_planilha, greatest wins."""
    return F.struct(
        F.col("extraido_em").alias("_t"),
        F.col("arquivo_origem").alias("_f"),
        F.col("linha_planilha").alias("_l"),
        *[F.col(c).alias(c) for c in columns if c not in ("extraido_em", "arquivo_origem", "linha_planilha")],
    )


def latest_rows(raw: DataFrame, columns: list[str] | None = None, count_versions: bool = True) -> DataFrame:
    """The latest raw row of every case key (greatest extraido_em, arquivo_origem, linha_planilha).

    Returns the key as `_key`, the chosen row's `columns` (all raw columns by
    default), its lineage and `versoes`, the number of distinct scrapes of
    the case. One aggregation keyed by case: max over a struct combines
    partially before the shuffle, and the distinct count is planned on
    (key, scrape) with the same single exchange.
    """
    columns = columns or [f.name for f in RAW_CASES.fields]
    keyed = with_case_key(raw)
    versions = (
        F.count_distinct("arquivo_origem", "linha_planilha") if count_versions else F.lit(None).cast("long")
    )
    agg = keyed.groupBy("_key").agg(F.max(_latest_struct(columns)).alias("_r"), versions.alias("versoes"))
    picked = [F.col(f"_r.{c}").alias(c) for c in columns if c not in ("extraido_em", "arquivo_origem", "linha_planilha")]
    return agg.select(
        "_key",
        F.col("_r._t").alias("extraido_em"),
        F.col("_r._f").alias("arquivo_origem"),
        F.col("_r._l").alias("linha_planilha"),
        *picked,
        "versoes",
    )


def latest_case_snapshot(raw: DataFrame) -> DataFrame:
    """Current state of every case: its most recent scrape and how many distinct scrapes it has."""
    latest = latest_rows(raw, ["status_raw"])
    return latest.select(
        F.col("_key").alias("numero_processo"),
        "extraido_em",
        "arquivo_origem",
        "linha_planilha",
        "status_raw",
        F.col("versoes").cast("long").alias("versoes"),
    )


def case_status_history(raw: DataFrame) -> DataFrame:
    """Dated versions of each case's status: one per distinct scrape, valid until the next scrape.

    Versions are numbered by extraido_em, then arquivo_origem, then
    linha_planilha, so a late row takes its place by event time.
    """
    return case_versions(raw).select(*HISTORY_COLUMNS)


def case_versions(raw: DataFrame) -> DataFrame:
    """The status history of raw rows with the lineage of every version."""
    scrapes = with_case_key(raw).select("_key", "arquivo_origem", "linha_planilha", "extraido_em", "status_raw")
    return number_versions(scrapes.distinct())


def number_versions(scrapes: DataFrame) -> DataFrame:
    """Version rows of (_key, arquivo_origem, linha_planilha, extraido_em, status_raw) scrapes.

    The lineage columns are kept so that a stored history can be merged with
    later scrapes.
    """
    order = Window.partitionBy("_key").orderBy("extraido_em", "arquivo_origem", "linha_planilha")
    nxt = F.lead("extraido_em").over(order)
    return scrapes.select(
        F.col("_key").alias("numero_processo"),
        F.row_number().over(order).cast("long").alias("versao"),
        "status_raw",
        F.col("extraido_em").alias("valido_de"),
        nxt.alias("valido_ate"),
        F.lead(F.lit(1)).over(order).isNull().alias("atual"),
        "arquivo_origem",
        "linha_planilha",
    )


def renumber_touched(history: DataFrame, new_raw: DataFrame) -> DataFrame:
    """All versions of the cases that newly scraped rows touch, old and new.

    Their previous current version is closed by the next scrape. Scrapes
    that the history already holds change nothing.
    """
    fresh = with_case_key(new_raw).select("_key", "arquivo_origem", "linha_planilha", "extraido_em", "status_raw")
    touched = fresh.select("_key").distinct()
    old = history.select(
        F.col("numero_processo").alias("_key"),
        "arquivo_origem",
        "linha_planilha",
        F.col("valido_de").alias("extraido_em"),
        "status_raw",
    )
    affected_old = old.join(touched, "_key", "left_semi")
    return number_versions(affected_old.unionByName(fresh).distinct())


def merge_status_history(history: DataFrame, new_raw: DataFrame) -> DataFrame:
    """A history with newly scraped rows merged in; cases without a new row keep theirs."""
    touched = with_case_key(new_raw, "numero_processo").select("numero_processo").distinct()
    return history.join(touched, "numero_processo", "left_anti").unionByName(renumber_touched(history, new_raw))


def case_timeline(bronze: DataFrame) -> DataFrame:
    """Per distinct bronze scrape: parsed filing date, last movement date, duration in days and closed flag."""
    filed = C.parse_filing_date("data_distribuicao_raw")
    last = C.extract_last_movement("status_raw")
    return (
        bronze.select(
            "arquivo_origem",
            "linha_planilha",
            "numero_processo",
            "estado",
            filed.alias("data_distribuicao"),
            last.alias("ultima_movimentacao"),
            C.flag_closed("status_raw").alias("finalizado"),
        )
        .distinct()
        .select(
            "arquivo_origem",
            "linha_planilha",
            "numero_processo",
            "estado",
            "data_distribuicao",
            "ultima_movimentacao",
            C.case_duration("data_distribuicao", "ultima_movimentacao").alias("tempo_processo_dias"),
            "finalizado",
        )
    )


def stale_open_cases(latest_silver: DataFrame, reference_date: _dt.date = _dt.date(2025, 1, 1), days: int = 365) -> DataFrame:
    """Open cases whose last movement is more than `days` before `reference_date`.

    `latest_silver` holds the silver columns (plus status_raw) of each
    case's latest scrape, for the cases whose latest scrape passes the
    bronze and silver filters.
    """
    last = C.extract_last_movement("status_raw")
    idle = F.datediff(F.lit(reference_date), F.col("ultima_movimentacao")).cast("long")
    return (
        latest_silver.withColumn("ultima_movimentacao", last)
        .where(~F.col("finalizado") & F.col("ultima_movimentacao").isNotNull())
        .withColumn("dias_parado", idle)
        .where(F.col("dias_parado") > days)
        .select("numero_processo", "estado", "assunto_especifico", "ultima_movimentacao", "dias_parado")
    )


def status_transitions(raw: DataFrame) -> DataFrame:
    """Closures seen between scrapes: per state and month, cases whose status went from open to closed.

    Each distinct scrape of a case is compared with the case's previous
    scrape (by extraido_em, then arquivo_origem, linha_planilha); a
    transition counts in the month (UTC) and state of the later scrape.
    The state is read from that scrape's jurisdiction; scrapes without a
    state code are left out of the counts but still serve as the previous
    scrape.
    """
    scrapes = (
        with_case_key(raw)
        .select("_key", "arquivo_origem", "linha_planilha", "extraido_em", "status_raw", "jurisdicao")
        .distinct()
    )
    order = Window.partitionBy("_key").orderBy("extraido_em", "arquivo_origem", "linha_planilha")
    closed = C.flag_closed("status_raw")
    flagged = scrapes.select(
        C.extract_state("jurisdicao").alias("estado"),
        F.trunc(utc_day("extraido_em"), "month").alias("mes"),
        closed.alias("_closed"),
        F.lag(closed).over(order).alias("_before"),
    )
    return (
        flagged.where(F.col("estado").isNotNull() & F.col("_closed") & ~F.col("_before"))
        .groupBy("estado", "mes")
        .agg(F.count(F.lit(1)).alias("fechamentos"))
    )


def filing_lag_by_state(bronze: DataFrame) -> DataFrame:
    """Per state, how many days after its filing a case was first scraped: exact median and 90th percentile.

    A case counts once, in the state of its earliest scrape; its filing date
    is the earliest one that any of its rows gives. Cases without a filing
    date are in `casos` but not in `n`. Days are UTC.
    """
    scrape = F.struct("extraido_em", "arquivo_origem", "linha_planilha", "estado")
    cases = (
        bronze.withColumn("caso", case_key("numero_processo"))
        .where(F.col("caso").isNotNull())
        .groupBy("caso")
        .agg(F.min(scrape).alias("primeira"), F.min(C.parse_filing_date("data_distribuicao_raw")).alias("distribuida"))
    )
    lag = F.datediff(utc_day("primeira.extraido_em"), F.col("distribuida")).cast("double")
    return (
        cases.select(F.col("primeira.estado").alias("estado"), lag.alias("dias"))
        .groupBy("estado")
        .agg(
            F.count(F.lit(1)).alias("casos"),
            F.count("dias").alias("n"),
            F.percentile("dias", F.lit(0.5)).alias("mediana_dias"),
            F.percentile("dias", F.lit(0.9)).alias("p90_dias"),
        )
    )
