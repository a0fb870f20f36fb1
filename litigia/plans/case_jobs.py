"""Runnable jobs on the life of cases, on defendants silver can't identify, and on releases of the data.

Like `litigia.plans.jobs`, each takes a session and the folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litigia.functions.times import utc_day
from litigia.operators import analytics as A
from litigia.operators import cases as C
from litigia.operators import history as H
from litigia.operators import lifecycle as L
from litigia.operators import names as N
from litigia.operators import parties as P
from litigia.operators.recovery import recover_unidentified_defendants as recover
from litigia.operators.release import pseudonymize_cases
from litigia.plans import medallion as M
from litigia.plans import upserts as U
from litigia.plans.case_counts import CaseCountStore
from litigia.plans.jobs import LINEAGE, bronze_frame, gold_frame, raw_cases, raw_stream, silver_stored
from litigia.session import ensure_checkpoint_dir, new_run_dir
from litigia.sources.layers import LayerStore
from litigia.sources.tables import ESTABLISHMENT_STATUS_COLUMNS, read_establishment_registry, table_path
from litigia.streaming import cases as S


def current_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's latest scrape in silver's columns, with its dates, where bronze and silver keep that scrape."""
    latest = H.latest_rows(raw_cases(spark, tables_dir), count_versions=False).drop("_key", "versoes")
    silver = M.build_silver(M.build_bronze(latest), keep=("extraido_em", "data_distribuicao_raw", "status_raw"))
    return silver.withColumns({
        "data_distribuicao": C.parse_filing_date("data_distribuicao_raw"),
        "ultima_movimentacao": C.extract_last_movement("status_raw"),
    })


def closure_curve_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.closure_curve_by_subject(current_cases(spark, tables_dir))


def open_backlog_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.open_backlog_by_month(current_cases(spark, tables_dir))


def open_cases_inactive_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    establishments = read_establishment_registry(spark, table_path(tables_dir, "establishment_registry"), ESTABLISHMENT_STATUS_COLUMNS)
    return L.open_cases_inactive_companies(current_cases(spark, tables_dir), establishments)


def case_status_at_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case as it was known at the end of every month since its first scrape."""
    rows = L.latest_rows_by_month(raw_cases(spark, tables_dir))
    return L.case_status_at_month_end(M.build_silver(M.build_bronze(rows), keep=("desde", "ate", "extraido_em")))


def case_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.case_cube(gold_frame(spark, tables_dir))


def case_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.case_parties(bronze_frame(spark, tables_dir))


def report_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What every month's scrapes changed in the case counts, which are stored in `out_dir` and resumed from there.

    A run that catches up commits up to twelve months at once.
    """
    ensure_checkpoint_dir(spark)
    counts = CaseCountStore(spark, out_dir or new_run_dir(spark, "case_counts"))
    raw = raw_cases(spark, tables_dir).withColumn("mes", F.trunc(utc_day("extraido_em"), "month"))
    for _, scrapes in U.monthly_batches(raw, months=12):
        counts.merge(scrapes)
    return counts.changes()


def lawyer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.lawyer_conflicts(silver_stored(spark, tables_dir))


def similar_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of litigating companies with nearly the same name."""
    ensure_checkpoint_dir(spark)
    return N.similar_company_names(N.company_names(silver_stored(spark, tables_dir)))


def filing_bursts_by_defendant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's runs of lawsuits filed close together, kept as the scrapes stream in."""
    ensure_checkpoint_dir(spark)
    root = new_run_dir(spark, "filing_bursts")
    paths = S.StreamPaths(output=f"{root}/out", checkpoint=f"{root}/checkpoint")
    S.start_filing_bursts(raw_stream(spark, tables_dir), paths)
    return S.read_filing_bursts(spark, paths)


def recover_unidentified_defendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The companies sued in the regional cases that silver drops."""
    ensure_checkpoint_dir(spark)
    names = spark.read.parquet(table_path(tables_dir, "company_registry")).select("cnpj_base", "razao_social")
    return recover(bronze_frame(spark, tables_dir), names)


def pseudonymized_case_release(spark: SparkSession, tables_dir: str, key: str, out_dir: str | None = None) -> DataFrame:
    """Writes the release of the enriched cases, replacing the previous one whole, and returns it.

    `key` is the secret behind the codes. There is no default; keep it out
    of the release, and use the same one if releases shall stay linked.
    """
    store = LayerStore(spark, out_dir or new_run_dir(spark, "release"))
    rows = gold_frame(spark, tables_dir, keep=LINEAGE).dropDuplicates(list(LINEAGE))
    store.write("cases", pseudonymize_cases(rows, key))
    return store.read("cases")
