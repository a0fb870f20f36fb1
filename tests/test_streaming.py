"""Streaming jobs: a stop and restart over landing files gives the batch answer."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from helpers import TABLES, assert_same, duck_connection
from pyspark.sql import functions as F

from litigia.functions.text import case_key, cnpj_root
from litigia.operators import history as H
from litigia.operators.lifecycle_sql import FILING_BURSTS_BY_DEFENDANT_SQL
from litigia.plans import case_jobs, jobs
from litigia.plans import medallion as M
from litigia.sources.tables import read_company_registry, read_establishment_registry
from litigia.streaming import cases as S
from litigia.streaming import tables

PARTS = 4


def cut(path):
    """A raw table cut, in stored order, into landing files; repeats fall in different files."""
    table = pq.read_table(path)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-table.num_rows // PARTS)
    files = []
    for i in range(PARTS):
        path = f"{folder}/part-{i:02d}.parquet"
        files.append((path, table.slice(i * step, step)))
    return folder, files


@pytest.fixture(scope="module")
def landing(data_root):
    # the odd table's rows arrive in no time order at all
    return cut(f"{data_root}/odd/raw_cases.parquet")


@pytest.fixture(scope="module")
def landing_in_time_order(data_root):
    # rows arrive at most 25 days late, inside the 30 days the daily windows accept
    return cut(f"{data_root}/sf0.01/raw_cases.parquet")


def run_in_two_halves(spark, landing, start):
    """Land the first half, run, land the rest, run again on the same checkpoint."""
    folder, files = landing
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = S.StreamPaths(output=f"{root}/out", checkpoint=f"{root}/checkpoint")
    for half in (files[: PARTS // 2], files[PARTS // 2 :]):
        for path, rows in half:
            pq.write_table(rows, f"{source}/{path.rsplit('/', 1)[1]}")
        start(S.raw_case_stream(spark, source, max_files_per_trigger=1), paths)
    return paths


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.schema(S.RAW_CASES).parquet(f"{data_root}/odd/raw_cases.parquet")


def test_bronze_ingest_once_per_scrape(spark, landing, raw):
    paths = run_in_two_halves(spark, landing, S.start_bronze_ingest)
    want = M.build_bronze(raw).dropDuplicates(S.SCRAPE_KEY)
    assert_same(S.read_bronze_ingest(spark, paths), [tuple(r) for r in want.collect()])


def test_cases_by_state_running_count(spark, landing, raw):
    paths = run_in_two_halves(spark, landing, S.start_cases_by_state)
    want = M.build_bronze(raw).dropDuplicates(S.SCRAPE_KEY).groupBy("estado").count()
    assert_same(S.read_cases_by_state(spark, paths), [tuple(r) for r in want.collect()])


def test_latest_status_ignores_late_rows(spark, landing, raw):
    paths = run_in_two_halves(spark, landing, S.start_latest_status)
    snap = H.latest_case_snapshot(raw)
    want = snap.select(
        "numero_processo", "extraido_em", "status_raw",
        F.coalesce(F.upper("status_raw").contains("BAIXADO") | F.upper("status_raw").contains("ARQUIVADO"), F.lit(False)),
    )
    assert_same(S.read_latest_status(spark, paths), [tuple(r) for r in want.collect()])


def test_scrape_volume_by_day_in_any_order(spark, landing, raw):
    paths = run_in_two_halves(spark, landing, S.start_scrape_volume)
    day = F.date_trunc("day", "extraido_em")
    rows = raw.dropDuplicates(S.SCRAPE_KEY).groupBy(day.alias("inicio")).agg(F.count(F.lit(1)).alias("linhas"))
    keys = (
        raw.select(day.alias("inicio"), case_key("numero_processo").alias("k"))
        .where("k IS NOT NULL")
        .groupBy("inicio")
        .agg(F.count_distinct("k").alias("casos"))
    )
    want = rows.join(keys, "inicio", "left").select(
        "inicio", (F.col("inicio") + F.expr("INTERVAL 1 DAY")).alias("fim"), "linhas", F.coalesce("casos", F.lit(0))
    )
    assert_same(S.read_scrape_volume(spark, paths), [tuple(r) for r in want.collect()])


def test_folders_read_stay_few_over_months():
    for last in (*range(300), 86_000, 1_000_000):
        batches = tables.covering(last)
        assert len(batches) <= 15 * 6
        # together they stand for every batch once
        assert [i - tables.span(i) for i in batches] == [-1, *batches[:-1]]
    assert len(tables.covering(199)) == 20


def test_keyed_table_merges_like_folders_and_replays(spark, monkeypatch):
    monkeypatch.setattr(tables, "MERGED", 3)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = tables.KeyedTable(spark, path, "k long, n long", lambda r: r.groupBy("k").agg(F.max("n").alias("n")))
    assert table.read().count() == 0
    last = 30
    for batch in [*range(9), 8, *range(9, 27), 26, *range(27, last + 1)]:
        table.write(spark.createDataFrame([(batch % 5, batch), (100 + batch, 0)], "k long, n long").coalesce(1), batch)
    want = {100 + i: 0 for i in range(last + 1)} | {i % 5: i for i in range(last + 1)}
    assert dict(map(tuple, table.read().collect())) == want
    assert len([name for name in os.listdir(path) if name.startswith("batch=")]) < 10


def test_late_filings_join_runs(spark, landing, data_root):
    paths = run_in_two_halves(spark, landing, S.start_filing_bursts)
    assert_same(S.read_filing_bursts(spark, paths), duck_connection(f"{data_root}/odd").sql(FILING_BURSTS_BY_DEFENDANT_SQL).fetchall())


def test_new_defendant_alerts_first_by_event_time(spark, landing, raw):
    paths = run_in_two_halves(spark, landing, S.start_new_defendant_alerts)
    silver = M.build_silver(M.build_bronze(raw), keep=("arquivo_origem", "linha_planilha", "extraido_em"))
    first = silver.groupBy(cnpj_root("empresa_polo_passivo_cnpj").alias("cnpj_base")).agg(
        F.min(F.struct("extraido_em", "arquivo_origem", "linha_planilha", "numero_processo", "estado")).alias("r")
    )
    want = first.select("cnpj_base", "r.extraido_em", "r.numero_processo", "r.estado")
    assert_same(S.read_new_defendant_alerts(spark, paths), [tuple(r) for r in want.collect()])


def test_medallion_stream_equals_batch_gold(spark, landing, raw, data_root):
    companies = read_company_registry(spark, f"{data_root}/odd/company_registry.parquet")
    establishments = read_establishment_registry(spark, f"{data_root}/odd/establishment_registry.parquet")
    profiles = S.registry_profiles(companies, establishments).checkpoint()
    paths = run_in_two_halves(spark, landing, lambda s, p: S.start_medallion(s, profiles, p))
    lineage = ("arquivo_origem", "linha_planilha")
    silver = M.build_silver(M.build_bronze(raw.dropDuplicates(S.SCRAPE_KEY)), keep=lineage)
    want = M.build_gold(silver, companies, establishments, keep=lineage)
    assert_same(S.read_medallion_gold(spark, paths), [tuple(r) for r in want.collect()])


def test_stream_jobs_read_tables_stored_as_folders(spark, data_root):
    """A table of several part files streams the same rows as one file."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.stream_medallion, jobs.stream_latest_status, case_jobs.filing_bursts_by_defendant):
        want = [tuple(r) for r in job(spark, f"{data_root}/sf0.001").collect()]
        assert want
        assert_same(job(spark, folder), want)


def test_medallion_stream_splits_a_hot_root(spark, data_root):
    """A defendant in every third row does not land in one task when profiles are too many to broadcast."""
    tables = f"{data_root}/sf0.01"
    profiles = S.registry_profiles(read_company_registry(spark, f"{tables}/company_registry.parquet"),
                                   read_establishment_registry(spark, f"{tables}/establishment_registry.parquet")).checkpoint()
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.schema(S.RAW_CASES).parquet(f"{tables}/raw_cases.parquet")
    party = M.build_silver(M.build_bronze(raw), keep=("arquivo_origem", "linha_planilha")).select("arquivo_origem", "linha_planilha")
    hot = raw.join(party, ["arquivo_origem", "linha_planilha"]).select("polo_passivo").first()[0]
    often = F.when(F.col("linha_planilha") % 3 == 0, hot).otherwise(F.col("polo_passivo"))
    raw.withColumn("polo_passivo", often).select(*S.RAW_CASES.names).repartition(8).write.mode("append").parquet(landing)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        paths = S.StreamPaths(*(tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2)))
        S.start_medallion(spark.readStream.schema(S.RAW_CASES).parquet(landing), profiles, paths, broadcast_max_rows=0)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    gold = spark.read.parquet(f"{paths.output}/gold").withColumn("file", F.input_file_name())
    root = gold.groupBy("cnpj_base_passivo").count().orderBy(F.desc("count")).first()
    assert root["count"] > gold.count() / 4
    in_files = [r["count"] for r in gold.where(F.col("cnpj_base_passivo") == root[0]).groupBy("file").count().collect()]
    assert max(in_files) < root["count"] / 2, in_files


def test_bronze_ingest_with_bounded_dedup_state(spark, landing_in_time_order, data_root):
    raw = spark.read.schema(S.RAW_CASES).parquet(f"{data_root}/sf0.01/raw_cases.parquet")
    paths = run_in_two_halves(
        spark, landing_in_time_order, lambda s, p: S.start_bronze_ingest(s, p, dedup_horizon="30 days")
    )
    want = M.build_bronze(raw).dropDuplicates(S.SCRAPE_KEY)
    assert_same(S.read_bronze_ingest(spark, paths), [tuple(r) for r in want.collect()])
