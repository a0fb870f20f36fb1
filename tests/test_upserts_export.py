"""Upserts are idempotent and order-free; exports keep nulls and turn NaN into null; the dashboard stores every report."""

import math
import tempfile

from helpers import assert_same
from pyspark.sql import functions as F

from litigia.operators import history as H
from litigia.plans import dashboard as D
from litigia.plans import jobs
from litigia.plans import medallion as M
from litigia.plans import upserts as U
from litigia.sources.export import export_records
from litigia.sources.layers import LayerStore


def fresh(spark):
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_upserts_equal_one_rebuild_and_are_idempotent(spark, data_root):
    raw = jobs.raw_cases(spark, f"{data_root}/odd")
    batches = U.monthly_batches(raw)
    store = U.CaseUpsertStore(spark, fresh(spark))
    # the odd rows come in no time order; batches are applied out of order on purpose
    for batch_id, batch in reversed(batches[:6]):
        assert store.merge(batch, batch_id)
    assert not store.merge(batches[0][1], batches[0][0])
    for batch_id, batch in batches[6:]:
        store.merge(batch, batch_id)
    latest = H.latest_rows(raw).drop("_key", "versoes")
    want = M.build_silver(M.build_bronze(latest), keep=("extraido_em",))
    assert_same(store.current_silver(), rows(want.select(*store.current_silver().columns)))

    # the same rows in one batch, or the whole table applied twice under new ids, give the same table
    again = U.CaseUpsertStore(spark, fresh(spark))
    again.merge(raw, "all")
    again.merge(raw, "all-again")
    assert_same(again.current_silver(), rows(store.current_silver()))


def test_upsert_restart_skips_committed_batches(spark, data_root):
    raw = jobs.raw_cases(spark, f"{data_root}/sf0.001")
    root = fresh(spark)
    batches = U.monthly_batches(raw)
    first = U.CaseUpsertStore(spark, root)
    for batch_id, batch in batches[:3]:
        first.merge(batch, batch_id)
    restarted = U.CaseUpsertStore(spark, root)
    assert restarted.applied_batches() == {b for b, _ in batches[:3]}
    assert [restarted.merge(batch, b) for b, batch in batches][:3] == [False, False, False]


def test_export_keeps_nulls_and_nan_as_null(spark):
    # rows made up for the test
    df = spark.createDataFrame([(1.5, None, "a"), (float("nan"), 2.0, None)], "x double, y double, z string")
    store = LayerStore(spark, fresh(spark))
    back = export_records(df, store, "report")
    assert back.schema == df.schema
    got = sorted(rows(back), key=lambda r: str(r))
    assert got == sorted([(1.5, None, "a"), (None, 2.0, None)], key=lambda r: str(r))
    text = spark.read.text(store.path("report")).collect()
    assert all('"z"' in r.value and '"y"' in r.value for r in text)
    # a second export replaces the folder whole
    export_records(df.limit(1), store, "report")
    assert store.read("report", fmt="json", schema=df.schema).count() == 1
    assert not any(isinstance(v, float) and math.isnan(v) for r in got for v in r)


def test_dashboard_refresh_publishes_every_report(spark, data_root):
    tables = f"{data_root}/sf0.001"
    store = LayerStore(spark, fresh(spark))
    summary = {r.relatorio: r.linhas for r in D.refresh_dashboard(spark, jobs.gold_frame(spark, tables), store).collect()}
    assert set(summary) == set(D.DASHBOARD_REPORTS)
    for name, n in summary.items():
        assert store.read(name).count() == n
    assert summary["duration_stats"] == 1


def test_dashboard_reports_equal_those_over_gold(spark, data_root):
    gold = jobs.gold_frame(spark, f"{data_root}/odd")
    store = LayerStore(spark, fresh(spark))
    D.refresh_dashboard(spark, gold, store)
    for name, report in D.DASHBOARD_REPORTS.items():
        want = report(gold)
        assert store.read(name).dtypes == want.dtypes, name  # stored columns are always nullable
        assert_same(store.read(name), rows(want))


def test_layer_store_swaps_versions(spark):
    store = LayerStore(spark, fresh(spark))
    store.write("t", spark.range(3))
    first = store.path("t")
    store.write("t", spark.range(5))
    assert store.path("t") != first
    assert store.read("t").count() == 5
    assert spark.read.parquet(first).count() == 3


def test_run_medallion_counts_and_rerun(spark, data_root):
    tables = f"{data_root}/odd"
    out = fresh(spark)
    counts = {r.camada: r.linhas for r in jobs.run_medallion(spark, tables, out).collect()}
    assert counts["gold"] == counts["silver"]
    assert counts["bronze"] == jobs.bronze_frame(spark, tables).count()
    again = {r.camada: r.linhas for r in jobs.run_medallion(spark, tables, out).collect()}
    assert again == counts
    store = LayerStore(spark, out)
    assert store.read("silver").where(F.col("empresa_polo_passivo_cnpj").isNull()).count() == 0


def test_interrupted_write_is_invisible(spark):
    store = LayerStore(spark, fresh(spark))
    store.write("gold", spark.range(4))
    # a run that stopped after writing part of a new version, before publishing it
    spark.range(100).write.parquet(f"{store.root}/gold/v-unpublished")
    assert store.read("gold").count() == 4
    store.write("gold", spark.range(6))
    assert store.read("gold").count() == 6


def test_session_settings_apply(spark):
    from litigia import session

    own = session.configure(spark.newSession())
    assert own.conf.get("spark.sql.session.timeZone") == "UTC"
    assert own.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    assert session.shared_dir(own)


def test_status_history_merge_equals_rebuild(spark, data_root):
    raw = jobs.raw_cases(spark, f"{data_root}/odd")
    first = raw.where(F.col("extraido_em") < F.lit("2024-01-01"))
    rest = raw.where(F.col("extraido_em") >= F.lit("2024-01-01"))
    scrapes = H.with_case_key(first).select("_key", "arquivo_origem", "linha_planilha", "extraido_em", "status_raw")
    stored = H.number_versions(scrapes.distinct())
    merged = H.merge_status_history(stored, rest)
    # merging the same rows again changes nothing
    again = H.merge_status_history(merged, rest)
    want = rows(H.case_status_history(raw))
    assert_same(merged.select(*H.HISTORY_COLUMNS), want)
    assert_same(again.select(*H.HISTORY_COLUMNS), want)


def test_status_history_job_merges_into_stored_history(spark, data_root):
    tables = f"{data_root}/odd"
    out = fresh(spark)
    first = rows(jobs.case_status_history(spark, tables, out))
    second = jobs.case_status_history(spark, tables, out)
    assert_same(second, first)
    assert_same(second, rows(H.case_status_history(jobs.raw_cases(spark, tables))))
