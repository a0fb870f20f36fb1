"""Stored layers on shared file systems, registry dumps that hold numbers, and late rows of the scrape stream."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import IllegalArgumentException
from pyspark.sql import functions as F

from litigia.functions.text import capital_text
from litigia.functions.times import utc_day
from litigia.operators import registry as R
from litigia.plans import jobs
from litigia.plans.upserts import CaseUpsertStore, StatusHistoryStore, monthly_batches
from litigia.schemas import RAW_CASES
from litigia.sources.layers import LayerStore, SharedFiles, VersionConflict, input_fingerprint
from litigia.sources.parts import MOST_PARTS
from litigia.sources.tables import read_company_registry
from litigia.streaming import cases as S


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_fingerprints_tell_inputs_apart(spark, folder):
    spark.range(3).write.parquet(f"{folder}/jan/t.parquet")
    spark.range(3).write.parquet(f"{folder}/feb/t.parquet")
    keys = {input_fingerprint(spark, [f"{folder}/{month}/t.parquet"]) for month in ("jan", "feb", "jan")}
    assert len(keys) == 2
    assert input_fingerprint(spark, [f"file://{folder}/jan/t.parquet"])
    os.mkdir(f"{folder}/empty")
    with pytest.raises(FileNotFoundError):
        input_fingerprint(spark, [f"{folder}/empty"])


def test_of_two_writers_only_the_first_publishes(spark, folder):
    first, second = LayerStore(spark, folder), LayerStore(spark, f"file://{folder}")
    first.write("t", spark.range(1))
    start = second.number("t")
    first.write("t", spark.range(2), after=start)
    with pytest.raises(VersionConflict):
        second.write("t", spark.range(9), after=start)
    assert second.read("t").count() == 2


def test_a_read_error_is_not_an_unpublished_layer(spark, folder, monkeypatch):
    store = LayerStore(spark, folder)
    store.write("t", spark.range(1))
    monkeypatch.setattr(SharedFiles, "_path", lambda self, path: self._jvm.org.apache.hadoop.fs.Path("nowhere://x/y"))
    with pytest.raises(IllegalArgumentException):
        store.exists("t")


def test_registry_dumps_of_any_type_give_the_same_classes(spark, folder):
    kinds = {"string": ("600000,00", "111301", "95012"), "double": (600000.0, 111301.0, 95012.0),
             "decimal(20,2)": (Decimal("600000.00"), Decimal("111301"), Decimal("95012")), "long": (600000, 111301, 95012)}
    got = set()
    for kind, values in kinds.items():
        df = spark.createDataFrame([values], f"capital {kind}, cnae {kind}, root {kind}")
        got.add(tuple(df.select(R.parse_capital("capital"), R.parse_capital(capital_text("capital")), R.map_sector("cnae"), R.registry_root("root")).first()))
        dump = df.select(
            F.col("root").alias("cnpj_base"), F.lit("x").alias("razao_social"), F.lit(2062).alias("natureza_juridica"),
            F.col("capital").alias("capital_social"), F.lit(3.0).alias("porte"), F.lit("x").alias("ente_federativo"),
        )
        dump.write.parquet(f"{folder}/{kind[:4]}")
        row = read_company_registry(spark, f"{folder}/{kind[:4]}").first()
        assert row["cnpj_base"] == "95012" and row["capital_social"] == "600000,00" and row["porte"] == "3"
    assert len(got) == 1 and next(iter(got))[0] == Decimal("600000.00") and next(iter(got))[3] == "00095012"


def case_rows(spark, *rows):
    """Raw cases made up for the test from (number, workbook row, time of scrape)."""
    full = [[n if f.name == "numero_processo" else "w" if f.name == "arquivo_origem" else line if f.name == "linha_planilha" else at if f.name == "extraido_em" else None for f in RAW_CASES.fields] for n, line, at in rows]
    return spark.createDataFrame(full, RAW_CASES)


def test_silver_is_built_from_the_stored_bronze(spark, folder, monkeypatch):
    """Where bronze is stored already, the scrapes are not cleaned a second time."""
    side = "ACME LTDA - CNPJ: 11.222.333/0001-44 (REU)"  # made up for the test
    row = {"numero_processo": "1", "polo_passivo": side, "jurisdicao": "Juizado-PA", "data_distribuicao_raw": "01/02/2020"}
    values = [tuple(row.get(f.name) if f.dataType.typeName() == "string" else None for f in RAW_CASES)]
    spark.createDataFrame(values, RAW_CASES).write.parquet(f"{folder}/raw_cases.parquet")
    for name in ("company_registry", "establishment_registry"):
        spark.range(1).write.parquet(f"{folder}/{name}.parquet")
    bronze = jobs.bronze_frame(spark, folder)
    cleaned = []
    monkeypatch.setattr(jobs, "bronze_frame", lambda *_: cleaned.append(1) or bronze)
    jobs.stored_layer(spark, folder, "bronze", lambda: jobs.bronze_frame(spark, folder))
    silver = jobs.silver_with_extras(spark, folder)
    assert [(r.empresa_polo_passivo_nome, r.ano_distribuicao) for r in silver.collect()] == [("ACME LTDA", 2020)]
    assert len(cleaned) == 1


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_days_are_published_once_final_and_again_when_corrected(spark, folder, zone):
    utc = dt.timezone.utc
    newest = dt.datetime(2024, 3, 31, 12, tzinfo=utc)
    late, day = newest - dt.timedelta(days=29, hours=23), dt.timedelta(days=1)
    paths = S.StreamPaths(f"{folder}/out", f"{folder}/progress")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)

    def counts(df):
        return sorted((str(r.dia), r.linhas, r.casos) for r in df.withColumn("dia", utc_day("inicio")).collect())

    try:
        scrapes = [("1", newest), ("2", newest), ("3", late), ("4", late + 2 * day), ("5", newest + 3 * day), ("6", late), (None, late)]
        for i, (number, at) in enumerate(scrapes):
            case_rows(spark, (number, i, at)).coalesce(1).write.mode("append").parquet(f"{folder}/in")
            S.start_scrape_volume(S.raw_case_stream(spark, f"{folder}/in"), paths)
            if i == 3:
                assert counts(S.read_final_volumes(spark, paths)) == []
        assert counts(S.read_scrape_volume(spark, paths)) == [("2024-03-01", 3, 2), ("2024-03-03", 1, 1), ("2024-03-31", 2, 2), ("2024-04-03", 1, 1)]
        # the scrape of 3 April closes the days up to 3 March; two later scrapes correct the first of March
        final = [("2024-03-01", 1, 1), ("2024-03-01", 2, 2), ("2024-03-01", 3, 2), ("2024-03-03", 1, 1)]
        assert counts(S.read_final_volumes(spark, paths)) == final
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_upserts_keep_undated_rows_and_one_copy(spark, folder):
    utc = dt.timezone.utc
    raw = case_rows(spark, ("1", 1, None), ("2", 2, dt.datetime(2024, 1, 31, 23, tzinfo=utc)), ("2", 3, dt.datetime(2024, 2, 1, tzinfo=utc)))
    batches = monthly_batches(raw)
    assert [(name, rows.count()) for name, rows in batches] == [("undated", 1), ("2024-01", 1), ("2024-02", 1)]
    store = CaseUpsertStore(spark, folder)
    for name, rows in batches:
        store.merge(rows, name)
    assert {(r.case_key[-1], r.linha_planilha) for r in store.latest().collect()} == {("1", 1), ("2", 3)}
    at_once = CaseUpsertStore(spark, f"{folder}/at-once")
    assert at_once.merge_all(batches[:2]) == ["undated", "2024-01"]
    assert at_once.merge_all(batches) == ["2024-02"]
    assert sorted(at_once.latest().collect()) == sorted(store.latest().collect())


def test_upserts_compact_what_they_stored(spark, folder):
    utc = dt.timezone.utc
    store = CaseUpsertStore(spark, folder)
    for i in range(MOST_PARTS + 3):
        store.merge(case_rows(spark, (str(i % 3), i, dt.datetime(2024, 1, 1 + i, tzinfo=utc))), f"day {i}")
    last = MOST_PARTS + 2
    assert {r.linha_planilha for r in store.latest().collect()} == {last, last - 1, last - 2}
    assert len([f for f in os.listdir(f"{folder}/current_cases") if f.startswith("v-")]) <= MOST_PARTS


def test_history_writes_only_the_cases_that_a_batch_touches(spark, folder):
    utc = dt.timezone.utc
    history = StatusHistoryStore(spark, folder)
    scrapes = [case_rows(spark, *[(str(case), 10 * day + case, dt.datetime(2024, 1, 1 + day, tzinfo=utc)) for case in range(5 if day == 0 else 1)]) for day in range(10)]
    for day in (0, 2, 1, *range(3, 10)):  # one late batch
        history.merge(scrapes[day])
        if day == 3:
            version = history.store.current_version("status_history")
            assert spark.read.parquet(f"{folder}/status_history/{version}").select("numero_processo").distinct().count() == 1
    rows = history.read().orderBy("numero_processo", "versao").collect()
    assert [(r.numero_processo[-1], r.versao, r.atual) for r in rows] == [("0", n, n == 10) for n in range(1, 11)] + [(str(c), 1, True) for c in range(1, 5)]
    assert [r.valido_de.day for r in rows[:10]] == list(range(1, 11))
