"""Case lifecycle, recovered defendants and releases against reference SQL, plain versions and small edge cases."""

import datetime as dt
import hashlib
import hmac
from collections import Counter

import pytest
from helpers import assert_columns, assert_same, duck_connection
from pyspark.sql import functions as F

from litigia.operators import analytics, analytics_sql, lifecycle, lifecycle_sql, parties, parties_sql, recovery, recovery_sql, release
from litigia.plans import case_jobs, jobs
from litigia.plans.case_counts import CaseCountStore
from litigia.schemas import GOLD, RAW_CASES
from litigia.sources.parts import PartedTable

QUERIES = {
    "closure_curve_by_subject": (
        lifecycle_sql.CLOSURE_CURVE_BY_SUBJECT_SQL, "assunto_especifico string, dias bigint, em_risco bigint, encerrados bigint, proporcao_aberta double"
    ),
    "open_backlog_by_month": (lifecycle_sql.OPEN_BACKLOG_BY_MONTH_SQL, "estado string, mes date, entradas bigint, saidas bigint, abertos bigint"),
    "open_cases_inactive_companies": (
        lifecycle_sql.OPEN_CASES_INACTIVE_COMPANIES_SQL,
        "numero_processo string, estado string, assunto_especifico string, cnpj_base_passivo string, empresa_polo_passivo_nome string, estabelecimentos bigint",
    ),
    "case_status_at_month_end": (
        lifecycle_sql.CASE_STATUS_AT_MONTH_END_SQL,
        "numero_processo string, mes date, estado string, assunto_especifico string, status string, finalizado boolean, extraido_em timestamp",
    ),
    "filing_bursts_by_defendant": (lifecycle_sql.FILING_BURSTS_BY_DEFENDANT_SQL, "cnpj_base string, inicio date, fim date, processos bigint"),
    "similar_company_names": (analytics_sql.SIMILAR_COMPANY_NAMES_SQL, "nome_a string, nome_b string, semelhanca double, raiz_comum boolean"),
    "lawyer_conflicts": (analytics_sql.LAWYER_CONFLICTS_SQL, "advogado string, cnpj_base string, casos_a_favor bigint, casos_contra bigint, casos_ambos bigint"),
    "case_cube": (
        analytics_sql.CASE_CUBE_SQL,
        "por_estado boolean, por_assunto boolean, por_categoria boolean, estado string, assunto_especifico string, categoria_passivo string, "
        "total bigint, finalizados bigint, empresas bigint, mediana_dias double",
    ),
    "case_parties": (
        parties_sql.CASE_PARTIES_SQL,
        "arquivo_origem string, linha_planilha bigint, numero_processo string, polo string, posicao bigint, tipo string, nome string, documento string",
    ),
    "report_changes": (
        lifecycle_sql.REPORT_CHANGES_SQL,
        "mes date, estado string, assunto_especifico string, finalizado boolean, entradas bigint, saidas bigint, casos bigint",
    ),
    "recover_unidentified_defendants": (
        recovery_sql.RECOVER_UNIDENTIFIED_DEFENDANTS_SQL,
        "arquivo_origem string, linha_planilha bigint, numero_processo string, origem string, candidatos bigint, cnpj_base string",
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_job_equals_reference_sql(spark, data_root, name, scale):
    sql, columns = QUERIES[name]
    got = getattr(case_jobs, name)(spark, f"{data_root}/{scale}")
    assert_columns(got, columns)
    assert_same(got, duck_connection(f"{data_root}/{scale}").sql(sql).fetchall())


def test_lawyer_conflicts_read_the_cases_once(spark):
    # cases, lawyers and companies made up for this test
    a, b, c = "ANA - OAB PA1", "BIA - OAB PA2", "CAIO - OAB PA3"
    one, branch, two = "00.000.001/0001-00", "00.000.001/0002-00", "00.000.002/0001-00"
    rows = [
        ("1", a, one, b, two), ("1", a, one, b, two), ("1", f"{a}, {a}", branch, b, two),  # scraped again, named twice, another branch
        ("2", b, two, a, one), ("3", a, two, a, one), ("4", c, one, c, branch), ("5", None, one, b, None),
        ("6", c, None, None, two), ("7", c, two, "", None), ("8", None, None, None, None), (None, b, one, a, two),
    ]
    silver = spark.createDataFrame(
        rows, "numero_processo string, adv_ativo string, empresa_polo_ativo_cnpj string, adv_passivo string, empresa_polo_passivo_cnpj string"
    )
    got = analytics.lawyer_conflicts(silver)
    assert sorted(map(tuple, got.collect())) == [(a, "00000001", 3, 1, 1), (a, "00000002", 1, 3, 1), (c, "00000002", 1, 1, 0)]
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan ExistingRDD") == 1
    assert "Union" not in plan


def test_closure_curve_without_open_cases_is_the_share_of_longer_ones(spark):
    start, lengths = dt.date(2020, 1, 1), [0, 3, 3, 10, 10, 10, 40]
    rows = [("A", start, start + dt.timedelta(n), True, dt.datetime(2024, 1, 1)) for n in lengths]
    rows += [("A", start, start - dt.timedelta(1), True, dt.datetime(2024, 1, 1)), ("A", None, start, True, dt.datetime(2024, 1, 1))]
    rows += [("B", start, None, False, dt.datetime(2020, 1, 9)), ("B", start, start + dt.timedelta(2), True, dt.datetime(2024, 1, 1))]
    columns = "assunto_especifico string, data_distribuicao date, ultima_movimentacao date, finalizado boolean, extraido_em timestamp"
    got = {(r[0], r[1]): (r[2], r[3], round(r[4], 12)) for r in lifecycle.closure_curve_by_subject(spark.createDataFrame(rows, columns)).collect()}
    longer = {n: (sum(m >= n for m in lengths), lengths.count(n), round(sum(m > n for m in lengths) / len(lengths), 12)) for n in lengths}
    assert got == {("A", n): row for n, row in longer.items()} | {("B", 2): (2, 1, 0.5)}


def test_backlog_balances_every_month(spark, data_root):
    rows = sorted(map(tuple, case_jobs.open_backlog_by_month(spark, f"{data_root}/sf0.01").collect()))
    for (state, month, *_, before), (other, following, filed, closed, still_open) in zip(rows, rows[1:]):
        if state == other:
            assert still_open == before + filed - closed
            assert following == (month.replace(day=28) + dt.timedelta(4)).replace(day=1)


def test_names_are_found_between_delimiters(spark):
    # companies and parties made up for this test
    companies = [
        ("1", "Água Clara S.A."), ("00000002", "AGUA CLARA SA, FILHOS (NORTE)"), ("3", "Água Clara"), ("4", "Água  Clara"), ("5", "(Beta)"), ("6", None), ("7", "  "),
        ("8", "FILHOS"), ("9", "AGUA CLARA SA"),
    ]
    sides = {
        "AGUA CLARA S.A. (REU)": ("nome", 1, "00000001"),
        "água\nclara": ("nome", 2, None),
        "X, agua clara sa , filhos(norte), FILHOS": ("nome", 1, "00000002"),
        "X, agua clara sa , filhos(sul)": ("nome", 1, "00000009"),
        "BETA, (BETA)": ("nome", 1, "00000005"),
        "AGUA CLARA LTDA": ("nenhuma", 0, None),
        "FULANO - CPF: 111, FILHOS": ("nome", 1, "00000008"),
        "FILHOS 12345678000190, X": ("id", 1, "12345678"),
        "FILHOS 1.12.345.678/0001-90, X 123456780001901": ("id", 1, "12345678"),
        "cnpj: 123456780001901": ("nenhuma", 0, None),
        None: ("nenhuma", 0, None),
        "": ("nenhuma", 0, None),
    }
    rows = [("a.xlsx", i, "1", side) for i, side in enumerate(sides)] + [("a.xlsx", 0, "1", next(iter(sides))), ("a.xlsx", 99, "1", "B - CNPJ: 1")]
    bronze = spark.createDataFrame(rows, "arquivo_origem string, linha_planilha long, numero_processo string, polo_passivo string")
    got = recovery.recover_unidentified_defendants(bronze, spark.createDataFrame(companies, "cnpj_base string, razao_social string")).collect()
    assert sorted((r.linha_planilha, r.origem, r.candidatos, r.cnpj_base) for r in got) == [(i, *want) for i, want in enumerate(sides.values())]


def test_release_hides_people_but_keeps_counts(spark, data_root, tmp_path):
    tables, key = f"{data_root}/sf0.01", "made up for this test"
    got = case_jobs.pseudonymized_case_release(spark, tables, key, str(tmp_path))
    assert got.columns == ["arquivo_origem", "linha_planilha", *[f.name for f in GOLD.fields if f.name != "status"]]

    def code(kind, text):
        return text and hmac.new(key.encode(), f"{kind}:{text}".encode(), hashlib.sha256).hexdigest()[:32]

    def lawyers(text):
        return text and ", ".join(code("advogado", entry) for entry in text.split(", "))

    want = []
    for row in jobs.gold_frame(spark, tables, keep=jobs.LINEAGE).distinct().collect():
        row = row.asDict()
        row.pop("status")
        if row["empresa_polo_ativo_cnpj"] is None and row["empresa_polo_ativo_nome"] not in release.PUBLIC_PLAINTIFFS:
            row["empresa_polo_ativo_nome"] = code("nome", row["empresa_polo_ativo_nome"])
        row |= {"numero_processo": code("processo", row["numero_processo"]), "adv_ativo": lawyers(row["adv_ativo"]), "adv_passivo": lawyers(row["adv_passivo"])}
        want.append(tuple(row.values()))
    rows = list(map(tuple, got.collect()))
    assert Counter(rows) == Counter(want)
    with pytest.raises(ValueError):
        release.keyed_code(F.lit("x"), "", "nome")


def test_every_party_is_listed_with_its_place(spark):
    # parties made up for this test
    sides = {
        "Água Clara Ltda - CNPJ: 12.345.678/0001-90 (REU), ,\nAna-Maria Reis - OAB/PA 12 (ADVOGADA)": [
            (1, "empresa", "ÁGUA CLARA LTDA", "12345678000190"), (3, "advogado", "ANA-MARIA REIS", None),
        ],
        "Chefe - Ibama do Norte -cnpj:\u00a01-2, João\u00a0- CPF: 1.2 (REU), João\u00a0- CPF: 1.2 (REU)": [
            (1, "empresa", "IBAMA", "12"), (2, "pessoa_fisica", "JOÃO", "12"), (3, "pessoa_fisica", "JOÃO", "12"),
        ],
        "COABE (REU), (REU), - CPF: ./-, CNPJ 12": [(1, "outro", "COABE", None), (2, "outro", None, None), (3, "pessoa_fisica", None, None), (4, "empresa", "CNPJ 12", None)],
        " ,\n": [],
        None: [],
    }
    rows = [("a.xlsx", i, "1", side, None) for i, side in enumerate(sides)] + [("a.xlsx", 0, "1", next(iter(sides)), None), ("b.xlsx", 0, None, None, "X")]
    bronze = spark.createDataFrame(rows, "arquivo_origem string, linha_planilha long, numero_processo string, polo_ativo string, polo_passivo string")
    want = [("a.xlsx", i, "1", "ativo", *party) for i, found in enumerate(sides.values()) for party in found]
    assert sorted(map(tuple, parties.case_parties(bronze).collect())) == [*want, ("b.xlsx", 0, None, "passivo", 1, "outro", "X", None)]


def test_counts_follow_cases_that_move_close_and_come_late(spark, tmp_path):
    def scrape(case, month, day, subject="FAUNA", status="ATIVO", side="X - CNPJ: 1", batch=None):
        at = dt.datetime(2024, month, day)
        row = {
            "numero_processo": case, "data_distribuicao_raw": "01/01/2020", "jurisdicao": "Belém-PA", "assunto_raw": subject, "status_raw": status,
            "polo_passivo": side, "arquivo_origem": "a.xlsx", "linha_planilha": day, "extraido_em": at,
        }
        return tuple(row.get(f.name) for f in RAW_CASES.fields) + (dt.date(2024, batch or month, 1),)

    def merge(*scrapes):
        # a store object of its own for every batch, as after a restart
        frame = spark.createDataFrame(scrapes, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_CASES.fields) + ", mes date")
        CaseCountStore(spark, str(tmp_path)).merge(frame)
        rows = CaseCountStore(spark, str(tmp_path)).changes().collect()
        return sorted((r.mes.month, r.assunto_especifico[:5], r.finalizado, r.entradas, r.saidas, r.casos) for r in rows)

    first = [scrape("1", 1, 5), scrape("1", 1, 2, "MULTA"), scrape("2", 1, 3), scrape("3", 1, 4, side="Y"), scrape("x", 1, 4)]
    january = [(1, "FAUNA", False, 2, 0, 2)]
    assert merge(*first) == january
    assert merge(*first) == january
    february = [(2, "FAUNA", False, 1, 1, 2), (2, "FAUNA", True, 1, 0, 1)]
    assert merge(scrape("1", 2, 1), scrape("2", 2, 1, status="BAIXADO"), scrape("3", 2, 1)) == january + february
    # a late scrape of case 1 is older than what is known; case 2 leaves silver, and the fourth case passes through March
    late = [scrape("1", 1, 3, "MULTA", batch=3), scrape("2", 3, 1, side=None), scrape("4", 3, 1), scrape("4", 4, 1, "MULTA")]
    march = [(3, "FAUNA", False, 1, 0, 3), (3, "FAUNA", True, 0, 1, 0)]
    april = [(4, "FAUNA", False, 0, 1, 2), (4, "MULTA", False, 1, 0, 1)]
    assert merge(*late) == january + february + march + april


def test_case_counts_resume_after_an_unpublished_batch(spark, data_root, tmp_path, monkeypatch):
    tables = f"{data_root}/sf0.001"
    whole = sorted(map(tuple, case_jobs.report_changes(spark, tables, str(tmp_path / "whole")).collect()))
    add, commits = PartedTable.add, []

    def stop_at_the_second(self, *args):
        commits.append(1)
        if len(commits) == 2:
            raise InterruptedError
        add(self, *args)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(PartedTable, "add", stop_at_the_second)
        case_jobs.report_changes(spark, tables, str(tmp_path / "resumed"))
    assert sorted(map(tuple, case_jobs.report_changes(spark, tables, str(tmp_path / "resumed")).collect())) == whole
