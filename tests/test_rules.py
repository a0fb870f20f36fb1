"""Row rules on hand-made edge cases with literal expected values.

All inputs are made up for the test: jurisdictions, subjects, statuses,
party texts, identifiers and registry values.
"""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from litigia.functions.text import pct
from litigia.operators import cases as C
from litigia.operators import parties as P
from litigia.operators import registry as R
from litigia.operators import reports as Q
from litigia.plans import medallion as M
from litigia.schemas import RAW_CASES


def apply(spark, values, fn, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


STATES = [
    ("Subseção Judiciária de Santarém-PA", "PA"),
    ("Seção Judiciária do Pará", "PA"),
    ("Seção Judiciária do Amazonas", "AM"),
    ("Seção Judiciária do Amapá", "AP"),
    ("SECAO JUDICIARIA DE RONDONIA", "RO"),
    ("Seção Judiciária de Roraima", "RR"),
    ("Seção Judiciária do Maranhão", "MA"),
    ("Subseção Judiciária de Gurupi-TO", "TO"),
    ("Seção Judiciária de Mato Grosso", "MT"),
    ("Seção Judiciária de Mato Grosso do Sul", "MT"),
    ("Divisa entre Tocantins e Acre", "AC"),
    ("Remetido para São Paulo", "PA"),
    ("Seção Judiciária da Paraíba", "PB"),
    ("Seção Judiciária do Distrito Federal", "DF"),
    ("Vara-XX do Acre", "XX"),
    ("Subseção de Sinop - MT", None),
    ("Turma-PAé", None),
    (None, None),
]


def test_extract_state(spark):
    assert apply(spark, [s for s, _ in STATES], C.extract_state) == [e for _, e in STATES]


def test_with_state_lower_cases_a_jurisdiction_once(spark):
    cases = C.with_state(spark.createDataFrame([(s,) for s, _ in [*STATES, *STATES, ("", None)]], "jurisdicao string"))
    assert [tuple(r) for r in cases.collect()] == [*STATES, *STATES, ("", None)]
    assert cases._jdf.queryExecution().optimizedPlan().toString().count("lower(jurisdicao") == 1


SUBJECTS = [
    ("Direito Previdenciário (195) - Pesca (7)", "OUTROS (NÃO AMBIENTAL)", 195, "DIREITO PREVIDENCIÁRIO"),
    ("Direito Ambiental (10110) - Flora (10113)", "PROTEÇÃO DE VEGETAÇÃO (FLORA/APP)", 10110, "DIREITO AMBIENTAL"),
    ("Mineração (11822)", "MINERAÇÃO", 11822, "MINERAÇÃO"),
    ("Direito Tributário (14) - TCFA", "TRIBUTÁRIO (TCFA)", 14, "DIREITO TRIBUTÁRIO"),
    ("Multa (10396)", "MULTA / INFRAÇÃO AMBIENTAL", 10396, "MULTA"),
    ("Unidade de Conservação (10118)", "UNIDADE DE CONSERVAÇÃO", 10118, "UNIDADE DE CONSERVAÇÃO"),
    ("Fauna (10114)", "FAUNA / PESCA", 10114, "FAUNA"),
    ("Patrimônio Cultural (11830)", "PATRIMÔNIO CULTURAL / HISTÓRICO", 11830, "PATRIMÔNIO CULTURAL"),
    ("Desapropriação (10121)", "DESAPROPRIAÇÃO", 10121, "DESAPROPRIAÇÃO"),
    ("Esbulho (10445)", "DISPUTA POSSESSÓRIA", 10445, "ESBULHO"),
    ("Licença Prévia (10111)", "LICENCIAMENTO AMBIENTAL", 10111, "LICENÇA PRÉVIA"),
    ("Dano Ambiental (10438)", "DANO / REPARAÇÃO AMBIENTAL", 10438, "DANO AMBIENTAL"),
    ("Dívida Ativa (6017)", "EXECUÇÃO DE DÍVIDA ATIVA", 6017, "DÍVIDA ATIVA"),
    ("Nulidade de Ato (11989)", "ADMINISTRATIVO (NULIDADE/RITO)", 11989, "NULIDADE DE ATO"),
    ("Zoneamento (11823)", "OUTROS TEMAS AMBIENTAIS", 11823, "ZONEAMENTO"),
    (None, "NÃO INFORMADO", None, None),
    ("Dano Ambiental (1) - Flora (2)", "PROTEÇÃO DE VEGETAÇÃO (FLORA/APP)", 1, "DANO AMBIENTAL"),
    ("Dívida Ativa - Multa (3)", "MULTA / INFRAÇÃO AMBIENTAL", 3, "DÍVIDA ATIVA"),
    ("Licenciamento Ambiental", "OUTROS TEMAS AMBIENTAIS", None, "LICENCIAMENTO AMBIENTAL"),
    ("Citação por WhatsApp", "PROTEÇÃO DE VEGETAÇÃO (FLORA/APP)", None, "CITAÇÃO POR WHATSAPP"),
    ("Sanções", "OUTROS TEMAS AMBIENTAIS", None, "SANÇÕES"),
    ("Divida Ativa", "OUTROS TEMAS AMBIENTAIS", None, "DIVIDA ATIVA"),
    ("Poluição (Ar) - Fumaça (007)", "DANO / REPARAÇÃO AMBIENTAL", 7, "POLUIÇÃO"),
    ("Código (99999999999999999999999)", "OUTROS TEMAS AMBIENTAIS", None, "CÓDIGO"),
]


def test_subject_rules(spark):
    texts = [s[0] for s in SUBJECTS]
    assert apply(spark, texts, C.classify_subject) == [s[1] for s in SUBJECTS]
    assert apply(spark, texts, C.extract_subject_code) == [s[2] for s in SUBJECTS]
    assert apply(spark, texts, C.extract_root_subject) == [s[3] for s in SUBJECTS]


def test_status_rules(spark):
    d = "14/07/2021"
    statuses = [
        f"{d} 10:15:00 - Arquivado definitivamente",
        f"Baixado em {d}",
        f"{d} - Conclusos para decisão",
        f"{d} - Processo desarquivado",
        f"{d} - Baixa definitiva; prazo até 31/12/2030",
        "Arquivado",
        None,
        "31/02/2020 - Baixado; 01/03/2020",
    ]
    day = dt.date(2021, 7, 14)
    assert apply(spark, statuses, C.extract_last_movement) == [day, day, day, day, day, None, None, None]
    assert apply(spark, statuses, C.flag_closed) == [True, True, False, True, False, True, False, True]


def test_filing_dates(spark):
    raw = ["05/03/2019", "5/3/2019", "31/02/2020", "05/03/2019 10:00", "2019-03-05", "5/3/19", None, " 05/03/2019"]
    d = dt.date(2019, 3, 5)
    assert apply(spark, raw, C.parse_filing_date) == [d, d, None, None, None, None, None, None]


N, CNPJ = "EMPRESA 7 LTDA", "00.000.007/0001-00"
PARTIES = [
    (f"{N} - CNPJ: {CNPJ} (REU)", N, CNPJ, None, "empresa"),
    (f"{N} (reu) - CNPJ: {CNPJ}, Ana Lima - OAB PA123 (ADVOGADO), Rui Melo - oab am45-A (advogado)",
     N, CNPJ, "ANA LIMA - OAB PA123, RUI MELO - OAB AM45", "empresa"),
    (f"[PASSIVO] Diretor Geral - {N} - CNPJ: {CNPJ}", N, CNPJ, None, "empresa"),
    (f"Eva Reis - CPF: 000.000.000-00,\n{N} S/A - CNPJ: {CNPJ}", f"{N} S/A", CNPJ, None, "empresa"),
    (f"Alfa Industria, {N} - CNPJ: {CNPJ}, Beta - CNPJ: 99.999.999/0001-00", N, CNPJ, None, "empresa"),
    (f"Ministério Público Federal - CNPJ: {CNPJ}", "MPF", CNPJ, None, "empresa"),
    (f"Superintendente Regional - Ibama - CNPJ: {CNPJ}", "IBAMA", CNPJ, None, "empresa"),
    (f"Kampf Madeiras - CNPJ: {CNPJ}", "MPF", CNPJ, None, "empresa"),
    (f"{N}-CNPJ:{CNPJ}, Bia Luz - OAB RO9 (ADVOGADA)", N, CNPJ, None, "empresa"),
    ("[ATIVO] Ana-Maria Dias - CPF: 000.000.000-00", "[ATIVO] ANA", None, None, "pessoa_fisica"),
    ("Incra (AUTOR)", "INCRA", None, None, "outro"),
    (f"{N} - cnpj: {CNPJ}", N, None, None, "empresa"),
    (None, None, None, None, None),
    ("", "", None, None, "outro"),
    ("Chefe - Coordenador de Operações - Serraria Beta - CNPJ: 1.2/3-4", "SERRARIA BETA", "1.2/3-4", None, "empresa"),
    ("Instituto Brasileiro do Meio Ambiente e dos Recursos Naturais Renováveis - CNPJ: 1", "IBAMA", "1", None, "empresa"),
]


def test_party_rules(spark):
    texts = [p[0] for p in PARTIES]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    name, cnpj = P.extract_company("x")
    rows = df.select(name, cnpj, P.extract_lawyers("x"), P.classify_party_type("x")).collect()
    assert [tuple(r) for r in rows] == [p[1:] for p in PARTIES]


SIZES = [
    ("204-6", "1000,00", "01", "GIGANTE / MULTINACIONAL", "GIGANTE / MULTINACIONAL"),
    ("1104", "90000000,00", "05", "SETOR PUBLICO", "SETOR PUBLICO"),
    ("2062", "50.000.000,01", "01", "GIGANTE / MULTINACIONAL", "GIGANTE / MULTINACIONAL"),
    ("2062", "50000000,00", "01", "GRANDE EMPRESA", "GRANDE EMPRESA"),
    ("2062", "1000,00", "05", "GRANDE EMPRESA", "GRANDE EMPRESA"),
    ("2062", "5000000,00", "03", "MÉDIA EMPRESA", "GRANDE EMPRESA"),
    ("2062", "1000000,01", "01", "MÉDIA EMPRESA", "GRANDE EMPRESA"),
    ("2062", "1000000,00", "00", "PME / PEQUENO NEGÓCIO", "GRANDE EMPRESA"),
    ("2054", None, None, "GIGANTE / MULTINACIONAL", "GIGANTE / MULTINACIONAL"),
    ("2135", "nan", "x", "PME / PEQUENO NEGÓCIO", "GRANDE EMPRESA"),
    (None, None, None, "PME / PEQUENO NEGÓCIO", "GRANDE EMPRESA"),
]


@pytest.mark.parametrize("name,column", [("EMPRESA 1 LTDA", 3), ("EMPRESA 1 S/A", 4)])
def test_company_size(spark, name, column):
    df = spark.createDataFrame([s[:3] + (name,) for s in SIZES], "nj string, cap string, porte string, nome string")
    got = [r[0] for r in df.select(R.classify_company_size("nj", "cap", "porte", "nome")).collect()]
    assert got == [s[column] for s in SIZES]


def test_single_column_rules(spark):
    assert apply(spark, ["0001234-56.2019.4.01.3900", "123", "123456789012345678901", None],
                 C.normalize_case_number) == ["00012345620194013900", "00000000000000000123", "123456789012345678901", None]
    assert apply(spark, ["9ª Vara Federal\nEndereço: Rua A", None], C.extract_court_name) == ["9ª Vara Federal", None]
    assert apply(spark, ["Execução Fiscal (1116)"], C.extract_case_class) == ["Execução Fiscal"]
    assert apply(spark, ["12.345.678/0001-00", "12.", None], R.derive_cnpj_root) == ["12345678", "00000012", None]
    caps = apply(spark, ["1.234.567,89", "1000.50", "abc", None, "nan", ""], lambda c: R.parse_capital(c).cast("decimal(20,2)"))
    assert caps == [Decimal("1234567.89"), Decimal("100050.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00")]
    assert apply(spark, ["0111-3/01", "724301", "0411301", None, "8411600"], R.map_sector) == [
        "Agropecuária e Agricultura", "Indústria Extrativa", "SETOR NÃO IDENTIFICADO", "SETOR NÃO IDENTIFICADO",
        "Administração Pública e Defesa",
    ]


def test_severity_and_risk(spark):
    labels = ["DANO / REPARAÇÃO AMBIENTAL", "MINERAÇÃO", "TRIBUTÁRIO (TCFA)", "NÃO INFORMADO", None]
    assert apply(spark, labels, Q.classify_severity) == ["ALTA", "MÉDIA", "BAIXA", "BAIXA", "BAIXA"]
    assert apply(spark, labels, Q.classify_financial_risk) == [None, None, "Risco Tributário", None, None]


def test_exact_percentages(spark):
    df = spark.createDataFrame([(23, 4000), (1, 3), (2, 3), (1, 8), (0, 5), (3, 0), (-1, 3), (None, 2)], "n long, d long")
    assert [r[0] for r in df.select(pct("n", "d")).collect()] == [0.58, 33.33, 66.67, 12.5, 0.0, None, -33.33, None]


_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(codec="utf-8"), max_size=60),
    st.sampled_from(["31/02/2020", "99/99/9999", "(99999999999999999999999)", "- CNPJ: ", "-OAB x", "nan", "1e400"]),
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(*[_TEXT] * 9), min_size=50, max_size=120))
def test_no_input_text_raises(spark, rows):
    # arbitrary made-up text in every raw column; all rows are kept in the region by a fixed jurisdiction
    data = [(r[0], "01/01/2020", "Vara-PA " + (r[2] or ""), *r[3:9], "f.xlsx", i, None) for i, r in enumerate(rows)]
    raw = spark.createDataFrame(data, RAW_CASES)
    silver = M.parse_silver(M.build_bronze(raw))
    assert silver.count() == len(rows)
