"""Reports and joins on small hand-built tables with literal expected results.

Every row here is made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from litigia.operators import registry as R
from litigia.operators import reports as Q
from litigia.plans import medallion as M
from litigia.schemas import GOLD, SILVER

PRIVATE = "PME / PEQUENO NEGÓCIO"


def gold_rows(spark, rows):
    """Gold rows from dicts; unspecified columns are null, finalizado defaults to false."""
    names = GOLD.fieldNames()
    data = []
    for r in rows:
        full = {n: None for n in names}
        full.update({"finalizado": False, "estado": "PA", "categoria_passivo": PRIVATE})
        full.update(r)
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, GOLD)


def test_duration_by_subject_threshold_and_null_durations(spark):
    rows = [{"assunto_especifico": "A", "finalizado": True, "tempo_processo_dias": 10}] * 5
    rows += [{"assunto_especifico": "B", "finalizado": True, "tempo_processo_dias": d} for d in (1, 2, 3, 4, 5, None)]
    out = Q.duration_by_subject(gold_rows(spark, rows)).collect()
    assert [(r.assunto_especifico, r.tempo_medio_dias, r.total_casos) for r in out] == [("B", 3.0, 6)]


@pytest.mark.parametrize(
    "durations,expected",
    [
        ([10, 20, 30, 40, None], (25.0, 25.0, 12.909944, 37.0)),
        ([10], (10.0, 10.0, None, 10.0)),
        ([], (None, None, None, 0.0)),
        ([None, None], (None, None, None, None)),
    ],
)
def test_duration_stats_edges(spark, durations, expected):
    rows = [{"finalizado": True, "tempo_processo_dias": d} for d in durations]
    rows.append({"finalizado": False, "tempo_processo_dias": 999})
    (row,) = Q.duration_stats(gold_rows(spark, rows)).collect()
    got = tuple(None if v is None else round(v, 6) for v in row)
    assert got == expected


def test_cases_by_year_orders_null_last(spark):
    rows = [{"ano_distribuicao": y} for y in (2020, None, 2018, 2020)]
    out = [tuple(r) for r in Q.cases_by_year(gold_rows(spark, rows)).collect()]
    assert out == [(2018, 1), (2020, 2), (None, 1)]


def test_duration_by_size_and_subject_threshold(spark):
    rows = [{"assunto_especifico": "A", "finalizado": True, "tempo_processo_dias": 1}] * 2
    rows += [{"assunto_especifico": "B", "finalizado": True, "tempo_processo_dias": 4}] * 3
    out = [(r.assunto_especifico, r.total_casos) for r in Q.duration_by_size_and_subject(gold_rows(spark, rows)).collect()]
    assert out == [("B", 3)]


def test_branches_merge_by_name_but_not_by_cnpj(spark):
    rows = [
        {"empresa_polo_passivo_nome": "X", "empresa_polo_passivo_cnpj": "11.111.111/0001-11"},
        {"empresa_polo_passivo_nome": "X", "empresa_polo_passivo_cnpj": "11.111.111/0002-22"},
    ]
    gold = gold_rows(spark, rows)
    by_state = [(r.empresa_polo_passivo_nome, r.total) for r in Q.top_defendants_by_state(gold).collect()]
    assert by_state == [("X", 2)]
    assert sorted(r.total for r in Q.top_defendants(gold).collect()) == [1, 1]


def test_ranking_ties_break_by_name(spark):
    rows = [{"empresa_polo_passivo_nome": n, "empresa_polo_passivo_cnpj": "1"} for n in ("B", "A")]
    out = Q.top_defendants_by_state(gold_rows(spark, rows), limit=1).collect()
    assert [(r.empresa_polo_passivo_nome, r.ranking) for r in out] == [("A", 1)]


def test_public_sector_and_unknown_class_are_not_private(spark):
    rows = [
        {"empresa_polo_passivo_nome": "P", "categoria_passivo": "SETOR PUBLICO"},
        {"empresa_polo_passivo_nome": "U", "categoria_passivo": None},
        {"empresa_polo_passivo_nome": "K"},
    ]
    out = [r.empresa_polo_passivo_nome for r in Q.top_defendants(gold_rows(spark, rows)).collect()]
    assert out == ["K"]


def test_top_company_subjects_uses_only_the_top_pairs(spark):
    rows = []
    # company Z has the largest total, spread over many small pairs that miss the top 3
    rows += [{"assunto_especifico": f"S{i}", "empresa_polo_passivo_nome": "Z"} for i in range(6)]
    rows += [{"assunto_especifico": "S0", "empresa_polo_passivo_nome": "A"}] * 3
    rows += [{"assunto_especifico": "S1", "empresa_polo_passivo_nome": "B"}] * 2
    rows += [{"assunto_especifico": "S2", "empresa_polo_passivo_nome": "C"}] * 2
    out = Q.top_company_subjects(gold_rows(spark, rows), top_n=3, pairs=3).collect()
    assert sorted((r.empresa_polo_passivo_nome, r.total) for r in out) == [("A", 3), ("B", 2), ("C", 2)]


def test_subject_share_uses_all_rows_before_the_limit(spark):
    rows = [{"assunto_especifico": s} for s, n in (("A", 3), ("B", 2), ("C", 1)) for _ in range(n)]
    out = [(r.assunto_especifico, r.percentual) for r in Q.subject_distribution(gold_rows(spark, rows), limit=2).collect()]
    assert out == [("A", 50.0), ("B", 33.33)]


def test_cases_by_cnpj_digits_only(spark):
    rows = [
        {"empresa_polo_passivo_cnpj": "12.345.678/0001-90", "cnpj_base_passivo": "12345678", "numero_processo": "2"},
        {"empresa_polo_passivo_cnpj": "12345678000190", "cnpj_base_passivo": "12345678", "numero_processo": "1"},
    ]
    gold = gold_rows(spark, rows)
    assert [r.numero_processo for r in Q.cases_by_cnpj(gold, "12.345.678/0001-90").collect()] == ["1", "2"]
    assert Q.cases_by_cnpj(gold, "12345678").count() == 0


def silver_rows(spark, rows):
    names = SILVER.fieldNames()
    data = []
    for r in rows:
        full = {n: None for n in names}
        full.update({"finalizado": False, "estado": "PA", "empresa_polo_passivo_cnpj": "00.000.009/0001-00",
                     "empresa_polo_passivo_nome": "Y"})
        full.update(r)
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, SILVER)


def registries(spark, companies, establishments):
    comp = spark.createDataFrame(companies, "cnpj_base string, natureza_juridica string, capital_social string, porte string")
    est = spark.createDataFrame(establishments, "cnpj_basico string, cnae_fiscal_principal string")
    return comp, est


def test_gold_joins(spark):
    silver = silver_rows(
        spark,
        [
            # profile takes the lowest activity code of the root's establishments
            {"empresa_polo_passivo_cnpj": "00.000.001/0001-00"},
            # a company without establishments: registry class, no code, unknown sector
            {"empresa_polo_passivo_cnpj": "00.000.002/0001-00"},
            # establishments without a company row give no profile
            {"empresa_polo_passivo_cnpj": "00.000.003/0001-00", "empresa_polo_passivo_nome": "Z S/A"},
            # a duplicated company row keeps one gold row per silver row
            {"empresa_polo_passivo_cnpj": "00.000.004/0001-00"},
            # a plaintiff without CNPJ never matches the all-zero root
            {"empresa_polo_ativo_cnpj": None, "empresa_polo_passivo_cnpj": "00.000.004/0002-00"},
        ],
    )
    comp, est = registries(
        spark,
        [("1", "2062", "1000,00", "01"), ("00000002", "2046", "1,00", "01"), ("4", "2062", "10,00", "01"),
         ("4", "2062", "10,00", "01"), ("00000000", "1015", "0", "00")],
        [("00000001", "4711302"), ("00000001", "0111301"), ("00000003", "0111301")],
    )
    gold = M.build_gold(silver, comp, est).orderBy("empresa_polo_passivo_cnpj").collect()
    assert len(gold) == 5
    first, second, third, fourth, fifth = gold
    assert (first.cnae_fiscal_principal_passivo, first.setor_atuacao_passivo) == ("0111301", "Agropecuária e Agricultura")
    assert (second.categoria_passivo, second.cnae_fiscal_principal_passivo, second.setor_atuacao_passivo) == (
        "GIGANTE / MULTINACIONAL", None, "SETOR NÃO IDENTIFICADO")
    assert (third.categoria_passivo, third.cnae_fiscal_principal_passivo) == ("GRANDE EMPRESA", None)
    assert fourth.categoria_passivo == PRIVATE
    assert (fifth.cnpj_base_ativo, fifth.categoria_ativo) == (None, PRIVATE)


def test_plaintiff_class_uses_its_own_name(spark):
    silver = silver_rows(spark, [{"empresa_polo_ativo_cnpj": "00.000.005/0001-00", "empresa_polo_ativo_nome": "P",
                                   "empresa_polo_passivo_nome": "X S/A"}])
    comp, est = registries(spark, [("5", "2062", "10,00", "01")], [])
    (row,) = M.build_gold(silver, comp, est).collect()
    assert (row.categoria_ativo, row.categoria_passivo) == (PRIVATE, "GRANDE EMPRESA")


def test_profiles_are_unique_per_root(spark, data_root):
    from litigia.plans import jobs

    profiles = jobs.company_profiles(spark, f"{data_root}/odd")
    assert profiles.count() == profiles.select("cnpj_base").distinct().count()
    assert profiles.where(F.length("cnpj_base") != 8).count() == 0
    assert R.litigant_roots(jobs.silver_stored(spark, f"{data_root}/odd")).where("cnpj_base IS NULL").count() == 0


def test_enrichment_can_keep_profile_details(spark):
    silver = silver_rows(spark, [{"empresa_polo_passivo_cnpj": "00.000.006/0001-00"}])
    comp, est = registries(spark, [("6", "206-2", "5,00", "03")], [])
    profiles = R.company_profiles(R.litigant_roots(silver), comp, est)
    out = R.enrich_side(R.enrich_side(silver, profiles, "ativo", keep_details=True), profiles, "passivo", keep_details=True)
    (row,) = out.collect()
    assert (row.natureza_juridica_passivo, row.capital_social_passivo, row.porte_passivo) == ("206-2", "5,00", "03")
    assert row.natureza_juridica_ativo is None and row.categoria_passivo == PRIVATE


def test_registry_rules_run_once_per_company(spark):
    """Above the join with the profiles, a case only looks at its party's name."""
    details = [("1", "2062", "2.000.000,00", "01"), ("2", "2062", "nan", "x"), ("3", "1104", "1,00", None), ("4", None, None, "05"), ("5", "205-4", None, None)]
    names = ["A LTDA", "A S/A", "a s.a.", None]
    silver = silver_rows(spark, [
        {"empresa_polo_passivo_cnpj": cnpj, "empresa_polo_passivo_nome": name}
        for cnpj in [f"00.000.00{root}/0001-00" for root in range(1, 7)] + [None] for name in names
    ])
    comp, est = registries(spark, details, [("00000001", "724301"), ("00000002", "0411301")])
    gold = R.enrich_side(silver, R.company_profiles(R.litigant_roots(silver), comp, est), "passivo", keep_details=True)
    sides = ["natureza_juridica_passivo", "capital_social_passivo", "porte_passivo", "empresa_polo_passivo_nome"]
    rules = (R.classify_company_size(*sides), R.map_sector("cnae_fiscal_principal_passivo"))
    rows = gold.select("categoria_passivo", "setor_atuacao_passivo", *rules).collect()
    assert len(rows) == 28 and all((size, sector) == (by_case, by_code) for size, sector, by_case, by_code in rows)
    plan = M.build_gold(silver, comp, est).select("categoria_passivo")._jdf.queryExecution().optimizedPlan().toString()
    above_join = plan.partition("Join")[0]
    assert "GRANDE EMPRESA" in above_join and "decimal" not in above_join
