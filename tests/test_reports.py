"""Gold reports against the reference SQL."""

import pytest
from helpers import assert_columns, assert_same, duck_connection

from litigia.operators import reports as Q
from litigia.operators import reports_sql as S
from litigia.plans import jobs

REPORTS = [
    ("cases_by_state", Q.cases_by_state, S.CASES_BY_STATE_SQL, True, "estado string, total bigint"),
    ("severity_heatmap", Q.severity_heatmap, S.SEVERITY_HEATMAP_SQL, True,
     "estado string, assunto_especifico string, qtd_processos bigint, severidade string"),
    ("subject_distribution", Q.subject_distribution, S.SUBJECT_DISTRIBUTION_SQL, True,
     "assunto_especifico string, total bigint, percentual double"),
    ("subjects_by_company", Q.subjects_by_company, S.SUBJECTS_BY_COMPANY_SQL, True,
     "assunto_especifico string, empresa_polo_passivo_nome string, total bigint"),
    ("top_defendants_by_state", Q.top_defendants_by_state, S.TOP_DEFENDANTS_BY_STATE_SQL, True,
     "estado string, empresa_polo_passivo_nome string, total bigint, ranking bigint"),
    ("duration_by_subject", Q.duration_by_subject, S.DURATION_BY_SUBJECT_SQL, True,
     "assunto_especifico string, tempo_medio_dias double, total_casos bigint"),
    ("cases_by_cnpj", lambda g: Q.cases_by_cnpj(g, "99.900.201/0001-31"), S.CASES_BY_CNPJ_SQL, True,
     "empresa_polo_passivo_nome string, numero_processo string, ano_distribuicao bigint, assunto string, "
     "assunto_especifico string, estado string, status string, finalizado boolean, tempo_processo_dias bigint"),
    ("financial_risk_summary", Q.financial_risk_summary, S.FINANCIAL_RISK_SUMMARY_SQL, False,
     "assunto_especifico string, total_processos bigint, tipo_risco string"),
    ("top_defendants", Q.top_defendants, S.TOP_DEFENDANTS_SQL, True,
     "empresa_polo_passivo_nome string, empresa_polo_passivo_cnpj string, total bigint"),
    ("closure_rate_by_state", Q.closure_rate_by_state, S.CLOSURE_RATE_BY_STATE_SQL, True,
     "estado string, total_processos bigint, processos_finalizados bigint, percentual_finalizados double"),
    ("duration_stats", Q.duration_stats, S.DURATION_STATS_SQL, True,
     "media_dias double, mediana_dias double, desvio_padrao double, p90_atraso double"),
    ("cases_by_year", Q.cases_by_year, S.CASES_BY_YEAR_SQL, True, "ano_distribuicao bigint, total bigint"),
    ("cases_by_company_size", Q.cases_by_company_size, S.CASES_BY_COMPANY_SIZE_SQL, True,
     "porte string, total bigint, percentual double"),
    ("duration_by_size_and_subject", Q.duration_by_size_and_subject, S.DURATION_BY_SIZE_AND_SUBJECT_SQL, True,
     "porte string, assunto_especifico string, tempo_medio_dias double, total_casos bigint"),
    ("cases_by_sector", Q.cases_by_sector, S.CASES_BY_SECTOR_SQL, True, "setor_atuacao_passivo string, total bigint"),
    ("top_company_subjects", Q.top_company_subjects, S.TOP_COMPANY_SUBJECTS_SQL, False,
     "assunto_especifico string, empresa_polo_passivo_nome string, total bigint"),
    ("state_top_defendants", Q.state_top_defendants, S.STATE_TOP_DEFENDANTS_SQL, True,
     "estado string, empresa_polo_passivo_nome string, total bigint, ranking bigint"),
    ("severity_by_state", Q.severity_by_state, S.SEVERITY_BY_STATE_SQL, True,
     "estado string, severidade string, qtd_processos bigint"),
    ("ranked_states", Q.ranked_states, S.RANKED_STATES_SQL, True, "estado string"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def gold_and_duck(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    gold = jobs.gold_frame(spark, tables).checkpoint()
    return gold, duck_connection(tables)


@pytest.mark.parametrize("name,report,sql,ordered,columns", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_reference(gold_and_duck, name, report, sql, ordered, columns):
    gold, con = gold_and_duck
    out = report(gold)
    assert_columns(out, columns)
    assert_same(out, con.sql(sql).fetchall(), ordered=ordered)
