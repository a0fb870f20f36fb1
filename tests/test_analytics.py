"""Further gold analyses, raw history and quality jobs against the reference SQL."""

import pytest
from helpers import assert_columns, assert_same, duck_connection

from litigia.operators import analytics as A
from litigia.operators import analytics_sql as S
from litigia.operators import history_sql as HS
from litigia.plans import jobs

GOLD_ANALYSES = [
    ("case_risk_labels", A.case_risk_labels, S.CASE_RISK_LABELS_SQL, False,
     "numero_processo string, estado string, assunto_especifico string, severidade string, tipo_risco string"),
    ("court_workload", A.court_workload, S.COURT_WORKLOAD_SQL, False,
     "estado string, orgao_nome string, total bigint, abertos bigint, finalizados bigint, tempo_medio_dias double"),
    ("cases_by_class", A.cases_by_class, S.CASES_BY_CLASS_SQL, True,
     "classe_judicial string, total bigint, finalizados bigint, percentual_finalizados double, tempo_medio_dias double"),
    ("closure_rate_by_size", A.closure_rate_by_size, S.CLOSURE_RATE_BY_SIZE_SQL, False,
     "porte string, total bigint, finalizados bigint, percentual_finalizados double, tempo_medio_dias double"),
    ("cases_by_state_and_year", A.cases_by_state_and_year, S.CASES_BY_STATE_AND_YEAR_SQL, False,
     "estado string, ano_distribuicao bigint, total bigint, finalizados bigint, percentual_finalizados double"),
    ("subject_trend_by_year", A.subject_trend_by_year, S.SUBJECT_TREND_BY_YEAR_SQL, False,
     "ano_distribuicao bigint, assunto_especifico string, total bigint, participacao double"),
    ("sector_severity_matrix", A.sector_severity_matrix, S.SECTOR_SEVERITY_MATRIX_SQL, False,
     "setor_atuacao_passivo string, severidade string, total bigint"),
    ("duration_percentiles_by_state", A.duration_percentiles_by_state, S.DURATION_PERCENTILES_BY_STATE_SQL, False,
     "estado string, n bigint, mediana_dias double, p90_dias double, media_dias double"),
    ("agency_plaintiff_share", A.agency_plaintiff_share, S.AGENCY_PLAINTIFF_SHARE_SQL, False,
     "estado string, ibama bigint, incra bigint, mpf bigint, outros bigint, total bigint, percentual_agencias double"),
    ("public_vs_private_by_state", A.public_vs_private_by_state, S.PUBLIC_VS_PRIVATE_BY_STATE_SQL, False,
     "estado string, publico bigint, privado bigint, total bigint, percentual_publico double"),
    ("risk_exposure_by_sector", A.risk_exposure_by_sector, S.RISK_EXPOSURE_BY_SECTOR_SQL, False,
     "setor_atuacao_passivo string, tipo_risco string, total_processos bigint, percentual_setor double"),
    ("multi_state_defendants", A.multi_state_defendants, S.MULTI_STATE_DEFENDANTS_SQL, False,
     "cnpj_base_passivo string, estados bigint, lista_estados array<string>, total bigint"),
    ("top_high_severity_defendants", A.top_high_severity_defendants, S.TOP_HIGH_SEVERITY_DEFENDANTS_SQL, True,
     "cnpj_base_passivo string, casos_alta bigint, total bigint, ranking bigint"),
    ("company_litigation_profile", A.company_litigation_profile, S.COMPANY_LITIGATION_PROFILE_SQL, False,
     "cnpj_base_passivo string, nome string, categoria string, total bigint, finalizados bigint, estados bigint, "
     "alta_severidade bigint, tempo_medio_dias double, primeiro_ano bigint, ultimo_ano bigint"),
    ("plaintiff_defendant_pairs", A.plaintiff_defendant_pairs, S.PLAINTIFF_DEFENDANT_PAIRS_SQL, False,
     "empresa_polo_ativo_nome string, empresa_polo_passivo_nome string, total bigint, finalizados bigint, "
     "primeiro_ano bigint, ultimo_ano bigint"),
    ("lawyer_caseload", A.lawyer_caseload, S.LAWYER_CASELOAD_SQL, False,
     "advogado string, casos_ativo bigint, casos_passivo bigint, casos_total bigint, estados bigint"),
    ("defense_counsel_by_company", A.defense_counsel_by_company, S.DEFENSE_COUNSEL_BY_COMPANY_SQL, False,
     "cnpj_base_passivo string, advogado string, casos bigint, ranking bigint"),
    ("yoy_filings_by_state", A.yoy_filings_by_state, S.YOY_FILINGS_BY_STATE_SQL, False,
     "estado string, ano_distribuicao bigint, total bigint, anterior bigint, variacao_percentual double"),
    ("defendant_concentration_by_state", A.defendant_concentration_by_state, S.DEFENDANT_CONCENTRATION_BY_STATE_SQL,
     False, "estado string, total bigint, raizes bigint, principais bigint, percentual_principais double"),
]

JOBS = [
    ("enrichment_coverage", jobs.enrichment_coverage, S.ENRICHMENT_COVERAGE_SQL, False,
     "polo string, linhas bigint, com_cnpj bigint, encontrados bigint, percentual_encontrados double"),
    ("company_profiles", jobs.company_profiles, S.COMPANY_PROFILES_SQL, False,
     "cnpj_base string, natureza_juridica string, capital_social string, porte string, "
     "cnae_fiscal_principal string, capital_valor decimal(20,2), setor_atuacao string"),
    ("monthly_filings_rolling", jobs.monthly_filings_rolling, S.MONTHLY_FILINGS_ROLLING_SQL, False,
     "estado string, mes date, processos bigint, processos_12m bigint"),
    ("classify_party_type", jobs.classify_party_type, HS.CLASSIFY_PARTY_TYPE_SQL, False,
     "arquivo_origem string, linha_planilha bigint, tipo_parte_ativa string, tipo_parte_passiva string"),
    ("case_timeline", jobs.case_timeline, HS.CASE_TIMELINE_SQL, False,
     "arquivo_origem string, linha_planilha bigint, numero_processo string, estado string, data_distribuicao date, "
     "ultima_movimentacao date, tempo_processo_dias bigint, finalizado boolean"),
    ("duplicate_case_numbers", jobs.duplicate_case_numbers, HS.DUPLICATE_CASE_NUMBERS_SQL, False,
     "numero_processo string, linhas bigint, linhas_distintas bigint, grafias bigint, "
     "primeira_extracao timestamp, ultima_extracao timestamp"),
    ("latest_case_snapshot", jobs.latest_case_snapshot, HS.LATEST_CASE_SNAPSHOT_SQL, False,
     "numero_processo string, extraido_em timestamp, arquivo_origem string, linha_planilha bigint, "
     "status_raw string, versoes bigint"),
    ("case_status_history", jobs.case_status_history, HS.CASE_STATUS_HISTORY_SQL, False,
     "numero_processo string, versao bigint, status_raw string, valido_de timestamp, valido_ate timestamp, atual boolean"),
    ("stale_open_cases", jobs.stale_open_cases, HS.STALE_OPEN_CASES_SQL, False,
     "numero_processo string, estado string, assunto_especifico string, ultima_movimentacao date, dias_parado bigint"),
    ("unmatched_litigant_roots", jobs.unmatched_litigant_roots, HS.UNMATCHED_LITIGANT_ROOTS_SQL, True,
     "cnpj_base string, casos_ativo bigint, casos_passivo bigint"),
    ("ingest_batch_audit", jobs.ingest_batch_audit, HS.INGEST_BATCH_AUDIT_SQL, False,
     "arquivo_origem string, linhas bigint, repetidas bigint, sem_data bigint, fora_da_regiao bigint, "
     "sem_cnpj_reu bigint, aceitas bigint, primeira_extracao timestamp, ultima_extracao timestamp"),
    ("validate_contract", jobs.validate_contract, HS.VALIDATE_CONTRACT_SQL, False,
     "numero_processo string, estado string, violacoes array<string>, valido boolean"),
    ("status_transitions", jobs.status_transitions, HS.STATUS_TRANSITIONS_SQL, False,
     "estado string, mes date, fechamentos bigint"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    return tables, jobs.gold_frame(spark, tables), duck_connection(tables)


@pytest.mark.parametrize("name,fn,sql,ordered,columns", GOLD_ANALYSES, ids=[r[0] for r in GOLD_ANALYSES])
def test_gold_analysis_matches_reference(scale, name, fn, sql, ordered, columns):
    _, gold, con = scale
    out = fn(gold)
    assert_columns(out, columns)
    assert_same(out, con.sql(sql).fetchall(), ordered=ordered)


@pytest.mark.parametrize("name,fn,sql,ordered,columns", JOBS, ids=[r[0] for r in JOBS])
def test_job_matches_reference(spark, scale, name, fn, sql, ordered, columns):
    tables, _, con = scale
    out = fn(spark, tables)
    assert_columns(out, columns)
    assert_same(out, con.sql(sql).fetchall(), ordered=ordered)
