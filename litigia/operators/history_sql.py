"""Reference SQL (DuckDB dialect) of the raw history and data-quality queries, for the tests."""

from __future__ import annotations

from litigia import rules
from litigia.plans.medallion_sql import STATE_SQL_EXPR, with_layers

CASE_KEY_SQL_EXPR = (
    "(CASE WHEN regexp_replace(numero_processo, '[^0-9]', '', 'g') = '' THEN NULL "
    "WHEN length(regexp_replace(numero_processo, '[^0-9]', '', 'g')) >= 20 "
    "THEN regexp_replace(numero_processo, '[^0-9]', '', 'g') "
    "ELSE lpad(regexp_replace(numero_processo, '[^0-9]', '', 'g'), 20, '0') END)"
)

_TYPE = (
    "CASE WHEN {c} IS NULL THEN NULL WHEN contains(upper({c}), 'CNPJ') THEN 'empresa' "
    "WHEN contains(upper({c}), 'CPF') THEN 'pessoa_fisica' ELSE 'outro' END"
)

CLASSIFY_PARTY_TYPE_SQL = (
    f"SELECT DISTINCT arquivo_origem, linha_planilha, {_TYPE.format(c='polo_ativo')} AS tipo_parte_ativa, "
    f"{_TYPE.format(c='polo_passivo')} AS tipo_parte_passiva FROM raw_cases"
)

CASE_TIMELINE_SQL = with_layers(
    "SELECT DISTINCT arquivo_origem, linha_planilha, numero_processo, estado, _filed AS data_distribuicao, "
    "_last AS ultima_movimentacao, CAST(date_diff('day', _filed, _last) AS BIGINT) AS tempo_processo_dias, finalizado "
    "FROM silver_parsed"
)

DUPLICATE_CASE_NUMBERS_SQL = (
    f"SELECT {CASE_KEY_SQL_EXPR} AS numero_processo, count(*) AS linhas, "
    "count(DISTINCT (arquivo_origem, linha_planilha)) AS linhas_distintas, count(DISTINCT numero_processo) AS grafias, "
    "min(extraido_em) AS primeira_extracao, max(extraido_em) AS ultima_extracao FROM raw_cases "
    f"WHERE {CASE_KEY_SQL_EXPR} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"
)

LATEST_ROWS_SQL = (
    f"SELECT *, {CASE_KEY_SQL_EXPR} AS _key, count(DISTINCT (arquivo_origem, linha_planilha)) OVER (PARTITION BY {CASE_KEY_SQL_EXPR}) AS versoes "
    f"FROM raw_cases WHERE {CASE_KEY_SQL_EXPR} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {CASE_KEY_SQL_EXPR} "
    "ORDER BY extraido_em DESC, arquivo_origem DESC, linha_planilha DESC) = 1"
)

LATEST_CASE_SNAPSHOT_SQL = (
    f"SELECT _key AS numero_processo, extraido_em, arquivo_origem, linha_planilha, status_raw, versoes FROM ({LATEST_ROWS_SQL})"
)

CASE_STATUS_HISTORY_SQL = (
    "SELECT _key AS numero_processo, row_number() OVER w AS versao, status_raw, extraido_em AS valido_de, "
    "lead(extraido_em) OVER w AS valido_ate, lead(extraido_em) OVER w IS NULL AS atual FROM ("
    f"SELECT DISTINCT {CASE_KEY_SQL_EXPR} AS _key, arquivo_origem, linha_planilha, extraido_em, status_raw FROM raw_cases "
    f"WHERE {CASE_KEY_SQL_EXPR} IS NOT NULL) WINDOW w AS (PARTITION BY _key ORDER BY extraido_em, arquivo_origem, linha_planilha)"
)

STALE_OPEN_CASES_SQL = with_layers(
    "SELECT numero_processo, estado, assunto_especifico, _last AS ultima_movimentacao, "
    "date_diff('day', _last, DATE '2025-01-01') AS dias_parado FROM silver_parsed "
    "WHERE empresa_polo_passivo_cnpj IS NOT NULL AND NOT finalizado AND _last IS NOT NULL "
    "AND date_diff('day', _last, DATE '2025-01-01') > 365",
    source="latest_raw",
    prelude=f"latest_raw AS (SELECT * EXCLUDE (_key, versoes) FROM ({LATEST_ROWS_SQL}))",
)

UNMATCHED_LITIGANT_ROOTS_SQL = with_layers(
    ", s AS (SELECT lpad(substr(regexp_replace(empresa_polo_ativo_cnpj, '[^0-9]', '', 'g'), 1, 8), 8, '0') AS root, 1 AS a, 0 AS p "
    "FROM silver WHERE empresa_polo_ativo_cnpj IS NOT NULL UNION ALL "
    "SELECT lpad(substr(regexp_replace(empresa_polo_passivo_cnpj, '[^0-9]', '', 'g'), 1, 8), 8, '0'), 0, 1 FROM silver) "
    "SELECT root AS cnpj_base, sum(a)::BIGINT AS casos_ativo, sum(p)::BIGINT AS casos_passivo FROM s "
    "WHERE root NOT IN (SELECT CASE WHEN length(CAST(cnpj_base AS VARCHAR)) >= 8 THEN CAST(cnpj_base AS VARCHAR) "
    "ELSE lpad(CAST(cnpj_base AS VARCHAR), 8, '0') END FROM company_registry) "
    "GROUP BY root ORDER BY sum(a) + sum(p) DESC, root"
)

_STATES = ", ".join(f"'{s}'" for s in rules.LEGAL_AMAZON_STATES)

INGEST_BATCH_AUDIT_SQL = with_layers(
    ", parsed AS (SELECT arquivo_origem, linha_planilha, 1 AS kept FROM silver_parsed "
    "WHERE empresa_polo_passivo_cnpj IS NOT NULL), "
    "flags AS (SELECT r.arquivo_origem, r.linha_planilha, r.extraido_em, r.data_distribuicao_raw IS NOT NULL AS dated, "
    "b.estado IS NOT NULL AS region FROM raw_cases r "
    "LEFT JOIN (SELECT DISTINCT arquivo_origem, linha_planilha, estado FROM bronze) b USING (arquivo_origem, linha_planilha)), "
    "acc AS (SELECT DISTINCT arquivo_origem, linha_planilha FROM parsed) "
    "SELECT f.arquivo_origem, count(*) AS linhas, count(*) - count(DISTINCT f.linha_planilha) AS repetidas, "
    "count(*) FILTER (WHERE NOT dated) AS sem_data, count(*) FILTER (WHERE dated AND NOT region) AS fora_da_regiao, "
    "count(*) FILTER (WHERE region AND acc.arquivo_origem IS NULL) AS sem_cnpj_reu, "
    "count(*) FILTER (WHERE acc.arquivo_origem IS NOT NULL) AS aceitas, "
    "min(extraido_em) AS primeira_extracao, max(extraido_em) AS ultima_extracao "
    "FROM flags f LEFT JOIN acc ON acc.arquivo_origem = f.arquivo_origem AND acc.linha_planilha = f.linha_planilha "
    "GROUP BY f.arquivo_origem"
)

VALIDATE_CONTRACT_SQL = with_layers(
    "SELECT numero_processo, estado, list_filter([CASE WHEN numero_processo IS NULL OR numero_processo = '' "
    "THEN 'numero_processo_obrigatorio' END, CASE WHEN estado IS NOT NULL AND length(estado) <> 2 "
    "THEN 'estado_duas_letras' END], lambda x: x IS NOT NULL) AS violacoes, "
    "(numero_processo IS NOT NULL AND numero_processo <> '') AND (estado IS NULL OR length(estado) = 2) AS valido "
    "FROM silver"
)

MERGE_CASE_UPDATES_SQL = with_layers(
    "SELECT numero_processo, assunto_codigo, assunto, assunto_especifico, jurisdicao, orgao_nome, classe_judicial, "
    "estado, status, empresa_polo_ativo_nome, empresa_polo_ativo_cnpj, adv_ativo, empresa_polo_passivo_nome, "
    "empresa_polo_passivo_cnpj, adv_passivo, ano_distribuicao, ano_ultima_movimentacao, tempo_processo_dias, "
    "finalizado, extraido_em FROM silver_parsed WHERE empresa_polo_passivo_cnpj IS NOT NULL",
    source="latest_raw",
    prelude=f"latest_raw AS (SELECT * EXCLUDE (_key, versoes) FROM ({LATEST_ROWS_SQL}))",
)

STATUS_TRANSITIONS_SQL = (
    f"WITH s AS (SELECT DISTINCT {CASE_KEY_SQL_EXPR} AS _key, arquivo_origem, linha_planilha, extraido_em, status_raw, jurisdicao "
    f"FROM raw_cases WHERE {CASE_KEY_SQL_EXPR} IS NOT NULL), "
    "f AS (SELECT *, coalesce(contains(upper(status_raw), 'BAIXADO') OR contains(upper(status_raw), 'ARQUIVADO'), false) "
    f"AS closed, {STATE_SQL_EXPR} AS estado FROM s), "
    "g AS (SELECT *, lag(closed) OVER (PARTITION BY _key ORDER BY extraido_em, arquivo_origem, linha_planilha) AS before "
    "FROM f) "
    "SELECT estado, date_trunc('month', extraido_em)::DATE AS mes, count(*) AS fechamentos FROM g "
    "WHERE estado IS NOT NULL AND closed AND NOT before GROUP BY ALL"
)

FILING_LAG_BY_STATE_SQL = with_layers(
    "SELECT estado, count(*) AS casos, count(dias) AS n, quantile_cont(dias, 0.5) AS mediana_dias, "
    "quantile_cont(dias, 0.9) AS p90_dias FROM (SELECT first(estado ORDER BY extraido_em, arquivo_origem, linha_planilha) "
    "AS estado, date_diff('day', min(_filed), CAST(min(extraido_em) AS DATE)) AS dias "
    f"FROM (SELECT *, {CASE_KEY_SQL_EXPR} AS _key FROM silver_parsed) WHERE _key IS NOT NULL GROUP BY _key) GROUP BY estado"
)
