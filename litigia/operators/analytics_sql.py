"""Reference SQL (DuckDB dialect) of the further gold analyses, for the tests."""

from __future__ import annotations

from litigia import rules
from litigia.operators.reports_sql import RISK_SQL, RISK_SUBJECTS, SEVERITY_SQL, pct_sql
from litigia.plans.medallion_sql import with_layers

HIGH = ", ".join("'" + s + "'" for s in rules.SEVERITY_HIGH)
CLOSED_MEAN = "avg(CASE WHEN finalizado THEN tempo_processo_dias END)"
CLOSED = "count(*) FILTER (WHERE finalizado)"

CASE_RISK_LABELS_SQL = with_layers(
    f"SELECT numero_processo, estado, assunto_especifico, {SEVERITY_SQL} AS severidade, {RISK_SQL} AS tipo_risco FROM gold"
)

COURT_WORKLOAD_SQL = with_layers(
    f"SELECT estado, orgao_nome, count(*) AS total, count(*) - {CLOSED} AS abertos, {CLOSED} AS finalizados, "
    f"{CLOSED_MEAN} AS tempo_medio_dias FROM gold GROUP BY estado, orgao_nome"
)

CASES_BY_CLASS_SQL = with_layers(
    f"SELECT classe_judicial, total, finalizados, {pct_sql('finalizados', 'total')} AS percentual_finalizados, "
    f"tempo_medio_dias FROM (SELECT classe_judicial, count(*) AS total, {CLOSED} AS finalizados, "
    f"{CLOSED_MEAN} AS tempo_medio_dias FROM gold GROUP BY classe_judicial) "
    "ORDER BY total DESC, classe_judicial ASC NULLS LAST"
)

CLOSURE_RATE_BY_SIZE_SQL = with_layers(
    f"SELECT porte, total, finalizados, {pct_sql('finalizados', 'total')} AS percentual_finalizados, tempo_medio_dias "
    f"FROM (SELECT categoria_passivo AS porte, count(*) AS total, {CLOSED} AS finalizados, "
    f"{CLOSED_MEAN} AS tempo_medio_dias FROM gold GROUP BY categoria_passivo)"
)

CASES_BY_STATE_AND_YEAR_SQL = with_layers(
    f"SELECT estado, ano_distribuicao, total, finalizados, {pct_sql('finalizados', 'total')} AS percentual_finalizados "
    f"FROM (SELECT estado, ano_distribuicao, count(*) AS total, {CLOSED} AS finalizados FROM gold "
    "GROUP BY estado, ano_distribuicao)"
)

SUBJECT_TREND_BY_YEAR_SQL = with_layers(
    f"SELECT ano_distribuicao, assunto_especifico, total, {pct_sql('total', 'y')} AS participacao FROM ("
    "SELECT ano_distribuicao, assunto_especifico, count(*) AS total, "
    "sum(count(*)) OVER (PARTITION BY ano_distribuicao) AS y FROM gold WHERE ano_distribuicao IS NOT NULL "
    "GROUP BY ano_distribuicao, assunto_especifico)"
)

SECTOR_SEVERITY_MATRIX_SQL = with_layers(
    f"SELECT setor_atuacao_passivo, {SEVERITY_SQL} AS severidade, count(*) AS total FROM gold GROUP BY ALL"
)

DURATION_PERCENTILES_BY_STATE_SQL = with_layers(
    "SELECT estado, count(tempo_processo_dias) AS n, quantile_cont(tempo_processo_dias, 0.5) AS mediana_dias, "
    "quantile_cont(tempo_processo_dias, 0.9) AS p90_dias, avg(tempo_processo_dias) AS media_dias "
    "FROM gold WHERE finalizado GROUP BY estado"
)

AGENCY_PLAINTIFF_SHARE_SQL = with_layers(
    f"SELECT estado, ibama, incra, mpf, total - ibama - incra - mpf AS outros, total, "
    f"{pct_sql('ibama + incra + mpf', 'total')} AS percentual_agencias FROM ("
    "SELECT estado, count(*) FILTER (WHERE empresa_polo_ativo_nome = 'IBAMA') AS ibama, "
    "count(*) FILTER (WHERE empresa_polo_ativo_nome = 'INCRA') AS incra, "
    "count(*) FILTER (WHERE empresa_polo_ativo_nome = 'MPF') AS mpf, count(*) AS total FROM gold GROUP BY estado)"
)

PUBLIC_VS_PRIVATE_BY_STATE_SQL = with_layers(
    f"SELECT estado, publico, total - publico AS privado, total, {pct_sql('publico', 'total')} AS percentual_publico "
    "FROM (SELECT estado, count(*) FILTER (WHERE categoria_passivo = 'SETOR PUBLICO') AS publico, count(*) AS total "
    "FROM gold GROUP BY estado)"
)

RISK_EXPOSURE_BY_SECTOR_SQL = with_layers(
    f"SELECT setor_atuacao_passivo, tipo_risco, total_processos, {pct_sql('total_processos', 's')} AS percentual_setor "
    f"FROM (SELECT setor_atuacao_passivo, {RISK_SQL} AS tipo_risco, count(*) AS total_processos, "
    "sum(count(*)) OVER (PARTITION BY setor_atuacao_passivo) AS s FROM gold "
    f"WHERE assunto_especifico IN ({RISK_SUBJECTS}) GROUP BY setor_atuacao_passivo, tipo_risco)"
)

MULTI_STATE_DEFENDANTS_SQL = with_layers(
    "SELECT cnpj_base_passivo, count(DISTINCT estado) AS estados, list_sort(list_distinct(list(estado))) AS lista_estados, "
    "count(*) AS total FROM gold WHERE cnpj_base_passivo IS NOT NULL GROUP BY cnpj_base_passivo "
    "HAVING count(DISTINCT estado) >= 2"
)

TOP_HIGH_SEVERITY_DEFENDANTS_SQL = with_layers(
    "SELECT *, row_number() OVER (ORDER BY casos_alta DESC, cnpj_base_passivo) AS ranking FROM ("
    f"SELECT cnpj_base_passivo, count(*) FILTER (WHERE assunto_especifico IN ({HIGH})) AS casos_alta, count(*) AS total "
    "FROM gold WHERE cnpj_base_passivo IS NOT NULL AND categoria_passivo IS DISTINCT FROM 'SETOR PUBLICO' "
    "GROUP BY cnpj_base_passivo) WHERE casos_alta > 0 QUALIFY ranking <= 20"
)

COMPANY_LITIGATION_PROFILE_SQL = with_layers(
    ", r AS (SELECT * FROM gold WHERE cnpj_base_passivo IS NOT NULL), "
    "names AS (SELECT cnpj_base_passivo, empresa_polo_passivo_nome AS nome FROM r GROUP BY cnpj_base_passivo, nome "
    "QUALIFY row_number() OVER (PARTITION BY cnpj_base_passivo ORDER BY count(*) DESC, nome ASC NULLS LAST) = 1), "
    "cats AS (SELECT cnpj_base_passivo, categoria_passivo AS categoria FROM r GROUP BY cnpj_base_passivo, categoria "
    "QUALIFY row_number() OVER (PARTITION BY cnpj_base_passivo ORDER BY count(*) DESC, categoria ASC NULLS LAST) = 1) "
    f"SELECT cnpj_base_passivo, nome, categoria, count(*) AS total, {CLOSED} AS finalizados, "
    f"count(DISTINCT estado) AS estados, count(*) FILTER (WHERE assunto_especifico IN ({HIGH})) AS alta_severidade, "
    f"{CLOSED_MEAN} AS tempo_medio_dias, min(ano_distribuicao) AS primeiro_ano, max(ano_distribuicao) AS ultimo_ano "
    "FROM r JOIN names USING (cnpj_base_passivo) JOIN cats USING (cnpj_base_passivo) "
    "GROUP BY cnpj_base_passivo, nome, categoria"
)

PLAINTIFF_DEFENDANT_PAIRS_SQL = with_layers(
    f"SELECT empresa_polo_ativo_nome, empresa_polo_passivo_nome, count(*) AS total, {CLOSED} AS finalizados, "
    "min(ano_distribuicao) AS primeiro_ano, max(ano_distribuicao) AS ultimo_ano FROM gold "
    "WHERE empresa_polo_ativo_nome IS NOT NULL GROUP BY ALL"
)

_ROWS = (
    ", rows AS (SELECT row_number() OVER () AS rid, estado, "
    "list_distinct(coalesce(string_split(adv_ativo, ', '), [])) AS a, "
    "list_distinct(coalesce(string_split(adv_passivo, ', '), [])) AS p FROM gold), "
    "entries AS (SELECT rid, estado, unnest(a) AS advogado, 'a' AS side FROM rows "
    "UNION ALL SELECT rid, estado, unnest(p), 'p' FROM rows) "
)

LAWYER_CASELOAD_SQL = with_layers(
    _ROWS
    + "SELECT advogado, count(DISTINCT rid) FILTER (WHERE side = 'a') AS casos_ativo, "
    "count(DISTINCT rid) FILTER (WHERE side = 'p') AS casos_passivo, count(DISTINCT rid) AS casos_total, "
    "count(DISTINCT estado) AS estados FROM entries GROUP BY advogado"
)

DEFENSE_COUNSEL_BY_COMPANY_SQL = with_layers(
    ", e AS (SELECT cnpj_base_passivo, unnest(list_distinct(string_split(adv_passivo, ', '))) AS advogado FROM gold "
    "WHERE cnpj_base_passivo IS NOT NULL AND adv_passivo IS NOT NULL) "
    "SELECT cnpj_base_passivo, advogado, count(*) AS casos, row_number() OVER (PARTITION BY cnpj_base_passivo "
    "ORDER BY count(*) DESC, advogado) AS ranking FROM e GROUP BY cnpj_base_passivo, advogado QUALIFY ranking <= 3"
)

YOY_FILINGS_BY_STATE_SQL = with_layers(
    ", c AS (SELECT estado, ano_distribuicao, count(*) AS total FROM gold WHERE ano_distribuicao IS NOT NULL GROUP BY ALL), "
    "b AS (SELECT estado, unnest(range(min(ano_distribuicao), max(ano_distribuicao) + 1)) AS ano_distribuicao "
    "FROM c GROUP BY estado), "
    "f AS (SELECT b.estado, b.ano_distribuicao, coalesce(c.total, 0) AS total FROM b LEFT JOIN c USING (estado, ano_distribuicao)) "
    "SELECT estado, ano_distribuicao, total, anterior, "
    f"{pct_sql('total - anterior', 'anterior')} AS variacao_percentual FROM ("
    "SELECT *, lag(total) OVER (PARTITION BY estado ORDER BY ano_distribuicao) AS anterior FROM f)"
)

MONTHLY_FILINGS_ROLLING_SQL = with_layers(
    ", m AS (SELECT estado, date_trunc('month', _filed)::DATE AS mes, count(*) AS processos FROM silver_parsed "
    "WHERE empresa_polo_passivo_cnpj IS NOT NULL AND _filed IS NOT NULL GROUP BY ALL), "
    "b AS (SELECT estado, unnest(generate_series(min(mes), max(mes), INTERVAL 1 MONTH))::DATE AS mes FROM m GROUP BY estado), "
    "f AS (SELECT b.estado, b.mes, coalesce(m.processos, 0) AS processos FROM b LEFT JOIN m USING (estado, mes)) "
    "SELECT estado, mes, processos, sum(processos) OVER (PARTITION BY estado ORDER BY mes "
    "ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)::BIGINT AS processos_12m FROM f"
)

ENRICHMENT_COVERAGE_SQL = with_layers(
    ", s AS (SELECT 'ativo' AS polo, cnpj_base_ativo AS root FROM gold UNION ALL "
    "SELECT 'passivo', cnpj_base_passivo FROM gold) "
    f"SELECT polo, count(*) AS linhas, count(root) AS com_cnpj, count(p.cnpj_base) AS encontrados, "
    f"{pct_sql('count(p.cnpj_base)', 'count(root)')} AS percentual_encontrados "
    "FROM s LEFT JOIN company_profiles p ON p.cnpj_base = s.root GROUP BY polo"
)

COMPANY_PROFILES_SQL = with_layers("SELECT * FROM company_profiles")


DEFENDANT_CONCENTRATION_BY_STATE_SQL = with_layers(
    ", c AS (SELECT estado, cnpj_base_passivo, count(*) AS n FROM gold WHERE cnpj_base_passivo IS NOT NULL GROUP BY ALL), "
    "t AS (SELECT estado, sum(n)::BIGINT AS total, count(*) AS raizes FROM c GROUP BY estado), "
    "p AS (SELECT estado, sum(n)::BIGINT AS principais FROM (SELECT *, row_number() OVER (PARTITION BY estado "
    "ORDER BY n DESC, cnpj_base_passivo) AS r FROM c) WHERE r <= 10 GROUP BY estado) "
    f"SELECT estado, total, raizes, principais, {pct_sql('principais', 'total')} AS percentual_principais "
    "FROM t JOIN p USING (estado)"
)

_ROOT = "lpad(substr(regexp_replace(empresa_polo_{side}_cnpj, '[^0-9]', '', 'g'), 1, 8), 8, '0')"

REPEAT_PLAINTIFF_DEFENDANT_PAIRS_SQL = with_layers(
    f"SELECT {_ROOT.format(side='ativo')} AS a, {_ROOT.format(side='passivo')} AS p, count(DISTINCT numero_processo) AS casos, "
    "min(ano_distribuicao), max(ano_distribuicao) FROM silver WHERE numero_processo IS NOT NULL GROUP BY a, p "
    "HAVING a <> p AND casos >= 3"
)

CASE_CUBE_SQL = with_layers(
    "SELECT grouping(estado) = 0, grouping(assunto_especifico) = 0, grouping(categoria_passivo) = 0, estado, assunto_especifico, "
    f"categoria_passivo, count(*), {CLOSED}, count(DISTINCT cnpj_base_passivo), "
    "quantile_cont(CASE WHEN finalizado THEN tempo_processo_dias END, 0.5) "
    "FROM gold GROUP BY CUBE (estado, assunto_especifico, categoria_passivo)"
)

# Every name is compared with every other.
SIMILAR_COMPANY_NAMES_SQL = with_layers(
    f", c AS (SELECT DISTINCT empresa_polo_ativo_nome AS nome, {_ROOT.format(side='ativo')} AS raiz FROM silver WHERE empresa_polo_ativo_cnpj IS NOT NULL "
    f"UNION SELECT DISTINCT empresa_polo_passivo_nome, {_ROOT.format(side='passivo')} FROM silver), "
    "t AS (SELECT nome, list(raiz) AS raizes, ' ' || trim(regexp_replace(upper(strip_accents(nome)), '[^A-Z0-9]+', ' ', 'g')) || ' ' AS texto FROM c GROUP BY nome), "
    "p AS (SELECT nome, raizes, list_distinct(list_transform(generate_series(1, length(texto) - 2), lambda i: substr(texto, i, 3))) AS pecas "
    "FROM t WHERE length(texto) > 2), "
    "s AS (SELECT a.nome AS nome_a, b.nome AS nome_b, len(list_intersect(a.pecas, b.pecas)) AS ambas, len(a.pecas) + len(b.pecas) AS todas, "
    "len(list_intersect(a.raizes, b.raizes)) > 0 AS raiz_comum FROM p a JOIN p b ON a.nome < b.nome) "
    "SELECT nome_a, nome_b, ambas / (todas - ambas) AS semelhanca, raiz_comum FROM s WHERE ambas / (todas - ambas) >= 0.8"
)

LAWYER_CONFLICTS_SQL = with_layers(
    f", c AS (SELECT numero_processo, adv_ativo, adv_passivo, {_ROOT.format(side='ativo')} AS a, {_ROOT.format(side='passivo')} AS p FROM silver "
    "WHERE numero_processo IS NOT NULL), "
    "own AS (SELECT unnest(string_split(adv_ativo, ', ')) AS adv, numero_processo, a AS own, p AS other FROM c WHERE a IS DISTINCT FROM p "
    "UNION ALL SELECT unnest(string_split(adv_passivo, ', ')), numero_processo, p, a FROM c WHERE a IS DISTINCT FROM p), "
    "pro AS (SELECT DISTINCT adv, own AS root, numero_processo FROM own WHERE own IS NOT NULL), "
    "con AS (SELECT DISTINCT adv, other AS root, numero_processo FROM own WHERE other IS NOT NULL) "
    "SELECT adv, root, (SELECT count(*) FROM pro x WHERE x.adv = k.adv AND x.root = k.root), (SELECT count(*) FROM con x WHERE x.adv = k.adv AND x.root = k.root), "
    "(SELECT count(*) FROM pro x JOIN con y USING (adv, root, numero_processo) WHERE x.adv = k.adv AND x.root = k.root) "
    "FROM (SELECT adv, root FROM pro INTERSECT SELECT adv, root FROM con) k"
)
