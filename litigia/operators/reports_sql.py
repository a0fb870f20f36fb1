"""Reference SQL (DuckDB dialect) of the gold reports, for the tests.

Each constant is a full statement over the raw tables (registered as
views) built on the layer definitions of `litigia.plans.medallion_sql`.
"""

from __future__ import annotations

from litigia import rules
from litigia.plans.medallion_sql import with_layers


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def pct_sql(n: str, d: str) -> str:
    """100 * n / d rounded to 2 places, halves away from zero, in exact integer arithmetic."""
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
        f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END) * "
        f"CAST((abs({n}) * 20000 + abs({d})) // (abs({d}) * 2) AS DOUBLE) / 100 END)"
    )


SEVERITY_SQL = (
    f"CASE WHEN assunto_especifico IN ({', '.join(_q(s) for s in rules.SEVERITY_HIGH)}) THEN 'ALTA' "
    f"WHEN assunto_especifico IN ({', '.join(_q(s) for s in rules.SEVERITY_MEDIUM)}) THEN 'MÉDIA' ELSE 'BAIXA' END"
)
RISK_SQL = "CASE " + " ".join(f"WHEN assunto_especifico = {_q(a)} THEN {_q(b)}" for a, b in rules.FINANCIAL_RISK) + " END"
RISK_SUBJECTS = ", ".join(_q(a) for a, _ in rules.FINANCIAL_RISK)
PRIVATE = "categoria_passivo IS NOT NULL AND categoria_passivo <> 'SETOR PUBLICO'"

CASES_BY_STATE_SQL = with_layers(
    "SELECT estado, count(*) AS total FROM gold GROUP BY estado ORDER BY total DESC, estado ASC NULLS LAST"
)

SEVERITY_HEATMAP_SQL = with_layers(
    f"SELECT estado, assunto_especifico, count(*) AS qtd_processos, {SEVERITY_SQL} AS severidade "
    "FROM gold GROUP BY ALL ORDER BY qtd_processos DESC, estado ASC NULLS LAST, assunto_especifico ASC NULLS LAST"
)

SUBJECT_DISTRIBUTION_SQL = with_layers(
    f"SELECT assunto_especifico, total, {pct_sql('total', 'n')} AS percentual FROM ("
    "SELECT assunto_especifico, count(*) AS total, sum(count(*)) OVER () AS n FROM gold GROUP BY assunto_especifico) "
    "ORDER BY total DESC, assunto_especifico ASC NULLS LAST LIMIT 20"
)

SUBJECTS_BY_COMPANY_SQL = with_layers(
    "SELECT assunto_especifico, empresa_polo_passivo_nome, count(*) AS total FROM gold "
    f"WHERE {PRIVATE} AND empresa_polo_passivo_nome IS NOT NULL GROUP BY ALL "
    "ORDER BY total DESC, assunto_especifico ASC NULLS LAST, empresa_polo_passivo_nome ASC NULLS LAST LIMIT 50"
)


def top_defendants_by_state_sql(limit: int) -> str:
    return (
        "SELECT estado, empresa_polo_passivo_nome, count(*) AS total, "
        "row_number() OVER (PARTITION BY estado ORDER BY count(*) DESC, empresa_polo_passivo_nome ASC NULLS LAST) AS ranking "
        f"FROM gold WHERE {PRIVATE} AND empresa_polo_passivo_cnpj IS NOT NULL AND estado IS NOT NULL "
        f"GROUP BY estado, empresa_polo_passivo_nome QUALIFY ranking <= {limit}"
    )


TOP_DEFENDANTS_BY_STATE_SQL = with_layers(
    f"SELECT * FROM ({top_defendants_by_state_sql(5)}) ORDER BY estado ASC NULLS LAST, ranking"
)

DURATION_BY_SUBJECT_SQL = with_layers(
    "SELECT assunto_especifico, avg(tempo_processo_dias) AS tempo_medio_dias, count(*) AS total_casos FROM gold "
    "WHERE finalizado GROUP BY assunto_especifico HAVING count(*) > 5 "
    "ORDER BY tempo_medio_dias DESC NULLS LAST, assunto_especifico ASC NULLS LAST"
)


def cases_by_cnpj_sql(cnpj_input: str) -> str:
    wanted = "".join(ch for ch in cnpj_input if ch.isdigit())
    return with_layers(
        "SELECT empresa_polo_passivo_nome, numero_processo, ano_distribuicao, assunto, assunto_especifico, estado, "
        "status, finalizado, tempo_processo_dias FROM gold "
        f"WHERE regexp_replace(empresa_polo_passivo_cnpj, '[^0-9]', '', 'g') = '{wanted}' "
        "ORDER BY ano_distribuicao DESC NULLS LAST, numero_processo ASC NULLS LAST"
    )


CASES_BY_CNPJ_SQL = cases_by_cnpj_sql("99.900.201/0001-31")

FINANCIAL_RISK_SUMMARY_SQL = with_layers(
    f"SELECT assunto_especifico, count(*) AS total_processos, {RISK_SQL} AS tipo_risco FROM gold "
    f"WHERE assunto_especifico IN ({RISK_SUBJECTS}) GROUP BY assunto_especifico"
)

TOP_DEFENDANTS_SQL = with_layers(
    "SELECT empresa_polo_passivo_nome, empresa_polo_passivo_cnpj, count(*) AS total FROM gold "
    f"WHERE {PRIVATE} AND empresa_polo_passivo_nome IS NOT NULL GROUP BY ALL "
    "ORDER BY total DESC, empresa_polo_passivo_nome ASC NULLS LAST, empresa_polo_passivo_cnpj ASC NULLS LAST LIMIT 10"
)

CLOSURE_RATE_BY_STATE_SQL = with_layers(
    f"SELECT estado, total_processos, processos_finalizados, {pct_sql('processos_finalizados', 'total_processos')} "
    "AS percentual_finalizados FROM (SELECT estado, count(*) AS total_processos, "
    "count(*) FILTER (WHERE finalizado) AS processos_finalizados FROM gold WHERE estado IS NOT NULL GROUP BY estado) "
    "ORDER BY percentual_finalizados DESC NULLS LAST, estado ASC NULLS LAST"
)

DURATION_STATS_SQL = with_layers(
    "SELECT avg(tempo_processo_dias) AS media_dias, quantile_cont(tempo_processo_dias, 0.5) AS mediana_dias, "
    "stddev_samp(tempo_processo_dias) AS desvio_padrao, "
    "CASE WHEN count(*) = 0 THEN 0.0 ELSE quantile_cont(tempo_processo_dias, 0.9) END AS p90_atraso "
    "FROM gold WHERE finalizado"
)

CASES_BY_YEAR_SQL = with_layers(
    "SELECT ano_distribuicao, count(*) AS total FROM gold GROUP BY ano_distribuicao ORDER BY ano_distribuicao ASC NULLS LAST"
)

CASES_BY_COMPANY_SIZE_SQL = with_layers(
    f"SELECT porte, total, {pct_sql('total', 'n')} AS percentual FROM ("
    "SELECT categoria_passivo AS porte, count(*) AS total, sum(count(*)) OVER () AS n FROM gold "
    "WHERE categoria_passivo IS NOT NULL GROUP BY categoria_passivo) ORDER BY total DESC, porte ASC NULLS LAST"
)

DURATION_BY_SIZE_AND_SUBJECT_SQL = with_layers(
    "SELECT categoria_passivo AS porte, assunto_especifico, avg(tempo_processo_dias) AS tempo_medio_dias, "
    "count(*) AS total_casos FROM gold WHERE finalizado AND categoria_passivo IS NOT NULL "
    "GROUP BY categoria_passivo, assunto_especifico HAVING count(*) > 2 "
    "ORDER BY tempo_medio_dias DESC NULLS LAST, porte ASC NULLS LAST, assunto_especifico ASC NULLS LAST"
)

CASES_BY_SECTOR_SQL = with_layers(
    "SELECT setor_atuacao_passivo, count(*) AS total FROM gold GROUP BY setor_atuacao_passivo "
    "ORDER BY total DESC, setor_atuacao_passivo ASC NULLS LAST LIMIT 10"
)

TOP_COMPANY_SUBJECTS_SQL = with_layers(
    ", pairs AS (SELECT assunto_especifico, empresa_polo_passivo_nome, count(*) AS total FROM gold "
    f"WHERE {PRIVATE} AND empresa_polo_passivo_nome IS NOT NULL GROUP BY ALL "
    "ORDER BY total DESC, assunto_especifico ASC NULLS LAST, empresa_polo_passivo_nome ASC NULLS LAST LIMIT 50), "
    "leaders AS (SELECT empresa_polo_passivo_nome FROM pairs GROUP BY empresa_polo_passivo_nome "
    "ORDER BY sum(total) DESC, empresa_polo_passivo_nome ASC NULLS LAST LIMIT 5) "
    "SELECT * FROM pairs WHERE empresa_polo_passivo_nome IN (SELECT empresa_polo_passivo_nome FROM leaders)"
)

STATE_TOP_DEFENDANTS_SQL = with_layers(
    f"SELECT * FROM ({top_defendants_by_state_sql(10)}) WHERE estado = 'PA' ORDER BY ranking"
)

SEVERITY_BY_STATE_SQL = with_layers(
    f"SELECT estado, {SEVERITY_SQL} AS severidade, count(*) AS qtd_processos FROM gold GROUP BY ALL "
    "ORDER BY estado ASC NULLS LAST, severidade ASC NULLS LAST"
)

RANKED_STATES_SQL = with_layers(
    f"SELECT DISTINCT estado FROM ({top_defendants_by_state_sql(10)}) ORDER BY estado ASC NULLS LAST"
)

LAYER_SUMMARY_SQL = with_layers(
    "SELECT (SELECT count(*) FROM bronze) AS linhas_bronze, (SELECT count(*) FROM silver) AS linhas_silver, "
    "(SELECT count(*) FROM gold) AS linhas_gold, (SELECT min(ano_distribuicao) FROM silver) AS primeiro_ano, "
    "(SELECT max(ano_distribuicao) FROM silver) AS ultimo_ano"
)

RUN_MEDALLION_SQL = with_layers(
    "SELECT 'bronze' AS camada, count(*) AS linhas FROM bronze UNION ALL "
    "SELECT 'silver', count(*) FROM silver UNION ALL SELECT 'gold', count(*) FROM gold"
)
