"""Reference SQL (DuckDB dialect) of the case lifecycle queries."""

from __future__ import annotations

from litigia.operators.history_sql import CASE_KEY_SQL_EXPR, LATEST_ROWS_SQL
from litigia.plans.medallion_sql import with_layers


def _current(sql: str) -> str:
    """A query over `cur`: each case's latest scrape, where silver keeps it."""
    return with_layers(
        f", cur AS (SELECT * FROM silver_parsed WHERE empresa_polo_passivo_cnpj IS NOT NULL) {sql}",
        source="latest_raw",
        prelude=f"latest_raw AS (SELECT * EXCLUDE (_key, versoes) FROM ({LATEST_ROWS_SQL}))",
    )


# Every risk set and product is computed from the cases themselves.
CLOSURE_CURVE_BY_SUBJECT_SQL = _current(
    ", l AS (SELECT assunto_especifico, finalizado, date_diff('day', _filed, CASE WHEN finalizado THEN _last "
    "ELSE CAST(extraido_em AS DATE) END) AS dias FROM cur), "
    "c AS (SELECT DISTINCT assunto_especifico, dias FROM l WHERE dias >= 0 AND finalizado), "
    "ev AS (SELECT c.assunto_especifico, c.dias, count(*) AS em_risco, count(*) FILTER (WHERE finalizado AND l.dias = c.dias) AS encerrados "
    "FROM c JOIN l ON l.assunto_especifico = c.assunto_especifico AND l.dias >= c.dias GROUP BY ALL) "
    "SELECT k.assunto_especifico, k.dias, any_value(k.em_risco), any_value(k.encerrados), product(1 - e.encerrados / e.em_risco) "
    "FROM ev k JOIN ev e ON e.assunto_especifico = k.assunto_especifico AND e.dias <= k.dias GROUP BY k.assunto_especifico, k.dias"
)

OPEN_BACKLOG_BY_MONTH_SQL = _current(
    ", c AS (SELECT estado, date_trunc('month', _filed)::DATE AS entered, "
    "CASE WHEN finalizado THEN greatest(date_trunc('month', _last)::DATE, date_trunc('month', _filed)::DATE) END AS gone "
    "FROM cur WHERE _filed IS NOT NULL AND (NOT finalizado OR _last IS NOT NULL)), "
    "m AS (SELECT estado, unnest(generate_series(min(entered), greatest(max(entered), max(gone)), INTERVAL 1 MONTH))::DATE AS mes "
    "FROM c GROUP BY estado) "
    "SELECT m.estado, m.mes, count(*) FILTER (WHERE entered = mes) AS entradas, count(*) FILTER (WHERE gone = mes) AS saidas, "
    "count(*) FILTER (WHERE entered <= mes AND (gone IS NULL OR gone > mes)) AS abertos FROM m JOIN c USING (estado) GROUP BY ALL"
)

OPEN_CASES_INACTIVE_COMPANIES_SQL = _current(
    ", c AS (SELECT *, lpad(substr(regexp_replace(empresa_polo_passivo_cnpj, '[^0-9]', '', 'g'), 1, 8), 8, '0') AS root "
    "FROM cur WHERE NOT finalizado) "
    "SELECT numero_processo, estado, assunto_especifico, root AS cnpj_base_passivo, empresa_polo_passivo_nome, "
    "(SELECT count(DISTINCT cnpj_ordem) FROM establishment_registry WHERE cnpj_basico = root) AS estabelecimentos FROM c "
    "WHERE root IN (SELECT cnpj_basico FROM establishment_registry) AND root NOT IN (SELECT cnpj_basico "
    "FROM establishment_registry WHERE situacao_cadastral IS NULL OR situacao_cadastral = '02')"
)

# The month ends are joined with all earlier scrapes, and the latest of these is taken.
CASE_STATUS_AT_MONTH_END_SQL = with_layers(
    "SELECT numero_processo, mes, estado, assunto_especifico, status, finalizado, extraido_em FROM ("
    "SELECT s.*, CAST(a.mes AS DATE) AS mes FROM asof_rows a JOIN (SELECT DISTINCT ON (arquivo_origem, linha_planilha) * FROM silver_parsed) s "
    "USING (arquivo_origem, linha_planilha) WHERE s.empresa_polo_passivo_cnpj IS NOT NULL)",
    prelude=(
        "months AS (SELECT unnest(generate_series(date_trunc('month', min(extraido_em)), date_trunc('month', max(extraido_em)), "
        "INTERVAL 1 MONTH)) AS mes FROM raw_cases), "
        f"asof_rows AS (SELECT mes, arquivo_origem, linha_planilha FROM months JOIN (SELECT *, {CASE_KEY_SQL_EXPR} AS _key FROM raw_cases) "
        "ON extraido_em < mes + INTERVAL 1 MONTH WHERE _key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY mes, _key "
        "ORDER BY extraido_em DESC, arquivo_origem DESC, linha_planilha DESC) = 1)"
    ),
)

# Every month is counted in full and compared with the one before it.
REPORT_CHANGES_SQL = (
    f"WITH k AS ({CASE_STATUS_AT_MONTH_END_SQL}), "
    "g AS (SELECT numero_processo, mes, estado, assunto_especifico, finalizado FROM k), "
    "later AS (SELECT numero_processo, CAST(mes + INTERVAL 1 MONTH AS DATE) AS mes, estado, assunto_especifico, finalizado FROM g "
    "WHERE mes < (SELECT date_trunc('month', max(extraido_em)) FROM raw_cases)), "
    "m AS (SELECT * EXCLUDE numero_processo, 1 AS entrada, 0 AS saida FROM (SELECT * FROM g EXCEPT SELECT * FROM later) "
    "UNION ALL SELECT * EXCLUDE numero_processo, 0, 1 FROM (SELECT * FROM later EXCEPT SELECT * FROM g)), "
    "n AS (SELECT mes, estado, assunto_especifico, finalizado, count(*) AS casos FROM g GROUP BY ALL) "
    "SELECT mes, estado, assunto_especifico, finalizado, sum(entrada) AS entradas, sum(saida) AS saidas, coalesce(any_value(casos), 0) AS casos "
    "FROM m LEFT JOIN n USING (mes, estado, assunto_especifico, finalizado) GROUP BY ALL"
)

FILING_BURSTS_BY_DEFENDANT_SQL = with_layers(
    ", f AS (SELECT DISTINCT lpad(substr(regexp_replace(empresa_polo_passivo_cnpj, '[^0-9]', '', 'g'), 1, 8), 8, '0') AS cnpj_base, "
    "numero_processo, _filed FROM silver_parsed WHERE empresa_polo_passivo_cnpj IS NOT NULL AND numero_processo IS NOT NULL "
    "AND _filed IS NOT NULL), "
    "g AS (SELECT *, coalesce(date_diff('day', lag(_filed) OVER w, _filed) > 30, true) AS new FROM f WINDOW w AS (PARTITION BY cnpj_base ORDER BY _filed)), "
    "r AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY cnpj_base ORDER BY _filed) AS run FROM g) "
    "SELECT cnpj_base, min(_filed) AS inicio, max(_filed) AS fim, count(DISTINCT numero_processo) AS processos FROM r GROUP BY cnpj_base, run"
)
