"""Reference SQL (DuckDB dialect) of the final content of each streaming job, for the tests."""

from __future__ import annotations

from litigia.operators.history_sql import LATEST_CASE_SNAPSHOT_SQL
from litigia.plans.medallion_sql import with_layers

_BRONZE_COLUMNS = (
    "numero_processo, data_distribuicao_raw, jurisdicao, assunto_raw, orgao_raw, classe_raw, status_raw, "
    "polo_ativo, polo_passivo, arquivo_origem, linha_planilha, extraido_em, estado"
)

STREAM_BRONZE_INGEST_SQL = with_layers(f"SELECT DISTINCT {_BRONZE_COLUMNS} FROM bronze")

STREAM_CASES_BY_STATE_SQL = with_layers(
    "SELECT estado, count(*) AS total FROM (SELECT DISTINCT estado, arquivo_origem, linha_planilha FROM bronze) "
    "GROUP BY estado"
)

STREAM_LATEST_STATUS_SQL = (
    "SELECT numero_processo, extraido_em, status_raw, "
    "coalesce(contains(upper(status_raw), 'BAIXADO') OR contains(upper(status_raw), 'ARQUIVADO'), false) AS finalizado "
    f"FROM ({LATEST_CASE_SNAPSHOT_SQL})"
)

_KEY = (
    "CASE WHEN regexp_replace(numero_processo, '[^0-9]', '', 'g') = '' THEN NULL "
    "ELSE lpad(regexp_replace(numero_processo, '[^0-9]', '', 'g'), "
    "greatest(20, length(regexp_replace(numero_processo, '[^0-9]', '', 'g'))::INTEGER), '0') END"
)

STREAM_SCRAPE_VOLUME_WINDOWS_SQL = (
    "SELECT date_trunc('day', extraido_em) AS inicio, date_trunc('day', extraido_em) + INTERVAL 1 DAY AS fim, "
    "count(DISTINCT (arquivo_origem, linha_planilha)) AS linhas, "
    f"count(DISTINCT {_KEY}) AS casos FROM raw_cases GROUP BY 1, 2"
)

STREAM_NEW_DEFENDANT_ALERTS_SQL = with_layers(
    "SELECT lpad(substr(regexp_replace(empresa_polo_passivo_cnpj, '[^0-9]', '', 'g'), 1, 8), 8, '0') AS cnpj_base, "
    "extraido_em AS primeira_extracao, numero_processo, estado FROM silver_parsed "
    "WHERE empresa_polo_passivo_cnpj IS NOT NULL QUALIFY row_number() OVER (PARTITION BY cnpj_base "
    "ORDER BY extraido_em, arquivo_origem, linha_planilha) = 1"
)

STREAM_MEDALLION_SQL = with_layers(
    "SELECT * FROM gold_l",
    source="raw_distinct",
    prelude="raw_distinct AS (SELECT DISTINCT * FROM raw_cases)",
)
