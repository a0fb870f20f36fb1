"""Reference SQL (DuckDB dialect) of the search for unidentified defendants: every name against every place in a text."""

from __future__ import annotations

from litigia.plans.medallion_sql import with_layers

_COMPACT = r"upper(strip_accents(regexp_replace({x}, '[\s\x{{0B}}\x{{85}}\p{{Z}}]+', '', 'g')))"
_ID = r"(?:^|[^0-9])([0-9]{14}|[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2})(?:[^0-9]|$)"

RECOVER_UNIDENTIFIED_DEFENDANTS_SQL = with_layers(
    ", d AS (SELECT DISTINCT arquivo_origem, linha_planilha, numero_processo, "
    f"nullif(regexp_extract(polo_passivo, '{_ID}', 1), '') AS id, string_split({_COMPACT.format(x='polo_passivo')}, ',') AS parts "
    "FROM bronze b WHERE NOT EXISTS (SELECT 1 FROM silver_parsed s WHERE s.empresa_polo_passivo_cnpj IS NOT NULL "
    "AND s.arquivo_origem = b.arquivo_origem AND s.linha_planilha = b.linha_planilha)), "
    f"n AS (SELECT {_COMPACT.format(x='razao_social')} AS name, count(DISTINCT lpad(cnpj_base, 8, '0')) AS roots, "
    "min(lpad(cnpj_base, 8, '0')) AS root FROM company_registry GROUP BY 1 HAVING name <> ''), "
    "p AS (SELECT arquivo_origem, linha_planilha, i, array_to_string(parts[i:], ',') AS rest "
    "FROM d, unnest(generate_series(1, len(parts))) AS u(i) WHERE id IS NULL), "
    "f AS (SELECT * FROM p JOIN n ON starts_with(rest, name) AND rest[length(name) + 1] IN ('', ',', '(') "
    "QUALIFY row_number() OVER (PARTITION BY arquivo_origem, linha_planilha ORDER BY i, length(name) DESC) = 1) "
    "SELECT d.arquivo_origem, d.linha_planilha, d.numero_processo, "
    "CASE WHEN id IS NOT NULL THEN 'id' WHEN name IS NOT NULL THEN 'nome' ELSE 'nenhuma' END AS origem, "
    "CASE WHEN id IS NOT NULL THEN 1 ELSE coalesce(roots, 0) END AS candidatos, "
    "CASE WHEN id IS NOT NULL THEN substr(regexp_replace(id, '[^0-9]', '', 'g'), 1, 8) WHEN roots = 1 THEN root END AS cnpj_base "
    "FROM d LEFT JOIN f USING (arquivo_origem, linha_planilha)"
)
