"""Reference SQL (DuckDB dialect) of the list of parties."""

from __future__ import annotations

from litigia.plans.medallion_sql import canonical_sql, noise_sql, segments_sql, strip_sql, with_layers

_SPACE = r"[\s\x{0B}\x{85}\p{Z}]*"
_MARK = f"(?i)-{_SPACE}(OAB|CNPJ|CPF)"
_NAME = (
    f"upper({strip_sql(f"CASE WHEN regexp_matches(s, '{_MARK}') THEN string_split_regex(s, '{_MARK}')[1] ELSE string_split(s, '(')[1] END")})"
)

CASE_PARTIES_SQL = with_layers(
    ", r AS (SELECT DISTINCT arquivo_origem, linha_planilha, numero_processo, polo_ativo, polo_passivo FROM bronze), "
    f"g AS (SELECT * EXCLUDE (polo_ativo, polo_passivo), 'ativo' AS polo, {segments_sql('polo_ativo')} AS partes FROM r "
    f"UNION ALL SELECT * EXCLUDE (polo_ativo, polo_passivo), 'passivo', {segments_sql('polo_passivo')} FROM r), "
    "p AS (SELECT * EXCLUDE partes, unnest(partes) AS s, generate_subscripts(partes, 1) AS posicao FROM g), "
    r"t AS (SELECT *, CASE WHEN regexp_matches(s, '(?i)(^|[^\p{L}\p{M}\p{N}_])OAB([^\p{L}\p{M}\p{N}_]|$)') THEN 'advogado' "
    "WHEN contains(upper(s), 'CNPJ') THEN 'empresa' WHEN contains(upper(s), 'CPF') THEN 'pessoa_fisica' ELSE 'outro' END AS tipo, "
    f"{_NAME} AS nome FROM p WHERE s <> '') "
    "SELECT arquivo_origem, linha_planilha, numero_processo, polo, posicao, tipo, "
    f"nullif(CASE WHEN tipo = 'empresa' THEN {canonical_sql(noise_sql('nome'))} ELSE nome END, '') AS nome, "
    "CASE WHEN tipo IN ('empresa', 'pessoa_fisica') THEN "
    f"nullif(regexp_replace(regexp_extract(s, '(?i)(CNPJ|CPF):{_SPACE}([0-9./-]+)', 2), '[^0-9]', '', 'g'), '') END AS documento FROM t"
)
