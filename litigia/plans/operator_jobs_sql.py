"""Reference SQL (DuckDB dialect) of the building-block jobs, for the tests."""

from __future__ import annotations

from litigia.rules import LEGAL_AMAZON_STATES
from litigia.plans.medallion_sql import (
    BUILD_BRONZE_SQL,
    GOLD_COLUMN_LIST,
    SILVER_COLUMN_LIST,
    STATE_SQL_EXPR,
    capital_sql,
    category_sql,
    sector_sql,
    with_layers,
)

_NORMALIZED = (
    "CASE WHEN length(regexp_replace(numero_processo, '[^0-9]', '', 'g')) >= 20 "
    "THEN regexp_replace(numero_processo, '[^0-9]', '', 'g') "
    "ELSE lpad(regexp_replace(numero_processo, '[^0-9]', '', 'g'), 20, '0') END"
)

NORMALIZE_CASE_NUMBER_SQL = (
    f"SELECT DISTINCT arquivo_origem, linha_planilha, numero_processo, {_NORMALIZED} AS numero_normalizado FROM raw_cases"
)

EXTRACT_STATE_SQL = f"SELECT DISTINCT arquivo_origem, linha_planilha, jurisdicao, {STATE_SQL_EXPR} AS estado FROM raw_cases"


def _per_bronze(inputs: str, outputs: str) -> str:
    return with_layers(
        f"SELECT DISTINCT b.arquivo_origem, b.linha_planilha{', ' if inputs else ''}{inputs}, {outputs} "
        "FROM bronze b JOIN silver_parsed p ON p.arquivo_origem = b.arquivo_origem AND p.linha_planilha = b.linha_planilha"
    )


CLASSIFY_SUBJECT_SQL = _per_bronze("b.assunto_raw", "p.assunto_especifico")
EXTRACT_SUBJECT_CODE_SQL = _per_bronze("b.assunto_raw", "p.assunto_codigo")
EXTRACT_ROOT_SUBJECT_SQL = _per_bronze("b.assunto_raw", "p.assunto")
EXTRACT_COURT_NAME_SQL = _per_bronze("b.orgao_raw", "p.orgao_nome")
EXTRACT_CASE_CLASS_SQL = _per_bronze("b.classe_raw", "p.classe_judicial")
PARSE_FILING_DATE_SQL = _per_bronze("b.data_distribuicao_raw", "p._filed, p.ano_distribuicao")
EXTRACT_LAST_MOVEMENT_SQL = _per_bronze("b.status_raw", "p._last, p.ano_ultima_movimentacao")
CASE_DURATION_SQL = _per_bronze("", "p.tempo_processo_dias")
FLAG_CLOSED_SQL = _per_bronze("b.status_raw", "p.finalizado")

EXTRACT_COMPANY_SQL = with_layers(
    "SELECT DISTINCT arquivo_origem, linha_planilha, 'ativo', empresa_polo_ativo_nome, empresa_polo_ativo_cnpj "
    "FROM silver_parsed UNION ALL "
    "SELECT DISTINCT arquivo_origem, linha_planilha, 'passivo', empresa_polo_passivo_nome, empresa_polo_passivo_cnpj "
    "FROM silver_parsed"
)

EXTRACT_LAWYERS_SQL = with_layers(
    "SELECT DISTINCT arquivo_origem, linha_planilha, 'ativo', adv_ativo FROM silver_parsed UNION ALL "
    "SELECT DISTINCT arquivo_origem, linha_planilha, 'passivo', adv_passivo FROM silver_parsed"
)

DROP_UNDATED_SQL = (
    "SELECT numero_processo, data_distribuicao_raw, jurisdicao, assunto_raw, orgao_raw, classe_raw, status_raw, "
    "polo_ativo, polo_passivo, arquivo_origem, linha_planilha, extraido_em FROM raw_cases "
    "WHERE data_distribuicao_raw IS NOT NULL"
)

FILTER_REGION_SQL = (
    "SELECT numero_processo, data_distribuicao_raw, jurisdicao, assunto_raw, orgao_raw, classe_raw, status_raw, "
    "polo_ativo, polo_passivo, arquivo_origem, linha_planilha, extraido_em, estado FROM ("
    f"SELECT *, {STATE_SQL_EXPR} AS estado FROM raw_cases WHERE data_distribuicao_raw IS NOT NULL) "
    f"WHERE estado IN ({', '.join(repr(s) for s in LEGAL_AMAZON_STATES)})"
)

FILTER_CORPORATE_DEFENDANTS_SQL = with_layers(
    "SELECT arquivo_origem, linha_planilha, empresa_polo_passivo_cnpj FROM silver_parsed "
    "WHERE empresa_polo_passivo_cnpj IS NOT NULL"
)

PROJECT_SILVER_SQL = with_layers(f"SELECT {SILVER_COLUMN_LIST} FROM silver")

FILTER_PRIVATE_DEFENDANTS_SQL = with_layers(
    f"SELECT {GOLD_COLUMN_LIST} FROM gold WHERE categoria_passivo IS NOT NULL AND categoria_passivo <> 'SETOR PUBLICO'"
)

_ROOT = "lpad(substr(regexp_replace({c}, '[^0-9]', '', 'g'), 1, 8), 8, '0')"

DERIVE_CNPJ_ROOT_SQL = with_layers(
    f"SELECT DISTINCT arquivo_origem, linha_planilha, 'ativo', empresa_polo_ativo_cnpj, "
    f"{_ROOT.format(c='empresa_polo_ativo_cnpj')} FROM silver_l UNION ALL "
    f"SELECT DISTINCT arquivo_origem, linha_planilha, 'passivo', empresa_polo_passivo_cnpj, "
    f"{_ROOT.format(c='empresa_polo_passivo_cnpj')} FROM silver_l"
)

PARSE_CAPITAL_SQL = (
    f"SELECT cnpj_base, capital_social, CAST({capital_sql('capital_social', 2)} AS DECIMAL(20,2)) FROM company_registry"
)

CLASSIFY_COMPANY_SIZE_SQL = (
    "SELECT cnpj_base, razao_social, natureza_juridica, capital_social, porte, "
    f"{category_sql('natureza_juridica', 'capital_social', 'porte', 'razao_social')} FROM company_registry"
)

MAP_SECTOR_SQL = (
    f"SELECT cnpj_basico, cnpj_ordem, cnae_fiscal_principal, {sector_sql('cnae_fiscal_principal')} FROM establishment_registry"
)

_PAD8 = "(CASE WHEN length(CAST({c} AS VARCHAR)) >= 8 THEN CAST({c} AS VARCHAR) ELSE lpad(CAST({c} AS VARCHAR), 8, '0') END)"
_LITIGANT_ROOTS = (
    f"SELECT {_ROOT.format(c='empresa_polo_ativo_cnpj')} AS cnpj_base FROM silver WHERE empresa_polo_ativo_cnpj IS NOT NULL "
    f"UNION SELECT {_ROOT.format(c='empresa_polo_passivo_cnpj')} FROM silver"
)

LITIGANT_ROOTS_SQL = with_layers(_LITIGANT_ROOTS)

MATCH_REGISTRY_SQL = with_layers(
    f"SELECT {_PAD8.format(c='cnpj_base')} AS cnpj_base, natureza_juridica, capital_social, porte FROM company_registry "
    f"WHERE {_PAD8.format(c='cnpj_base')} IN ({_LITIGANT_ROOTS})"
)

JOIN_ESTABLISHMENTS_SQL = with_layers(
    f"SELECT c.*, e.cnae_fiscal_principal FROM (SELECT {_PAD8.format(c='cnpj_base')} AS cnpj_base, natureza_juridica, "
    f"capital_social, porte FROM company_registry WHERE {_PAD8.format(c='cnpj_base')} IN ({_LITIGANT_ROOTS})) c "
    f"LEFT JOIN (SELECT {_PAD8.format(c='cnpj_basico')} AS cnpj_base, cnae_fiscal_principal FROM establishment_registry) e "
    "USING (cnpj_base)"
)


def _enriched(side: str) -> str:
    cols = f"cnpj_base_{side}, cnae_fiscal_principal_{side}, categoria_{side}, setor_atuacao_{side}"
    return with_layers(f"SELECT {SILVER_COLUMN_LIST}, {cols} FROM gold")


ENRICH_PLAINTIFF_SQL = _enriched("ativo")
ENRICH_DEFENDANT_SQL = _enriched("passivo")

SCAN_LAYER_SQL = with_layers(f"SELECT {GOLD_COLUMN_LIST} FROM gold")

SCAN_REGISTRY_SQL = (
    "SELECT 'empresa', right('00000000' || cnpj_base, greatest(8, length(cnpj_base))), natureza_juridica, capital_social, porte, NULL FROM company_registry UNION ALL "
    "SELECT 'estabelecimento', right('00000000' || cnpj_basico, greatest(8, length(cnpj_basico))), NULL, NULL, NULL, cnae_fiscal_principal FROM establishment_registry"
)

WRITE_BRONZE_SQL = BUILD_BRONZE_SQL
WRITE_LAYER_SQL = with_layers(f"SELECT {SILVER_COLUMN_LIST} FROM silver")
