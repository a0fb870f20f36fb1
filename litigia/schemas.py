"""Explicit schemas of the raw input and of every stored layer."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine text columns of a scraped case, in workbook order.
RAW_TEXT_COLUMNS = (
    "numero_processo",
    "data_distribuicao_raw",
    "jurisdicao",
    "assunto_raw",
    "orgao_raw",
    "classe_raw",
    "status_raw",
    "polo_ativo",
    "polo_passivo",
)

# Workbook headers of those nine columns, in the same order.
WORKBOOK_HEADERS = (
    "Número do Processo",
    "Data de Distribuição",
    "Jurisdição",
    "Assunto",
    "Órgão Julgador",
    "Classe Judicial",
    "Status",
    "Polo Ativo",
    "Polo Passivo",
)

RAW_CASES = StructType(
    [StructField(c, StringType()) for c in RAW_TEXT_COLUMNS]
    + [
        StructField("arquivo_origem", StringType()),
        StructField("linha_planilha", LongType()),
        StructField("extraido_em", TimestampType()),
    ]
)

BRONZE = StructType(RAW_CASES.fields + [StructField("estado", StringType())])

WORKBOOK_ROWS = StructType(
    [StructField(c, StringType()) for c in RAW_TEXT_COLUMNS]
    + [StructField("arquivo_origem", StringType()), StructField("linha_planilha", LongType())]
)

SILVER_COLUMNS = (
    ("numero_processo", StringType()),
    ("assunto_codigo", LongType()),
    ("assunto", StringType()),
    ("assunto_especifico", StringType()),
    ("jurisdicao", StringType()),
    ("orgao_nome", StringType()),
    ("classe_judicial", StringType()),
    ("estado", StringType()),
    ("status", StringType()),
    ("empresa_polo_ativo_nome", StringType()),
    ("empresa_polo_ativo_cnpj", StringType()),
    ("adv_ativo", StringType()),
    ("empresa_polo_passivo_nome", StringType()),
    ("empresa_polo_passivo_cnpj", StringType()),
    ("adv_passivo", StringType()),
    ("ano_distribuicao", LongType()),
    ("ano_ultima_movimentacao", LongType()),
    ("tempo_processo_dias", LongType()),
    ("finalizado", BooleanType()),
)
SILVER = StructType([StructField(n, t) for n, t in SILVER_COLUMNS])

SIDES = ("ativo", "passivo")


def enrichment_columns(side: str) -> tuple[str, str, str, str]:
    return (
        f"cnpj_base_{side}",
        f"cnae_fiscal_principal_{side}",
        f"categoria_{side}",
        f"setor_atuacao_{side}",
    )


GOLD = StructType(
    SILVER.fields
    + [StructField(c, StringType()) for side in SIDES for c in enrichment_columns(side)]
)

COMPANY_REGISTRY_COLUMNS = ("cnpj_base", "natureza_juridica", "capital_social", "porte")
ESTABLISHMENT_COLUMNS = ("cnpj_basico", "cnae_fiscal_principal")

PROFILES = StructType(
    [
        StructField("cnpj_base", StringType()),
        StructField("natureza_juridica", StringType()),
        StructField("capital_social", StringType()),
        StructField("porte", StringType()),
        StructField("cnae_fiscal_principal", StringType()),
        StructField("capital_valor", DecimalType(20, 2)),
        StructField("setor_atuacao", StringType()),
    ]
)
