"""Data-quality checks: the case record contract, per-workbook ingest audit and registry gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litigia import rules
from litigia.operators import cases as C
from litigia.operators import parties as P
from litigia.operators.registry import derive_cnpj_root, registry_root
from litigia.schemas import SILVER_COLUMNS

# Rule names of the case record contract, in the order they are reported.
RULE_CASE_NUMBER = "numero_processo_obrigatorio"
RULE_STATE = "estado_duas_letras"


def validate_contract(silver: DataFrame) -> DataFrame:
    """Every silver row with the list of contract rules it breaks and whether it is valid.

    The case number is required (not null, not empty); a state, when
    present, has exactly two characters. The typed columns already satisfy
    the integer and numeric rules through the silver schema.
    """
    broken = F.array_compact(
        F.array(
            F.when(F.col("numero_processo").isNull() | (F.col("numero_processo") == ""), F.lit(RULE_CASE_NUMBER)),
            F.when(F.col("estado").isNotNull() & (F.length("estado") != 2), F.lit(RULE_STATE)),
        )
    )
    return silver.withColumn("violacoes", broken).withColumn("valido", F.size("violacoes") == 0)


def apply_contract_defaults(checked: DataFrame) -> DataFrame:
    """Valid rows as silver columns, with the contract's default (finalizado false when missing)."""
    return checked.where("valido").select(
        *[n for n, _ in SILVER_COLUMNS if n != "finalizado"],
        F.coalesce(F.col("finalizado"), F.lit(False)).alias("finalizado"),
    ).select(*[n for n, _ in SILVER_COLUMNS])


def quarantine(checked: DataFrame) -> DataFrame:
    """Rows that break the contract, with the names of the rules they break."""
    return checked.where(~F.col("valido")).select(*[n for n, _ in SILVER_COLUMNS], "violacoes")


def ingest_batch_audit(raw: DataFrame, states=rules.LEGAL_AMAZON_STATES) -> DataFrame:
    """Per workbook: rows, repeats, and where every row stops on its way to silver.

    Each row falls in exactly one of: no filing date, outside the region,
    no defendant CNPJ, accepted by silver. The defendant parse runs only for
    rows already in the region.
    """
    dated = F.col("data_distribuicao_raw").isNotNull()
    state = C.extract_state("jurisdicao")
    staged = raw.select(
        "arquivo_origem",
        "linha_planilha",
        "extraido_em",
        dated.alias("_dated"),
        (dated & F.coalesce(state.isin(list(states)), F.lit(False))).alias("_region"),
        "polo_passivo",
    )
    cnpj = P.company_cnpj_from(P.company_segment(P.party_segments("polo_passivo")))
    flagged = staged.withColumn("_cnpj", F.when(F.col("_region"), cnpj.isNotNull()).otherwise(F.lit(False)))
    agg = flagged.groupBy("arquivo_origem").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("linha_planilha").alias("_distinct"),
        F.count_if(~F.col("_dated")).cast("long").alias("sem_data"),
        F.count_if(F.col("_dated") & ~F.col("_region")).cast("long").alias("fora_da_regiao"),
        F.count_if(F.col("_region") & ~F.col("_cnpj")).cast("long").alias("sem_cnpj_reu"),
        F.count_if(F.col("_cnpj")).cast("long").alias("aceitas"),
        F.min("extraido_em").alias("primeira_extracao"),
        F.max("extraido_em").alias("ultima_extracao"),
    )
    return agg.select(
        "arquivo_origem",
        "linhas",
        (F.col("linhas") - F.col("_distinct")).alias("repetidas"),
        "sem_data",
        "fora_da_regiao",
        "sem_cnpj_reu",
        "aceitas",
        "primeira_extracao",
        "ultima_extracao",
    )


def unmatched_litigant_roots(silver: DataFrame, companies: DataFrame) -> DataFrame:
    """Litigating roots that the company registry lacks, with case counts on each side.

    Rows are reduced to counts per root first; only then are the distinct
    roots anti-joined with the (padded) registry roots.
    """
    sides = F.explode(
        F.array(
            F.struct(derive_cnpj_root("empresa_polo_ativo_cnpj").alias("root"), F.lit(True).alias("a")),
            F.struct(derive_cnpj_root("empresa_polo_passivo_cnpj").alias("root"), F.lit(False).alias("a")),
        )
    )
    per_root = (
        silver.select(sides.alias("s"))
        .where(F.col("s.root").isNotNull())
        .groupBy(F.col("s.root").alias("cnpj_base"))
        .agg(
            F.count_if("s.a").cast("long").alias("casos_ativo"),
            F.count_if(~F.col("s.a")).cast("long").alias("casos_passivo"),
        )
    )
    known = companies.select(registry_root("cnpj_base").alias("cnpj_base")).distinct()
    return per_root.join(known, "cnpj_base", "left_anti").orderBy(
        F.desc(F.col("casos_ativo") + F.col("casos_passivo")), F.asc("cnpj_base")
    )
