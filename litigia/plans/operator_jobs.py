"""Each building block of the pipeline as a job of its own, over the whole input.

Row rules return the scrape identity (arquivo_origem, linha_planilha), the
input text and the derived value(s) for every distinct scrape they apply
to, so a rule can be inspected or checked in isolation; filters return the
rows they keep; joins and scans return what they produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from litigia.operators import cases as C
from litigia.operators import parties as P
from litigia.operators import registry as R
from litigia.operators import reports as Q
from litigia.plans import jobs
from litigia.plans import medallion as M
from litigia.schemas import BRONZE, GOLD, SILVER_COLUMNS, enrichment_columns
from litigia.sources.layers import LayerStore
from litigia.sources.tables import scan_layer as read_layer
from litigia.session import new_run_dir
from litigia.sources.tables import table_path

SCRAPE = ("arquivo_origem", "linha_planilha")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.raw_cases(spark, tables_dir)


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.bronze_frame(spark, tables_dir)


def _rule(df: DataFrame, inputs: list[str], outputs: dict) -> DataFrame:
    return df.select(*SCRAPE, *inputs, *[c.alias(n) for n, c in outputs.items()]).distinct()


# Case rules ----------------------------------------------------------------------------


def normalize_case_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule(_raw(spark, tables_dir), ["numero_processo"],
                 {"numero_normalizado": C.normalize_case_number("numero_processo")})


def extract_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule(_raw(spark, tables_dir), ["jurisdicao"], {"estado": C.extract_state("jurisdicao")})


def classify_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule(_bronze(spark, tables_dir), ["assunto_raw"], {"assunto_especifico": C.classify_subject("assunto_raw")})


def extract_subject_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule(_bronze(spark, tables_dir), ["assunto_raw"], {"assunto_codigo": C.extract_subject_code("assunto_raw")})


def extract_root_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule(_bronze(spark, tables_dir), ["assunto_raw"], {"assunto": C.extract_root_subject("assunto_raw")})


def extract_court_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule(_bronze(spark, tables_dir), ["orgao_raw"], {"orgao_nome": C.extract_court_name("orgao_raw")})


def extract_case_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule(_bronze(spark, tables_dir), ["classe_raw"], {"classe_judicial": C.extract_case_class("classe_raw")})


def parse_filing_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    filed = C.parse_filing_date("data_distribuicao_raw")
    return _rule(_bronze(spark, tables_dir), ["data_distribuicao_raw"],
                 {"data_distribuicao": filed, "ano_distribuicao": C.year_of(filed)})


def extract_last_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    last = C.extract_last_movement("status_raw")
    return _rule(_bronze(spark, tables_dir), ["status_raw"],
                 {"ultima_movimentacao": last, "ano_ultima_movimentacao": C.year_of(last)})


def case_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    filed = C.parse_filing_date("data_distribuicao_raw")
    last = C.extract_last_movement("status_raw")
    return _rule(_bronze(spark, tables_dir), [], {"tempo_processo_dias": C.case_duration(filed, last)})


def flag_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule(_bronze(spark, tables_dir), ["status_raw"], {"finalizado": C.flag_closed("status_raw")})


# Party rules ----------------------------------------------------------------------------


def _sides(df: DataFrame) -> DataFrame:
    """One row per (scrape, side) with the side's text."""
    sides = F.explode(
        F.array(
            F.struct(F.lit("ativo").alias("polo"), F.col("polo_ativo").alias("texto")),
            F.struct(F.lit("passivo").alias("polo"), F.col("polo_passivo").alias("texto")),
        )
    )
    return df.select(*SCRAPE, sides.alias("s")).select(*SCRAPE, "s.polo", "s.texto").distinct()


def _parsed_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each side's text with its segments, matched company segment and cleaned name, each computed once."""
    sides = _sides(_bronze(spark, tables_dir)).withColumn("_seg", P.party_segments("texto"))
    sides = sides.withColumn("_m", P.company_segment("_seg"))
    return sides.withColumn("_nome", P.company_name_from("texto", "_seg", "_m")).withColumn(
        "_clean", P.clean_entity_name("_nome")
    )


def extract_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    sides = _parsed_sides(spark, tables_dir)
    return sides.select(
        *SCRAPE,
        "polo",
        P.canonical_from_clean("_clean").alias("empresa_nome"),
        P.company_cnpj_from("_m").alias("empresa_cnpj"),
    )


def strip_role_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned name of every matched company segment, before the alias rule."""
    sides = _parsed_sides(spark, tables_dir)
    return sides.where(F.col("_m").isNotNull()).select(*SCRAPE, "polo", F.col("_nome").alias("nome_limpo"))


def canonicalize_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each side's company name before and after the alias rule."""
    sides = _parsed_sides(spark, tables_dir)
    return sides.select(*SCRAPE, "polo", F.col("_nome").alias("nome"), P.canonical_from_clean("_clean").alias("nome_canonico"))


def extract_lawyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    sides = _sides(_bronze(spark, tables_dir))
    return sides.select(*SCRAPE, "polo", P.extract_lawyers("texto").alias("advogados"))


# Filters and projections -------------------------------------------------------------------


def drop_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_undated(_raw(spark, tables_dir))


def filter_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.filter_region(C.drop_undated(_raw(spark, tables_dir)))


def filter_corporate_defendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose defendant side has a CNPJ, with that CNPJ."""
    parsed = M.parse_silver(_bronze(spark, tables_dir), keep=SCRAPE, companies_only=True)
    return parsed.select(*SCRAPE, "empresa_polo_passivo_cnpj")


def project_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.build_silver(_bronze(spark, tables_dir))


def filter_private_defendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.filter_private_defendants(jobs.gold_frame(spark, tables_dir))


# Registry rules and joins -------------------------------------------------------------------


def derive_cnpj_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = jobs.silver_with_extras(spark, tables_dir)
    sides = F.explode(
        F.array(
            F.struct(F.lit("ativo").alias("polo"), F.col("empresa_polo_ativo_cnpj").alias("cnpj")),
            F.struct(F.lit("passivo").alias("polo"), F.col("empresa_polo_passivo_cnpj").alias("cnpj")),
        )
    )
    rows = silver.select(*SCRAPE, sides.alias("s")).select(*SCRAPE, "s.polo", "s.cnpj").distinct()
    return rows.withColumn("cnpj_base", R.derive_cnpj_root("cnpj"))


def _companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "company_registry"))


def parse_capital(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _companies(spark, tables_dir).select(
        "cnpj_base", "capital_social", R.parse_capital("capital_social").cast("decimal(20,2)").alias("capital_valor")
    )


def classify_company_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size class of every registry row, judged with its own legal name."""
    return _companies(spark, tables_dir).select(
        "cnpj_base",
        "razao_social",
        "natureza_juridica",
        "capital_social",
        "porte",
        R.classify_company_size("natureza_juridica", "capital_social", "porte", "razao_social").alias("categoria"),
    )


def map_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    est = spark.read.parquet(table_path(tables_dir, "establishment_registry"))
    return est.select("cnpj_basico", "cnpj_ordem", "cnae_fiscal_principal",
                      R.map_sector("cnae_fiscal_principal").alias("setor_atuacao"))


def litigant_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.litigant_roots(jobs.silver_stored(spark, tables_dir))


def match_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company registry rows (root padded to 8) of the litigating roots."""
    companies, _ = jobs.registries(spark, tables_dir)
    roots = litigant_roots(spark, tables_dir)
    return companies.withColumn("cnpj_base", R.registry_root("cnpj_base")).join(roots, "cnpj_base", "left_semi")


def join_establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile candidates: each litigating company row with each of its establishments' codes, or none."""
    _, establishments = jobs.registries(spark, tables_dir)
    est = establishments.select(R.registry_root("cnpj_basico").alias("cnpj_base"), "cnae_fiscal_principal")
    return match_registry(spark, tables_dir).join(est, "cnpj_base", "left")


def _enrich(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    silver = jobs.silver_stored(spark, tables_dir)
    profiles = jobs.company_profiles(spark, tables_dir)
    return R.enrich_side(silver, profiles, side).select(*[n for n, _ in SILVER_COLUMNS], *enrichment_columns(side))


def enrich_plaintiff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enrich(spark, tables_dir, "ativo")


def enrich_defendant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enrich(spark, tables_dir, "passivo")


# Scans and sinks ----------------------------------------------------------------------------


GOLD_WITH_LINEAGE = StructType([StructField("arquivo_origem", StringType()), StructField("linha_planilha", LongType())] + GOLD.fields)


def scan_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored gold layer read back with its fixed schema."""
    jobs.gold_with_lineage(spark, tables_dir)
    store = jobs.derived_store(spark, tables_dir, "gold+lineage")
    return read_layer(spark, store.path("gold+lineage"), schema=GOLD_WITH_LINEAGE).select(*GOLD.fieldNames())


def scan_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry columns the enrichment reads: company rows and establishment rows, tagged, by root."""
    companies, establishments = jobs.registries(spark, tables_dir)
    none = F.lit(None).cast("string")
    return companies.select(
        F.lit("empresa").alias("tabela"), R.registry_root("cnpj_base").alias("raiz"), "natureza_juridica", "capital_social", "porte",
        none.alias("cnae_fiscal_principal"),
    ).unionByName(
        establishments.select(
            F.lit("estabelecimento").alias("tabela"), R.registry_root("cnpj_basico").alias("raiz"), none.alias("natureza_juridica"),
            none.alias("capital_social"), none.alias("porte"), "cnae_fiscal_principal",
        )
    )


def write_bronze(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bronze written as a Parquet layer and read back with its schema."""
    store = LayerStore(spark, out_dir or new_run_dir(spark, "write_bronze"))
    store.write("bronze", _bronze(spark, tables_dir))
    return store.read("bronze", schema=BRONZE)


def write_layer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver written partitioned by state and read back with silver's column order."""
    store = LayerStore(spark, out_dir or new_run_dir(spark, "write_layer"))
    store.write("silver", jobs.silver_stored(spark, tables_dir), partition_by=("estado",))
    return store.read("silver").select(*[n for n, _ in SILVER_COLUMNS])
