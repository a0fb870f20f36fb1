"""The medallion pipeline: raw cases to bronze, silver and gold.

Each stage is a pure DataFrame -> DataFrame function, one lazy Catalyst
plan. Bronze and silver are narrow (no shuffle); gold exchanges data at
the distinct roots, the profile aggregate and the two enrichment joins.
`run_medallion` stores each layer atomically and feeds the next stage
from what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litigia import rules
from litigia.functions.text import with_columns_once
from litigia.operators import cases as C
from litigia.operators import parties as P
from litigia.operators import registry as R
from litigia.schemas import SILVER, SILVER_COLUMNS, enrichment_columns
from litigia.session import ensure_checkpoint_dir
from litigia.sources.layers import LayerStore
from litigia.sources.tables import read_company_registry, read_establishment_registry, read_raw_cases

LINEAGE_COLUMNS = ("arquivo_origem", "linha_planilha", "extraido_em")


def build_bronze(raw: DataFrame, states=rules.LEGAL_AMAZON_STATES) -> DataFrame:
    """Dated cases of the region with a normalized case number and their state code.

    All raw columns pass unchanged except the case number; repeats are kept.
    """
    dated = C.drop_undated(raw)
    normalized = dated.withColumn("numero_processo", C.normalize_case_number("numero_processo"))
    return C.filter_region(normalized, states)


def parse_silver(cases: DataFrame, keep: tuple[str, ...] = (), companies_only: bool = False) -> DataFrame:
    """All silver columns of every row; with `companies_only`, of the rows whose defendant has a CNPJ.

    `keep` names extra input columns to carry along (lineage, for example).
    The defendant's segments and company are found by a one-row generator:
    the optimizer can then neither repeat that parse in the filter nor move
    it below the region filter, and everything else is parsed for the rows
    kept only. The other parts are projection stages whose intermediate
    values are used several times and so stay computed once per row.
    """
    segments = P.party_segments("polo_passivo")
    found = with_columns_once(cases, {"_seg_p": segments})
    found = with_columns_once(found, {"_m_p": P.company_segment("_seg_p")})
    if companies_only:
        found = found.where(F.col("_m_p").isNotNull())
    stage1 = found.withColumns(
        {
            "_seg_a": P.party_segments("polo_ativo"),
            "_filed": C.parse_filing_date("data_distribuicao_raw"),
            "_last": C.extract_last_movement("status_raw"),
            "_subject": F.upper("assunto_raw"),
        },
    )
    stage2 = stage1.withColumns(
        {
            "_m_a": P.company_segment("_seg_a"),
            "adv_ativo": P.lawyers_from("_seg_a"),
            "adv_passivo": P.lawyers_from("_seg_p"),
        },
    )
    stage3 = stage2.withColumns(
        {
            "_clean_a": P.clean_entity_name(P.company_name_from("polo_ativo", "_seg_a", "_m_a")),
            "empresa_polo_ativo_cnpj": P.company_cnpj_from("_m_a"),
            "_clean_p": P.clean_entity_name(P.company_name_from("polo_passivo", "_seg_p", "_m_p")),
            "empresa_polo_passivo_cnpj": P.company_cnpj_from("_m_p"),
        },
    )
    return stage3.select(
        *[F.col(k) for k in keep],
        F.col("numero_processo"),
        C.extract_subject_code("assunto_raw").alias("assunto_codigo"),
        C.extract_root_subject("assunto_raw").alias("assunto"),
        C.subject_from_upper("_subject").alias("assunto_especifico"),
        F.col("jurisdicao"),
        C.extract_court_name("orgao_raw").alias("orgao_nome"),
        C.extract_case_class("classe_raw").alias("classe_judicial"),
        F.upper("estado").alias("estado"),
        F.upper("status_raw").alias("status"),
        P.canonical_from_clean("_clean_a").alias("empresa_polo_ativo_nome"),
        F.col("empresa_polo_ativo_cnpj"),
        F.col("adv_ativo"),
        P.canonical_from_clean("_clean_p").alias("empresa_polo_passivo_nome"),
        F.col("empresa_polo_passivo_cnpj"),
        F.col("adv_passivo"),
        C.year_of("_filed").alias("ano_distribuicao"),
        C.year_of("_last").alias("ano_ultima_movimentacao"),
        C.case_duration("_filed", "_last").alias("tempo_processo_dias"),
        C.flag_closed("status_raw").alias("finalizado"),
    )


def build_silver(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze to the 19 typed silver columns, keeping cases with a defendant CNPJ."""
    parsed = parse_silver(C.drop_undated(bronze), keep, companies_only=True)
    return parsed.select(*keep, *[n for n, _ in SILVER_COLUMNS])


# Largest number of profiles (one small row per litigating root, about 100
# bytes) that is broadcast to every task instead of shuffling the cases.
PROFILE_BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows, else unchanged.

    The count is bounded (it stops after max_rows + 1 rows), so `df` should
    be materialized (checkpointed or stored) before the check.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def build_gold(
    silver: DataFrame,
    companies: DataFrame,
    establishments: DataFrame,
    keep: tuple[str, ...] = (),
    profiles: DataFrame | None = None,
    broadcast_max_rows: int = PROFILE_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Silver plus each side's root, activity code, size class and sector; exactly silver's rows.

    The profiles (one per litigating root) are computed once and
    checkpointed; when their counted size is within `broadcast_max_rows`
    they are broadcast, so the cases are enriched on both sides without a
    shuffle. Beyond it both enrichments are shuffle joins, with null roots
    spread and hot roots split by adaptive execution.
    """
    if profiles is None:
        ensure_checkpoint_dir(silver.sparkSession)
        profiles = R.company_profiles(R.litigant_roots(silver), companies, establishments).checkpoint()
        profiles = broadcast_if_bounded(profiles, broadcast_max_rows)
    out = silver
    for side in ("ativo", "passivo"):
        out = R.enrich_side(out, profiles, side)
    extra = [c for side in ("ativo", "passivo") for c in enrichment_columns(side)]
    return out.select(*keep, *[f.name for f in SILVER.fields], *extra)


def gold_from_raw(raw: DataFrame, companies: DataFrame, establishments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The whole chain as one plan; silver is materialized once because gold reads it twice."""
    silver = build_silver(build_bronze(raw), keep=keep)
    silver = silver.checkpoint()
    return build_gold(silver, companies, establishments, keep=keep)


def run_medallion(
    spark: SparkSession,
    raw_path: str,
    company_path: str,
    establishment_path: str,
    store: LayerStore,
) -> DataFrame:
    """Build bronze, silver and gold in order, each stored and read back by the next.

    Every layer is written to a fresh version folder and published by an
    atomic pointer swap, so a reader never sees a half-written layer and a
    run stopped part-way can simply be started again. Returns one row per
    layer with its stored row count.
    """
    raw = read_raw_cases(spark, raw_path)
    store.write("bronze", build_bronze(raw))
    bronze = store.read("bronze")
    store.write("silver", build_silver(bronze))
    silver = store.read("silver")
    companies = read_company_registry(spark, company_path)
    establishments = read_establishment_registry(spark, establishment_path)
    # ordered by defendant root inside each file, so root lookups skip row groups
    store.write("gold", build_gold(silver, companies, establishments).sortWithinPartitions("cnpj_base_passivo"))
    counts = [(name, store.read(name).count()) for name in ("bronze", "silver", "gold")]
    return spark.createDataFrame(counts, "camada string, linhas bigint")


def layer_summary(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """One row: the three layer row counts and the first and last silver filing years.

    The layers are tagged and unioned so one global aggregate, partial per
    partition, yields all five numbers.
    """
    year = F.col("ano_distribuicao").cast("long")
    none = F.lit(None).cast("long")
    tagged = (
        bronze.select(F.lit("bronze").alias("_layer"), none.alias("_year"))
        .unionByName(silver.select(F.lit("silver").alias("_layer"), year.alias("_year")))
        .unionByName(gold.select(F.lit("gold").alias("_layer"), none.alias("_year")))
    )
    layer = F.col("_layer")
    return tagged.agg(
        F.count_if(layer == "bronze").cast("long").alias("linhas_bronze"),
        F.count_if(layer == "silver").cast("long").alias("linhas_silver"),
        F.count_if(layer == "gold").cast("long").alias("linhas_gold"),
        F.min(F.when(layer == "silver", F.col("_year"))).alias("primeiro_ano"),
        F.max(F.when(layer == "silver", F.col("_year"))).alias("ultimo_ano"),
    )
