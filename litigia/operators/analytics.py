"""Further analyses over the gold layer: workloads, rates, trends, lawyers and company dossiers.

Like the reports, each is a function gold -> DataFrame that counts rows.
Grouping keys that can be hot (a federal agency, a busy lawyer, one state)
only ever meet map-side combinable aggregates, so a key holding a third of
all rows costs one partial row per task, not one task for the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litigia import rules
from litigia.functions.text import cnpj_root, pct
from litigia.operators.parties import split_lawyers
from litigia.operators.reports import classify_financial_risk, classify_severity

HIGH_SEVERITY = list(rules.SEVERITY_HIGH)


def _count(name: str = "total") -> Column:
    return F.count(F.lit(1)).alias(name)


def _closed(name: str = "finalizados") -> Column:
    return F.count_if(F.col("finalizado")).cast("long").alias(name)


def _closed_mean(name: str = "tempo_medio_dias") -> Column:
    """Mean of the non-null durations of closed rows, negatives included; null when none."""
    return F.avg(F.when(F.col("finalizado"), F.col("tempo_processo_dias").cast("double"))).alias(name)


def _high(name: str) -> Column:
    return F.count_if(F.col("assunto_especifico").isin(HIGH_SEVERITY)).cast("long").alias(name)


def case_risk_labels(gold: DataFrame) -> DataFrame:
    """Every gold row with its severity level and, for money-related subjects, its kind of financial risk."""
    return gold.select(
        "numero_processo",
        "estado",
        "assunto_especifico",
        classify_severity("assunto_especifico").alias("severidade"),
        classify_financial_risk("assunto_especifico").alias("tipo_risco"),
    )


def court_workload(gold: DataFrame) -> DataFrame:
    """Per state and court: rows, open and closed counts and mean closed-case duration."""
    return (
        gold.groupBy("estado", "orgao_nome")
        .agg(_count(), _closed(), _closed_mean())
        .select(
            "estado",
            "orgao_nome",
            "total",
            (F.col("total") - F.col("finalizados")).alias("abertos"),
            "finalizados",
            "tempo_medio_dias",
        )
    )


def _closure_rate(gold: DataFrame, key: Column) -> DataFrame:
    return (
        gold.groupBy(key)
        .agg(_count(), _closed(), _closed_mean())
        .withColumn("percentual_finalizados", pct("finalizados", "total"))
    )


def cases_by_class(gold: DataFrame) -> DataFrame:
    """Per procedural class: rows, closed rows, closure percentage and mean closed-case duration."""
    return (
        _closure_rate(gold, F.col("classe_judicial"))
        .select("classe_judicial", "total", "finalizados", "percentual_finalizados", "tempo_medio_dias")
        .orderBy(F.desc("total"), F.asc_nulls_last("classe_judicial"))
    )


def closure_rate_by_size(gold: DataFrame) -> DataFrame:
    """Per defendant size class: rows, closed rows, closure percentage and mean closed-case duration."""
    return _closure_rate(gold, F.col("categoria_passivo").alias("porte")).select(
        "porte", "total", "finalizados", "percentual_finalizados", "tempo_medio_dias"
    )


def cases_by_state_and_year(gold: DataFrame) -> DataFrame:
    """Per state and filing year: rows, closed rows and closure percentage."""
    return (
        gold.groupBy("estado", "ano_distribuicao")
        .agg(_count(), _closed())
        .withColumn("percentual_finalizados", pct("finalizados", "total"))
    )


def subject_trend_by_year(gold: DataFrame) -> DataFrame:
    """Per filing year, rows per specific subject and each subject's share of that year."""
    grouped = (
        gold.where(F.col("ano_distribuicao").isNotNull())
        .groupBy("ano_distribuicao", "assunto_especifico")
        .agg(_count())
    )
    year_total = F.sum("total").over(Window.partitionBy("ano_distribuicao"))
    return grouped.withColumn("participacao", pct("total", year_total))


def sector_severity_matrix(gold: DataFrame) -> DataFrame:
    """Rows per defendant activity sector and severity level."""
    return gold.groupBy("setor_atuacao_passivo", classify_severity("assunto_especifico").alias("severidade")).agg(
        _count()
    )


def duration_percentiles_by_state(gold: DataFrame) -> DataFrame:
    """Per state with closed rows: exact median, 90th percentile and mean of closed-case durations."""
    d = F.col("tempo_processo_dias").cast("double")
    return (
        gold.where(F.col("finalizado"))
        .groupBy("estado")
        .agg(
            F.count(d).alias("n"),
            F.percentile(d, F.lit(0.5)).alias("mediana_dias"),
            F.percentile(d, F.lit(0.9)).alias("p90_dias"),
            F.avg(d).alias("media_dias"),
        )
    )


def agency_plaintiff_share(gold: DataFrame) -> DataFrame:
    """Per state, rows brought by each federal agency plaintiff versus all other plaintiffs."""
    name = F.col("empresa_polo_ativo_nome")

    def by(agency: str) -> Column:
        return F.count_if(name == agency).cast("long").alias(agency.lower())

    agg = gold.groupBy("estado").agg(by("IBAMA"), by("INCRA"), by("MPF"), _count())
    agencies = F.col("ibama") + F.col("incra") + F.col("mpf")
    return agg.select(
        "estado",
        "ibama",
        "incra",
        "mpf",
        (F.col("total") - agencies).alias("outros"),
        "total",
        pct(agencies, F.col("total")).alias("percentual_agencias"),
    )


def public_vs_private_by_state(gold: DataFrame) -> DataFrame:
    """Per state, rows against public-sector defendants versus all others, with the public share."""
    agg = gold.groupBy("estado").agg(
        F.count_if(F.col("categoria_passivo") == rules.SIZE_PUBLIC).cast("long").alias("publico"), _count()
    )
    return agg.select(
        "estado",
        "publico",
        (F.col("total") - F.col("publico")).alias("privado"),
        "total",
        pct("publico", "total").alias("percentual_publico"),
    )


def risk_exposure_by_sector(gold: DataFrame) -> DataFrame:
    """Rows per defendant sector and kind of financial risk over the three money-related subjects."""
    labels = [label for label, _ in rules.FINANCIAL_RISK]
    grouped = (
        gold.where(F.col("assunto_especifico").isin(labels))
        .groupBy("setor_atuacao_passivo", classify_financial_risk("assunto_especifico").alias("tipo_risco"))
        .agg(_count("total_processos"))
    )
    sector_total = F.sum("total_processos").over(Window.partitionBy("setor_atuacao_passivo"))
    return grouped.withColumn("percentual_setor", pct("total_processos", sector_total))


def multi_state_defendants(gold: DataFrame) -> DataFrame:
    """Defendant roots sued in two or more states, with the sorted list of those states."""
    return (
        gold.where(F.col("cnpj_base_passivo").isNotNull())
        .groupBy("cnpj_base_passivo")
        .agg(F.array_sort(F.collect_set("estado")).alias("lista_estados"), _count())
        .withColumn("estados", F.size("lista_estados").cast("long"))
        .where(F.col("estados") >= 2)
        .select("cnpj_base_passivo", "estados", "lista_estados", "total")
    )


def top_high_severity_defendants(gold: DataFrame, limit: int = 20) -> DataFrame:
    """The `limit` private defendant roots with the most high-severity rows, ranked 1, 2, …"""
    kept = gold.where(
        F.col("cnpj_base_passivo").isNotNull() & ~F.col("categoria_passivo").eqNullSafe(rules.SIZE_PUBLIC)
    )
    per_root = kept.groupBy("cnpj_base_passivo").agg(_high("casos_alta"), _count()).where(F.col("casos_alta") > 0)
    top = per_root.orderBy(F.desc("casos_alta"), F.asc("cnpj_base_passivo")).limit(limit)
    # the window sees at most `limit` rows
    ranking = F.row_number().over(Window.orderBy(F.desc("casos_alta"), F.asc("cnpj_base_passivo")))
    return top.withColumn("ranking", ranking.cast("long"))


def _mode_by_root(gold: DataFrame, value: str, alias: str) -> DataFrame:
    """The most frequent `value` per defendant root, ties by the smallest text (nulls last)."""
    counts = gold.groupBy("cnpj_base_passivo", value).agg(_count("_n"))
    best = counts.groupBy("cnpj_base_passivo").agg(
        F.min(F.struct((-F.col("_n")).alias("a"), F.col(value).isNull().alias("b"), F.col(value).alias("c"))).alias("m")
    )
    return best.select("cnpj_base_passivo", F.col("m.c").alias(alias))


def company_litigation_profile(gold: DataFrame) -> DataFrame:
    """A dossier per defendant root: usual name and size class, totals, closures, states, severity, duration, years."""
    rooted = gold.where(F.col("cnpj_base_passivo").isNotNull())
    totals = rooted.groupBy("cnpj_base_passivo").agg(
        _count(),
        _closed(),
        F.size(F.collect_set("estado")).cast("long").alias("estados"),
        _high("alta_severidade"),
        _closed_mean(),
        F.min("ano_distribuicao").alias("primeiro_ano"),
        F.max("ano_distribuicao").alias("ultimo_ano"),
    )
    return (
        totals.join(_mode_by_root(rooted, "empresa_polo_passivo_nome", "nome"), "cnpj_base_passivo")
        .join(_mode_by_root(rooted, "categoria_passivo", "categoria"), "cnpj_base_passivo")
        .select(
            "cnpj_base_passivo",
            "nome",
            "categoria",
            "total",
            "finalizados",
            "estados",
            "alta_severidade",
            "tempo_medio_dias",
            "primeiro_ano",
            "ultimo_ano",
        )
    )


def plaintiff_defendant_pairs(gold: DataFrame) -> DataFrame:
    """Rows per (plaintiff name, defendant name) with closed counts and the filing-year span."""
    return (
        gold.where(F.col("empresa_polo_ativo_nome").isNotNull())
        .groupBy("empresa_polo_ativo_nome", "empresa_polo_passivo_nome")
        .agg(
            _count(),
            _closed(),
            F.min("ano_distribuicao").alias("primeiro_ano"),
            F.max("ano_distribuicao").alias("ultimo_ano"),
        )
    )


def lawyer_caseload(gold: DataFrame) -> DataFrame:
    """Per lawyer entry: rows listing it on each side and on either, and the number of states.

    Each row contributes one element per distinct lawyer of the row, with
    flags for the sides that list it, so a lawyer on both sides of a case
    counts once in the total.
    """
    on_a = F.array_distinct(split_lawyers("adv_ativo"))
    on_p = F.array_distinct(split_lawyers("adv_passivo"))
    staged = gold.select("estado", on_a.alias("_a"), on_p.alias("_p"))
    entries = staged.select(
        "estado",
        F.explode(
            F.transform(
                F.array_union("_a", "_p"),
                lambda x: F.struct(
                    x.alias("advogado"),
                    F.array_contains("_a", x).alias("in_a"),
                    F.array_contains("_p", x).alias("in_p"),
                ),
            )
        ).alias("e"),
    )
    return entries.groupBy(F.col("e.advogado").alias("advogado")).agg(
        F.count_if("e.in_a").cast("long").alias("casos_ativo"),
        F.count_if("e.in_p").cast("long").alias("casos_passivo"),
        _count("casos_total"),
        F.size(F.collect_set("estado")).cast("long").alias("estados"),
    )


def defense_counsel_by_company(gold: DataFrame, top: int = 3) -> DataFrame:
    """For every defendant root, its `top` most frequent defence lawyers (each counted once per row)."""
    pairs = (
        gold.where(F.col("cnpj_base_passivo").isNotNull() & F.col("adv_passivo").isNotNull())
        .select("cnpj_base_passivo", F.explode(F.array_distinct(split_lawyers("adv_passivo"))).alias("advogado"))
        .groupBy("cnpj_base_passivo", "advogado")
        .agg(_count("casos"))
    )
    w = Window.partitionBy("cnpj_base_passivo").orderBy(F.desc("casos"), F.asc("advogado"))
    return pairs.withColumn("ranking", F.row_number().over(w).cast("long")).where(F.col("ranking") <= top)


def _fill_years(counts: DataFrame, key: str, period: str, step: Column | None = None) -> DataFrame:
    bounds = counts.groupBy(key).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    seq = F.sequence("_lo", "_hi") if step is None else F.sequence("_lo", "_hi", step)
    spine = bounds.select(key, F.explode(seq).alias(period))
    return spine.join(counts, [key, period], "left")


def yoy_filings_by_state(gold: DataFrame) -> DataFrame:
    """Yearly filings per state, every year between its first and last, with the previous year and the change."""
    counts = gold.where(F.col("ano_distribuicao").isNotNull()).groupBy("estado", "ano_distribuicao").agg(_count())
    full = _fill_years(counts, "estado", "ano_distribuicao").withColumn("total", F.coalesce("total", F.lit(0)).cast("long"))
    previous = F.lag("total").over(Window.partitionBy("estado").orderBy("ano_distribuicao"))
    return full.withColumn("anterior", previous).select(
        "estado",
        "ano_distribuicao",
        "total",
        "anterior",
        pct(F.col("total") - F.col("anterior"), F.col("anterior")).alias("variacao_percentual"),
    )


def monthly_filings_rolling(filings: DataFrame, date_col: str = "data_distribuicao") -> DataFrame:
    """Monthly filings per state, months without filings as zero, with a trailing twelve-month total.

    `filings` has one row per filing with `estado` and a date column.
    """
    monthly = (
        filings.where(F.col(date_col).isNotNull())
        .groupBy("estado", F.trunc(date_col, "month").alias("mes"))
        .agg(_count("processos"))
    )
    full = _fill_years(monthly, "estado", "mes", F.expr("INTERVAL 1 MONTH")).withColumn(
        "processos", F.coalesce("processos", F.lit(0)).cast("long")
    )
    trailing = Window.partitionBy("estado").orderBy("mes").rowsBetween(-11, 0)
    return full.withColumn("processos_12m", F.sum("processos").over(trailing).cast("long")).select(
        "estado", "mes", "processos", "processos_12m"
    )


def enrichment_coverage(gold: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per case side: rows, rows with a company root and rows whose root has a registry profile.

    Rows are first reduced to counts per (side, root), so the lookup of
    profile roots joins one row per distinct root, never the raw rows.
    """
    sides = F.explode(
        F.array(
            F.struct(F.lit("ativo").alias("polo"), F.col("cnpj_base_ativo").alias("root")),
            F.struct(F.lit("passivo").alias("polo"), F.col("cnpj_base_passivo").alias("root")),
        )
    )
    per_root = gold.select(sides.alias("s")).groupBy("s.polo", "s.root").agg(_count("n"))
    known = profiles.select(F.col("cnpj_base").alias("root"), F.lit(True).alias("found")).distinct()
    matched = per_root.join(known, "root", "left")
    agg = matched.groupBy("polo").agg(
        F.sum("n").cast("long").alias("linhas"),
        F.sum(F.when(F.col("root").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("com_cnpj"),
        F.sum(F.when(F.col("found"), F.col("n")).otherwise(0)).cast("long").alias("encontrados"),
    )
    return agg.withColumn("percentual_encontrados", pct("encontrados", "com_cnpj"))


def defendant_concentration_by_state(gold: DataFrame, top: int = 10) -> DataFrame:
    """Per state, the share of rows with a defendant root held by its `top` most-sued roots.

    Rows are counted per (state, root) first; the ranking keeps at most
    `top` roots per state before its shuffle, and the state totals come
    from the same counts.
    """
    per_root = (
        gold.where(F.col("cnpj_base_passivo").isNotNull())
        .groupBy("estado", "cnpj_base_passivo")
        .agg(_count("n"))
        .checkpoint()
    )
    totals = per_root.groupBy("estado").agg(F.sum("n").cast("long").alias("total"), F.count(F.lit(1)).alias("raizes"))
    w = Window.partitionBy("estado").orderBy(F.desc("n"), F.asc("cnpj_base_passivo"))
    leaders = (
        per_root.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= top)
        .groupBy("estado")
        .agg(F.sum("n").cast("long").alias("principais"))
    )
    return totals.join(leaders, "estado").select(
        "estado",
        "total",
        "raizes",
        "principais",
        pct("principais", "total").alias("percentual_principais"),
    )


def repeat_plaintiff_defendant_pairs(silver: DataFrame, min_cases: int = 3) -> DataFrame:
    """Company roots that meet as plaintiff and defendant in at least `min_cases` cases, with their filing years."""
    pairs = silver.select(
        cnpj_root("empresa_polo_ativo_cnpj").alias("cnpj_base_ativo"),
        cnpj_root("empresa_polo_passivo_cnpj").alias("cnpj_base_passivo"),
        "numero_processo", "ano_distribuicao",
    ).where("numero_processo IS NOT NULL AND cnpj_base_ativo <> cnpj_base_passivo")
    return (
        pairs.groupBy("cnpj_base_ativo", "cnpj_base_passivo", "numero_processo")
        .agg(F.min("ano_distribuicao").alias("primeiro"), F.max("ano_distribuicao").alias("ultimo"))
        .groupBy("cnpj_base_ativo", "cnpj_base_passivo")
        .agg(F.count(F.lit(1)).alias("casos"), F.min("primeiro").alias("primeiro_ano"), F.max("ultimo").alias("ultimo_ano"))
        .where(F.col("casos") >= min_cases)
    )


CUBE_DIMENSIONS = {"por_estado": "estado", "por_assunto": "assunto_especifico", "por_categoria": "categoria_passivo"}


def case_cube(gold: DataFrame) -> DataFrame:
    """Case figures for every combination of state, subject and company size, with all subtotals.

    The flags tell which dimensions a row is about, so a missing value and a
    subtotal stay apart. Cases are first counted by what the figures need;
    only these counts are repeated for the eight groupings.
    """
    names = list(CUBE_DIMENSIONS.values())
    length = F.when(F.col("finalizado"), F.col("tempo_processo_dias")).alias("dias")
    counts = gold.groupBy(*names, "cnpj_base_passivo", "finalizado", length).agg(F.count("*").alias("n"))
    return counts.cube(*names).agg(
        *[(F.grouping(name) == 0).alias(flag) for flag, name in CUBE_DIMENSIONS.items()],
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("finalizado"), F.col("n")).otherwise(0)).alias("finalizados"),
        F.count_distinct("cnpj_base_passivo").alias("empresas"),
        F.percentile("dias", F.lit(0.5), F.col("n")).alias("mediana_dias"),
    ).select(*CUBE_DIMENSIONS, *names, "total", "finalizados", "empresas", "mediana_dias")


def lawyer_conflicts(silver: DataFrame) -> DataFrame:
    """Lawyers who acted both for and against the same company, in one case or in different ones.

    A lawyer acts for the company of their own side and against that of the
    other; cases of a company against itself are left out. Each case counts
    once per lawyer and company, however often it was scraped.
    """
    roots = [cnpj_root(f"empresa_polo_{side}_cnpj").alias(side) for side in ("ativo", "passivo")]
    cases = silver.where("numero_processo IS NOT NULL").select("numero_processo", "adv_ativo", "adv_passivo", *roots)
    sides = [
        F.struct(F.col(f"adv_{own}").alias("advogados"), F.col(own).alias("propria"), F.col(other).alias("outra"))
        for own, other in (("ativo", "passivo"), ("passivo", "ativo"))
    ]
    listed = cases.select("numero_processo", F.inline(F.array(*sides))).where(~F.col("propria").eqNullSafe(F.col("outra")))
    lawyers = listed.select("numero_processo", "propria", "outra", F.explode(split_lawyers("advogados")).alias("advogado"))
    companies = F.array(
        F.struct(F.col("propria").alias("cnpj_base"), F.lit(1).alias("favor"), F.lit(0).alias("contra")),
        F.struct(F.col("outra").alias("cnpj_base"), F.lit(0).alias("favor"), F.lit(1).alias("contra")),
    )
    per_case = (
        lawyers.select("numero_processo", "advogado", F.inline(companies)).where("cnpj_base IS NOT NULL")
        .groupBy("advogado", "cnpj_base", "numero_processo").agg(F.max("favor").alias("favor"), F.max("contra").alias("contra"))
    )
    counts = per_case.groupBy("advogado", "cnpj_base").agg(
        F.sum("favor").alias("casos_a_favor"), F.sum("contra").alias("casos_contra"), F.sum(F.col("favor") * F.col("contra")).alias("casos_ambos")
    )
    return counts.where("casos_a_favor > 0 AND casos_contra > 0")
