"""Reports over the gold layer.

Each report is a function gold -> DataFrame. Reports count rows, not
distinct cases: repeated and re-scraped rows each count. Every sort states
its null order and ends with the group keys, so results are deterministic.
Aggregations are partial (map-side) before their shuffle, top-k uses
TakeOrderedAndProject, and top-k per group uses a window whose group
limit Spark applies before the shuffle.

A report also accepts `case_counts` or `defendant_counts` of gold instead
of gold itself, if they hold the columns it groups by: many reports then
share one scan and give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litigia import rules
from litigia.functions.text import col, first_match, pct


def classify_severity(subject: Column | str) -> Column:
    """ALTA, MÉDIA or BAIXA from the specific subject label (exact, accent-sensitive)."""
    s = col(subject)
    return first_match(
        [(s.isin(list(rules.SEVERITY_HIGH)), "ALTA"), (s.isin(list(rules.SEVERITY_MEDIUM)), "MÉDIA")],
        rules.SEVERITY_LOW,
    )


def classify_financial_risk(subject: Column | str, default: str | None = None) -> Column:
    """Kind of financial risk of a money-related subject; `default` for every other label."""
    s = col(subject)
    return first_match([(s == label, risk) for label, risk in rules.FINANCIAL_RISK], default)


def filter_private_defendants(gold: DataFrame) -> DataFrame:
    """Rows whose defendant size class is known and not public sector."""
    c = F.col("categoria_passivo")
    return gold.where(c.isNotNull() & (c != rules.SIZE_PUBLIC))


def case_counts(gold: DataFrame) -> DataFrame:
    """Gold rows (`linhas`), the sum of their durations and how many have one, by everything but the parties."""
    keys = ("estado", "assunto_especifico", "categoria_passivo", "setor_atuacao_passivo", "ano_distribuicao", "finalizado")
    days = F.col("tempo_processo_dias").cast("double")
    return gold.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("linhas"), F.sum(days).alias("soma_dias"), F.count(days).alias("linhas_com_dias")
    )


def defendant_counts(gold: DataFrame) -> DataFrame:
    """Gold rows (`linhas`) of every private defendant by state and subject."""
    keys = ("estado", "assunto_especifico", "categoria_passivo", "empresa_polo_passivo_nome", "empresa_polo_passivo_cnpj")
    return filter_private_defendants(gold).groupBy(*keys).agg(F.count(F.lit(1)).alias("linhas"))


def _count(gold: DataFrame, name: str = "total") -> Column:
    """The number of gold rows in a group, whether `gold` holds them or their counts."""
    return (F.sum("linhas") if "linhas" in gold.columns else F.count(F.lit(1))).alias(name)


def _mean_days(gold: DataFrame) -> Column:
    if "linhas" in gold.columns:
        return F.try_divide(F.sum("soma_dias"), F.sum("linhas_com_dias"))
    return F.avg(F.col("tempo_processo_dias").cast("double"))


def _count_closed(gold: DataFrame) -> Column:
    one = F.col("linhas") if "linhas" in gold.columns else F.lit(1)
    return F.sum(F.when(F.col("finalizado"), one).otherwise(0)).cast("long")


def cases_by_state(gold: DataFrame) -> DataFrame:
    """Gold rows per state, largest first."""
    return gold.groupBy("estado").agg(_count(gold)).orderBy(F.desc("total"), F.asc_nulls_last("estado"))


def severity_heatmap(gold: DataFrame) -> DataFrame:
    """Rows per (state, specific subject), labelled with the subject's severity."""
    return (
        gold.groupBy("estado", "assunto_especifico")
        .agg(_count(gold, "qtd_processos"))
        .withColumn("severidade", classify_severity("assunto_especifico"))
        .orderBy(
            F.desc("qtd_processos"),
            F.asc_nulls_last("estado"),
            F.asc_nulls_last("assunto_especifico"),
        )
    )


def subject_distribution(gold: DataFrame, limit: int = 20) -> DataFrame:
    """The `limit` most frequent specific subjects with their share of all gold rows.

    The share's denominator is every gold row, taken with a window over the
    grouped rows (at most one row per label) before the limit.
    """
    grouped = gold.groupBy("assunto_especifico").agg(_count(gold))
    everything = Window.partitionBy()
    return (
        grouped.withColumn("percentual", pct("total", F.sum("total").over(everything)))
        .orderBy(F.desc("total"), F.asc_nulls_last("assunto_especifico"))
        .limit(limit)
    )


def subjects_by_company(gold: DataFrame, limit: int = 50) -> DataFrame:
    """The `limit` largest (subject, private defendant name) pairs by row count."""
    return (
        filter_private_defendants(gold)
        .where(F.col("empresa_polo_passivo_nome").isNotNull())
        .groupBy("assunto_especifico", "empresa_polo_passivo_nome")
        .agg(_count(gold))
        .orderBy(
            F.desc("total"),
            F.asc_nulls_last("assunto_especifico"),
            F.asc_nulls_last("empresa_polo_passivo_nome"),
        )
        .limit(limit)
    )


def top_defendants_by_state(gold: DataFrame, limit: int = 5) -> DataFrame:
    """Per state, the `limit` private defendant names with most rows, ranked without shared ranks.

    Groups are by name, so branches and roots sharing a name merge.
    """
    grouped = (
        filter_private_defendants(gold)
        .where(F.col("empresa_polo_passivo_cnpj").isNotNull() & F.col("estado").isNotNull())
        .groupBy("estado", "empresa_polo_passivo_nome")
        .agg(_count(gold))
    )
    w = Window.partitionBy("estado").orderBy(F.desc("total"), F.asc_nulls_last("empresa_polo_passivo_nome"))
    return (
        grouped.withColumn("ranking", F.row_number().over(w).cast("long"))
        .where(F.col("ranking") <= limit)
        .orderBy(F.asc_nulls_last("estado"), F.asc("ranking"))
    )


def _closed_mean_groups(gold: DataFrame, keys: list[Column], min_rows: int) -> DataFrame:
    closed = gold.where(F.col("finalizado"))
    return (
        closed.groupBy(*keys)
        .agg(
            _mean_days(gold).alias("tempo_medio_dias"),
            _count(gold, "total_casos"),
        )
        .where(F.col("total_casos") > min_rows)
    )


def duration_by_subject(gold: DataFrame, min_rows: int = 5) -> DataFrame:
    """Mean closed-case duration per subject, for subjects with more than `min_rows` closed rows."""
    return _closed_mean_groups(gold, [F.col("assunto_especifico")], min_rows).orderBy(
        F.desc_nulls_last("tempo_medio_dias"), F.asc_nulls_last("assunto_especifico")
    )


def cases_by_cnpj(gold: DataFrame, cnpj_input: str) -> DataFrame:
    """Every row whose defendant id has exactly the digits of `cnpj_input`, newest filing year first.

    Equality on the derived root is implied by the digit test and is added
    so that a stored gold table can skip row groups by statistics.
    """
    wanted = "".join(ch for ch in cnpj_input if ch in "0123456789")
    root = wanted[:8].rjust(8, "0")
    stored_digits = F.regexp_replace("empresa_polo_passivo_cnpj", "[^0-9]", "")
    return (
        gold.where((F.col("cnpj_base_passivo") == F.lit(root)) & (stored_digits == F.lit(wanted)))
        .select(
            "empresa_polo_passivo_nome",
            "numero_processo",
            "ano_distribuicao",
            "assunto",
            "assunto_especifico",
            "estado",
            "status",
            "finalizado",
            "tempo_processo_dias",
        )
        .orderBy(F.desc_nulls_last("ano_distribuicao"), F.asc_nulls_last("numero_processo"))
    )


def financial_risk_summary(gold: DataFrame) -> DataFrame:
    """Row counts of the three money-related subjects with their kind of financial risk."""
    labels = [label for label, _ in rules.FINANCIAL_RISK]
    return (
        gold.where(F.col("assunto_especifico").isin(labels))
        .groupBy("assunto_especifico")
        .agg(_count(gold, "total_processos"))
        .withColumn("tipo_risco", classify_financial_risk("assunto_especifico"))
    )


def top_defendants(gold: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` private defendants with most rows, by name and CNPJ as written (branches apart)."""
    return (
        filter_private_defendants(gold)
        .where(F.col("empresa_polo_passivo_nome").isNotNull())
        .groupBy("empresa_polo_passivo_nome", "empresa_polo_passivo_cnpj")
        .agg(_count(gold))
        .orderBy(
            F.desc("total"),
            F.asc_nulls_last("empresa_polo_passivo_nome"),
            F.asc_nulls_last("empresa_polo_passivo_cnpj"),
        )
        .limit(limit)
    )


def closure_rate_by_state(gold: DataFrame) -> DataFrame:
    """Per state: rows, closed rows and the closed percentage, highest percentage first."""
    return (
        gold.where(F.col("estado").isNotNull())
        .groupBy("estado")
        .agg(_count(gold, "total_processos"), _count_closed(gold).alias("processos_finalizados"))
        .withColumn("percentual_finalizados", pct("processos_finalizados", "total_processos"))
        .orderBy(F.desc_nulls_last("percentual_finalizados"), F.asc_nulls_last("estado"))
    )


def duration_stats(gold: DataFrame) -> DataFrame:
    """One row over closed cases: mean, exact median, sample deviation and exact 90th percentile.

    With no closed row at all the 90th percentile is 0 and the rest null;
    with closed rows but no duration, all four are null. The exact
    percentile keeps a map of distinct values, so its state grows with
    distinct day counts, not with rows.
    """
    closed = gold.where(F.col("finalizado"))
    d = F.col("tempo_processo_dias").cast("double")
    stats = closed.agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(d).alias("media_dias"),
        F.percentile(d, F.lit(0.5)).alias("mediana_dias"),
        F.stddev_samp(d).alias("desvio_padrao"),
        F.percentile(d, F.lit(0.9)).alias("p90"),
    )
    return stats.select(
        "media_dias",
        "mediana_dias",
        "desvio_padrao",
        F.when(F.col("_n") == 0, F.lit(0.0)).otherwise(F.col("p90")).alias("p90_atraso"),
    )


def cases_by_year(gold: DataFrame) -> DataFrame:
    """Rows per filing year, oldest first, the unknown year as its own group last."""
    return gold.groupBy("ano_distribuicao").agg(_count(gold)).orderBy(F.asc_nulls_last("ano_distribuicao"))


def cases_by_company_size(gold: DataFrame) -> DataFrame:
    """Rows per defendant size class, public sector included, with each class's share."""
    grouped = (
        gold.where(F.col("categoria_passivo").isNotNull())
        .groupBy(F.col("categoria_passivo").alias("porte"))
        .agg(_count(gold))
    )
    return grouped.withColumn("percentual", pct("total", F.sum("total").over(Window.partitionBy()))).orderBy(
        F.desc("total"), F.asc_nulls_last("porte")
    )


def duration_by_size_and_subject(gold: DataFrame, min_rows: int = 2) -> DataFrame:
    """Mean closed-case duration per (size class, subject) with more than `min_rows` closed rows."""
    known = gold.where(F.col("categoria_passivo").isNotNull())
    return (
        _closed_mean_groups(known, [F.col("categoria_passivo").alias("porte"), F.col("assunto_especifico")], min_rows)
        .select("porte", "assunto_especifico", "tempo_medio_dias", "total_casos")
        .orderBy(
            F.desc_nulls_last("tempo_medio_dias"),
            F.asc_nulls_last("porte"),
            F.asc_nulls_last("assunto_especifico"),
        )
    )


def cases_by_sector(gold: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` defendant activity sectors with most rows."""
    return (
        gold.groupBy("setor_atuacao_passivo")
        .agg(_count(gold))
        .orderBy(F.desc("total"), F.asc_nulls_last("setor_atuacao_passivo"))
        .limit(limit)
    )


def top_company_subjects(gold: DataFrame, top_n: int = 5, pairs: int = 50) -> DataFrame:
    """Subject breakdown of the `top_n` companies that lead the top `pairs` (subject, company) pairs.

    Companies are ranked by the sum of their pairs within those rows only.
    """
    if not 3 <= top_n <= 15:
        raise ValueError("top_n must be between 3 and 15")
    top_pairs = subjects_by_company(gold, pairs)
    leaders = (
        top_pairs.groupBy("empresa_polo_passivo_nome")
        .agg(F.sum("total").alias("_sum"))
        .orderBy(F.desc("_sum"), F.asc_nulls_last("empresa_polo_passivo_nome"))
        .limit(top_n)
        .select("empresa_polo_passivo_nome")
    )
    # both sides hold at most `pairs` rows
    return top_pairs.join(F.broadcast(leaders), "empresa_polo_passivo_nome", "left_semi").select(
        "assunto_especifico", "empresa_polo_passivo_nome", "total"
    )


def state_top_defendants(gold: DataFrame, estado: str = "PA", limit: int = 10) -> DataFrame:
    """The ranking by state with `limit` names, cut to one state."""
    return top_defendants_by_state(gold, limit).where(F.col("estado") == F.lit(estado))


def severity_by_state(gold: DataFrame) -> DataFrame:
    """Rows per state and severity level, the totals behind a stacked severity chart."""
    return (
        severity_heatmap(gold)
        .groupBy("estado", "severidade")
        .agg(F.sum("qtd_processos").cast("long").alias("qtd_processos"))
        .orderBy(F.asc_nulls_last("estado"), F.asc_nulls_last("severidade"))
    )


def ranked_states(gold: DataFrame, limit: int = 10) -> DataFrame:
    """Sorted distinct states of the ranking by state, for a state picker."""
    return top_defendants_by_state(gold, limit).select("estado").distinct().orderBy(F.asc_nulls_last("estado"))
