"""How cases run from filing to closure: survival, backlog, uncollectable debts and past states.

`current` tables hold one row per case: its latest scrape in silver's
columns, with `data_distribuicao` and `ultima_movimentacao` as dates and
`extraido_em`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litigia.functions.text import case_key, code_text, zfill
from litigia.functions.times import utc_day
from litigia.operators.registry import derive_cnpj_root
from litigia.schemas import RAW_CASES

ACTIVE = "02"


def closure_curve_by_subject(current: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate: per subject, the share of cases still open after so many days.

    A closed case lasted until its last movement, an open one has lasted
    until it was last scraped. Cases without a length, or a negative one,
    are left out. Cases are counted per subject and length before any
    ordering, so a large subject is at most one row per day of length.
    """
    end = F.when(F.col("finalizado"), F.col("ultima_movimentacao")).otherwise(utc_day("extraido_em"))
    lengths = current.select("assunto_especifico", F.datediff(end, "data_distribuicao").cast("long").alias("dias"), "finalizado")
    counts = lengths.where("dias >= 0").groupBy("assunto_especifico", "dias").agg(
        F.count("*").alias("casos"), F.count_if("finalizado").alias("encerrados")
    )
    subject = Window.partitionBy("assunto_especifico")
    at_risk = counts.withColumn("em_risco", F.sum("casos").over(subject.orderBy(F.desc("dias"))))
    events = at_risk.where("encerrados > 0").withColumn("resta", 1 - F.col("encerrados") / F.col("em_risco"))
    so_far = subject.orderBy("dias")
    # the running product as a sum of logarithms; once no case is left open it stays 0
    share = F.when(F.min("resta").over(so_far) > 0, F.exp(F.sum(F.ln("resta")).over(so_far))).otherwise(0.0)
    return events.select("assunto_especifico", "dias", "em_risco", "encerrados", share.alias("proporcao_aberta"))


def open_backlog_by_month(current: DataFrame) -> DataFrame:
    """Per state and calendar month: cases filed, cases closed and cases open at the month's end.

    A case enters in the month of its filing and leaves in the month of its
    last movement if closed, but never before it entered. Cases without a
    filing date, and closed ones without a last movement, are left out.
    """
    entered = F.trunc("data_distribuicao", "month")
    left = F.when(F.col("finalizado"), F.greatest(F.trunc("ultima_movimentacao", "month"), entered))
    dated = current.where("data_distribuicao IS NOT NULL AND (NOT finalizado OR ultima_movimentacao IS NOT NULL)")
    moves = F.array(
        F.struct(entered.alias("mes"), F.lit(1).alias("entrada"), F.lit(0).alias("saida")),
        F.struct(left.alias("mes"), F.lit(0).alias("entrada"), F.lit(1).alias("saida")),
    )
    monthly = (
        dated.select("estado", F.inline(moves)).where("mes IS NOT NULL").groupBy("estado", "mes")
        .agg(F.sum("entrada").alias("entradas"), F.sum("saida").alias("saidas"))
    )
    # the months between two with moves are filled in, so that each balance stands in its own month
    following = F.lead("mes").over(Window.partitionBy("estado").orderBy("mes"))
    last = F.coalesce(F.add_months(following, -1), F.col("mes"))
    months = F.explode(F.sequence("mes", "ate", F.expr("interval 1 month"))).alias("dia")
    filled = monthly.withColumn("ate", last).select("estado", "mes", "entradas", "saidas", months)
    moved = F.col("dia") == F.col("mes")
    filled = filled.select(
        "estado", F.col("dia").alias("mes"), F.when(moved, F.col("entradas")).otherwise(0).alias("entradas"),
        F.when(moved, F.col("saidas")).otherwise(0).alias("saidas"),
    )
    balance = F.sum(F.col("entradas") - F.col("saidas")).over(Window.partitionBy("estado").orderBy("mes"))
    return filled.withColumn("abertos", balance)


def inactive_companies(establishments: DataFrame) -> DataFrame:
    """(cnpj_base, estabelecimentos): companies all of whose establishments have a known status other than active.

    One active establishment, or one of unknown status, keeps a company out.
    """
    status = zfill(code_text("situacao_cadastral"), 2)
    return (
        establishments.groupBy(zfill(code_text("cnpj_basico"), 8).alias("cnpj_base"))
        .agg(F.count_distinct("cnpj_ordem").alias("estabelecimentos"), F.bool_and(F.coalesce(status != ACTIVE, F.lit(False))).alias("inativa"))
        .where("inativa").drop("inativa")
    )


def open_cases_inactive_companies(current: DataFrame, establishments: DataFrame) -> DataFrame:
    """Open cases against companies without an active establishment, where debts may be lost."""
    open_cases = current.where(~F.col("finalizado")).select(
        "numero_processo", "estado", "assunto_especifico", derive_cnpj_root("empresa_polo_passivo_cnpj").alias("cnpj_base"), "empresa_polo_passivo_nome"
    )
    return open_cases.join(inactive_companies(establishments), "cnpj_base").select(
        "numero_processo", "estado", "assunto_especifico", F.col("cnpj_base").alias("cnpj_base_passivo"), "empresa_polo_passivo_nome", "estabelecimentos"
    )


def latest_rows_by_month(raw: DataFrame) -> DataFrame:
    """The raw row by which each case was known at the end of the months `desde` to `ate`.

    Of a month's scrapes of a case the last one counts, and it holds until
    the month before the next scraped one, or the table's last month. Only
    these rows are kept, so that they are parsed once, not once a month.
    """
    month = F.trunc(utc_day("extraido_em"), "month")
    order = ("extraido_em", "arquivo_origem", "linha_planilha")
    rest = [f.name for f in RAW_CASES.fields if f.name not in order]
    keyed = raw.withColumn("caso", case_key("numero_processo")).where("caso IS NOT NULL")
    last = keyed.groupBy("caso", month.alias("desde")).agg(F.max(F.struct(*order, *rest)).alias("linha"))
    final = raw.agg(F.max(month)).first()[0]
    following = F.lead("desde").over(Window.partitionBy("caso").orderBy("desde"))
    return last.select("desde", F.coalesce(F.add_months(following, -1), F.lit(final)).alias("ate"), "linha.*")


def case_status_at_month_end(known: DataFrame) -> DataFrame:
    """One row per case and month from silver rows that hold from `desde` to `ate`."""
    month = F.explode(F.sequence("desde", "ate", F.expr("interval 1 month"))).alias("mes")
    return known.select("numero_processo", month, "estado", "assunto_especifico", "status", "finalizado", "extraido_em")


def filing_runs(filings: DataFrame, gap_days: int = 30) -> DataFrame:
    """(cnpj_base, inicio, fim, processos): each company's runs of lawsuits filed at most `gap_days` apart.

    `filings` holds (cnpj_base, numero_processo, data_distribuicao). Runs are
    found among a company's distinct dates, so that a company sued in a
    large share of all cases is still only one row per day.
    """
    dates = filings.select("cnpj_base", "data_distribuicao").distinct()
    company = Window.partitionBy("cnpj_base").orderBy("data_distribuicao")
    gap = F.datediff("data_distribuicao", F.lag("data_distribuicao").over(company))
    opened = dates.withColumn("abre", F.when(gap.isNull() | (gap > gap_days), F.col("data_distribuicao")))
    runs = opened.withColumn("inicio", F.max("abre").over(company)).drop("abre")
    return filings.join(runs, ["cnpj_base", "data_distribuicao"]).groupBy("cnpj_base", "inicio").agg(
        F.max("data_distribuicao").alias("fim"), F.count_distinct("numero_processo").alias("processos")
    )
