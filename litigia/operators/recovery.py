"""Companies behind the cases that silver drops for want of a readable defendant CNPJ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litigia.functions.text import code_text, compact, nullif_empty, zfill
from litigia.operators import parties as P

SCRAPE = ("arquivo_origem", "linha_planilha")
# A company id of 14 digits, bare or punctuated, that is no part of a longer number.
COMPANY_ID = r"(?<![0-9])(?:[0-9]{14}|[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2})(?![0-9])"
# A company's name begins after a comma and ends before one of these.
DELIMITERS = ",("


def _registry_names(companies: DataFrame) -> DataFrame:
    """(nome, candidatos, raiz): every compact company name, how many roots bear it, and the root if it is one."""
    root = zfill(code_text("cnpj_base"), 8)
    return (
        companies.select(nullif_empty(compact("razao_social")).alias("nome"), root.alias("raiz"))
        .where("nome IS NOT NULL")
        .groupBy("nome")
        .agg(F.count_distinct("raiz").alias("candidatos"), F.min("raiz").alias("raiz"))
        .withColumn("raiz", F.when(F.col("candidatos") == 1, F.col("raiz")))
    )


def _spans(texts: DataFrame, inner: list[int]) -> DataFrame:
    """Every stretch of a text between delimiters that could be a name.

    A name holds delimiters itself at times. `inner` lists how many the
    registry's names hold, so a stretch begins after each comma and runs on
    over just so many delimiters: names are then found by equality. Returns
    the scrape, the place where the stretch begins and the stretch.
    """
    parts = texts.select(*SCRAPE, F.split(F.concat(F.lit(","), "texto"), f"(?=[{DELIMITERS}])").alias("partes"))

    def from_start(start: Column) -> Column:
        def stretch(n: Column) -> Column:
            text = F.array_join(F.slice("partes", start, n + 1), "")
            return F.struct(start.alias("inicio"), F.substring(text, 2, 1 << 30).alias("nome"))

        return F.transform(F.filter(F.lit(inner), lambda n: start + n <= F.size("partes")), stretch)

    starts = F.filter(F.sequence(F.lit(1), F.size("partes")), lambda start: F.get("partes", start - 1).startswith(","))
    return parts.select(*SCRAPE, F.inline(F.flatten(F.transform(starts, from_start))))


def recover_unidentified_defendants(bronze: DataFrame, companies: DataFrame) -> DataFrame:
    """The company sued in each case whose defendant side has no "CNPJ: id" segment.

    One row per distinct scrape, with where the company was found: an
    overlooked 14-digit id (`id`), else a registry name standing between
    delimiters (`nome`), else `nenhuma`. Names are compared without case,
    accents and white space; of several the first counts, then the longest.
    A name borne by several company roots gives their number but no root.
    """
    text = F.col("polo_passivo")
    found_id = nullif_empty(F.regexp_extract(text, COMPANY_ID, 0))
    dropped = bronze.where(P.company_segment(P.party_segments("polo_passivo")).isNull()).select(
        *SCRAPE, "numero_processo", F.substring(F.regexp_replace(found_id, "[^0-9]", ""), 1, 8).alias("raiz_id"),
        F.when(found_id.isNull(), compact(text)).alias("texto"),
    ).checkpoint()
    names = _registry_names(companies).checkpoint()
    delimiters = F.length("nome") - F.length(F.translate("nome", DELIMITERS, ""))
    inner = sorted(row[0] for row in names.select(delimiters).distinct().collect())
    spans = _spans(dropped.where("texto IS NOT NULL"), inner or [0])
    first = F.min(F.struct("inicio", (-F.length("nome")).alias("menos_letras"), "candidatos", "raiz"))
    named = spans.join(names, "nome").groupBy(*SCRAPE).agg(first.alias("achado"))
    by_id, by_name = F.col("raiz_id").isNotNull(), F.col("achado").isNotNull()
    return dropped.drop("texto").distinct().join(named, [*SCRAPE], "left").select(
        *SCRAPE, "numero_processo",
        F.when(by_id, "id").when(by_name, "nome").otherwise("nenhuma").alias("origem"),
        F.when(by_id, 1).when(by_name, F.col("achado.candidatos")).otherwise(0).cast("long").alias("candidatos"),
        F.coalesce("raiz_id", "achado.raiz").alias("cnpj_base"),
    )
