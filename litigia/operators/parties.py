"""Party parsing: company name and CNPJ, lawyers and party type of a case side.

A side is free text of comma-separated segments. Everything runs as Spark
higher-order functions over the segment array, so the work stays in the
JVM and is spread over the partitions of the case table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litigia import rules
from litigia.functions.text import col, digits, first_match, nullif_empty, strip, with_columns_once

# "NAME - CNPJ: id": the leftmost hyphen followed by optional spaces,
# "CNPJ:" (case-sensitive), optional spaces and the id; the name is all
# that precedes that hyphen, the id keeps its punctuation. Matching from
# the hyphen rather than with a lazy "(.*?)" prefix gives the same split
# without quadratic backtracking on long segments.
COMPANY_PATTERN = r"(?Ud)-\s*CNPJ:\s*([\d./-]+)"
# "NAME - OAB id", case-insensitive; the id is one run of word characters.
LAWYER_PATTERN = r"(?iUd)-\s*(OAB\s+\w+)"
LEADING_PUNCTUATION = r"(?U)^[,\-\s]+"
# The hyphen between a name and its id, of whatever kind and in any case.
ID_MARK = r"(?iUd)-\s*(?:OAB|CNPJ|CPF)"
PARTY_DOCUMENT = r"(?iUd)(?:CNPJ|CPF):\s*([0-9./-]+)"


def _before_match(s: Column, pattern: str) -> Column:
    """The text before the first match of `pattern` (the whole text's start when it matches at 1)."""
    return s.substr(F.lit(1), F.regexp_instr(s, F.lit(pattern)) - 1)


def party_segments(text: Column | str) -> Column:
    """Split a side into stripped segments: newlines become spaces, then split on commas."""
    return F.transform(F.split(F.replace(col(text), F.lit("\n"), F.lit(" ")), ","), lambda s: strip(s))


def company_segment(segments: Column | str) -> Column:
    """The first segment shaped 'name - CNPJ: id', or null."""
    return F.get(
        F.filter(col(segments), lambda s: s.contains("CNPJ") & s.rlike(COMPANY_PATTERN)),
        0,
    )


def strip_role_noise(name: Column | str, patterns: Sequence[str] = rules.PARTY_NOISE_PATTERNS) -> Column:
    """Remove role and job-title noise in order, stripping after each; then leading punctuation; upper-case."""
    plain = out = strip(col(name))
    for pattern in patterns:
        out = strip(F.regexp_replace(out, "(?iUd)" + pattern, ""))
    if patterns:
        # most names hold no noise at all, which one search tells
        out = F.when(plain.rlike("(?iUd)" + "|".join(f"(?:{pattern})" for pattern in patterns)), out).otherwise(plain)
    return F.upper(F.regexp_replace(out, LEADING_PUNCTUATION, ""))


def clean_entity_name(name: Column | str) -> Column:
    """Upper-cased and stripped name, the text the alias rule looks at."""
    return strip(F.upper(col(name)))


def canonical_from_clean(clean: Column | str, aliases: Sequence[tuple[str, str]] = rules.ENTITY_ALIASES) -> Column:
    """The first alias contained in an already cleaned name replaces it."""
    c = col(clean)
    return first_match([(c.contains(alias), canonical) for alias, canonical in aliases], c)


def canonicalize_entity(name: Column | str, aliases: Sequence[tuple[str, str]] = rules.ENTITY_ALIASES) -> Column:
    """Upper-case and strip; the first alias contained in the name replaces it."""
    return canonical_from_clean(clean_entity_name(name), aliases)


def company_name_from(text: Column | str, segments: Column | str, matched: Column | str) -> Column:
    """Party name before canonicalization: the cleaned matched name, else the fallback first segment."""
    t, seg, m = col(text), col(segments), col(matched)
    matched_name = strip_role_noise(_before_match(m, COMPANY_PATTERN))
    fallback = F.upper(strip(F.substring_index(F.get(seg, 0), "-", 1)))
    return F.when(t.isNull(), F.lit(None).cast("string")).when(m.isNotNull(), matched_name).otherwise(fallback)


def company_cnpj_from(matched: Column | str) -> Column:
    """The id of a matched company segment, punctuation kept; null when nothing matched."""
    m = col(matched)
    return F.when(m.isNotNull(), strip(F.regexp_extract(m, COMPANY_PATTERN, 1)))


def extract_company(text: Column | str) -> tuple[Column, Column]:
    """(name, cnpj) of a side, as plain expressions.

    The first segment shaped 'name - CNPJ: id' gives a cleaned name and the
    id; otherwise the first segment up to its first hyphen, upper-cased,
    is the name and the id is null. The name is canonicalized either way.
    The silver build evaluates the same steps in stages (see
    `litigia.plans.medallion.parse_silver`).
    """
    segments = party_segments(text)
    matched = company_segment(segments)
    return canonicalize_entity(company_name_from(text, segments, matched)), company_cnpj_from(matched)


def lawyers_from(segments: Column | str) -> Column:
    """Every 'NAME - OAB id' segment marked ADVOGADO, as 'NAME - OAB ID' joined by ', '; null if none."""
    found = F.filter(col(segments), lambda s: s.rlike(LAWYER_PATTERN) & (s.contains("ADVOGADO") | F.upper(s).contains("ADVOGADO")))
    formatted = F.transform(
        found,
        lambda s: F.upper(F.concat(strip(_before_match(s, LAWYER_PATTERN)), F.lit(" - "), F.regexp_extract(s, LAWYER_PATTERN, 1))),
    )
    return nullif_empty(F.array_join(formatted, ", "))


def extract_lawyers(text: Column | str) -> Column:
    """Lawyers of a side's text (see `lawyers_from`)."""
    return lawyers_from(party_segments(col(text)))


def classify_party_type(text: Column | str) -> Column:
    """empresa if the upper-cased side mentions CNPJ, else pessoa_fisica if CPF, else outro; null stays null."""
    upper = F.upper(col(text))
    return first_match(
        [
            (upper.isNull(), F.lit(None).cast("string")),
            (upper.contains("CNPJ"), "empresa"),
            (upper.contains("CPF"), "pessoa_fisica"),
        ],
        "outro",
    )


def split_lawyers(adv: Column | str) -> Column:
    """Lawyer entries of a stored lawyer list ('A - OAB X, B - OAB Y'); empty array for null."""
    return F.coalesce(F.split(col(adv), ", "), F.array().cast("array<string>"))


def case_parties(bronze: DataFrame) -> DataFrame:
    """Every party and lawyer of every case row, with their place on their side.

    Silver keeps the first company of each side only. Each non-empty segment
    gives a row here, repeats included; copies of a scraped row count once.
    A segment is a lawyer's if it holds the word OAB, else a company's with
    CNPJ, else a person's with CPF. A name ends before the hyphen in front of
    the id, or before the first bracket; companies are named as in silver.
    """
    scrape = ("arquivo_origem", "linha_planilha")
    rows = bronze.select(*scrape, "numero_processo", "polo_ativo", "polo_passivo").dropDuplicates(list(scrape))
    sides = [F.struct(F.lit(side).alias("polo"), party_segments(f"polo_{side}").alias("partes")) for side in ("ativo", "passivo")]
    listed = rows.select(*scrape, "numero_processo", F.inline(F.array(*sides)))
    parts = listed.select(*scrape, "numero_processo", "polo", F.posexplode("partes").alias("lugar", "parte")).where("parte <> ''")
    part = F.col("parte")
    kind = first_match(
        [(part.rlike(r"(?iU)\bOAB\b"), "advogado"), (part.rlike("(?i)CNPJ"), "empresa"), (part.rlike("(?i)CPF"), "pessoa_fisica")], "outro"
    )
    name = F.when(part.rlike(ID_MARK), _before_match(part, ID_MARK)).otherwise(F.substring_index(part, "(", 1))
    named = with_columns_once(parts, {"tipo": kind, "escrito": F.upper(strip(name))})
    company = F.col("tipo") == "empresa"
    cleaned = named.withColumn("limpo", F.when(company, clean_entity_name(strip_role_noise("escrito"))))
    document = F.when(F.col("tipo").isin("empresa", "pessoa_fisica"), digits(F.regexp_extract(part, PARTY_DOCUMENT, 1)))
    return cleaned.select(
        *scrape,
        "numero_processo",
        "polo",
        (F.col("lugar") + 1).cast("long").alias("posicao"),
        "tipo",
        nullif_empty(F.when(company, canonical_from_clean("limpo")).otherwise(F.col("escrito"))).alias("nome"),
        nullif_empty(document).alias("documento"),
    )
