"""Case-level cleaning and extraction: the bronze and silver column rules.

Each function maps raw text columns to typed columns with built-in Spark
expressions only. Null input gives null unless stated, and no input
string raises an error under ANSI mode: bad values become null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litigia import rules
from litigia.functions.text import (
    col,
    contains_any,
    digits,
    first_match,
    nullif_empty,
    strip,
    with_columns_once,
    zfill,
)

# "-XX" state suffix: a hyphen directly followed by two ASCII capitals and a
# Unicode word boundary.
STATE_SUFFIX_PATTERN = r"(?U)-([A-Z]{2})\b"
# Filing date as day/month/year with one- or two-digit day and month.
FILING_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# The first dd/mm/yyyy anywhere in a status text.
STATUS_DATE_PATTERN = r"(?U)(\d{2}/\d{2}/\d{4})"
# The first parenthesised all-digit group of a subject.
SUBJECT_CODE_PATTERN = r"(?U)\((\d+)\)"


def normalize_case_number(numero: Column | str) -> Column:
    """Digits of the case number left-padded with zeros to 20, never truncated."""
    return zfill(digits(numero), 20)


def state_suffix(jurisdicao: Column | str) -> Column:
    """The first "-XX" suffix of a jurisdiction text, without its hyphen; empty if there is none."""
    return F.regexp_extract(col(jurisdicao), STATE_SUFFIX_PATTERN, 1)


def extract_state(
    jurisdicao: Column | str,
    state_names: Sequence[tuple[str, str]] = rules.STATE_NAMES,
    suffix: Column | str | None = None,
    lowered: Column | str | None = None,
) -> Column:
    """Two-letter state of a jurisdiction text.

    The first "-XX" suffix wins and is not checked against the list of
    states; otherwise the first listed spelling found as a whole word of
    the lower-cased text; otherwise null. A caller that holds the suffix and
    the lower-cased text in columns can pass them: as expressions, they are
    evaluated anew for every spelling tried.
    """
    suffix = nullif_empty(state_suffix(jurisdicao) if suffix is None else suffix)
    lowered = F.lower(col(jurisdicao)) if lowered is None else col(lowered)
    by_name = first_match(
        # the plain search spares most names the slower one for whole words
        [(lowered.contains(name) & lowered.rlike(r"(?U)\b" + _quote(name) + r"\b"), code) for name, code in state_names],
        None,
    )
    return F.coalesce(suffix, by_name)


def _quote(literal: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in literal)


def classify_subject(
    assunto: Column | str,
    subject_rules=rules.SUBJECT_RULES,
    missing: str = rules.SUBJECT_MISSING,
    default: str = rules.SUBJECT_DEFAULT,
) -> Column:
    """Specific subject label: the first rule whose substring the upper-cased text contains."""
    return subject_from_upper(F.upper(col(assunto)), subject_rules, missing, default)


def subject_from_upper(
    upper: Column | str,
    subject_rules=rules.SUBJECT_RULES,
    missing: str = rules.SUBJECT_MISSING,
    default: str = rules.SUBJECT_DEFAULT,
) -> Column:
    """Specific subject label of an already upper-cased text."""
    upper = col(upper)
    pairs = [(upper.isNull(), F.lit(missing))]
    pairs += [(contains_any(upper, needles), label) for needles, label in subject_rules]
    return first_match(pairs, default)


def extract_subject_code(assunto: Column | str) -> Column:
    """First parenthesised all-digit group of the subject as a long; null if none or too long."""
    return nullif_empty(F.regexp_extract(col(assunto), SUBJECT_CODE_PATTERN, 1)).try_cast("long")


def extract_root_subject(assunto: Column | str) -> Column:
    """Text before the first ' - ', then before the first '(', stripped and upper-cased."""
    a = col(assunto)
    return F.upper(strip(F.substring_index(F.substring_index(a, " - ", 1), "(", 1)))


def extract_court_name(orgao: Column | str) -> Column:
    """Court name: the text before the case-sensitive word 'Endereço', stripped."""
    return strip(F.substring_index(col(orgao), "Endereço", 1))


def extract_case_class(classe: Column | str) -> Column:
    """Procedural class: the text before the first '(', stripped, case kept."""
    return strip(F.substring_index(col(classe), "(", 1))


def parse_filing_date(raw: Column | str) -> Column:
    """Day/month/year filing date; any other shape or an impossible day gives null."""
    r = col(raw)
    return F.when(r.rlike(FILING_DATE_PATTERN), F.try_to_date(r, "d/M/yyyy"))


def extract_last_movement(status: Column | str) -> Column:
    """Date of the first dd/mm/yyyy found in the status text (not the latest); invalid gives null."""
    found = nullif_empty(F.regexp_extract(col(status), STATUS_DATE_PATTERN, 1))
    return F.try_to_date(found, "dd/MM/yyyy")


def case_duration(filed: Column | str, last_movement: Column | str) -> Column:
    """Days from filing to last movement; may be negative; null if either date is null."""
    return F.datediff(col(last_movement), col(filed)).cast("long")


def flag_closed(status: Column | str, words: Sequence[str] = rules.CLOSED_STATUS_WORDS) -> Column:
    """True when the upper-cased status contains a closing word; null status gives false."""
    return F.coalesce(contains_any(F.upper(col(status)), words), F.lit(False))


def year_of(date: Column | str) -> Column:
    return F.year(col(date)).cast("long")


def drop_undated(cases: DataFrame) -> DataFrame:
    """Keep cases whose raw filing date is present, parseable or not."""
    return cases.where(F.col("data_distribuicao_raw").isNotNull())


def with_state(cases: DataFrame) -> DataFrame:
    """Add `estado` from the jurisdiction."""
    found = cases.withColumn("_suffix", state_suffix("jurisdicao"))
    lowered = found.withColumn("_lowered", F.when(F.col("_suffix") == "", F.lower("jurisdicao")))
    state = extract_state("jurisdicao", suffix="_suffix", lowered="_lowered")
    return with_columns_once(lowered, {"estado": state}).drop("_suffix", "_lowered")


def filter_region(cases: DataFrame, states: Sequence[str] = rules.LEGAL_AMAZON_STATES) -> DataFrame:
    """Add `estado` from the jurisdiction and keep the listed states."""
    return with_state(cases).where(F.col("estado").isin(list(states)))
