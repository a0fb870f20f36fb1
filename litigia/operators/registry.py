"""Company registry enrichment: roots, profiles, size class and sector.

The registry tables are large dimensions that grow with the country, not
with the case table, so the joins here leave the strategy to adaptive query
execution, which broadcasts a side only below its size threshold and splits
skewed partitions otherwise. The gold build broadcasts the finished profiles
only after counting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litigia import rules
from litigia.functions.text import capital_text, cnpj_root, code_text, col, digits, first_match, zfill
from litigia.schemas import enrichment_columns


def derive_cnpj_root(cnpj: Column | str) -> Column:
    """Root of a CNPJ: digits, first 8, left-padded to 8. No check-digit test; null stays null."""
    return cnpj_root(cnpj)


def parse_capital(capital: Column | str, scale: int = 2) -> Column:
    """Brazilian-format share capital as a decimal: dots dropped, comma as decimal point.

    Invalid, empty, 'nan' or null text gives 0. Numeric input is cast directly.
    """
    c = col(capital)
    plain = c.cast("string")
    text = F.when(F.typeof(c) == "string", F.translate(plain, ",.", ".")).otherwise(plain)
    return F.coalesce(text.try_cast(f"decimal(38,{scale})"), F.lit(0).cast(f"decimal(38,{scale})"))


def _size_code(porte: Column | str) -> Column:
    """Registry size code as an integer; -1 when it is not a number."""
    as_double = col(porte).try_cast("double")
    return F.when(as_double.isNull() | F.isnan(as_double), F.lit(-1)).otherwise(as_double.cast("int"))


def classify_company_size(
    natureza_juridica: Column | str,
    capital_social: Column | str,
    porte: Column | str,
    nome: Column | str,
) -> Column:
    """Size class from legal form, share capital, size code and the party's own name.

    Tiers, first match wins: legal form starting with 1 is public sector;
    capital above 50M or legal form 204/205 is giant; an S.A. name, capital
    above 5M or size code 5 is large; capital above 1M is medium; the rest
    is small. A party missing from the registry has capital 0.
    """
    nj = F.translate(col(natureza_juridica), "-.", "")
    capital = parse_capital(capital_social, scale=10)
    size = _size_code(porte)
    name = F.upper(col(nome))

    def starts(prefix: str) -> Column:
        return F.coalesce(nj.startswith(prefix), F.lit(False))

    name_sa = F.coalesce(name.contains("S.A.") | name.contains("S/A"), F.lit(False))
    return first_match(
        [
            (starts("1"), rules.SIZE_PUBLIC),
            ((capital > rules.CAPITAL_GIANT) | starts("204") | starts("205"), rules.SIZE_GIANT),
            (name_sa | (capital > rules.CAPITAL_LARGE) | (size == 5), rules.SIZE_LARGE),
            (capital > rules.CAPITAL_MEDIUM, rules.SIZE_MEDIUM),
        ],
        rules.SIZE_SMALL,
    )


def size_class_with_name(size_class: Column | str, nome: Column | str) -> Column:
    """The size class of a party, given its company's class without a name: an S.A. is large at least."""
    c, name = F.coalesce(col(size_class), F.lit(rules.SIZE_SMALL)), F.upper(col(nome))
    smaller = c.isin(rules.SIZE_MEDIUM, rules.SIZE_SMALL)
    return F.when(smaller & (name.contains("S.A.") | name.contains("S/A")), rules.SIZE_LARGE).otherwise(c)


def activity_division(cnae: Column | str) -> Column:
    """The two-digit division of a CNAE code."""
    return F.substring(zfill(digits(code_text(cnae)), 7), 1, 2)


def sector_of_division(division: Column | str) -> Column:
    """Activity sector of a division; unmapped or null gives the unknown sector."""
    lookup = F.create_map(*[F.lit(x) for kv in rules.sector_by_division().items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col(division)), F.lit(rules.SECTOR_UNKNOWN))


def map_sector(cnae: Column | str) -> Column:
    """Activity sector of a CNAE code by its division; unmapped or null gives the unknown sector."""
    return sector_of_division(activity_division(cnae))


def registry_root(c: Column | str) -> Column:
    """Registry roots are compared after left-padding to 8 digits."""
    return zfill(code_text(c), 8)


def litigant_roots(silver: DataFrame) -> DataFrame:
    """Distinct non-null company roots of either side of the silver cases."""
    roots = F.array(
        derive_cnpj_root("empresa_polo_ativo_cnpj"),
        derive_cnpj_root("empresa_polo_passivo_cnpj"),
    )
    return (
        silver.select(F.explode(roots).alias("cnpj_base"))
        .where(F.col("cnpj_base").isNotNull())
        .distinct()
    )


def company_profiles(roots: DataFrame, companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """One registry profile per litigating root.

    Candidates are each company row of the root joined to every
    establishment of the root (or alone, with a null activity code). The
    profile is the candidate with the lowest activity code, then legal
    form, capital and size code as stored text, nulls last. Both registry
    tables are semi-joined to the litigating roots before they meet, and
    the choice is a min over a struct, which aggregates partially before
    the shuffle instead of sorting every candidate of a root in one task.
    """
    comp = companies.select(
        registry_root("cnpj_base").alias("cnpj_base"),
        code_text("natureza_juridica").alias("natureza_juridica"),
        capital_text("capital_social").alias("capital_social"),
        code_text("porte").alias("porte"),
    ).join(roots, "cnpj_base", "left_semi")
    est = (
        establishments.select(
            registry_root("cnpj_basico").alias("cnpj_base"),
            code_text("cnae_fiscal_principal").alias("cnae_fiscal_principal"),
        )
        .join(roots, "cnpj_base", "left_semi")
        .distinct()
    )
    candidates = comp.join(est, "cnpj_base", "left")

    def nulls_last(c: str) -> list[Column]:
        return [F.col(c).isNull(), F.col(c)]

    order = (
        nulls_last("cnae_fiscal_principal")
        + nulls_last("natureza_juridica")
        + nulls_last("capital_social")
        + nulls_last("porte")
    )
    best = candidates.groupBy("cnpj_base").agg(
        F.min(F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])).alias("best")
    )
    return best.select(
        "cnpj_base",
        F.col("best.k3").alias("natureza_juridica"),
        F.col("best.k5").alias("capital_social"),
        F.col("best.k7").alias("porte"),
        F.col("best.k1").alias("cnae_fiscal_principal"),
        parse_capital(F.col("best.k5")).cast("decimal(20,2)").alias("capital_valor"),
        map_sector(F.col("best.k1")).alias("setor_atuacao"),
    )


def enrich_side(
    cases: DataFrame,
    profiles: DataFrame,
    side: str,
    null_spread: int = 4096,
    keep_details: bool = False,
) -> DataFrame:
    """Add one side's root, activity code, size class and sector to the cases.

    A many-to-one left join on the root, so the row count never changes.
    Rows without a root can never match, but a null key would send all of
    them to one reducer; they join on a spread key instead, which no
    profile root (always 8 digits) can equal. What the registry alone
    decides is worked out on the profiles, once per company instead of once
    per case. With `keep_details` the profile's legal form, share capital and
    size code are kept too, named with the side as suffix so both sides can
    keep them.
    """
    root_col, cnae_col, cat_col, sector_col = enrichment_columns(side)
    name_col = f"empresa_polo_{side}_nome"
    cnpj_col = f"empresa_polo_{side}_cnpj"
    details = ("natureza_juridica", "capital_social", "porte")
    p = profiles.select(
        F.col("cnpj_base").alias("_join_root"),
        *[F.col(c).alias(f"{c}_{side}") for c in details if keep_details],
        F.col("cnae_fiscal_principal").alias(cnae_col),
        classify_company_size(*details, F.lit(None).cast("string")).alias("_size"),
        activity_division("cnae_fiscal_principal").alias("_division"),
    )
    spread = F.concat(
        F.lit("~"),
        F.pmod(F.xxhash64("numero_processo", "orgao_nome", "status", name_col), F.lit(null_spread)).cast("string"),
    )
    with_root = cases.withColumn(root_col, derive_cnpj_root(cnpj_col)).withColumn(
        "_join_root", F.coalesce(F.col(root_col), spread)
    )
    joined = with_root.join(p, "_join_root", "left").drop("_join_root")
    return joined.withColumns(
        {
            cat_col: size_class_with_name("_size", name_col),
            sector_col: sector_of_division("_division"),
        }
    ).drop("_size", "_division")
