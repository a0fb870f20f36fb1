"""Companies with nearly the same name, by a set-similarity join over letter trigrams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litigia.functions.text import cnpj_root, without_accents


def company_names(silver: DataFrame) -> DataFrame:
    """Distinct (nome, raiz) of the companies on either side."""
    sides = [F.struct(F.col(f"empresa_polo_{side}_nome").alias("nome"), cnpj_root(f"empresa_polo_{side}_cnpj").alias("raiz")) for side in ("ativo", "passivo")]
    return silver.select(F.inline(F.array(*sides))).where("nome IS NOT NULL AND raiz IS NOT NULL").distinct()


def _trigrams(names: DataFrame) -> DataFrame:
    """(texto, pecas): every comparable text with its distinct three-letter pieces, rarest first."""
    at = F.sequence(F.lit(1), F.length("texto") - 2)
    pieces = names.select("texto").distinct().select("texto", F.explode(F.array_distinct(F.transform(at, lambda i: F.substring("texto", i, F.lit(3))))).alias("peca"))
    common = pieces.groupBy("peca").agg(F.count("*").alias("n"))
    listed = pieces.join(common, "peca").groupBy("texto").agg(F.sort_array(F.collect_list(F.struct("n", "peca"))).alias("pecas"))
    return listed.select("texto", F.transform("pecas", lambda piece: piece["peca"]).alias("pecas"))


def similar_company_names(companies: DataFrame, least: float = 0.8) -> DataFrame:
    """(nome_a, nome_b, semelhanca, raiz_comum) for all pairs of names with a Jaccard similarity of at least `least`.

    Two sets so alike share one of their few rarest pieces: all but `least`
    times their number, rounded up, less one. Texts therefore meet on these
    pieces alone, and only where their sizes allow the similarity; what meets
    is compared exactly. `companies` holds (nome, raiz).
    """
    plain = F.regexp_replace(F.upper(without_accents("nome")), "[^A-Z0-9]+", " ")
    names = companies.select("nome", F.concat(F.lit(" "), F.trim(plain), F.lit(" ")).alias("texto")).where("length(texto) > 2").distinct().checkpoint()
    texts = _trigrams(names).withColumn("n", F.size("pecas")).checkpoint()
    # a little less than the exact bound, so that rounding loses no pair
    prefix = F.col("n") - F.ceil(F.col("n") * (least - 1e-9)).cast("int") + 1
    keyed = texts.select("texto", "n", F.explode(F.slice("pecas", F.lit(1), prefix)).alias("peca"))
    a, b = (keyed.select(F.col("texto").alias(f"texto_{side}"), F.col("n").alias(f"n_{side}"), "peca") for side in "ab")
    sizes = (F.col("n_a") >= F.col("n_b") * (least - 1e-9)) & (F.col("n_b") >= F.col("n_a") * (least - 1e-9))
    met = a.join(b, "peca").where((F.col("texto_a") < F.col("texto_b")) & sizes).select("texto_a", "texto_b").distinct()
    for side in "ab":
        met = met.join(texts.select(F.col("texto").alias(f"texto_{side}"), F.col("pecas").alias(f"pecas_{side}")), f"texto_{side}")
    shared = F.size(F.array_intersect("pecas_a", "pecas_b"))
    alike = met.withColumn("semelhanca", shared / (F.size("pecas_a") + F.size("pecas_b") - shared)).where(F.col("semelhanca") >= least)
    alike = alike.select("texto_a", "texto_b", "semelhanca").unionByName(texts.select(F.col("texto").alias("texto_a"), F.col("texto").alias("texto_b"), F.lit(1.0).alias("semelhanca")))
    first, second = (names.select(F.col("nome").alias(f"nome_{side}"), F.col("texto").alias(f"texto_{side}")) for side in "ab")
    pairs = alike.join(first, "texto_a").join(second, "texto_b").where((F.col("texto_a") != F.col("texto_b")) | (F.col("nome_a") < F.col("nome_b")))
    pairs = pairs.select(F.least("nome_a", "nome_b").alias("nome_a"), F.greatest("nome_a", "nome_b").alias("nome_b"), "semelhanca").checkpoint()
    roots_a, roots_b = (companies.select(F.col("nome").alias(f"nome_{side}"), "raiz") for side in "ab")
    related = pairs.join(roots_a, "nome_a").join(roots_b, ["nome_b", "raiz"]).select("nome_a", "nome_b").distinct().withColumn("raiz_comum", F.lit(True))
    return pairs.join(related, ["nome_a", "nome_b"], "left").fillna(False, ["raiz_comum"])
