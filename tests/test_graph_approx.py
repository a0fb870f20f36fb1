"""Graph components against union-find, and sketches and samples against exact answers."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from litigia.operators import approx as X
from litigia.operators import graph as G
from litigia.plans import jobs

HIGH = ("DANO / REPARAÇÃO AMBIENTAL", "DESAPROPRIAÇÃO")


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), g) for g in groups.values() for n in g}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def gold(request, spark, data_root):
    return jobs.gold_frame(spark, f"{data_root}/{request.param}")


def test_connected_components_small_graph(spark):
    # a chain, a star and an isolated node
    nodes = spark.createDataFrame([(x,) for x in "abcdefgz"], "id string")
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("e", "f"), ("f", "g"), ("e", "g"), ("a", "a")], "src string, dst string")
    got = {r.id: r.component for r in G.connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "e", "z": "z"}


def test_litigant_network_components_match_union_find(gold):
    rows = gold.select("cnpj_base_ativo", "cnpj_base_passivo").collect()
    nodes = {x for r in rows for x in r if x is not None}
    pairs = [(a, b) for a, b in rows if a is not None and b is not None and a != b]
    want = union_find(pairs, nodes)
    got = {r.cnpj_base: (r.componente, r.tamanho) for r in G.litigant_network_components(gold).collect()}
    assert set(got) == nodes
    for n, (comp, group) in want.items():
        assert got[n] == (comp, len(group))


def test_company_name_variants_match_union_find(gold):
    rows = gold.select(
        "empresa_polo_ativo_nome", "cnpj_base_ativo", "empresa_polo_passivo_nome", "cnpj_base_passivo"
    ).collect()
    pairs = set()
    for an, ar, pn, pr in rows:
        if an is not None and ar is not None:
            pairs.add((("n", an), ("r", ar)))
        if pn is not None and pr is not None:
            pairs.add((("n", pn), ("r", pr)))
    nodes = {x for p in pairs for x in p}
    # roots order before names, so a component's minimum is a root
    key = {n: ("0" if n[0] == "r" else "1") + n[1] for n in nodes}
    uf = union_find([(key[a], key[b]) for a, b in pairs], set(key.values()))
    got = {r.nome: (r.grupo, r.nomes, r.raizes) for r in G.company_name_variants(gold).collect()}
    names = {n[1] for n in nodes if n[0] == "n"}
    assert set(got) == names
    for name in names:
        comp, group = uf["1" + name]
        assert got[name] == (comp[1:], sum(g[0] == "1" for g in group), sum(g[0] == "0" for g in group))


def test_approx_distinct_defendants_within_bounds(gold):
    exact = Counter()
    seen = defaultdict(set)
    for r in gold.select("estado", "cnpj_base_passivo").collect():
        if r.cnpj_base_passivo is not None:
            seen[r.estado].add(r.cnpj_base_passivo)
    exact = {k: len(v) for k, v in seen.items()}
    got = {r.estado: r.raizes_aprox for r in X.approx_distinct_defendants_by_state(gold).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        if n < 100:
            assert got[state] == n
        else:
            assert abs(got[state] - n) <= 0.05 * n
    # repeats and order do not matter
    again = {r.estado: r.raizes_aprox for r in X.approx_distinct_defendants_by_state(gold.unionByName(gold).repartition(3)).collect()}
    assert again == got


def test_approx_quantiles_within_rank_error(gold):
    values = defaultdict(list)
    for r in gold.where("finalizado").select("assunto_especifico", "tempo_processo_dias").collect():
        if r.tempo_processo_dias is not None:
            values[r.assunto_especifico].append(r.tempo_processo_dias)
    got = {r.assunto_especifico: r for r in X.approx_duration_quantiles_by_subject(gold).collect()}
    assert set(got) == set(values)
    for subject, vs in values.items():
        n = len(vs)
        assert got[subject].n == n
        for q, v in ((0.5, got[subject].p50_dias), (0.9, got[subject].p90_dias)):
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n


def test_approx_top_defendants_within_bounds(spark, gold):
    rows = [r.cnpj_base_passivo for r in gold.select("cnpj_base_passivo").collect()]
    n = len(rows)
    exact = Counter(r for r in rows if r is not None)
    got = {r.cnpj_base_passivo: r.casos_aprox for r in X.approx_top_defendants(gold.repartition(7)).collect()}
    for root, c in exact.items():
        if c >= 0.01 * n:
            assert root in got
        if c < 0.009 * n:
            assert root not in got
    for root, est in got.items():
        assert abs(est - exact[root]) <= 0.001 * n


def test_heavy_hitters_of_skewed_rows(spark):
    # one key holds a third of the rows, a sixth have none, the rest are spread thin
    keys = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 6 != 1, F.concat(F.lit("k"), F.col("id") % 25_000))
    rows = spark.range(90_000).select(keys.alias("cnpj_base_passivo"))
    ((root, count),) = X.approx_top_defendants(rows).collect()
    assert root == "hot" and 30_000 <= count <= 30_090
    assert X.approx_top_defendants(rows.limit(0)).count() == 0


def test_copies_of_a_scrape_are_drawn_one_by_one(spark):
    # rows made up for the test: one scrape, copied many times
    one = F.lit("w").alias("arquivo_origem"), F.lit(2).alias("linha_planilha"), F.lit("1").alias("numero_processo")
    rest = F.lit("PA").alias("estado"), F.lit("x").alias("assunto_especifico"), F.lit(True).alias("finalizado")
    rows = spark.range(20_000).select(*one, *rest)
    assert abs(X.stratified_case_sample(rows).count() - 200) <= 3 * math.sqrt(200) + 1


def test_stratified_sample_is_reproducible_and_bounded(spark, data_root):
    tables = f"{data_root}/sf0.1"
    gold = jobs.gold_frame(spark, tables, keep=("arquivo_origem", "linha_planilha"))
    a = X.stratified_case_sample(gold)
    b = X.stratified_case_sample(gold.repartition(5))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per_state = Counter(r.estado for r in gold.select("estado").collect())
    sampled = Counter(r.estado for r in a.collect())
    for state, n in per_state.items():
        assert abs(sampled[state] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
