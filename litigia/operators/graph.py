"""Connected components of litigant graphs, as iterated DataFrame joins.

Labels start as each node's own id and repeatedly take the smallest label
among the node and its neighbours (one join of edges with labels and a
min aggregate), followed by a pointer jump (a node takes its label's
label), until no label changes. Labels only ever decrease and always name
a node of the same component, so the fixpoint labels every node with the
smallest id of its component. Each round is checkpointed to the shared
folder so the lineage stays one round deep and a lost executor only
recomputes the current round. Hub nodes (a federal agency linked to most
roots) only meet the min aggregate, which combines partially before the
shuffle, and the skew-aware join of adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every node; component is the smallest id of its connected component.

    `nodes` has a column `id`; `edges` has `src` and `dst` (undirected,
    repeats and self-loops allowed). Ids must be comparable (strings here).
    """
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .checkpoint()
    )
    labels = nodes.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    while True:
        offers = links.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), F.col("label").alias("offer")
        )
        propagated = (
            labels.select("id", F.col("label").alias("offer"))
            .unionByName(offers)
            .groupBy("id")
            .agg(F.min("offer").alias("label"))
            .checkpoint()
        )
        jumped = (
            propagated.alias("n")
            .join(propagated.alias("p"), F.col("n.label") == F.col("p.id"), "left")
            .select(F.col("n.id").alias("id"), F.least(F.col("n.label"), F.coalesce("p.label", "n.label")).alias("label"))
            .checkpoint()
        )
        changed = (
            jumped.alias("a")
            .join(labels.alias("b"), "id")
            .where(F.col("a.label") != F.col("b.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def litigant_network_components(gold: DataFrame) -> DataFrame:
    """Company roots grouped into connected components of the who-sued-whom network.

    Nodes are every non-null root of either side; each row with two
    different roots is an edge. A root without edges is its own component.
    """
    roots = F.array("cnpj_base_ativo", "cnpj_base_passivo")
    nodes = gold.select(F.explode(roots).alias("id")).where(F.col("id").isNotNull())
    edges = gold.where(
        F.col("cnpj_base_ativo").isNotNull()
        & F.col("cnpj_base_passivo").isNotNull()
        & (F.col("cnpj_base_ativo") != F.col("cnpj_base_passivo"))
    ).select(F.col("cnpj_base_ativo").alias("src"), F.col("cnpj_base_passivo").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("cnpj_base"), F.col("component").alias("componente"), "tamanho"
    )


# Node ids of the name/root graph: roots sort before names, so the smallest
# id of a component is always one of its roots.
_ROOT_TAG, _NAME_TAG = "0", "1"


def company_name_variants(gold: DataFrame) -> DataFrame:
    """Resolve name variants: names and roots used together end in one group, transitively.

    One row per distinct company name: the group's smallest root and the
    number of distinct names and roots in the group.
    """
    pairs = None
    for side in ("ativo", "passivo"):
        p = gold.where(
            F.col(f"empresa_polo_{side}_nome").isNotNull() & F.col(f"cnpj_base_{side}").isNotNull()
        ).select(
            F.concat(F.lit(_NAME_TAG), f"empresa_polo_{side}_nome").alias("src"),
            F.concat(F.lit(_ROOT_TAG), f"cnpj_base_{side}").alias("dst"),
        )
        pairs = p if pairs is None else pairs.unionByName(p)
    pairs = pairs.distinct()
    nodes = pairs.select(F.col("src").alias("id")).unionByName(pairs.select(F.col("dst").alias("id")))
    comp = connected_components(nodes, pairs)
    is_name = F.col("id").startswith(_NAME_TAG)
    stats = comp.groupBy("component").agg(
        F.count_if(is_name).cast("long").alias("nomes"),
        F.count_if(~is_name).cast("long").alias("raizes"),
    )
    return (
        comp.where(is_name)
        .join(stats, "component")
        .select(
            F.expr("substring(id, 2)").alias("nome"),
            F.expr("substring(component, 2)").alias("grupo"),
            "nomes",
            "raizes",
        )
    )
