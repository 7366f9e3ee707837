"""The label co-selection graph: connected topic families and hub topics.

Nodes are labels; two labels are joined when they are selected together (in
one label array) for at least ``min_entries`` distinct entries. Both graph
jobs iterate as Spark jobs over edge and node tables. Lineage is cut each
round with ``checkpoint()`` into the session's checkpoint folder, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens import runtime


def label_arrays(matched: DataFrame) -> DataFrame:
    """``(entry_id, labels)``: one row per entry with the selected labels of each of its three variants."""
    arrays = F.array(*[F.transform(f"{p}_matches", lambda m: m["label"]) for p in ("t", "c", "tc")])
    return matched.select("entry_id", arrays.alias("labels"))


def co_selection_edges(arrays: DataFrame, min_entries: int = 3) -> DataFrame:
    """Undirected edges ``(a, b, weight)`` with ``a < b``: distinct entries selecting both.

    Pairs are formed, and their repeats removed, inside the entry's row.
    """
    def pairs(labels: Column) -> Column:
        return F.flatten(F.transform(labels, lambda a, i: F.transform(
            F.slice(labels, i + 2, F.greatest(F.size(labels), F.lit(1))),
            lambda b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")),
        )))

    per_entry = arrays.select(F.inline(F.array_distinct(F.flatten(F.transform("labels", pairs)))))
    edges = per_entry.filter(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))
    return edges.filter(F.col("weight") >= min_entries)


def graph_nodes(arrays: DataFrame) -> DataFrame:
    """Every label selected anywhere."""
    return arrays.select(F.explode(F.flatten("labels")).alias("label")).distinct()


def component_edges(edges: DataFrame) -> DataFrame:
    """``(node, component)``: each node of ``edges (a, b)`` that is not the smallest of its component, with that one.

    Alternates two steps that hang every node's neighbours on the smallest one
    among them (Kiveris et al., Connected Components in MapReduce and Beyond,
    2014) until nothing changes. Long chains shorten by half in each round.
    """
    runtime.work_dir(edges.sparkSession)

    def hang(pairs: DataFrame, neighbours: DataFrame) -> DataFrame:
        least = neighbours.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least.withColumn("least", F.least("a", "least")), "a")

    def total(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    # Links lead from the larger node to the smaller.
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before, now = None, total(links)
    while now != before and now[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both, both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = hang(large, large)
        links = (
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(small.select("a", F.col("least").alias("b")))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
        before, now = now, total(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(label, component, component_size)``: the smallest label reachable from each label."""
    linked = component_edges(edges.select("a", "b"))
    comp = nodes.join(linked, nodes["label"] == linked["node"], "left").select(
        "label", F.coalesce("component", "label").alias("component")
    )
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("label", "component", "component_size")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    check_every: int = 10,
) -> DataFrame:
    """``(label, rank_score)``: weighted PageRank, dangling mass spread evenly.

    ``r(v) = (1 - d) / N + d * (D / N + sum_u r(u) * w(u, v) / W(u))`` where
    ``W(u)`` is the edge weight at ``u`` and ``D`` the score of nodes without
    edges, iterated until no score moves by more than ``tol``.

    The graph is undirected, so a node without edges also receives nothing:
    all ``k`` such nodes share one score ``r0`` with ``r0 = (1 - d) / N +
    d * k * r0 / N``, which fixes ``D = k * r0`` in closed form. The linked
    nodes then iterate with a constant base; convergence is checked, and the
    lineage cut with ``checkpoint()``, every ``check_every`` rounds.
    """
    runtime.work_dir(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return nodes.select("label", F.lit(None).cast("double").alias("rank_score"))
    both = edges.select("a", "b", "weight").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")
    )
    out_weight = both.groupBy("a").agg(F.sum("weight").alias("total"))
    transitions = both.join(out_weight, "a").select(
        "a", "b", (F.col("weight") / F.col("total")).alias("share")
    ).checkpoint()
    linked = out_weight.select(F.col("a").alias("label")).checkpoint()
    k = n - linked.count()
    isolated_score = (1.0 - damping) / n / (1.0 - damping * k / n)
    base = (1.0 - damping) / n + damping * k * isolated_score / n
    rank = linked.select("label", F.lit(1.0 / n).alias("r")).checkpoint()
    for done in count(1):
        # Every linked node has a neighbour, so its new score is its inflow alone;
        # the previous scores are referenced once, keeping each round's plan linear.
        nxt = transitions.join(rank.select(F.col("label").alias("a"), F.col("r")), "a").groupBy("b").agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("r") * F.col("share"))).alias("r")
        ).select(F.col("b").alias("label"), "r")
        if done % check_every:
            rank = nxt
            continue
        nxt = nxt.checkpoint()
        delta = nxt.join(rank.withColumnRenamed("r", "previous"), "label").agg(
            F.max(F.abs(F.col("r") - F.col("previous")))
        ).first()[0]
        rank = nxt
        if delta is None or delta <= tol:
            break
    isolated = nodes.join(linked, "label", "left_anti").select("label", F.lit(isolated_score).alias("r"))
    return rank.unionByName(isolated).select("label", F.col("r").alias("rank_score"))
