"""Iterative graph algorithms for traversals of arbitrary depth.

Chain resolution, connected components and shortest paths double the distance covered in each iteration,
so long chains converge quickly. Each iteration is materialized to shared storage, which keeps query plans
short and limits the cost of a lost executor to one iteration. Adjacency lists are never collected.
"""

from __future__ import annotations

from functools import partial
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    every,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from crosstally.operators.joins import lookup_join, pair_join, union_all
from crosstally.sources.scratch import materialize, materialize_and_count


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Find each chain's terminal node by pointer jumping. ``edges`` has one row per ``node`` with a ``successor``.

    Returns each node's ``end`` and ``hops``, both null if the chain leads into a cycle.
    """
    paths = materialize(
        edges.select(
            "node",
            col("successor").alias("end"),
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    finished_paths: list[DataFrame] = []
    while True:
        active_paths = paths.filter(~col("ended"))
        continuations = union_all([active_paths, *finished_paths]).select(
            col("node").alias("end"), struct("end", "hops", "ended").alias("ahead")
        )
        extended_paths = lookup_join(active_paths, continuations, "end").select(
            "node",
            coalesce("ahead.end", "end").alias("end"),
            (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
            coalesce("ahead.ended", lit(True)).alias("ended"),
        )
        paths, n_ended = materialize_and_count(extended_paths, col("ended"))
        # The shortest remaining acyclic path ends in every iteration. If none ended, the rest all lead into cycles.
        if n_ended == 0:
            cyclic_paths = paths.withColumns(
                {name: when(col("ended"), col(name)) for name in ("end", "hops")}
            )
            return union_all([*finished_paths, cyclic_paths]).drop("ended")
        finished_paths.append(paths.filter("ended"))


def resolve_replacement_chains(codes: DataFrame) -> DataFrame:
    """Apply ``resolve_chain_ends`` to rows of ``code`` and ``replaced_by``, using each code's smallest replacement."""
    edges = (
        codes.select("code", "replaced_by")
        .dropna()
        .groupBy("code")
        .agg(F.min("replaced_by"))
    )
    return resolve_chain_ends(edges.toDF("node", "successor"))


def resolve_replacements(codes: DataFrame, uses: DataFrame) -> DataFrame:
    """Return each ``code`` with its ``final_code``, the ``hops`` to it, the cycle flag ``endless`` and ``n_uses``.

    ``n_uses`` counts the rows of ``uses`` that reference the final code or any code that resolves to it.
    """
    chain_ends = resolve_replacement_chains(codes)
    code_records = union_all(
        [
            chain_ends.select(
                col("node").alias("code"), struct("end", "hops").alias("chain")
            ),
            codes.select("code", lit(1).alias("listing")).dropna(),
            uses.select("code", lit(1).alias("use")).dropna(),
        ]
    )
    chain = coalesce(
        F.max("chain"),
        struct(col("code").alias("end"), lit(0).cast("bigint").alias("hops")),
    )
    resolved = materialize(
        code_records.groupBy("code").agg(
            chain["end"].alias("final_code"),
            chain["hops"].cast("int").alias("hops"),
            (count("listing") > 0).alias("is_listed"),
            count("use").alias("own_uses"),
        )
    )
    totals = resolved.groupBy("final_code").agg(F.sum("own_uses").alias("n_uses"))
    return lookup_join(resolved.filter("is_listed"), totals, "final_code").select(
        "code", "final_code", "hops", isnull("final_code").alias("endless"), "n_uses"
    )


def group_by_shared_label(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
    """Find connected components, where a node on side A and another on side B are connected if they share a ``label``.

    Returns each connected ``node``, its component's smallest node as ``root`` and the component's ``size``.
    Connecting each node only to its label's smallest node gives the same components as connecting all pairs.
    """
    sides = (
        df.select("label", "node", lit(side).alias("side"))
        for side, df in enumerate((df_a, df_b))
    )
    node_labels = union_all(sides).dropna()
    connects_nodes = (F.min("side") < F.max("side")) & (F.min("node") < F.max("node"))
    hubs = materialize(
        node_labels.groupBy("label")
        .agg(F.min("node").alias("hub"), connects_nodes.alias("ties"))
        .filter("ties")
    )
    nodes = find_connected_components(
        lookup_join(node_labels, hubs, "label", "inner")
        .select("hub", "node")
        .toDF("x", "y")
    )
    sizes = nodes.groupBy("root").agg(count("*").alias("size"))
    return lookup_join(nodes, sizes, "root", "inner").select("node", "root", "size")


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` that is connected to another, with the smallest node of its component as ``root``.

    ``input_edges`` holds undirected edges in the columns ``x`` and ``y``. Uses the alternating large-star
    and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond".
    """
    high = col("high")
    low = col("low")
    lowest = col("lowest")
    # Connect a node and its lower neighbours to the lowest of them.
    small_star = partial(
        _rewire_edges, at="high", new_high=when(low == lowest, high).otherwise(low)
    )
    # Connect a node's higher neighbours to its lowest neighbour.
    large_star = partial(_rewire_edges, at="low", new_high=high)
    edges = materialize(
        input_edges.filter(col("x") != col("y"))
        .select(greatest("x", "y").alias("high"), least("x", "y").alias("low"))
        .distinct()
    )
    steps = cycle((small_star, large_star))
    n_stable_steps = 0
    while n_stable_steps < 2:
        edges, n_changed = next(steps)(edges)
        n_stable_steps = 0 if n_changed else n_stable_steps + 1
    roots = edges.select(low.alias("node"), low.alias("root")).distinct()
    return roots.union(edges.select(high, low))


def _rewire_edges(edges: DataFrame, at: str, new_high: Column) -> tuple[DataFrame, int]:
    """Point each edge to the ``lowest`` neighbour below its ``at`` endpoint; return the edges and how many changed."""
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", at)
    )
    is_changed = (col("lowest") != col("low")).alias("moved")
    rewired = (
        lookup_join(edges, parents, at)
        .select(
            new_high.alias("high"), coalesce("lowest", "low").alias("low"), is_changed
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
    materialized, n_changed = materialize_and_count(rewired, col("moved"))
    return materialized.drop("moved"), n_changed


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every reachable ``target`` other than itself.

    A shortest path longer than d starts with a shortest path of exactly d hops. Joining only those
    prefixes with all known paths therefore doubles d while producing few duplicates.
    """
    not_self_loop = col("source") != col("target")
    paths, n_longest = materialize_and_count(
        edges.filter(not_self_loop)
        .select("source", "target", lit(1).alias("hops"))
        .distinct()
    )
    max_hops = 1
    while n_longest:
        prefixes = paths.filter(col("hops") == max_hops).select(
            "source", col("target").alias("via")
        )
        suffixes = paths.withColumnRenamed("source", "via")
        extended_paths = (
            pair_join(prefixes, suffixes, "via")
            .filter(not_self_loop)
            .select("source", "target", col("hops") + max_hops)
        )
        max_hops *= 2
        paths, n_longest = materialize_and_count(
            paths.union(extended_paths)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops")),
            col("hops") == max_hops,
        )
    return paths


def compute_downstream_levels(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` in or downstream of ``start_nodes``, with its topological level in that subgraph as ``step``.

    Levels start at 1 and are null for nodes in or downstream of a cycle. Self-loops are ignored.
    Each iteration advances one hop and processes only the remaining edges, so paths are never enumerated.
    """
    unvisited_edges = edges.filter(col("source") != col("target")).select(
        "source", "target"
    )
    frontier = start_nodes.select(col("node").alias("source"))
    visited_edges = []
    while True:
        marked = lookup_join(
            unvisited_edges,
            frontier.distinct().withColumn("reached", lit(True)),
            "source",
        )
        marked, n_reached = materialize_and_count(marked, col("reached"))
        visited_edges.append(marked.filter("reached").drop("reached"))
        if not n_reached:
            break
        unvisited_edges = marked.filter(isnull("reached")).drop("reached")
        frontier = visited_edges[-1].select("target").toDF("source")

    # An edge stays pending while its source has a pending incoming edge.
    pending_edges, n_pending = materialize_and_count(union_all(visited_edges))
    level_bounds = [start_nodes.select("node", lit(1).alias("step"))]
    while n_pending:
        blocked_nodes = pending_edges.select(col("target").alias("source")).distinct()
        n_before = n_pending
        pending_edges, n_pending = materialize_and_count(
            lookup_join(pending_edges, blocked_nodes, "source", "semi")
        )
        level = len(level_bounds) + 1 if n_pending < n_before else None
        level_bounds.append(
            blocked_nodes.select(
                col("source").alias("node"), lit(level).cast("int").alias("step")
            )
        )
        if level is None:
            break
    return (
        union_all(level_bounds)
        .groupBy("node")
        .agg(when(every(isnotnull("step")), F.max("step")).alias("step"))
    )
