"""Connected components and nearest-source search on undirected graphs, given as edge lists of `src` and `dst`.

Both algorithms use joins to reduce the graph to subgraphs that fit a size limit, then process each in a single task.
This keeps the number of Spark jobs low even for chains with thousands of edges.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from instalake.operators.joins import lookup_join
from instalake.operators.skew import RowSample
from instalake.workspace import materialize_and_clean_up, materialize

TASK_EDGES_SETTING = "spark.instalake.maxEdgesPerTask"
DEFAULT_TASK_EDGES = 100_000

_OUTPUT_BATCH_ROWS = 10_000


def build_star_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Connect each node to the smallest node in its group, which avoids generating an edge for every pair."""
    hubs = members.groupBy(*group_cols).agg(
        F.min(node_col).alias("dst"), F.max(node_col).alias("_highest")
    )
    multi_node_hubs = hubs.where(col("dst") != col("_highest")).drop("_highest")
    edges = lookup_join(members, multi_node_hubs, group_cols, "inner").select(
        col(node_col).alias("src"), "dst"
    )
    return edges.where(col("src") != col("dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with its `component`, identified by one representative node.

    Each iteration merges every node into the minimum of itself and its neighbours under a random ordering, shrinking
    any graph by a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Intermediate tables and shuffle files are cleaned up at the end.
    """
    return materialize_and_clean_up(
        edges.sparkSession, lambda: _compute_components(edges)
    )


def with_component(
    df: DataFrame,
    node_col: str,
    components: DataFrame,
    output_col: str = "component",
    sample: RowSample | None = None,
) -> DataFrame:
    """Add the component of each row's `node_col`. An isolated node is its own component."""
    joined = lookup_join(
        df,
        components.select("node", "component").toDF(node_col, output_col),
        [node_col],
        sample=sample,
    )
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for each `node` reachable from `sources`.

    The sources must be distinct, and ties go to the smallest source. Components within the per-task edge limit are
    searched in parallel, each in a single task. In larger components, chains are first contracted into weighted
    edges, in a number of iterations logarithmic in the chain length.
    """
    edges = materialize(edges)
    frontier = materialize(
        sources.select("node", lit(0).alias("hops"), col("node").alias("source"))
    )
    small_components, large_components = _split_by_component_size(edges, frontier)
    partitioned = small_components.repartition("component").sortWithinPartitions(
        "component"
    )
    distances = partitioned.mapInArrow(_search_components, frontier.schema)
    if large_components is None:
        return distances
    return distances.unionByName(
        _search_large_components(
            *(large_components.select(df.columns).dropna() for df in (edges, frontier))
        )
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    max_edges = task_edges(edges.sparkSession)
    edges, mappings = materialize(edges), []
    for iteration in count():
        mappings.append(materialize(_find_min_neighbours(edges, iteration)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        edge_count = edges.count()
        if edge_count <= max_edges:
            break
    if edge_count:
        # coalesce(1) is safe: the count above confirmed that the remaining edges fit in one task.
        mappings.append(
            materialize(edges.coalesce(1).mapInArrow(_union_find, mappings[0].schema))
        )
    components = mappings.pop()
    while mappings:
        resolved = with_component(
            mappings.pop().withColumnRenamed("component", "_via"), "_via", components
        ).drop("_via")
        components = materialize(resolved) if mappings else resolved
    return components


def _search_large_components(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Search only the junction nodes, then propagate their distances to chain nodes and leaves."""
    adjacency = (
        edges.union(edges.select("dst", "src"))
        .where(col("src") != col("dst"))
        .distinct()
        .toDF("node", "via")
    )
    adjacency = materialize(adjacency.withColumn("length", lit(1)))
    neighbour_aggs = F.min("via").alias("one"), F.max("via").alias("other")

    def find_nodes_by_degree(adjacency: DataFrame, degree: int) -> DataFrame:
        nodes = adjacency.groupBy("node").agg(
            F.count("*").alias("degree"), *neighbour_aggs
        )
        return materialize(
            nodes.where(col("degree") == degree).join(frontier, "node", "anti")
        )

    def remove_nodes(adjacency: DataFrame, nodes: DataFrame) -> DataFrame:
        sample = RowSample(adjacency)
        for endpoint in ("node", "via"):
            adjacency = lookup_join(
                adjacency,
                nodes.select(col("node").alias(endpoint)),
                [endpoint],
                "anti",
                sample,
            )
        return adjacency

    leaves = find_nodes_by_degree(adjacency, 1)
    adjacency = materialize(remove_nodes(adjacency, leaves))
    chain_nodes = find_nodes_by_degree(adjacency, 2)
    junction_paths = _find_chain_endpoints(chain_nodes)
    endpoints = junction_paths.groupBy("node").agg(
        *neighbour_aggs, F.sum("length").alias("length")
    )
    shortcuts = (
        endpoints.select("one", "other", "length")
        .union(endpoints.select("other", "one", "length"))
        .distinct()
    )
    adjacency = materialize(
        remove_nodes(adjacency, chain_nodes).unionByName(
            shortcuts.toDF("node", "via", "length")
        )
    )

    distances, sample = frontier, RowSample(adjacency)
    while not frontier.isEmpty():
        candidates = _relax_edges(adjacency, frontier, sample).withColumn(
            "is_new", lit(True)
        )
        best = F.min(struct("hops", "source", "is_new")).alias("best")
        merged = materialize(
            candidates.unionByName(distances.withColumn("is_new", lit(False)))
            .groupBy("node")
            .agg(best)
        )
        best_distances = merged.select("node", "best.*")
        distances, frontier = best_distances.drop("is_new"), best_distances.where(
            "is_new"
        ).drop("is_new")
    distances = materialize(
        distances.unionByName(_relax_edges(junction_paths, distances))
    )
    return distances.unionByName(
        _relax_edges(
            leaves.select("node", col("one").alias("via"), lit(1).alias("length")),
            distances,
        )
    )


def _find_chain_endpoints(chain_nodes: DataFrame) -> DataFrame:
    """Find the first junction (`via`) and its distance (`length`) in both directions from each degree-2 node.

    Uses pointer jumping: each iteration doubles a path by appending its end node's path in the same direction.
    """
    directions = (
        chain_nodes.select("node", back, "node", via, lit(1))
        for back, via in (("one", "other"), ("other", "one"))
    )
    paths = reduce(
        DataFrame.union,
        (df.toDF("node", "back", "before", "via", "length") for df in directions),
    )
    while True:
        next_paths = paths.toDF(
            "via", "before", "next_before", "next_via", "next_length"
        )
        joined = materialize(paths.join(next_paths, ["via", "before"], "left"))
        if joined.where(isnotnull("next_via")).isEmpty():
            return joined.select("node", "via", "length")
        last_edge = coalesce("next_before", "before"), coalesce("next_via", "via")
        length = col("length") + zeroifnull("next_length")
        paths = joined.select("node", "back", *last_edge, length).toDF(*paths.columns)


def _relax_edges(
    adjacency: DataFrame, distances: DataFrame, sample: RowSample | None = None
) -> DataFrame:
    """Return the minimum (`hops`, `source`) for each `node` via an adjacent node in `distances`."""
    joined = lookup_join(
        adjacency, distances.withColumnRenamed("node", "via"), ["via"], "inner", sample
    )
    candidate = struct(
        (col("hops") + col("length")).cast("int").alias("hops"), "source"
    )
    return (
        joined.groupBy("node")
        .agg(F.min(candidate).alias("visit"))
        .select("node", "visit.*")
    )


def _split_by_component_size(
    edges: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split edges and frontier nodes into components that fit in one task and larger ones (None if all fit).

    Components with no frontier node are unreachable and are dropped.
    """
    components = connected_components(edges)
    labelled_edges = with_component(edges, "src", components)
    labelled_nodes = with_component(frontier, "node", components)
    graph_df = materialize(
        labelled_edges.unionByName(labelled_nodes, allowMissingColumns=True)
    )
    sizes = graph_df.groupBy("component").agg(
        F.count("src").alias("_edges"), F.count("node").alias("_frontier_nodes")
    )
    sizes = materialize(sizes.where(col("_frontier_nodes") > 0))
    graph_df = lookup_join(graph_df, sizes, ["component"], "inner")
    fits_in_task = col("_edges") <= task_edges(edges.sparkSession)
    return graph_df.where(fits_in_task), (
        None if sizes.where(~fits_in_task).isEmpty() else graph_df.where(~fits_in_task)
    )


def task_edges(spark: SparkSession) -> int:
    """Return the maximum number of edges a task may hold in memory at once."""
    return int(spark.conf.get(TASK_EDGES_SETTING, str(DEFAULT_TASK_EDGES)))


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    Each ordering is used for two iterations, enough to contract any star. The first ordering is by node value,
    which suits the output of `build_star_edges`.
    """
    seed = iteration // 2

    def rank(node: Column) -> Column:
        return struct(
            (xxhash64(node, lit(seed)) if seed else lit(0)).alias("order"),
            node.alias("node"),
        )

    min_endpoint = least(rank(col("src")), rank(col("dst"))).alias("first")
    endpoints = edges.select(explode(array("src", "dst")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    sample = RowSample(edges)
    labelled_edges = with_component(
        with_component(edges, "src", mapping, "_one", sample),
        "dst",
        mapping,
        "_other",
        sample,
    )
    cross_edges = labelled_edges.where(col("_one") != col("_other"))
    return cross_edges.select(
        greatest("_one", "_other").alias("src"), least("_one", "_other").alias("dst")
    ).distinct()


def _iter_tuples(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[column].to_pylist() for column in columns))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for src, dst in _iter_tuples(batches, "src", "dst"):
        parents[find_root(src)] = find_root(dst)
    yield pa.RecordBatch.from_pydict(
        {"node": list(parents), "component": [find_root(node) for node in parents]}
    )


def _search_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(distances: list[tuple]) -> pa.RecordBatch:
        nodes, hops, sources = zip(*distances)
        return pa.RecordBatch.from_pydict(
            {"node": nodes, "hops": pa.array(hops, pa.int32()), "source": sources}
        )

    distances = []
    for _, rows in groupby(
        _iter_tuples(batches, "component", "src", "dst", "node", "hops", "source"),
        itemgetter(0),
    ):
        distances.extend(_breadth_first_search(rows))
        if len(distances) >= _OUTPUT_BATCH_ROWS:
            yield build_batch(distances)
            distances = []
    if distances:
        yield build_batch(distances)


def _breadth_first_search(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Run multi-source BFS on one component's edge and frontier rows. All frontier nodes must have equal `hops`."""
    neighbours = defaultdict(list)
    frontier = {}
    distance = 0
    for _, src, dst, node, hops, source in rows:
        if node is None:
            neighbours[src].append(dst)
            neighbours[dst].append(src)
        else:
            frontier[node], distance = source, hops
    visited = set()
    while frontier:
        visited.update(frontier)
        next_frontier = {}
        for node, source in frontier.items():
            yield node, distance, source
            for neighbour in neighbours[node]:
                if neighbour not in visited:
                    next_frontier[neighbour] = min(
                        source, next_frontier.get(neighbour, source)
                    )
        frontier, distance = next_frontier, distance + 1
