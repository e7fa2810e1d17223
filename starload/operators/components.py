"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from starload.operators.lookup import fixed_width_bytes, lookup_join
from starload.runtime import materialize_side_table


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the connected components of integer ``nodes`` (one column) and ``edges`` (two columns).

    Returns ``node``, ``component`` (its smallest node ID) and ``size``. An isolated node is a
    component of size 1.

    In each iteration every node takes the node with the smallest hash within two hops as its
    representative (``leader``), and edges are remapped to the representatives. A star collapses in
    one iteration and a path shrinks to about a third, so the iteration count is logarithmic.
    """
    edges = materialize_side_table(_deduplicate_edges(edges.toDF("a", "b")))
    mappings = []
    while edge_count := edges.count():
        size_bytes = fixed_width_bytes(2 * edge_count, 3)
        mapping = materialize_side_table(
            _choose_representatives(edges, size_bytes, seed=len(mappings))
        )
        mappings.append((mapping, size_bytes))
        for endpoint in ("a", "b"):
            edges = _map_to_representatives(edges, endpoint, mapping, size_bytes)
        edges = materialize_side_table(_deduplicate_edges(edges))

    nodes = nodes.toDF("node")
    if not mappings:
        return nodes.selectExpr("node", "node AS component", "1L AS size")
    # Composing the mappings in reverse order keeps all but the final joins small.
    composed, size_bytes = mappings.pop()
    for mapping, mapping_bytes in reversed(mappings):
        composed = materialize_side_table(
            _map_to_representatives(mapping, "leader", composed, size_bytes)
        )
        size_bytes = mapping_bytes
    component_stats = composed.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    labelled = lookup_join(
        composed, component_stats, ["leader"], table_bytes=size_bytes
    )
    return nodes.join(labelled, "node", "left").selectExpr(
        "node", "coalesce(component, node) AS component", "coalesce(size, 1L) AS size"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, size_bytes: int, seed: int) -> DataFrame:
    min_by_hash = expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_endpoint = (
        f"if(xxhash64({seed}, node) < xxhash64({seed}, neighbour), node, neighbour)"
    )
    one_hop = (
        adjacency.withColumn("leader", expr(min_endpoint))
        .groupBy("neighbour")
        .agg(min_by_hash)
    )
    two_hop = lookup_join(adjacency, one_hop, ["neighbour"], table_bytes=size_bytes)
    return two_hop.groupBy("node").agg(min_by_hash)


def _map_to_representatives(
    df: DataFrame, column: str, mapping: DataFrame, size_bytes: int
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    lookup_df = mapping.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = lookup_join(df, lookup_df, [column], "left", table_bytes=size_bytes)
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
