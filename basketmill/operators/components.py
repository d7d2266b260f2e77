"""Connected components of an item graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.plans.joins import join_lookup
from basketmill.plans.sizing import Measured, checkpoint_and_measure
from basketmill.plans.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(item, component, component_size, n_links)`` from distinct edges ``item_a < item_b``.

    Each component is identified by its smallest item.
    """
    graph = checkpoint_and_measure(links.selectExpr("item_b AS high", "item_a AS low"))
    endpoints = graph.frame.selectExpr("explode(array(high, low)) AS item").selectExpr(
        "item", "item AS component", "1L AS link"
    )
    members = materialize(
        endpoints.unionByName(
            contract_to_stars(graph).selectExpr(
                "high AS item", "low AS component", "0L AS link"
            )
        )
        .groupBy("item")
        .agg(F.min("component").alias("component"), F.sum("link").alias("n_links"))
    )
    sizes = members.groupBy("component").agg(F.expr("count(*) AS component_size"))
    return _join_per_item(members, sizes, "component", graph).select(
        "item", "component", "component_size", "n_links"
    )


def contract_to_stars(graph: Measured) -> DataFrame:
    """Rewire edges ``high > low`` until each ``high`` links only to its component's minimum."""
    edges = graph.frame
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges, graph), graph))
    return edges


def _large_star(edges: DataFrame, graph: Measured) -> DataFrame:
    """Link each item's larger neighbours to the minimum of the item and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return _join_per_item(edges, min_neighbours, "low", graph).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame, graph: Measured) -> DataFrame:
    """Link each item and its smaller neighbours to the smallest of them."""
    return (
        _join_per_item(edges, _get_min_neighbours(edges), "high", graph)
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _join_per_item(
    df: DataFrame, lookup: DataFrame, on: str, graph: Measured
) -> DataFrame:
    """Left-join a per-item lookup table, broadcasting it if the graph is small.

    No step adds edges, so the graph's size bounds that of any table with one row per item.
    """
    if graph.is_small:
        return df.join(F.broadcast(lookup), on, "left")
    return join_lookup(df, lookup, [on], "left")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every item is either a star centre or a leaf of exactly one centre."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (item, hangs)")
        .groupBy("item")
        .agg(F.expr("bool_or(hangs) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
