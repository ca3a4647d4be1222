"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.joins import lookup_join
from jobloom.session import materialize

_STEPS_PER_ORDER = 3


def spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce an in-memory (2, n) edge array to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.filter(F.col("a") != F.col("b")).distinct())


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours, by id if ``seed`` is 0, else by seeded hash."""

    def sort_key(name: str) -> Column:
        return F.xxhash64(name, F.lit(seed)) if seed else F.col(name)

    min_endpoint = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(
            F.min_by("offer", sort_key("offer")).alias("component")
        )
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unmatched nodes keep their own id."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = lookup_join(df, labels, [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another node by an (``a``, ``b``) edge.

    A component is identified by one of its nodes. Each iteration contracts every node into its minimum neighbour,
    leaving a smaller graph. The node ordering is randomized every few iterations, so even a long chain converges in a
    logarithmic number of them. Adjacency lists are never collected: iterations use a min aggregate and salted joins.
    """
    edges, mappings = _deduplicate_edges(edges), []
    while not mappings or not edges.isEmpty():
        mappings.append(_min_neighbours(edges, len(mappings) // _STEPS_PER_ORDER))
        edges = _deduplicate_edges(
            relabel(materialize(relabel(edges, "a", mappings[-1])), "b", mappings[-1])
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(relabel(mapping, "component", components))
    return components
