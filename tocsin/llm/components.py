"""Connected components for the near-duplicate operators."""

from pyspark.sql import DataFrame

from tocsin.operators.graph import symmetrize_edges, connected_components
from tocsin.workspace import materialize_with_count


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each node in an undirected (``node``, ``partner``) edge list."""
    edges, n_edges = materialize_with_count(edges.select("node", "partner"))
    if not n_edges:
        return edges.toDF("node", "component")
    return connected_components(
        symmetrize_edges(edges, "node", "partner"), n_links=2 * n_edges
    )
