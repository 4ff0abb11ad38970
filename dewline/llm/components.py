"""Find connected components by contracting the graph until no edges remain.

Components are represented as *roots*: a table mapping each ``node`` to its ``root``, the smallest node
in its component. Nodes that are their own root are omitted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.staging import ScratchSpace, join_lookup


def find_connected_components(
    input_edges: DataFrame, scratch: ScratchSpace, known_roots: DataFrame | None = None
) -> DataFrame:
    """Return the roots of the graph with edges ``a``-``b``, merged with the components in ``known_roots``.

    Each pass attaches every node to its smallest lower-numbered neighbour and contracts each resulting tree
    into one node. Two passes at least halve the number of nodes that still have edges, even on a long chain.
    """
    roots = known_roots
    edges = scratch.write(_contract_edges(input_edges, known_roots))
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        trees = _compress_paths(scratch.write(parents), scratch)
        roots = (
            trees
            if roots is None
            else scratch.write(with_root(roots, trees, "root").unionByName(trees))
        )
        edges = scratch.write(_contract_edges(edges, trees))
    return edges.toDF("node", "root") if roots is None else roots.select("node", "root")


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", output_col: str = "root"
) -> DataFrame:
    """Set ``output_col`` to the root of the node in ``node_col``."""
    lookup = roots.select(F.col("node").alias(node_col), F.col("root").alias("_root"))
    return (
        join_lookup(df, lookup, node_col, "left")
        .withColumn(output_col, F.coalesce("_root", node_col))
        .drop("_root")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Return the distinct edges between different roots, oriented from the larger ``a`` to the smaller ``b``."""
    if roots is not None:
        edges = with_root(with_root(edges, roots, "a", "a"), roots, "b", "b")
    cross_edges = edges.filter(F.col("a") != F.col("b"))
    return cross_edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _compress_paths(parents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map every node in a forest to its root by pointer jumping. Each iteration halves the depth."""
    while True:
        grandparents = scratch.write(with_root(parents, parents, "root", "above"))
        parents = grandparents.select("node", F.col("above").alias("root"))
        if grandparents.filter(F.col("above") != F.col("root")).isEmpty():
            return parents
