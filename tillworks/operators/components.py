"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.sources.warehouse import release_materialized, materialize

# Most inputs are star graphs centered on each group's smallest node, which natural ordering contracts immediately.
_ORDERED_PASSES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node in `edges` (src, dst). A component is labeled with one of its nodes.

    Each pass merges every node into its first neighbor in a random order, which shrinks any graph by a constant
    factor. A chain of n nodes takes about log n passes, and the edges of a high-degree node are only aggregated,
    never collected. Passes repeat until no edges remain. `edges` is read twice.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = materialize(_select_representatives(edges, len(mappings)))
        contracted = materialize(_contract_edges(edges, representatives))
        if mappings:
            release_materialized(edges)
        edges = contracted
        mappings.append(representatives)

    labels = mappings.pop().toDF("node", "component")
    for representatives in reversed(mappings):
        labels = representatives.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def _select_representatives(edges: DataFrame, pass_index: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbors under this pass's ordering."""

    def sort_key(node_col: str) -> Column:
        return (
            F.col(node_col)
            if pass_index < _ORDERED_PASSES
            else F.xxhash64(F.lit(pass_index), node_col)
        )

    min_endpoint = F.when(sort_key("src") < sort_key("dst"), F.col("src")).otherwise(
        F.col("dst")
    )
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", sort_key("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("src", "one"), "src")
        .join(representatives.toDF("dst", "other"), "dst")
        .where("one != other")
        .select(
            F.least("one", "other").alias("src"),
            F.greatest("one", "other").alias("dst"),
        )
        .distinct()
    )
