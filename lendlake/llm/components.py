"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from lendlake.operators.joins import skew_aware_join
from lendlake.scratch import ScratchSpace


def _node_priority(node_col: str, iteration: int) -> Column:
    """Rank nodes by id, which contracts a star around its smallest node in one iteration.

    Every third iteration ranks by hash instead, to break up long paths.
    """
    return xxhash64(node_col, lit(iteration)) if iteration % 3 == 2 else col(node_col)


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = explode(array("one", "other"))
    neighbours = edges.withColumn("node", endpoints).withColumn("neighbour", endpoints)
    return neighbours.groupBy("node").agg(
        min_by("neighbour", _node_priority("neighbour", iteration)).alias("component")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    labels = labels.select(
        col("node").alias(node_col), col("component").alias("new_name")
    )
    joined = skew_aware_join(df, labels, node_col, spread_by=spread_by)
    return joined.withColumn(node_col, coalesce("new_name", node_col)).drop("new_name")


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (node, component) for every node in ``edges``, which has two long columns.

    Each component is labelled with the id of one of its nodes. In each iteration, every node takes the label of the
    lowest-ranked node among itself and its neighbours, and nodes with the same label are merged. This converges in a
    logarithmic number of iterations. Neighbours are only aggregated and joins are salted, so any degree skew is safe.
    """
    edges = edges.toDF("one", "other")
    label_history = []
    while not label_history or not edges.isEmpty():
        labels = scratch.table(_find_min_neighbours(edges, len(label_history)))
        contracted = edges.withColumn("edge", F.hash("one", "other"))
        for endpoint_col in ("one", "other"):
            contracted = _relabel_nodes(
                contracted, endpoint_col, labels, spread_by="edge"
            )
        edges = scratch.table(
            contracted.select("one", "other")
            .filter(col("one") != col("other"))
            .distinct()
        )
        label_history.append(labels)

    components = label_history.pop()
    while label_history:
        components = scratch.table(
            _relabel_nodes(
                label_history.pop(), "component", components, spread_by="node"
            )
        )
    return components
