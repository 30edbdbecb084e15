"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from tiercast.llm.frames import checkpoint_and_release, with_group_aggregates


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges_df`` must have two integer columns. Large-star and small-star steps alternate until every component is a
    star (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014). No step increases the edge count,
    and the edges of high-degree nodes are salted to limit skew. Each step is checkpointed, so losing an executor
    recomputes at most one step.
    """
    src_col, dst_col = edges_df.columns
    links_df = _stored(
        edges_df.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
    )
    while not _is_star_forest(links_df):
        links_df = _stored(_small_star(_stored(_large_star(links_df))))
    return links_df


def _stored(links_df: DataFrame) -> DataFrame:
    return checkpoint_and_release(links_df.filter("node != root").distinct())


def _symmetrise_edges(links_df: DataFrame) -> DataFrame:
    return links_df.selectExpr("stack(2, node, root, root, node) AS (centre, other)")


def _large_star(links_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrise_edges(links_df), "centre", "other", {"smallest": (F.min, "other")}
    )
    return neighbours_df.filter("other > centre").selectExpr(
        "other AS node", "least(centre, smallest) AS root"
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    neighbours_df = with_group_aggregates(
        links_df, "node", "root", {"smallest": (F.min, "root")}
    )
    return neighbours_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(links_df: DataFrame) -> bool:
    degrees_df = (
        _symmetrise_edges(links_df)
        .groupBy("centre")
        .agg(count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return degrees_df.filter("degree > 1 AND smallest < centre").count() == 0
