"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, least, when

from loadloom.scratch import materialize, materialized


@materialized
def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` is an edge list with two integer columns. Large-star and small-star steps alternate
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so long chains converge
    quickly and the edge count never grows. The minimum neighbour of a high-degree node is computed
    by aggregation and materialized before it is joined back, so that a skewed join can be split.
    """
    src, dst = links.columns
    node, root = col("node"), col("root")
    links = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    links = materialize(links.where(node != root).distinct())
    while True:
        min_neighbours_df = _min_neighbours(links)
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        large_star_df = materialize(
            links.join(
                min_neighbours_df.toDF("root", "least", "parents"), "root", "left"
            ).select(
                node,
                coalesce("least", root).alias("root"),
                isnotnull("least").alias("moved"),
            )
        )
        if (
            large_star_df.where("moved").isEmpty()
            and min_neighbours_df.where(col("parents") > 1).isEmpty()
        ):
            return links
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        new_node = when(root == col("least"), node).otherwise(root)
        small_star_df = large_star_df.join(
            _min_neighbours(large_star_df), "node"
        ).select(new_node, "least")
        links = materialize(small_star_df.toDF("node", "root").distinct())


def _min_neighbours(links: DataFrame) -> DataFrame:
    min_root = F.min("root").alias("least")
    return materialize(links.groupBy("node").agg(min_root, count("*").alias("parents")))
