"""Connected components (clusters) of groups linked by shared parties.

Concentration admits a party in all of its groups or in none, so changing one group's percentages
can move contracts anywhere in its cluster, but not outside it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allotra.keys import GROUP_KEYS
from allotra.operators.skew import number_rows
from allotra.staging import broadcast_if_small, stage_with_metric


def cluster_linked_groups(contracts: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Return each served group's cluster number and that cluster's group and contract counts."""
    served = contracts.join(
        eligibility.filter("is_active"), list(GROUP_KEYS), "left_semi"
    ).select("party_id", F.struct(*GROUP_KEYS).alias("node"))
    # Linking a party's groups to its minimum node gives the same components as linking all pairs.
    edges = (
        served.filter("party_id IS NOT NULL")
        .groupBy("party_id")
        .agg(F.collect_set("node").alias("nodes"))
        .selectExpr("explode(nodes) AS node", "array_min(nodes) AS other")
    )
    groups = broadcast_if_small(
        served.groupBy("node")
        .count()
        .join(_find_connected_components(edges), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    clusters = groups.groupBy("root").agg(
        F.count("*").alias("cluster_groups"), F.sum("count").alias("cluster_contracts")
    )
    return groups.join(
        number_rows(clusters, [], ["root"], "cluster_no"), "root"
    ).selectExpr(
        "node.*", "int(cluster_no) AS cluster_no", "cluster_groups", "cluster_contracts"
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked ``node`` with the minimum node of its component, as ``root``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations even on long chains.
    """
    node_window = Window.partitionBy("node")
    while True:
        neighbours = (
            edges.filter("node != other")
            .selectExpr("stack(2, node, other, other, node) AS (node, other)")
            .distinct()
            .withColumns(
                {
                    "root": F.least("node", F.min("other").over(node_window)),
                    "degree": F.count("*").over(node_window),
                }
            )
        )
        neighbours, unconverged_count = stage_with_metric(
            neighbours, "links", F.expr("count_if(root < node AND degree > 1)")
        )
        if not unconverged_count:
            return neighbours.select("node", "root").distinct()
        large_star = neighbours.filter("other > node").selectExpr(
            "other AS node", "root AS other"
        )
        edges = large_star.withColumn(
            "root", F.min("other").over(node_window)
        ).selectExpr("explode(array(node, other)) AS node", "root AS other")
