"""Connected components by iterative minimum-label propagation.

Every vertex starts labelled with its own id.  Each round, a vertex takes the
smallest label among itself and its neighbours, then jumps to the label of its
label (pointer jumping), which shortens long chains geometrically.  Rounds are
joins and aggregations; the labels are checkpointed to the shared checkpoint
folder every round, so lineage stays short and a lost executor only recomputes
one round.  Stops when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.workspace import checkpoint_root


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(id, component)`` where ``component`` is the smallest vertex id of the component.

    ``vertices`` has ``id``; ``edges`` has ``src, dst`` (direction is ignored).
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = vertices.select("id", F.col("id").alias("component")).distinct().checkpoint()
    for _ in range(max_rounds):
        from_neighbours = both.join(labels.withColumnRenamed("id", "dst"), "dst").select(
            F.col("src").alias("id"), "component"
        )
        relaxed = labels.unionByName(from_neighbours).groupBy("id").agg(F.min("component").alias("component"))
        jumped = (
            relaxed.alias("v")
            .join(relaxed.alias("p"), F.col("v.component") == F.col("p.id"), "left")
            .select(F.col("v.id").alias("id"), F.least("v.component", F.coalesce("p.component", "v.component")).alias("component"))
        ).checkpoint()
        changed = jumped.join(labels, "id").where(jumped["component"] != labels["component"]).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``component_size`` to ``(id, component)`` labels."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component")
