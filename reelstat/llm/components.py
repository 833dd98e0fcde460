"""Connected components of a table of links, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): component is the smallest id reachable.

    Every pass gives an id the smallest label among its neighbours, then the
    label of that label, so long chains close in few passes.  Labels are
    checkpointed to the shared folder after each pass.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).toDF("id", "other").distinct().checkpoint()
    labels = both.groupBy("id").agg(F.least(F.min("other"), F.first("id")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels.toDF("other", "near"), "other")
                .groupBy("id").agg(F.min("near").alias("near")))
        lower = labels.join(near, "id").select(
            "id", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        jump = labels.toDF("component", "further")
        moved = (lower.join(jump, "component", "left")
                 .select("id", F.least("component", "further").alias("component"), "before").checkpoint())
        labels = moved.select("id", "component")
        if moved.where("component < before").isEmpty():
            return labels
