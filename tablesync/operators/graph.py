"""Connected components of entities linked through shared attribute values.

Entities (patients) and link values (a phone number, an e-mail address) form
a bipartite graph.  Each round sends the smallest entity label to every link
value (a grouped minimum, combined per task before the shuffle, so a value
shared by a third of all rows costs one partial row per task), sends it back
to the entities, and then shortcuts labels (each label jumps to its own
label's label), which halves long chains.  Rounds repeat until no label
changes; there is no cap on rounds or on component size.  The label table is
checkpointed each round so the plan does not grow with the number of rounds.
The minima are checkpointed before they are joined back: with no aggregation
between shuffle and join, Spark can split the rows of a very common value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.config import ensure_checkpoint_dir


def linked_components(entities: DataFrame, links: DataFrame, entity: str = "id",
                      link: str = "link") -> DataFrame:
    """(entity, component): component is the smallest entity id linked to it.

    ``entities`` has one column ``entity`` (all ids, including unlinked ones);
    ``links`` has columns ``entity`` and ``link``.
    """
    ensure_checkpoint_dir(entities.sparkSession)
    edges = links.select(F.col(entity).alias("_e"), F.col(link).alias("_l")) \
        .where(F.col("_e").isNotNull() & F.col("_l").isNotNull()).distinct().checkpoint()
    labels = (entities.select(F.col(entity).alias("_e")).where(F.col("_e").isNotNull())
              .distinct().withColumn("_c", F.col("_e")).checkpoint())
    while True:
        per_link = edges.join(labels, "_e").groupBy("_l").agg(F.min("_c").alias("_lc")).checkpoint()
        back = edges.join(per_link, "_l").groupBy("_e").agg(F.min("_lc").alias("_nc"))
        step = (labels.join(back, "_e", "left")
                .select("_e", F.least("_c", F.coalesce("_nc", "_c")).alias("_c")))
        jump = step.alias("a").join(step.alias("b"), F.col("a._c") == F.col("b._e"), "left") \
            .select(F.col("a._e").alias("_e"),
                    F.least(F.col("a._c"), F.coalesce(F.col("b._c"), F.col("a._c"))).alias("_c"))
        new = jump.checkpoint()
        changed = (new.join(labels.withColumnRenamed("_c", "_old"), "_e")
                   .where(F.col("_c") != F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("_e").alias(entity), F.col("_c").alias("component"))


def component_sizes(components: DataFrame, entity: str = "id") -> DataFrame:
    """Add ``component_size``; a join on the component id, split like the one above."""
    ensure_checkpoint_dir(components.sparkSession)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return components.join(sizes, "component")
