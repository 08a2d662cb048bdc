"""Group interdependent rows so that each dependency chain can be resolved by one task in a single step."""

from pyspark.sql import DataFrame

from skyledger.functions import exprs
from skyledger.plans.components import connected_components
from skyledger.plans.joins import lookup_join

# Maximum number of rows per group that one task replays at a time.
ROWS_PER_REPLAY = 50_000


def group_nodes_by_shared_keys(node_keys: DataFrame) -> DataFrame:
    """Assign a `group` to each `node` in `node_keys`. Nodes linked by a shared `key`, even transitively, share a group.

    Node ids should be hashes: random ordering makes chains converge in few iterations, and a collision only merges groups.
    """
    min_node_per_key = (
        node_keys.where("key IS NOT NULL")
        .groupBy("key")
        .agg(*exprs("min(node) AS neighbour"))
    )
    components = connected_components(
        node_keys.select("node").distinct(),
        lookup_join(node_keys, min_node_per_key, "key", how="inner"),
    )
    return components.selectExpr("node", "component AS group")
