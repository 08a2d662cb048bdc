"""Resolve passenger and ticket changes whose outcomes depend on changes to other rows.

An email can be reused only once its previous owner has released it, a ticket's passenger must exist at the time of
the change, and a passenger can be deleted only while no ticket references them. Each constraint is modeled as a
counter that applied changes increment or decrement, and each change checks at most one counter.

Rejections are computed by fixed-point iteration. Each iteration derives every row's state history from the current
rejections, computes running counter totals, and re-evaluates the rejections. A change depends only on earlier
changes, so each iteration resolves at least the earliest unresolved one, and the only fixed point is the
result of applying the changes sequentially.

Rows that share no counter are final after the first iteration. A few more iterations resolve short dependency chains
among the rest. After that, each iteration replays blocks of linked changes in order on the executors, which resolves
a chain of any length within a block at once. Groups that have converged are excluded from later iterations.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from skyledger.functions import exprs
from skyledger.operators.changes import (
    LAST_WRITE_MEASURES,
    OLD_ROW,
    ROW_EXISTS_MEASURES,
    STATUS,
    prepare_attempts,
    resolve_attempts,
)
from skyledger.plans import chains
from skyledger.plans.frames import union_all
from skyledger.plans.joins import lookup_join, semi_join
from skyledger.plans.running import preceding, with_row_numbers, with_running_aggregates
from skyledger.plans.scratch import IterationCheckpoints, materialize, materialize_all
from skyledger.plans.shipping import distribute_library
from skyledger.schema import PASSENGERS, TICKETS
from skyledger.sources.database import Database

# A counter key is one of these prefixes followed by an email or a passenger id.
_EMAIL_COUNT_PREFIX = "'e'"
_PASSENGER_COUNT_PREFIX = "'p'"
_TICKET_COUNT_PREFIX = "'t'"

PLAIN_PASSES = 4

# Hot key threshold: a passenger referenced by more changes than this does not link their tickets into one group.
BUSY_PASSENGER_CHANGES = 1000


def decide_linked_changes(
    db: Database, passenger_changes: DataFrame, ticket_changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve both tables' changes in their combined order. Each result has the output schema of `resolve_changes`."""
    # Ticket references change during the batch, so check them with the counters instead of the stored tickets.
    passengers, tickets = materialize_all(
        passengers=prepare_attempts(
            db.replace(tickets=db.tickets.limit(0)), PASSENGERS, passenger_changes
        ),
        tickets=prepare_attempts(
            db, TICKETS, ticket_changes, unchecked_key="passenger_id"
        ),
    ).values()
    steps = (
        _build_passenger_steps(passengers)
        .unionByName(_build_ticket_steps(tickets))
        .where("fault IS NULL")
    )
    rejections = _resolve_rejections(
        steps, materialize(_get_initial_counts(db, steps))
    ).select("change_seq", "objection")

    def apply_rejections(attempts: DataFrame) -> DataFrame:
        return resolve_attempts(
            attempts.drop("objection").join(rejections, "change_seq", "left")
        )

    return apply_rejections(passengers), apply_rejections(tickets)


def _passenger_counters_sql(row: str) -> str:
    return f"array({_EMAIL_COUNT_PREFIX} || {row}.email, {_PASSENGER_COUNT_PREFIX} || {row}.id)"


def _ticket_counters_sql(row: str) -> str:
    return f"if({row}.passenger_id IS NULL, array(), array({_TICKET_COUNT_PREFIX} || {row}.passenger_id))"


def _build_steps(
    attempts: DataFrame,
    kind: str,
    stored_keys_sql: str,
    new_keys_sql: str,
    checked_key_sql: str,
    rejection_sql: str,
) -> DataFrame:
    """Convert attempts to steps, reducing each row to the keys of the counters it adds 1 to while it exists.

    `rejection_sql` gives the rejection reason if a step fails its check on the counter `checked_key_sql`.
    """
    return attempts.selectExpr(
        f"'{kind}' AS kind",
        "id",
        "xxhash64(kind, id) AS node",
        "change_seq",
        "operation",
        "fault",
        f"if(stored_row IS NULL, NULL, {stored_keys_sql}) AS stored_row",
        f"if(new_row IS NULL, NULL, {new_keys_sql}) AS new_row",
        f"{checked_key_sql} AS consults",
        f"{rejection_sql} AS refusal",
        "objection AS stored_objection",
        "objection",
    )


def _build_passenger_steps(attempts: DataFrame) -> DataFrame:
    checked_key_sql = f"if(operation = 'DELETE', {_TICKET_COUNT_PREFIX} || id, {_EMAIL_COUNT_PREFIX} || new_row.email)"
    counter_exprs = _passenger_counters_sql("stored_row"), _passenger_counters_sql(
        "new_row"
    )
    return _build_steps(
        attempts,
        "passenger",
        *counter_exprs,
        checked_key_sql,
        "if(operation = 'DELETE', 'REFERENCED', 'DUPLICATE')",
    )


def _build_ticket_steps(attempts: DataFrame) -> DataFrame:
    checked_key_sql = f"{_PASSENGER_COUNT_PREFIX} || new_row.passenger_id"
    counter_exprs = _ticket_counters_sql("stored_row"), _ticket_counters_sql("new_row")
    return _build_steps(attempts, "ticket", *counter_exprs, checked_key_sql, "'ORPHAN'")


def _get_initial_counts(db: Database, steps: DataFrame) -> DataFrame:
    """Return the initial values of the counters that the steps check."""
    passengers = db.passengers.alias("stored").selectExpr(
        f"{_passenger_counters_sql('stored')} AS counters", "1L AS count"
    )
    tickets_per_passenger = db.tickets.groupBy("passenger_id").count()
    tickets = tickets_per_passenger.alias("stored").selectExpr(
        f"{_ticket_counters_sql('stored')} AS counters", "count"
    )
    counts = passengers.unionByName(tickets).selectExpr(
        "explode(counters) AS counter", "count"
    )
    return (
        semi_join(counts, "counter", steps, "consults")
        .groupBy("counter")
        .agg(expr("sum(count) AS movement"))
    )


def _resolve_rejections(steps: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Iterate until convergence and return the steps with their final rejection reasons."""
    steps = materialize(_reevaluate_steps(steps, stored_counts))
    if steps.where("revised").isEmpty():
        return steps
    shared_counters = materialize(_find_shared_counters(steps))
    resolved = [
        lookup_join(
            steps, shared_counters.select("node").distinct(), "node", how="left_anti"
        )
    ]
    steps, checkpoints = semi_join(
        steps, "node", shared_counters, "node"
    ), IterationCheckpoints(steps.sparkSession)
    for _ in range(PLAIN_PASSES):
        with checkpoints.next():
            steps = materialize(_reevaluate_steps(steps, stored_counts))
        if steps.where("revised").isEmpty():
            return union_all([*resolved, steps])
    steps = materialize(_assign_blocks(steps, shared_counters))
    while not (
        unresolved := steps.where("revised").select("circle").distinct()
    ).isEmpty():
        resolved.append(
            materialize(lookup_join(steps, unresolved, "circle", how="left_anti"))
        )
        with checkpoints.next():
            steps = materialize(
                _replay_steps(
                    lookup_join(steps, unresolved, "circle", how="left_semi"),
                    stored_counts,
                )
            )
    return union_all([*resolved, steps])


def _find_shared_counters(steps: DataFrame) -> DataFrame:
    """Map each row (`node`) to its counters (`key`) that are read, may be modified, and are used by multiple rows."""
    can_modify = (
        f"operation <> 'UPDATE' OR NOT startswith(key, {_PASSENGER_COUNT_PREFIX})"
    )
    row_keys_sql = "explode(flatten(array_compact(array(stored_row, new_row)))) AS key"
    writes = (
        steps.selectExpr("node", "operation", row_keys_sql)
        .where(can_modify)
        .selectExpr("node", "key", "true AS moves")
    )
    accesses = writes.unionByName(
        steps.selectExpr("node", "consults AS key", "false AS moves")
    )
    counters = accesses.groupBy("key").agg(
        *exprs(
            "any(moves) AND any(NOT moves) AND min(node) < max(node) AS is_shared",
            f"count(*) > {BUSY_PASSENGER_CHANGES} AND NOT startswith(key, {_EMAIL_COUNT_PREFIX}) AS is_busy",
        )
    )
    return lookup_join(
        accesses, counters.where("is_shared"), "key", how="inner"
    ).select("node", "key", "is_busy")


def _assign_blocks(steps: DataFrame, shared_counters: DataFrame) -> DataFrame:
    """Assign each step to a `group` and to a `block` of consecutive steps within that group.

    `circle` identifies a set of steps with no outside dependencies: one group, or all groups that use any hot key.
    """
    groups = chains.group_nodes_by_shared_keys(
        shared_counters.selectExpr("node", "if(is_busy, NULL, key) AS key")
    )
    hot_key_groups = (
        semi_join(groups, "node", shared_counters.where("is_busy"), "node")
        .selectExpr("group", "0L AS circle")
        .distinct()
    )
    groups = lookup_join(groups, hot_key_groups, "group").withColumn(
        "circle", coalesce("circle", "group")
    )
    ranked = with_row_numbers(
        lookup_join(steps, groups, "node"), "block", ["change_seq"], by=["group"]
    )
    return ranked.withColumn("block", expr(f"block div {chains.ROWS_PER_REPLAY}"))


def _followed(steps: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Add the row state `before` and `after` each step and its counter value `n`, given the current rejections."""
    row_states = with_running_aggregates(
        steps,
        ["kind", "id"],
        ["change_seq"],
        ROW_EXISTS_MEASURES,
        LAST_WRITE_MEASURES,
        rescan=True,
    ).selectExpr(
        *steps.columns,
        f"{OLD_ROW} AS before",
        f"if({STATUS} = 'APPLIED', new_row, before) AS after",
    )
    # Attach each step to the event for the counter it checks, or for a placeholder counter if it checks none.
    step_key_sql = "coalesce(consults, string(change_seq))"
    counter_keys_sql = f"array_distinct(flatten(array_compact(array(before, after, array({step_key_sql})))))"
    events = row_states.selectExpr(
        "*", f"explode({counter_keys_sql}) AS counter"
    ).selectExpr(
        "counter",
        "change_seq",
        f"{_counter_contribution_sql('after', 'counter')} - {_counter_contribution_sql('before', 'counter')} AS movement",
        f"if(counter = {step_key_sql}, struct({', '.join(row_states.columns)}), NULL) AS step",
    )
    # The stored counts have a null change_seq, so they sort first.
    running_counts = with_running_aggregates(
        union_all([events, stored_counts]),
        ["counter"],
        ["change_seq"],
        {"n": preceding.sum("movement")},
    )
    return running_counts.where("step IS NOT NULL").select("step.*", "n")


def _counter_contribution_sql(row: str, counter_key: str) -> str:
    return f"if(array_contains({row}, {counter_key}), 1, 0)"


def _with_rejection(steps: DataFrame, objection: str) -> DataFrame:
    """Update the rejection reason in `objection` and set `revised` on the steps where it changed."""
    is_revised = expr(f"{objection} IS DISTINCT FROM objection")
    return steps.withColumns({"revised": is_revised, "objection": expr(objection)})


def _reevaluate_steps(steps: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Run one iteration without replay. The count of other rows must be positive for tickets and zero for passengers."""
    is_rejected = f"consults IS NOT NULL AND (n > {_counter_contribution_sql('before', 'consults')}) <> (kind = 'ticket')"
    updated_steps = _with_rejection(
        _followed(steps, stored_counts), f"if({is_rejected}, refusal, stored_objection)"
    )
    return updated_steps.drop("before", "after", "n")


def _replay_steps(steps: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Run one replay iteration, in which each step sees the updated outcomes of earlier steps in its block."""
    distribute_library(steps.sparkSession)
    blocks = _followed(steps, stored_counts).groupBy("group", "block")
    replayed = blocks.applyInArrow(_replay_block, "change_seq bigint, replayed string")
    return _with_rejection(steps.join(replayed, "change_seq"), "replayed").drop(
        "replayed"
    )


def _replay_block(block: pa.Table) -> pa.Table:
    """Replay a block in order. `deltas` tracks each counter's difference from the value computed before the replay."""
    block = block.sort_by("change_seq")
    row_states = {}
    deltas = Counter()
    rejections = []
    for step in block.to_pylist():
        row_key = (step["kind"], step["id"])
        counter_key = step["consults"]
        before = row_states.setdefault(row_key, step["before"])
        other_row_count = (
            step["n"] + deltas[counter_key] - (counter_key in (before or ()))
        )
        is_rejected = counter_key is not None and (other_row_count > 0) != (
            step["kind"] == "ticket"
        )
        rejections.append(step["refusal"] if is_rejected else step["stored_objection"])
        if rejections[-1] is None and (before is None) == (
            step["operation"] == "INSERT"
        ):
            row_states[row_key] = step["new_row"]
        deltas.update([*(row_states[row_key] or ()), *(step["before"] or ())])
        deltas.subtract([*(before or ()), *(step["after"] or ())])
    return pa.table(
        {
            "change_seq": block["change_seq"],
            "replayed": pa.array(rejections, pa.string()),
        }
    )
