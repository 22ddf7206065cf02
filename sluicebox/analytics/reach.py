"""Compute the probability that a session reaches a purchase, using a Markov chain over event types.

Iterative methods converge slowly because sessions cycle among a few common types, so this uses state elimination:
each edge into a state is replaced by edges to its successors. Non-adjacent states are eliminated in the same pass,
starting with those that have the fewest edges. Once none remain, every edge leads to a purchase or ends the session.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    nvl,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sluicebox.analytics.journeys import count_transitions
from sluicebox.model import PURCHASE, VISIT_GAP
from sluicebox.session import materialize_and_reset_stats


def purchase_reach(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return the event count and exact probability of reaching a purchase for each event type."""
    transition_counts = materialize_and_reset_stats(
        count_transitions(events, gap).select(
            "from_type", "to_type", "transition_count"
        )
    )
    edges = _drop_self_loops(
        transition_counts.filter(col("from_type") != PURCHASE).toDF(
            "from_type", "to_type", "weight"
        )
    )
    while not (
        states_to_eliminate := materialize_and_reset_stats(
            _select_states_to_eliminate(edges)
        )
    ).isEmpty():
        edges = materialize_and_reset_stats(
            _eliminate_states(edges, states_to_eliminate)
        )

    purchase_weight = F.sum(
        when(col("to_type") == PURCHASE, col("weight")).otherwise(0)
    )
    absorption_probs = edges.groupBy("from_type").agg(
        (purchase_weight / F.sum("weight")).alias("probability")
    )
    totals = transition_counts.groupBy("from_type").agg(
        F.sum("transition_count").alias("event_count")
    )
    probability = when(col("from_type") == PURCHASE, 1.0).otherwise(
        zeroifnull("probability")
    )
    return totals.join(absorption_probs, "from_type", "left").select(
        col("from_type").alias("event_type"),
        "event_count",
        probability.alias("probability"),
    )


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay leaving a state and do not affect absorption probabilities."""
    return edges.filter(~col("from_type").eqNullSafe(col("to_type")))


def _select_states_to_eliminate(edges: DataFrame) -> DataFrame:
    """Return states with incoming edges that cost less than all such neighbours, with their total outgoing weight."""
    transient_edges = edges.filter(col("to_type") != PURCHASE)
    in_degrees = transient_edges.groupBy(col("to_type").alias("state")).agg(
        count("*").alias("entries")
    )
    out_degrees = edges.groupBy(col("from_type").alias("state")).agg(
        count("*").alias("exits"), F.sum("weight").alias("total")
    )
    # Bucket costs by power of two and break ties by hash; otherwise a chain could need one pass per state.
    cost = struct(
        floor(log2(col("entries") * col("exits"))), xxhash64("state"), "state"
    )
    candidates = materialize_and_reset_stats(
        in_degrees.join(out_degrees, "state").select(
            "state", "total", cost.alias("cost")
        )
    )
    endpoint_costs = [
        candidates.select("state", "cost").toDF(f"{side}_type", f"{side}_cost")
        for side in ("from", "to")
    ]
    neighbours = transient_edges.join(endpoint_costs[0], "from_type").join(
        endpoint_costs[1], "to_type"
    )
    return candidates.join(
        neighbours.select(greatest("from_cost", "to_cost")["state"].alias("state")),
        "state",
        "anti",
    )


def _eliminate_states(edges: DataFrame, states: DataFrame) -> DataFrame:
    outgoing_edges = edges.join(states, col("from_type") == col("state")).select(
        "state",
        col("to_type").alias("beyond"),
        (col("weight") / col("total")).alias("share"),
    )
    destination = when(col("state").isNull(), col("to_type")).otherwise(col("beyond"))
    return _drop_self_loops(
        edges.join(outgoing_edges, col("to_type") == col("state"), "left")
        .groupBy("from_type", destination.alias("to_type"))
        .agg(F.sum(col("weight") * nvl("share", lit(1.0))).alias("weight"))
    )
