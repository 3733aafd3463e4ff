"""Identity resolution: find the keys in a change log that refer to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.text import normalize_email
from rowtide.operators.envelopes import filter_change_events
from rowtide.operators.graph import connected_components, resolve_chains
from rowtide.operators.skew import as_of_join, salted_join
from rowtide.operators.state import CHANGE_ORDER
from rowtide.storage import checkpoint


def find_key_changes(log: DataFrame) -> DataFrame:
    """Find primary key changes: transactions with just one delete and one create of another key.

    Each key change takes the log position of its create event. Equal min and max ids imply a single
    distinct change per op, so no separate deduplication step is needed.
    """
    change = F.struct("change_id", "ts_ms", "row_key")
    created, deleted = (F.when(F.col("op") == op, change) for op in "cd")
    is_pair = (
        F.bool_and(F.col("op").isin("c", "d"))
        & (F.min(created) == F.max(created))
        & (F.min(deleted) == F.max(deleted))
    )
    return (
        filter_change_events(log)
        .dropna(subset="tx_id")
        .groupBy("tx_id")
        .agg(
            is_pair.alias("is_pair"),
            F.min(created).alias("new"),
            F.min(deleted).alias("old"),
        )
        .filter(F.col("is_pair") & (F.col("old.row_key") != F.col("new.row_key")))
        .select(
            "tx_id",
            F.col("old.row_key").alias("old_key"),
            F.col("new.row_key").alias("new_key"),
            "new.ts_ms",
            "new.change_id",
        )
    )


def build_key_lineage(log: DataFrame) -> DataFrame:
    """Resolve each key change to its chain's ``final_key`` and the number of ``hops`` to reach it.

    A chain continues with the next key change of the new key, so key reuse cannot create a cycle.
    """
    key_changes = checkpoint(find_key_changes(log))
    joined = as_of_join(
        key_changes,
        key_changes.select(F.col("old_key").alias("new_key"), *CHANGE_ORDER, "tx_id"),
        "new_key",
        CHANGE_ORDER,
        probe_id="tx_id",
        fact_id="tx_id",
        forward=True,
    )
    links = joined.select(
        F.col("tx_id").alias("node"),
        "old_key",
        "new_key",
        F.col("match.tx_id").alias("successor"),
        F.col("new_key").alias("final"),
    )
    return resolve_chains(links).withColumnsRenamed(
        {"node": "tx_id", "final": "final_key"}
    )


def resolve_identities(log: DataFrame) -> DataFrame:
    """Group keys that ever shared an email, directly or transitively.

    Each key gets its group's minimum key as ``group_key``, and the ``group_size``. Keys sharing an
    email are linked to one hub key rather than pairwise, so a common placeholder email does not
    produce a quadratic number of edges.
    """
    key_emails = filter_change_events(log).select(
        "row_key", normalize_email("after.email").alias("email")
    )
    non_null_emails = key_emails.dropna(subset="email")
    hub_keys = (
        non_null_emails.groupBy("email")
        .agg(F.min("row_key").alias("b"), F.max("row_key").alias("last"))
        .filter(F.col("b") != F.col("last"))
    )
    joined = salted_join(
        non_null_emails,
        hub_keys,
        ["email"],
        "inner",
        spread_by="row_key",
        distinct=True,
    )
    edges = joined.select(F.col("row_key").alias("a"), "b").filter(
        F.col("a") != F.col("b")
    )
    labels = connected_components(edges)
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_key"), F.count("*").alias("group_size")
    )
    members = salted_join(labels, groups, ["component"], "inner", spread_by="node")
    return (
        key_emails.select("row_key")
        .distinct()
        .join(members.withColumnRenamed("node", "row_key"), "row_key", "left")
        .select(
            "row_key",
            F.coalesce("group_key", "row_key").alias("group_key"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
