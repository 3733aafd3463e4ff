"""Mix sources to target weights by allocating a token budget over a domain-language-source tree.

A node's capacity is ``max_epochs`` times the tokens in its subtree. Its budget is split among its
children by weight. Any excess over a child's capacity is redistributed to its siblings by weight,
and overflows to the parent's siblings only once all children are at capacity. Each leaf then
samples its documents, with a new seeded shuffle for every epoch, until its budget is exhausted.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.errors import ConfigurationError
from rowtide.llm.kernels.texts import iter_text_chunks
from rowtide.llm.runtime import (
    NULL_ID,
    null_safe_id,
    map_batches,
    without_broadcast,
    spread,
    row_struct,
    text_or_empty,
    with_exclusive_prefix_sum,
    write_work_table,
)
from rowtide.llm.tokens import Encoding
from rowtide.operators.skew import salted_join

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. Weights are relative to siblings; null or unlisted names use ``other_weight``.

    ``domains`` maps each domain to its sources; all other sources belong to the null domain.
    ``total_tokens`` is the target size of the mix and defaults to the input token count.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight for level in LEVELS for weight in self._weights(level).values()
        ]
        if (
            min(
                self.other_weight, self.total_tokens or 0, self.max_epochs - 1, *weights
            )
            < 0
        ):
            raise ConfigurationError(
                "a recipe needs an epoch, and no negative weight or total"
            )

    def leaf(self) -> Column:
        """Return a document's path in the tree as a (domain, lang, source) struct."""
        lang = F.col("lang").cast("string")
        source = F.col("source").cast("string")
        source_to_domain = {
            src: name for name, sources in self.domains.items() for src in sources
        }
        domain = _map_lookup(source_to_domain, source).cast("string")
        return F.struct(*map(Column.alias, (domain, lang, source), LEVELS)).alias(
            "leaf"
        )

    def weight(self, level: str) -> Column:
        configured_weight = _map_lookup(
            self._weights(level), F.col("leaf")[level]
        ).cast("double")
        return F.coalesce(configured_weight, F.lit(float(self.other_weight)))

    def _weights(self, level: str) -> Mapping[str, float]:
        return getattr(self, f"{level}_weights")


def count_tokens(docs: DataFrame, encoding: Encoding) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source`` and ``n_tokens`` for ``plan_mix``."""
    metadata_cols = [
        F.col("doc_id").cast("bigint"),
        *(F.col(name).cast("string") for name in LEVELS[1:]),
    ]
    texts = spread(docs.select(*metadata_cols, text_or_empty()))
    schema = "doc_id bigint, lang string, source string, n_tokens bigint"
    return map_batches(texts, _count_tokens, schema, encoding=encoding)


def plan_mix(token_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Build a sampling plan with one row for each time a document is sampled.

    The columns are ``doc_id``, ``domain``, ``lang``, ``source``, ``epoch``, ``n_tokens``, ``start``
    (the token offset within the leaf) and ``leaf_budget``. Documents are never split, so a leaf
    stops at the document boundary nearest to its budget. The mix falls short of the total only if
    all leaves with positive weight are exhausted. Null names are regular nodes, and rows that share
    an id and a leaf are sampled together. The result does not depend on the partitioning.
    """
    n_tokens = F.col("n_tokens")
    doc_sizes = token_counts.groupBy(config.leaf(), null_safe_id()).agg(
        F.sum(n_tokens).alias("n_tokens")
    )
    doc_sizes = write_work_table(doc_sizes.filter(n_tokens > 0), "document-sizes")
    leaves = write_work_table(
        leaf_budgets(doc_sizes, config).filter(F.col("budget") > 0), "leaf-budgets"
    )

    epochs = F.sequence(F.lit(0), F.expr("int((budget - 1) div supply)"))
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "epoch", "id"), 1)
    candidates = (
        salted_join(doc_sizes, leaves, ["leaf"], "inner", spread_by="id")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", sort_key)
    )
    block = F.floor(F.col("draw") / 2.0**63 * F.sqrt("documents"))
    keys, order = ["leaf", "epoch"], ["draw", "id"]
    with_offsets = with_exclusive_prefix_sum(
        candidates, "before", n_tokens, keys=keys, block=block, order=order
    )
    start = F.col("epoch") * F.col("supply") + F.col("before")
    return with_offsets.filter(2 * start + n_tokens <= 2 * F.col("budget")).select(
        F.nullif("id", F.lit(NULL_ID)).alias("doc_id"),
        "leaf.*",
        "epoch",
        n_tokens,
        start.alias("start"),
        F.col("budget").alias("leaf_budget"),
    )


def mix_documents(docs: DataFrame, encoding: Encoding, config: MixConfig) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` samples it."""
    plan = plan_mix(count_tokens(docs, encoding), config)
    sampled_keys = write_work_table(plan.select(null_safe_id(), config.leaf()), "mix")
    keyed_docs = docs.select(null_safe_id(), config.leaf(), row_struct())
    return keyed_docs.join(without_broadcast(sampled_keys), ["id", "leaf"]).select(
        "row.*"
    )


def leaf_budgets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``documents`` count, available tokens (``supply``) and ``budget`` per ``leaf``."""
    agg_exprs = [F.count("*").alias("documents"), F.sum("n_tokens").alias("supply")]
    has_positive_weight = F.least(*map(config.weight, LEVELS)) > 0
    capacity = F.when(
        has_positive_weight, F.col("supply") * config.max_epochs
    ).otherwise(0)
    leaves = doc_sizes.groupBy("leaf").agg(*agg_exprs).withColumn("capacity", capacity)
    leaves = write_work_table(leaves, "leaves")

    def path_prefix(depth: int) -> Column:
        return F.slice(F.array(*(F.col("leaf")[level] for level in LEVELS)), 1, depth)

    total = (
        F.sum("supply") if config.total_tokens is None else F.lit(config.total_tokens)
    )
    budgets = leaves.groupBy(path_prefix(0).alias("node")).agg(
        total.cast("bigint").alias("budget")
    )
    for depth, level in enumerate(LEVELS):
        group_keys = [
            path_prefix(depth).alias("parent"),
            path_prefix(depth + 1).alias("node"),
        ]
        children = leaves.filter(F.col("capacity") > 0).groupBy(group_keys)
        children = children.agg(
            F.sum("capacity").alias("capacity"),
            F.max(config.weight(level)).alias("weight"),
        )
        budgets = _allocate_budget(
            children.join(budgets.withColumnRenamed("node", "parent"), "parent")
        )
    budget = F.coalesce("budget", F.lit(0)).alias("budget")
    with_budgets = leaves.withColumn("node", path_prefix(len(LEVELS))).join(
        budgets, "node", "left"
    )
    return with_budgets.select("leaf", "documents", "supply", budget)


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Replace the parent's ``budget`` by each child's, by water-filling and largest remainders.

    Taken in the order in which they fill up, each child proposes the level of tokens per weight at
    which it and all later ones would share what the earlier ones leave. The highest level is right.
    """
    budget = F.col("budget")
    capacity = F.col("capacity")
    weight = F.col("weight")
    sibling_window = Window.partitionBy("parent")
    fill_window = sibling_window.orderBy(capacity / weight, "node")
    preceding_capacity = (
        F.sum(capacity).over(fill_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    reverse_window = sibling_window.orderBy((capacity / weight).desc(), F.desc("node"))
    remaining_weight = F.sum(weight).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    share = F.col("share")
    floor_share = F.floor("share")
    remainder_rank = F.row_number().over(
        sibling_window.orderBy(floor_share >= capacity, floor_share - share, "node")
    )
    should_round_up = remainder_rank <= budget - F.sum(floor_share).over(sibling_window)
    return (
        children.withColumn("level", (budget - preceding_capacity) / remaining_weight)
        .withColumn(
            "share", F.least(capacity, weight * F.max("level").over(sibling_window))
        )
        .select(
            "node",
            F.least(capacity, floor_share + should_round_up.cast("int")).alias(
                "budget"
            ),
        )
    )


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(entries), key) if mapping else F.lit(None)


def _count_tokens(
    batches: Iterator[pa.RecordBatch], encoding: Encoding
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        _, offsets = encoding.encode(chunk["text"])
        yield chunk.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )
