"""Mix data sources to target weights using hierarchical token budgets.

The token budget is allocated top-down by domain, language and source. Each node splits its budget
among its children by weight. A child's shortfall is redistributed to its siblings, and only moves up
a level if they cannot cover it together. Each leaf then fills its budget epoch by epoch, with a
separate seeded shuffle of its documents for each epoch.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    floor,
    lag,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.documents import identity, select_documents
from tillbook.llm.tokens import Tokenizer
from tillbook.operators.frames import alias_columns, null_safe_key_match
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import window_across_ranges, range_partition_groups
from tillbook.sources.scratch import staged

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Weights:
    """Target weights for sibling nodes. Unlisted names, including null, default to `other`; 0 excludes a node."""

    listed: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self):
        if min([self.other, *self.listed.values()]) < 0:
            raise ValueError("a weight cannot be negative")


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: target `size` times the input token count, using each document at most `max_epochs` times."""

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    domain: Weights = Weights()
    lang: Weights = Weights()
    source: Weights = Weights()
    size: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, tokenizer: Tokenizer
) -> DataFrame:
    """Return one row per sample: `doc_id`, the `LEVELS`, zero-based `epoch`, `n_tokens`, `tokens_taken` and `identity`.

    A leaf's `tokens_taken` sums exactly to its budget; only its last sample may take fewer than
    `n_tokens`. If the total budget exceeds the supply, every document is used `max_epochs` times.
    A null language or source is a regular node, empty or null text counts as one token, and duplicate
    rows count as one document. Other columns only break ties, and empty input gives empty output.
    The plan is deterministic for the same rows and seed, regardless of partitioning.
    """
    domain = _lookup_or_default("source", config.domain_of_source, config.other_domain)
    keyed_docs = docs.select(
        identity(docs),
        struct(domain.alias("domain"), "lang", "source").alias("leaf"),
        "text",
    )
    token_counts = staged(tokenizer.counted(keyed_docs).distinct())
    leaves = staged(
        token_counts.groupBy("leaf")
        .agg(*alias_columns(tokens="sum(n_tokens)"))
        .select("leaf.*", "tokens")
    )
    epoch_columns = alias_columns(epochs="budget div tokens", rest="budget % tokens")
    budgets = staged(
        compute_leaf_budgets(leaves, config)
        .filter("budget > 0")
        .select(struct(*LEVELS).alias("leaf"), *epoch_columns)
    )

    # Full epochs include every document, so only the final partial epoch needs ordering.
    sort_key = xxhash64(lit(config.seed), "epochs", "identity.doc_id")
    candidates = lookup(
        token_counts, budgets, "leaf", row_id="identity", how="inner"
    ).withColumn("draw", sort_key)
    order_by = ["draw", "identity"]
    running_totals = window_across_ranges(
        range_partition_groups(candidates, ["leaf"], order_by),
        ["leaf"],
        order_by,
        running={"so_far": "n_tokens"},
    )
    samples = running_totals.withColumn(
        "left", expr("rest - (so_far - n_tokens)")
    ).filter("epochs > 0 or left > 0")
    samples = samples.withColumn(
        "epoch", expr("explode(sequence(0, int(epochs) - int(left <= 0)))")
    )
    tokens_taken = "if(epoch < epochs, n_tokens, least(n_tokens, left)) as tokens_taken"
    return samples.selectExpr(
        "identity.doc_id", "leaf.*", "epoch", "n_tokens", tokens_taken, "identity"
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig, tokenizer: Tokenizer
) -> DataFrame:
    """Return the untruncated document, with all its columns, for each sample in `plan_mixture`."""
    return select_documents(plan_mixture(docs, config, tokenizer), docs)


def compute_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token `budget` to each leaf (the `LEVELS` and `tokens`), dropping those with weight 0 at any level."""
    weights = {level: _lookup_weight(level, getattr(config, level)) for level in LEVELS}
    total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    included_leaves = leaves.filter(least(*weights.values()) > 0)
    parents = None
    for depth, level in enumerate(LEVELS):
        parent_keys = LEVELS[:depth]
        nodes = included_leaves.groupBy(*parent_keys, level).agg(
            *alias_columns(tokens="sum(tokens)")
        )
        nodes = nodes.withColumns(
            {"supply": col("tokens") * config.max_epochs, "weight": weights[level]}
        )
        if parents is None:
            nodes = nodes.withColumn(
                "budget", lit(round(total_tokens * config.size)).cast("long")
            )
        else:
            joined = nodes.alias("node").join(
                parents.alias("parent"),
                null_safe_key_match("node", "parent", parent_keys),
            )
            nodes = joined.select("node.*", "parent.budget")
        parents = _allocate_budget(nodes, parent_keys).select(
            *parent_keys, level, "tokens", "budget"
        )
    return parents


def _allocate_budget(nodes: DataFrame, parent_keys: tuple[str, ...]) -> DataFrame:
    """Replace the parent's `budget` with each node's integer allocation, losing no tokens to rounding.

    Uses water-filling over one row per sibling, ordered by supply / weight. Each sibling's candidate level
    is the remaining tokens per unit weight if all preceding siblings use their full supply. The highest
    candidate is the water level, and siblings not saturated at that level split the remainder by weight.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    ordered_window = sibling_window.orderBy(
        col("supply") / col("weight"), LEVELS[len(parent_keys)]
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = sibling_window.orderBy(
        (col("supply") / col("weight")).desc(), col(LEVELS[len(parent_keys)]).desc()
    )
    remaining_budget = (
        col("budget") - F.sum("supply").over(cumulative_window) + col("supply")
    )
    candidate_levels = nodes.withColumn(
        "proposal", remaining_budget / F.sum("weight").over(reverse_window)
    )
    is_saturated = col("supply") <= F.max("proposal").over(sibling_window) * col(
        "weight"
    )
    unsaturated_weight = expr("if(short, 0d, weight)")
    shares = candidate_levels.withColumn("short", is_saturated).withColumns(
        {
            "rest": col("budget")
            - F.sum(expr("if(short, supply, 0)")).over(sibling_window),
            "reached": F.sum(unsaturated_weight).over(cumulative_window),
        }
    )
    cumulative_allocation = floor(
        col("rest") * try_divide("reached", F.max("reached").over(sibling_window))
    )
    allocation = col("cut") - lag("cut", 1, 0).over(ordered_window)
    budget = when(col("short"), col("supply")).otherwise(least(allocation, "supply"))
    return shares.withColumn("cut", cumulative_allocation).withColumn("budget", budget)


def _lookup_weight(level: str, weights: Weights) -> Column:
    return _lookup_or_default(level, weights.listed, weights.other).cast("double")


def _lookup_or_default(column: str, mapping: Mapping, default: object) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(lookup_map[col(column)], lit(default))
