"""Weighted source mixing with hierarchical token budgets.

The budget is allocated top-down through a tree of domain, language and source. Siblings split their parent's budget
by weight. A node's shortfall is redistributed to its siblings, and only their combined shortfall moves up a level.
Each source then fills its budget from epochs, which are seeded permutations of its documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from linkpace.llm.arrays import temp_column_name
from linkpace.llm.scratch import Materializer, join_materialized, keep, scratch_tables

LEVELS = ("domain", "lang", "source")
ANY = "*"
UNKNOWN = "unknown"

# An epoch's tokens are summed in 2 ** _BAND_BITS sort key ranges (bands). Only the band with the cutoff is sorted.
_BAND_BITS = 14


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    `weights` maps paths such as `("web",)`, `("web", "de")` or `(ANY, "de", "forum")` to a node's weight among its
    siblings. The matching path with the fewest wildcards applies, the default weight is 1, and weight 0 excludes a
    branch. `domains` maps sources to domains. The budget is `total_tokens` if set, otherwise `corpus_share` times
    the input token count. No document is used more than `max_epochs` times.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            self.max_epochs < 1
            or min([self.total_tokens or 0, self.corpus_share, *self.weights.values()])
            < 0
        ):
            raise ValueError(
                "a mix needs at least one epoch, and no negative weight or budget"
            )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding `domain`, `n_tokens` and the zero-based `epoch`.

    `tokens` gives a document's token count and defaults to its word count. Each leaf takes full epochs and then
    the shortest prefix of the next that reaches its budget, so it overshoots by less than one document. The result
    depends on the rows and the seed, not on partitioning.

    A null `lang` or `source` is treated as `unknown`. Documents without tokens are never sampled. Rows with the same
    `doc_id` and `text` each count toward the budget, but are included or excluded together. Existing output columns
    are overwritten.
    """
    leaf_col = temp_column_name()
    cutoff_col = temp_column_name()
    token_count = (
        size(array_remove(split("text", r"\s+"), "")) if tokens is None else tokens
    )
    level_exprs = [
        _resolve_domain(config),
        coalesce("lang", lit(UNKNOWN)),
        coalesce("source", lit(UNKNOWN)),
    ]
    annotated_df = docs.withColumns(
        {
            leaf_col: struct(
                *[expr.alias(level) for expr, level in zip(level_exprs, LEVELS)]
            ),
            "domain": level_exprs[0],
            "n_tokens": greatest(token_count.cast("long"), lit(0)),
        }
    )
    doc_hash = xxhash64("doc_id", "text")
    with scratch_tables(docs.sparkSession) as store:
        doc_lengths = store(
            annotated_df.select(f"{leaf_col}.*", "n_tokens", doc_hash.alias("identity"))
        ).filter("n_tokens > 0")
        leaves = store(
            doc_lengths.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"))
        )
        cutoffs = _compute_epoch_cutoffs(
            doc_lengths,
            store(allocate_leaf_budgets(leaves, config)),
            config.seed,
            store,
        )
        cutoffs_by_leaf = keep(
            cutoffs.select(
                struct(*LEVELS).alias(leaf_col),
                struct("epochs", "last_lot").alias(cutoff_col),
            )
        )
    full_epochs = col(cutoff_col)["epochs"]
    cutoff_key = col(cutoff_col)["last_lot"]
    num_copies = full_epochs + when(
        _lot(doc_hash, full_epochs, config.seed) <= cutoff_key, 1
    ).otherwise(0)
    epoch = explode(
        when((num_copies > 0) & (col("n_tokens") > 0), sequence(lit(0), num_copies - 1))
    )
    return (
        join_materialized(annotated_df, cutoffs_by_leaf, [leaf_col])
        .withColumn("epoch", epoch)
        .drop(leaf_col, cutoff_col)
    )


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token `budget` to each leaf, dropping zero-weight branches. Expects the `LEVELS` columns and `tokens`."""
    weights = [_resolve_weight(config, depth) for depth in (1, 2, 3)]
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = config.corpus_share * (
            leaves.agg(F.sum("tokens")).first()[0] or 0
        )
    leaves = leaves.filter(least(*weights) > 0)
    parents = None
    for depth, weight in enumerate(weights):
        parent_keys = list(LEVELS[:depth])
        node_keys = LEVELS[: depth + 1]
        nodes = leaves.groupBy(*node_keys).agg(F.sum("tokens").alias("tokens"))
        nodes = (
            nodes.join(parents.drop("tokens"), parent_keys)
            if parent_keys
            else nodes.withColumn("budget", lit(float(total_budget)))
        )
        parents = nodes.select(
            *node_keys,
            "tokens",
            _allocate_child_budget(parent_keys, weight, config.max_epochs).alias(
                "budget"
            ),
        )
    return parents.withColumn("budget", F.round("budget").cast("long"))


def _allocate_child_budget(
    parent_keys: list[str], weight: Column, max_epochs: int
) -> Column:
    """Return a node's weighted share of its parent's `budget`, capped at `max_epochs` times its token count."""
    capacity = col("tokens") * max_epochs
    sibling_window = Window.partitionBy(*parent_keys, "budget")
    capacity_window = sibling_window.orderBy(
        capacity / weight, LEVELS[len(parent_keys)]
    )
    preceding_capacity = F.sum(capacity).over(capacity_window) - capacity
    remaining_weight = F.sum(weight).over(
        sibling_window.orderBy(desc(capacity / weight), desc(LEVELS[len(parent_keys)]))
    )
    # Water-filling: each row computes the budget per unit of weight assuming exactly its preceding siblings are
    # exhausted. A wrong assumption can only underestimate, so the maximum is the correct value.
    return least(
        capacity,
        weight
        * F.max((col("budget") - preceding_capacity) / remaining_weight).over(
            sibling_window
        ),
    )


def _compute_epoch_cutoffs(
    doc_lengths: DataFrame, budgets: DataFrame, seed: int, store: Materializer
) -> DataFrame:
    """Return each leaf's number of full `epochs` and the cutoff sort key (`last_lot`) of its partial epoch, if any."""
    budgets = budgets.selectExpr(
        *LEVELS, "int(budget div tokens) AS epochs", "budget % tokens AS wanted"
    )
    banded_df = (
        join_materialized(doc_lengths, budgets.filter("wanted > 0"), LEVELS)
        .withColumn("lot", _lot(col("identity"), col("epochs"), seed))
        .withColumn("band", shiftright("lot", 64 - _BAND_BITS))
    )
    cutoff_bands = store(_find_budget_cutoff(banded_df, "band"))
    cutoff_keys = _find_budget_cutoff(
        join_materialized(banded_df.drop("wanted"), cutoff_bands, [*LEVELS, "band"]),
        "lot",
    )
    return budgets.join(
        cutoff_keys.selectExpr(*LEVELS, "lot AS last_lot"), list(LEVELS), "left"
    )


def _find_budget_cutoff(rows: DataFrame, order: str) -> DataFrame:
    """For each leaf, find the value of `order` at which the cumulative token count reaches `wanted`.

    In the result, `wanted` is the number of tokens still needed from the rows with that value.
    """
    token_totals = rows.groupBy(*LEVELS, "wanted", order).agg(
        F.sum("n_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*LEVELS).orderBy(order)
    ) - col("tokens")
    cutoffs = token_totals.withColumn(
        "wanted", col("wanted") - preceding_tokens
    ).filter("wanted BETWEEN 1 AND tokens")
    return cutoffs.select(*LEVELS, order, "wanted")


def _lot(doc_hash: Column, epoch: Column, seed: int) -> Column:
    """Return a document's pseudorandom sort key for the given epoch."""
    return xxhash64(lit(seed).cast("long"), epoch, doc_hash)


def _resolve_domain(config: MixtureConfig) -> Column:
    domain_by_source = create_map(
        *[lit(name) for pair in config.domains.items() for name in pair]
    )
    return coalesce(
        try_element_at(domain_by_source.cast("map<string, string>"), "source"),
        lit(config.default_domain),
    )


def _resolve_weight(config: MixtureConfig, depth: int) -> Column:
    weight = lit(1.0)
    for path in sorted(
        (path for path in config.weights if len(path) == depth),
        key=lambda path: -path.count(ANY),
    ):
        conditions = [
            col(level) == name for level, name in zip(LEVELS, path) if name != ANY
        ]
        weight = when(
            reduce(and_, conditions, lit(True)), float(config.weights[path])
        ).otherwise(weight)
    return weight
