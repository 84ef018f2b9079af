"""Resample a corpus to target mixture weights, using built-in Spark functions only.

The token budget is allocated top-down over a hierarchy, such as domain, language, source. Each node
splits its budget among its children by weight. A child's shortfall is redistributed to its siblings
first, and to other branches only once its whole branch is at capacity. Each leaf then samples its
documents epoch by epoch, in a different seeded order each time, until its budget is met.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.words import word_count
from scorebook.operators.joins import broadcast_if_small, materialize_lookup_table
from scorebook.storage import scratch_scope, scratch_table


@dataclass(frozen=True)
class MixtureLevel:
    """One hierarchy level: the column that assigns documents to nodes, and node weights relative to siblings.

    Weights are looked up by full path (``"news/en"``), then by node name (``"en"``), falling back to
    ``default``. Null values form a separate node with the default weight. A weight of 0 excludes a node.
    """

    node: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration. The budget is ``total_tokens`` if set, else ``corpus_share`` times the corpus token count.

    Each document is sampled at most ``max_epochs`` times; any budget beyond that is left unfilled.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.total_tokens or 0, self.corpus_share) < 0
        ):
            raise ValueError(
                "a mixture needs at least one level and one epoch, and a budget that is not negative"
            )


def estimate_token_count(text: Column | str = "text") -> Column:
    """Estimate tokens as the word count plus one end-of-document token. Null or empty text counts as 1."""
    return word_count(text) + 1


def compute_leaf_budgets(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return each leaf's ``path``, ``documents`` count, token ``supply``, weighted ``target`` and final ``budget``."""
    return _allocate_budgets(_measure_documents(docs, mixture, token_count), mixture)


def mix_sources(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with all input columns and a zero-based ``epoch``.

    Any existing ``epoch`` column is overwritten. ``token_count`` defaults to :func:`estimate_token_count`;
    nulls and values below 1 count as 1. Documents are never truncated: one is included if it starts within
    its leaf's budget, so a leaf exceeds its budget by less than one document. Rows in a leaf with the same
    ``doc_id``, including null, all count towards the budget and are sampled together. Empty input returns
    an empty result. Only size metadata is sorted, never document text.
    """
    sized_docs = _measure_documents(docs, mixture, token_count)
    with scratch_scope(docs.sparkSession) as persist_result:
        sizes = scratch_table(sized_docs.drop("document"))
        epoch_exprs = (
            "budget div supply AS full_epochs",
            "budget % supply AS rest",
            "ceil(sqrt(documents)) AS buckets",
        )
        plan = materialize_lookup_table(
            _allocate_budgets(sizes, mixture).selectExpr("path", *epoch_exprs)
        )
        cutoffs = persist_result(
            plan.join(_find_sampling_cutoffs(sizes, plan, mixture.seed), "path", "left")
        )
    in_partial_epoch = F.coalesce(
        _sampling_key(mixture.seed) <= F.col("last_draw"), F.lit(False)
    )
    num_epochs = (F.col("full_epochs") + in_partial_epoch.cast("int")).cast("int")
    sampled = sized_docs.join(broadcast_if_small(cutoffs), "path").filter(
        num_epochs > 0
    )
    repeated = sampled.select(
        "document", F.explode(F.sequence(F.lit(0), num_epochs - 1)).alias("epoch")
    )
    return repeated.select(
        F.col("document").withField("epoch", F.col("epoch")).alias("document")
    ).select("document.*")


def _measure_documents(
    docs: DataFrame, mixture: Mixture, token_count: Column | None
) -> DataFrame:
    nodes = (
        F.col(level.node) if isinstance(level.node, str) else level.node
        for level in mixture.levels
    )
    return docs.select(
        F.struct("*").alias("document"),
        "doc_id",
        F.array(*(node.cast("string") for node in nodes)).alias("path"),
        F.greatest(
            estimate_token_count() if token_count is None else token_count, F.lit(1)
        )
        .cast("long")
        .alias("tokens"),
    )


def _allocate_budgets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    leaves = scratch_table(
        sizes.groupBy("path").agg(
            F.count("*").alias("documents"), F.sum("tokens").alias("supply")
        )
    )
    weights = [
        _lookup_weight(level, depth) for depth, level in enumerate(mixture.levels, 1)
    ]
    capacity = F.when(
        F.array_min(F.array(*weights)) > 0, F.col("supply") * mixture.max_epochs
    )
    target_tokens = (
        F.floor(F.sum("supply") * mixture.corpus_share)
        if mixture.total_tokens is None
        else mixture.total_tokens
    )
    nodes = leaves.agg(
        F.lit(target_tokens).alias("target"),
        F.least(F.lit(target_tokens), F.sum(capacity)).alias("budget"),
    )
    nodes = nodes.select(
        F.array().cast("array<string>").alias("path"), "target", "budget"
    )
    for depth, weight in enumerate(weights, 1):
        children = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum(capacity).alias("capacity")
        )
        parent = F.slice("path", 1, depth - 1)
        children = children.filter("capacity > 0").withColumns(
            {"weight": weight, "parent": parent}
        )
        nodes = _allocate_sibling_budgets(
            children.join(
                nodes.toDF("parent", "parent_target", "parent_budget"), "parent"
            )
        )
    return leaves.join(nodes, "path", "left").fillna(0, ["target", "budget"])


def _lookup_weight(level: MixtureLevel, depth: int) -> Column:
    weight_map = F.map_from_arrays(
        F.lit(list(level.weights)).cast("array<string>"),
        F.lit(list(level.weights.values())).cast("array<double>"),
    )
    path_key = F.array_join(F.slice("path", 1, depth), "/", "")
    name_key = F.get("path", depth - 1)
    return F.coalesce(
        F.try_element_at(weight_map, path_key),
        F.try_element_at(weight_map, name_key),
        F.lit(float(level.default)),
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split a parent's budget by water-filling: each child gets ``min(capacity, rate * weight)`` whole tokens.

    The rate is chosen to use the full budget. Each child yields a candidate rate by assuming that all
    siblings with a lower capacity-to-weight ratio are saturated. No candidate exceeds the true rate and
    one equals it, so the maximum is used.
    """
    parent_window = Window.partitionBy("parent")
    capacity_window = parent_window.orderBy(
        F.desc(F.expr("capacity / weight")), "path"
    ).rowsBetween(Window.unboundedPreceding, 0)
    saturated_capacity = F.sum("capacity").over(parent_window) - F.sum("capacity").over(
        capacity_window
    )
    remainder_window = parent_window.orderBy(
        F.expr("whole >= capacity"), F.desc(F.expr("exact - whole")), "path"
    )
    should_round_up = F.row_number().over(remainder_window) <= F.col(
        "parent_budget"
    ) - F.sum("whole").over(parent_window)
    return (
        children.withColumn(
            "rate",
            (F.col("parent_budget") - saturated_capacity)
            / F.sum("weight").over(capacity_window),
        )
        .withColumn(
            "exact",
            F.least("capacity", F.max("rate").over(parent_window) * F.col("weight")),
        )
        .withColumn("whole", F.floor("exact"))
        .select(
            "path",
            (
                F.col("parent_target")
                * F.col("weight")
                / F.sum("weight").over(parent_window)
            ).alias("target"),
            (F.col("whole") + should_round_up.cast("long")).alias("budget"),
        )
    )


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents in a leaf's final, partial epoch."""
    return F.xxhash64(F.lit(seed).cast("long"), "full_epochs", "doc_id")


def _find_sampling_cutoffs(sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Find the sampling key at which each leaf's partial epoch fills its remaining budget (``rest``).

    Keys are bucketed by range, and only the bucket containing the cutoff is sorted. For a leaf with
    n documents, each of the two steps sorts about sqrt(n) rows.
    """
    keyed = sizes.join(plan.filter("rest > 0"), "path").withColumn(
        "draw", _sampling_key(seed)
    )
    keyed = keyed.withColumn(
        "bucket", F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("buckets"))
    )
    cutoff_bucket = keyed.drop("rest").join(
        materialize_lookup_table(_find_budget_boundary(keyed, "bucket")),
        ["path", "bucket"],
    )
    return _find_budget_boundary(cutoff_bucket, "draw").select(
        "path", F.col("draw").alias("last_draw")
    )


def _find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Per leaf, return the first ``order_col`` value whose cumulative tokens reach ``rest``, and the budget left before it."""
    preceding_window = (
        Window.partitionBy("path")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = df.groupBy("path", "rest", order_col).agg(F.sum("tokens").alias("tokens"))
    totals = totals.withColumn(
        "rest",
        F.col("rest") - F.coalesce(F.sum("tokens").over(preceding_window), F.lit(0)),
    )
    return totals.filter("rest > 0 AND rest <= tokens").select(
        "path", order_col, "rest"
    )
