"""Mix data sources to target weights using capped water-filling.

A word budget is allocated by weight. A source that would exceed the maximum number of epochs is
capped, and its excess is redistributed by weight until no source is over its cap. Each document is
repeated once per full epoch of its source, and seeded hash sampling fills the fractional epoch.

Planning uses a narrow table of document sizes. No step moves an entire source, or the full list of
sources, into a single task or the driver. A null source is treated like any other source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from larder.functions.expressions import safe_divide, total
from larder.llm.columns import WORD_PATTERN, document_hash, indices, text_or_empty
from larder.operators.joins import lookup_join
from larder.operators.schema import unique_column_name
from larder.operators.sequences import number_rows
from larder.sources.scratch import materialize

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2.0

# Hash prefix lengths used to bucket a source's documents in successive passes. Only one bucket
# from the last pass has to be sorted.
BAND_BITS = (8, 16)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from the repeating cycle, in code point order, null last."""
    sources = docs.select("source").distinct()
    ranked = number_rows(sources, [], [asc_nulls_last("source")], "rank")
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the per-document sampling plan that ``mix`` applies, without the texts.

    The columns are ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, and the document's number of ``copies``.
    """
    sizes = _compute_document_sizes(docs, seed)
    planned = lookup_join(
        sizes, _plan(sizes, weights, budget_share, max_epochs), ["origin"]
    )
    copies = _count_copies(col("plan"), col("lot")).alias("copies")
    return planned.select(
        "doc_id", "origin.source", "size", "plan.source_size", "plan.target", copies
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Resample whole documents to match the source weights, leaving their columns unchanged.

    ``weights`` has ``source`` and ``weight`` columns; sources with no positive weight or no words
    are dropped. The budget is ``budget_share`` times the total word count, and is not fully used if
    every source reaches ``max_epochs``. A source misses its target by at most half a document.
    Rows with the same id and text share a hash, so they count as one document in that bound.
    """
    key_col, plan_col, copy_col = (
        unique_column_name(docs, name) for name in ("_origin", "_plan", "_copy")
    )
    plans = _plan(
        _compute_document_sizes(docs, seed), weights, budget_share, max_epochs
    ).toDF(key_col, plan_col)
    planned = lookup_join(docs.withColumn(key_col, _origin()), plans, [key_col])
    repeated = planned.withColumn(
        copy_col, explode(indices(_count_copies(col(plan_col), document_hash(seed))))
    )
    return repeated.drop(key_col, plan_col, copy_col)


def _origin() -> Column:
    """Build a null-safe join key from ``source``. Nulls compare equal inside a struct."""
    return struct(col("source").alias("source"))


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    return materialize(
        docs.select(
            "doc_id", _origin().alias("origin"), document_hash(seed).alias("lot"), size
        ),
        "sizes",
    )


def _count_copies(plan: Column, doc_hash: Column) -> Column:
    return plan["epochs"] + when(doc_hash <= plan["last_lot"], 1).otherwise(0)


def _plan(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Build a ``plan`` per ``origin``: source size, target, full epochs and sampling hash cutoff."""
    if not (share >= 0 and max_epochs >= 0):
        raise ValueError("Neither the budget nor the number of epochs can be negative")
    source_sizes = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_origin().alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    limits = {
        "weight": greatest("weight", lit(0.0)),
        "cap": col("source_size") * max_epochs,
    }
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").withColumns(limits),
        "sources",
    )

    targets = (
        sources.withColumn(
            "target", least("cap", col("weight") * _solve_water_filling(sources, share))
        )
        .withColumn(
            "epochs",
            zeroifnull(floor(safe_divide("target", "source_size"))).cast("int"),
        )
        .withColumn("quota", expr("target - epochs * source_size"))
    )
    plans = targets.join(
        _find_hash_cutoffs(sizes, targets.select("origin", "quota")), "origin", "left"
    )
    plan = struct("source_size", "target", "epochs", "last_lot").alias("plan")
    return materialize(plans.select("origin", plan), "mix-plan")


def _solve_water_filling(sources: DataFrame, share: float) -> float:
    """Return the water level: the words per unit of weight allocated to each uncapped source.

    Each iteration fixes the sources that reached their cap and reallocates the remaining budget.
    """
    level = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * level
        remaining = total("source_size") * share - total(when(is_capped, col("cap")))
        next_level = sources.agg(
            safe_divide(remaining, total(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _find_hash_cutoffs(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each source's hash cutoff, where cumulative document size is closest to its ``quota``.

    The search narrows by hash prefix. Each pass finds the bucket in which the quota is reached, and
    continues within that bucket using the remaining quota.
    """

    def compute_running_totals(df: DataFrame, order_col: str) -> DataFrame:
        running_total = F.sum("size").over(
            Window.partitionBy("origin").orderBy(order_col)
        )
        totals = df.groupBy("origin", "quota", order_col).agg(
            F.sum("size").alias("size")
        )
        return totals.withColumn("before", running_total - col("size"))

    candidates = lookup_join(sizes, quotas.filter("quota > 0"), ["origin"], "inner")
    for bits in BAND_BITS:
        bucketed = candidates.withColumn("band", shiftright("lot", 64 - bits))
        cutoff_buckets = (
            compute_running_totals(bucketed, "band")
            .filter("before < quota AND quota <= before + size")
            .selectExpr("origin", "band", "quota - before AS quota")
        )
        matched = lookup_join(
            bucketed.drop("quota"), cutoff_buckets, ["origin", "band"], "inner"
        )
        candidates = materialize(
            matched.select("origin", "lot", "size", "quota"), "undecided"
        )

    sampled_hash = when(expr("before + size / 2 <= quota"), col("lot"))
    fallback_cutoff = try_subtract(F.min("lot"), lit(1))
    cutoff = coalesce(F.max(sampled_hash), fallback_cutoff).alias("last_lot")
    return compute_running_totals(candidates, "lot").groupBy("origin").agg(cutoff)
