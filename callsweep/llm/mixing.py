"""Mix sources to target weights by capped water-filling, using only built-in Spark functions.

The budget is allocated to sources in proportion to their weights, capped at ``max_epochs`` per
source. Any allocation above a cap is redistributed to the other sources. A source allocated 1.4
epochs contributes every document once, plus a seeded sample of 40% of its size.

The result is a plan with one row per source that determines each document's number of copies.
Applying it is a scan: the texts are never sorted, and are not shuffled if the plan is small.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from callsweep.llm.ordering import Ranges, with_row_number
from callsweep.operators.frames import get_shuffle_partitions
from callsweep.operators.joins import join_lookup
from callsweep.sinks.workspace import Workspace

_DRAW_BITS = 53


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    num_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return greatest(num_words, lit(0)).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    spark = docs.sparkSession
    sources = Workspace(spark, "sources").keep(
        docs.select(col("source").isNull().alias("unnamed"), "source").distinct()
    )
    ranges = Ranges.of(sources, sources.columns, get_shuffle_partitions(docs))
    bucketed = sources.withColumns({"everything": lit(0), "range": ranges.number()})
    ranked = with_row_number(bucketed, "everything", "range", sources.columns, "rank")
    weight = lit(list(weights))[(col("rank") % len(weights)).cast("int")]
    return ranked.select("source", weight.cast("double").alias("weight"))


def solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the allocation per unit of ``weight`` that fills the budget, subject to each ``cap``.

    Each iteration caps the sources that overflow and redistributes their excess, until no more
    sources are capped. If the caps sum to less than the budget, every source ends up capped.
    """
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = col("cap") <= level * col("weight")
        num_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return level
        level = max(level, (budget - capped_size) / uncapped_weight)
        prev_num_capped = num_capped


@dataclass(frozen=True)
class Mix:
    """A sampling plan that determines the number of copies of each document in a corpus."""

    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        weights: DataFrame,
        *,
        budget_share: float = 1.0,
        max_epochs: float = 2.0,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix with a budget of ``budget_share`` times the total corpus size.

        ``sizes`` has ``doc_id``, ``source`` and ``size`` columns. It is read three times, so it
        should be materialized. ``weights`` has ``source`` and ``weight`` columns. Null is a valid
        source. Missing, null or negative weights and sizes count as 0, and a source with several
        weights uses the maximum. A source with zero weight or size contributes nothing.

        Documents are never split, so a source may miss its target by up to half a document. Rows
        with the same ``doc_id``, including null, are sampled together. The plan is deterministic
        for the same rows and seed.
        """
        spark = sizes.sparkSession
        draws = sizes.select(
            _null_safe_source_key(),
            _seeded_draw(seed),
            greatest("size", lit(0)).alias("size"),
        )
        totals = draws.groupBy("key").agg(
            F.sum("size").alias("source_size"),
            ceil(sqrt(count("*")) / 8).alias("buckets"),
        )
        max_weights = weights.groupBy(_null_safe_source_key()).agg(
            F.max("weight").cast("double").alias("weight")
        )
        constraints = {
            "weight": greatest("weight", lit(0.0)),
            "cap": col("source_size") * float(max_epochs),
        }
        with Workspace(spark, "mix-sources") as workspace:
            sources = workspace.keep(
                totals.join(max_weights, "key", "left").withColumns(constraints)
            )
            corpus_size = sources.agg(F.sum("source_size")).first()[0] or 0
            target = least(
                "cap",
                solve_water_filling(sources, budget_share * corpus_size)
                * col("weight"),
            )
            epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
            targets = sources.withColumns(
                {
                    "target": target,
                    "epochs": epochs,
                    "due": target - epochs * col("source_size"),
                }
            )
            plan_df = targets.join(
                _find_partial_epoch_cutoffs(draws, targets, workspace), "key", "left"
            ).select("key", "source_size", "target", "epochs", "stop", "filler")
            return cls(Workspace(spark, "mix").keep(plan_df), seed)

    def copies(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` as a ``doc`` struct with its number of ``copies``.

        Also includes ``source_size`` and ``target``. Sources missing from the plan get 0 copies.
        """
        keyed = docs.select(
            struct(docs["*"]).alias("doc"),
            _null_safe_source_key(),
            _seeded_draw(self.seed),
        )
        in_partial_epoch = (col("draw") < col("stop")) | (col("draw") == col("filler"))
        copies = coalesce("epochs", lit(0)) + when(in_partial_epoch, 1).otherwise(0)
        return join_lookup(keyed, self.sources, ["key"], "left").select(
            "doc", copies.cast("int").alias("copies"), "source_size", "target"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of ``docs`` emitted unchanged once per copy."""
        repeats = explode(array_repeat(lit(0), "copies"))
        return self.copies(docs).select("doc", repeats).select("doc.*")


def _find_partial_epoch_cutoffs(
    draws: DataFrame, targets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Find the cutoff of each source's partial epoch, with documents ordered by ``draw``.

    Documents before ``stop`` fit within the remaining budget, ``due``. ``filler`` is the draw of
    the later document that most reduces the remaining error, if any does. Bucket totals locate the
    cutoff first, so a window partition holds roughly the square root of a source's document count.
    """
    partial_epochs = targets.filter(col("due") > 0).select("key", "buckets", "due")
    bucket = floor(col("draw") / (1 << _DRAW_BITS) * col("buckets"))
    bucket_totals = (
        join_lookup(draws, partial_epochs, ["key"])
        .groupBy("key", "buckets", "due", bucket.alias("bucket"))
        .agg(F.sum("size").alias("size"))
    )
    cutoff_buckets = workspace.keep(
        _with_remaining_budget(bucket_totals, "bucket")
        .filter(_crosses_budget())
        .drop("size")
    )
    draw_totals = (
        join_lookup(draws, cutoff_buckets, ["key"])
        .filter(bucket == col("bucket"))
        .groupBy("key", "due", "draw")
        .agg(F.sum("size").alias("size"))
    )
    gap = F.max(when(_crosses_budget(), col("due"))).over(Window.partitionBy("key"))
    abs_error = F.abs(col("size") - col("gap"))
    best_fit = F.min(when(abs_error < col("gap"), struct(abs_error, "draw")))
    return (
        _with_remaining_budget(draw_totals, "draw")
        .withColumn("gap", gap)
        .filter(col("due") < col("size"))
        .groupBy("key")
        .agg(F.min("draw").alias("stop"), best_fit["draw"].alias("filler"))
    )


def _with_remaining_budget(sizes: DataFrame, order_col: str) -> DataFrame:
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy(order_col)
    ) - col("size")
    return sizes.withColumn("due", col("due") - preceding_size)


def _crosses_budget() -> Column:
    return (col("due") >= 0) & (col("due") < col("size"))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _seeded_draw(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _DRAW_BITS).alias(
        "draw"
    )
