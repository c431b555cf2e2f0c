"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is first filled with full copies of all its documents. The remainder is a
sample with a fixed word count, in which each document has its own inclusion probability. Documents
whose probability reaches one are always included. The rest are ranked by the ratio of their random
odds to their inclusion odds, with the cutoff placed where the cumulative word count is closest to
the sample size.

Only built-in Spark SQL functions are used. Texts are never shuffled for ranking, and large sources
are split into bins that are ranked in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.llm.frames import saved, unique_column_name, workspace
from shopwatch.llm.words import WORD_PATTERN

_RANK_BINS = 4096


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources, sorted by code point with nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in weight_cycle])[
        position % len(weight_cycle)
    ]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` and ``copies`` columns to `docs`.

    A total of `budget` times the corpus word count is allocated in proportion to the ``weight`` of
    each ``source`` in `weights`. Targets are capped at `max_copies` times the source size, and any
    excess is redistributed. Each source's word count is within half a document of its target.

    Inclusion probabilities are proportional to `priority`, to within 1%. The default priority is
    the bit length of the word count, which slightly favors longer documents. Null and non-positive
    priorities are clamped to a small positive value.

    A null source is treated as a regular source. Sources without a positive weight get zero copies,
    as do null and empty texts. The random draw depends only on `seed`, ``doc_id`` and ``text``, so
    results are deterministic and duplicate rows are sampled together as one larger document. Empty
    input returns no rows.
    """
    size_col = unique_column_name(docs, "words")
    plan_col = unique_column_name(docs, "plan")
    sized = docs.withColumn(size_col, _word_count())
    priority_level = _quantize_priority(
        F.floor(F.log2(size_col)) + 1 if priority is None else priority
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    with workspace() as materialize:
        doc_stats = sized.select("source", size_col, priority_level, uniform)
        doc_stats = materialize(doc_stats.toDF("source", "size", "level", "uniform"))
        quotas = materialize(_compute_quotas(doc_stats, weights, budget, max_copies))
        plans = saved(_with_cutoffs(doc_stats, quotas), "mix")
    planned = _with_plan(sized, plans, plan_col)
    source_plan = F.col(plan_col)
    is_sampled = F.coalesce(
        _pareto_rank(uniform, priority_level, source_plan) <= source_plan["cutoff"],
        F.lit(False),
    )
    copies = F.when(
        F.col(size_col) > 0, source_plan["whole"] + is_sampled.cast("int")
    ).otherwise(0)
    source_cols = {name: source_plan[name] for name in ("source_size", "target")}
    return planned.withColumns(
        {"size": F.col(size_col), **source_cols, "copies": copies}
    ).drop(size_col, plan_col)


def mix_sources(
    docs: DataFrame, weights: DataFrame, **plan_kwargs: object
) -> DataFrame:
    """Repeat each row of `docs` by its ``copies`` from `plan_mix`, keeping the original columns."""
    row_col = unique_column_name(docs, "original")
    planned = plan_mix(docs.withColumn(row_col, F.struct("*")), weights, **plan_kwargs)
    return planned.select(F.inline(F.array_repeat(row_col, F.col("copies"))))


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _quantize_priority(priority: Column) -> Column:
    """Round `priority` to a fine logarithmic scale to limit the distinct values per source."""
    clamped = F.least(F.greatest(priority.cast("double"), F.lit(1e-9)), F.lit(1e9))
    return F.pow(2, F.round(F.log2(clamped) * 64) / 64)


def _with_plan(df: DataFrame, plans: DataFrame, struct_col: str) -> DataFrame:
    """Left-join `plans` on ``source``, adding the matching row as the struct column `struct_col`.

    Spark broadcasts `plans` if it is small, and otherwise splits the join for skewed sources.
    """
    plan_structs = plans.select(F.struct("*").alias(struct_col))
    return df.join(
        plan_structs, F.col("source").eqNullSafe(F.col(struct_col)["source"]), "left"
    )


def _with_water_level(df: DataFrame, *within: str) -> DataFrame:
    """Add ``water``, the water-filling level where ``min(room, water * weight)`` sums to ``amount``.

    Rows saturate in order of capacity (``room``) per unit of weight. Treating any number of them as
    saturated gives a lower bound on the level, and the correct number gives the exact level, so the
    result is the maximum of these bounds.
    """
    group_window = Window.partitionBy(*within)
    unsaturated_window = group_window.orderBy(F.try_divide("room", "weight").desc())
    saturated_capacity = F.sum("room").over(group_window) - F.sum("room").over(
        unsaturated_window
    )
    level = F.try_divide(
        F.col("amount") - saturated_capacity, F.sum("weight").over(unsaturated_window)
    )
    max_level = F.coalesce(F.max("water").over(group_window), F.lit(0.0))
    return df.withColumn("water", level).withColumn("water", max_level)


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, ``whole`` copies, ``remainder`` and ``per_level``.

    ``per_level`` is the inclusion probability per unit of priority.
    """
    source_size = F.col("source_size")
    weight = F.greatest("given.weight", F.lit(0.0))
    levels = doc_stats.groupBy("source", "level").agg(F.sum("size").alias("room"))
    sources = levels.groupBy("source").agg(F.sum("room").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = _with_plan(sources, source_weights, "given").withColumns(
        {
            "weight": weight,
            "room": F.when(weight > 0, source_size * max_copies).otherwise(0),
            "amount": F.sum(source_size).over(Window.partitionBy()) * float(budget),
        }
    )
    target = F.least(F.col("room").cast("double"), F.col("water") * F.col("weight"))
    full_copies = F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0)).cast(
        "int"
    )
    targets = _with_water_level(sources).select(
        "source",
        source_size,
        target.alias("target"),
        full_copies.alias("whole"),
        (target - full_copies * source_size).alias("remainder"),
    )
    levels = _with_plan(levels, targets, "plan").withColumns(
        {"weight": F.col("room") * F.col("level"), "amount": F.col("plan.remainder")}
    )
    per_level = F.col("water").alias("per_level")
    return _with_water_level(levels, "source").select("plan.*", per_level).distinct()


def _pareto_rank(uniform: Column, priority_level: Column, plan: Column) -> Column:
    """Return the rank q / (1 + q), where q is the ratio of random odds to inclusion odds.

    The rank is zero when the inclusion probability is one.
    """
    inclusion_prob = F.least(priority_level * plan["per_level"], F.lit(1.0))
    numerator = uniform * (1 - inclusion_prob)
    return numerator / (numerator + (1 - uniform) * inclusion_prob)


def _with_cutoffs(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add each source's rank ``cutoff``.

    This is the highest rank whose midpoint in the cumulative word count is within the remainder.
    """
    rank = _pareto_rank(F.col("uniform"), F.col("level"), F.col("plan"))
    ranked = _with_plan(doc_stats.filter("size > 0"), quotas, "plan").select(
        F.struct("source", F.floor(rank * _RANK_BINS).alias("number")).alias("bin"),
        rank.alias("rank"),
        "size",
        "plan.remainder",
    )
    size, capacity = F.col("size"), F.col("room")
    bins = ranked.groupBy("bin", "remainder").agg(F.sum(size).alias("size"))
    preceding_size = (
        F.sum(size).over(Window.partitionBy("bin.source").orderBy("bin.number")) - size
    )
    bins = bins.withColumn("room", F.col("remainder") - preceding_size)
    # Earlier bins are included in full, so only the bin containing the cutoff needs sorting.
    cutoff_bins = bins.filter((capacity > 0) & (capacity <= size)).select("bin", "room")
    rank_sizes = (
        ranked.join(cutoff_bins, "bin")
        .groupBy("bin", capacity, "rank")
        .agg(F.sum(size).alias("size"))
    )
    midpoint = F.sum(size).over(Window.partitionBy("bin").orderBy("rank")) - size / 2
    below_bin_start = F.col("bin.number") / _RANK_BINS - 2.0**-53
    cutoff = F.when(midpoint <= capacity, F.col("rank")).otherwise(below_bin_start)
    cutoffs = rank_sizes.select("bin.source", cutoff.alias("cutoff"))
    cutoffs = cutoffs.groupBy("source").agg(F.max("cutoff").alias("cutoff"))
    return _with_plan(quotas, cutoffs, "found").select(*quotas.columns, "found.cutoff")
