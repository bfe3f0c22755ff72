"""Weighted mixing of data sources, with a cap on the number of epochs per source.

Target sizes are computed by capped water-filling. A source with a target of 1.4 times its size contributes every
document once, plus a seeded random sample totalling 40% of its size. Only sizes are shuffled, never texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.llm.corpus import nest_input_columns, unnest_input_columns
from geotrail.llm.ordering import numbered
from geotrail.llm.staging import join_lookup_table, stage_to_storage, temporarily_stored

# Sizes are summed over 2**14 sampling hash ranges per source, so only the range containing the cutoff is sorted.
_RANGE_SHIFT = 50


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources_df = numbered(
        docs_df.select("source").distinct(), F.asc_nulls_last("source"), "place"
    )
    weight_index = (F.col("place") % len(weights)).cast("int")
    return sources_df.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the number of ``copies`` of each row in the mix.

    Allocates ``budget`` times the corpus size across sources according to ``weights_df`` (``source, weight``). Each
    target is capped at ``max_epochs`` times the source's size; the excess is redistributed among any sources still
    below their cap. A source's sampled size is within half a document of its target. The result is deterministic
    for a given seed, regardless of input partitioning.

    Null is a valid source. A source without a positive weight gets no copies, and duplicate weight rows are summed.
    A null size counts as 0, and a source of size 0 gets no copies. Duplicate rows are each counted and get the same
    number of copies.
    """
    size = F.coalesce(size.cast("bigint"), F.lit(0))
    sampling_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), size)
    )
    nested_df = nest_input_columns(
        docs_df, _source_key(), sampling_hash.alias("draw"), size.alias("size")
    )
    with temporarily_stored(nested_df.drop("row")) as draws_df:
        bucketed_df = draws_df.withColumn("range", F.shiftright("draw", _RANGE_SHIFT))
        range_sizes_df = stage_to_storage(
            bucketed_df.groupBy("key", "range").agg(F.sum("size").alias("size"))
        )
        source_sizes_df = range_sizes_df.groupBy("key").agg(
            F.sum("size").alias("source_size")
        )
        targets_df = _water_fill(source_sizes_df, weights_df, budget, max_epochs)
        sampling_plan_df = stage_to_storage(
            targets_df.join(
                _find_sampling_cutoffs(bucketed_df, range_sizes_df, targets_df),
                "key",
                "left",
            )
        )
    copies = F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(
        0
    )
    results = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unnest_input_columns(
        join_lookup_table(nested_df, sampling_plan_df, ["key"]),
        results | {"copies": copies.cast("int")},
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times."""
    return unnest_input_columns(
        nest_input_columns(
            mixed_df, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")
        )
    )


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _water_fill(
    source_sizes_df: DataFrame, weights_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` size and split it into full ``epochs`` and a ``remainder``."""
    positive_weights_df = weights_df.where(
        F.nanvl(F.col("weight").cast("double"), F.lit(0.0)) > 0
    )
    source_weights_df = positive_weights_df.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = stage_to_storage(
        source_sizes_df.join(source_weights_df, "key", "left").fillna(0.0, ["weight"])
    )
    source_size = F.col("source_size")
    weight = F.col("weight")
    cap = source_size * float(max_epochs)

    # The water level is the size allocated per unit of weight. Capping sources can only raise it.
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= level * weight
        capped_count, total_size, capped_size, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(source_size),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        level = max(level, (budget * total_size - (capped_size or 0)) / uncapped_weight)
        prev_capped_count = capped_count

    target = F.least(cap, level * weight)
    epochs = F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0))
    return sources_df.withColumns(
        {"target": target, "epochs": epochs, "remainder": target - epochs * source_size}
    )


def _find_sampling_cutoffs(
    draws_df: DataFrame, range_sizes_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Return ``key, last_draw``: the inclusive hash cutoff whose sample size is closest to the source's remainder."""
    cutoff_ranges_df = _find_cutoff_rows(
        range_sizes_df.join(targets_df.select("key", "remainder"), "key"), "range"
    ).drop("size")
    candidates_df = join_lookup_table(
        draws_df, stage_to_storage(cutoff_ranges_df), ["key", "range"], "inner"
    )
    cutoffs_df = _find_cutoff_rows(
        candidates_df.groupBy("key", "remainder", "draw").agg(
            F.sum("size").alias("size")
        ),
        "draw",
    )
    cutoff_adjustment = F.when(2 * F.col("remainder") < F.col("size"), 1).otherwise(0)
    return cutoffs_df.select(
        "key", F.try_subtract("draw", cutoff_adjustment).alias("last_draw")
    )


def _find_cutoff_rows(df: DataFrame, order_column: str) -> DataFrame:
    """Return the row of each source where the cumulative size reaches ``remainder``.

    The returned ``remainder`` is reduced by the total size of the preceding rows.
    """
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy(order_column)
    ) - F.col("size")
    remainders_df = df.withColumn("remainder", F.col("remainder") - preceding_size)
    return remainders_df.where(
        (F.col("remainder") > 0) & (F.col("remainder") <= F.col("size"))
    )
