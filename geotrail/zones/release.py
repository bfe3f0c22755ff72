"""Anonymize message locations for external release by generalizing location and date until groups are k-anonymous."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.operators.events import get_geotagged_messages
from geotrail.operators.skew import salted_join
from geotrail.sources import schemas
from geotrail.sources.files import read_table
from geotrail.sources.scratch import stage

# Generalization levels as (cells per degree, date grain), from fine to coarse. Each resolution divides the first.
LEVELS = ((128, "day"), (16, "day"), (16, "week"), (1, "month"))

_GROUP_KEYS = ["period_start", "cell_y", "cell_x"]


def release_locations(
    spark: SparkSession,
    events_path: str,
    release_path: str,
    withheld_path: str,
    min_users: int = 5,
) -> None:
    """Write message counts per grid cell and period, only for groups with at least ``min_users`` distinct senders.

    Messages in smaller groups are regrouped at the next level in ``LEVELS``, so each is released at most once. Any
    remaining after the last level are suppressed, and their count is written separately to ``withheld_path``.
    """
    max_resolution = LEVELS[0][0]
    messages_df = get_geotagged_messages(read_table(spark, events_path, schemas.EVENTS))
    deduplicated_df = messages_df.select(
        "user_id", "date", "message_ts", "lat", "lon"
    ).distinct()
    cell_cols = [
        F.floor(F.col("lat") * max_resolution).alias("y"),
        F.floor(F.col("lon") * max_resolution).alias("x"),
    ]
    remaining_df = stage(deduplicated_df.groupBy("user_id", "date", *cell_cols).count())
    released_dfs = []
    for cells_per_degree, grain in LEVELS:
        key_cols = {
            f"cell_{axis}": F.floor(
                F.col(axis) * cells_per_degree / max_resolution
            ).cast("int")
            for axis in "yx"
        }
        key_cols["period_start"] = (
            F.col("date") if grain == "day" else F.trunc("date", grain)
        )
        generalized_df = remaining_df.withColumns(key_cols)
        agg_exprs = [
            F.sum("count").alias("message_count"),
            F.count_distinct("user_id").alias("user_count"),
        ]
        eligible_df = stage(
            generalized_df.groupBy(_GROUP_KEYS)
            .agg(*agg_exprs)
            .where(F.col("user_count") >= min_users)
        )
        level_cols = [
            F.lit(cells_per_degree).alias("cells_per_degree"),
            F.lit(grain).alias("grain"),
        ]
        released_dfs.append(eligible_df.select(*level_cols, "*"))
        joined_df = salted_join(
            generalized_df,
            eligible_df.select(*_GROUP_KEYS, "user_count"),
            _GROUP_KEYS,
            "left",
        )
        remaining_df = stage(
            joined_df.where(F.isnull("user_count")).select(remaining_df.columns)
        )
    reduce(DataFrame.union, released_dfs).write.mode("overwrite").parquet(release_path)
    withheld_df = remaining_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("withheld_messages")
    )
    withheld_df.write.mode("overwrite").parquet(withheld_path)
