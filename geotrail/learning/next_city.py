"""Predict a user's next destination when they leave a city.

The model scores each destination at four levels: the user's moves from the origin city, the user's
active days in each city, all users' moves from the origin city, and all users' arrivals. Each level is
a relative frequency with shrinkage for small samples, and the final score is their weighted sum.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.operators.cities import Cities
from geotrail.operators.located import detect_moves
from geotrail.operators.ranking import first_per_key
from geotrail.operators.skew import salted_join
from geotrail.sources.files import read_table
from geotrail.sources.scratch import checkpoint, stage

_DEPARTURE_KEY = ["user_id", "from_city_id"]

# Maps each level to the departure columns it is conditioned on, and its weight.
_LEVELS = {
    "own_moves": (_DEPARTURE_KEY, 1.0),
    "own_days": (["user_id"], 1.0),
    "all_moves": (["from_city_id"], 0.25),
    "all_arrivals": ([], 0.01),
}
_SHRINKAGE = 2


def fit_next_city_model(
    located_history: DataFrame, cities: Cities, model_path: str
) -> None:
    """Compute and save each level's destination scores from historical located messages."""
    move_counts = checkpoint(
        detect_moves(located_history).groupBy(*_DEPARTURE_KEY, "to_city_id").count()
    )
    destination = F.col("city_id").alias("to_city_id")
    unit_count = F.lit(1).alias("count")
    user_city_days = located_history.select(
        "user_id", destination, "date", unit_count
    ).distinct()
    all_destinations = cities.table.select(destination, unit_count)
    observations = {
        "own_moves": move_counts,
        "own_days": user_city_days,
        "all_moves": move_counts.withColumn("count", F.lit(1)),
        "all_arrivals": all_destinations.union(
            move_counts.select("to_city_id", F.lit(1))
        ),
    }
    for level, (key_columns, weight) in _LEVELS.items():
        counts = (
            observations[level]
            .groupBy(*key_columns, "to_city_id")
            .agg(F.sum("count").alias("count"))
        )
        if key_columns:
            total = F.sum("count").over(Window.partitionBy(*key_columns))
        else:
            # The global fallback needs only the top two cities, since at least one differs from the origin.
            counts = counts.orderBy(F.desc("count"), "to_city_id").limit(2)
            total = F.col("count")
        score = (weight * F.col("count") / (total + _SHRINKAGE)).alias("evidence")
        counts.select(*key_columns, "to_city_id", score).write.mode(
            "overwrite"
        ).parquet(f"{model_path}/{level}")


def with_predicted_city(departures: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_city_id`` to rows with ``user_id, from_city_id``. The origin city is never predicted."""
    spark = departures.sparkSession
    distinct_departures = checkpoint(departures.select(_DEPARTURE_KEY).distinct())
    candidate_dfs = []
    for level, (key_columns, _) in _LEVELS.items():
        schema = (
            ", ".join(f"{name} bigint" for name in (*key_columns, "to_city_id"))
            + ", evidence double"
        )
        level_scores = read_table(spark, f"{model_path}/{level}", schema)
        if key_columns:
            candidate_dfs.append(distinct_departures.join(level_scores, key_columns))
        else:
            for city_id, score in level_scores.take(2):
                candidate_dfs.append(
                    distinct_departures.withColumns(
                        {"to_city_id": F.lit(city_id), "evidence": F.lit(score)}
                    )
                )
    total_scores = (
        reduce(DataFrame.unionByName, candidate_dfs)
        .where(F.col("to_city_id") != F.col("from_city_id"))
        .groupBy(*_DEPARTURE_KEY, F.col("to_city_id").alias("predicted_city_id"))
        .agg(F.round(F.sum("evidence"), 12).alias("evidence"))
    )
    predictions = first_per_key(
        total_scores, _DEPARTURE_KEY, [F.desc("evidence"), "predicted_city_id"]
    ).drop("evidence")
    return salted_join(departures, stage(predictions), _DEPARTURE_KEY, "left").select(
        *departures.columns, "predicted_city_id"
    )
