"""The city dimension and nearest-city lookup."""

from itertools import batched, pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.geo import (
    AXES,
    centre_point,
    distance_km,
    millimetres,
    position_point,
    squared_chord,
)
from geotrail.functions.times import is_valid_time_zone
from geotrail.operators.columns import with_column_evaluated_once
from geotrail.operators.nearest import with_nearest_site
from geotrail.operators.site_search import TIE_TOLERANCE
from geotrail.settings import MAX_INLINE_CITIES
from geotrail.sources import schemas
from geotrail.sources.files import read_table

# A generated method that scores many more centres than this is too large for the JVM to compile.
_CENTRES_PER_METHOD = 24

# Per-index score bias used to detect ties. Cosines that differ by about this much are not tied.
_TILT = 10 * TIE_TOLERANCE


class CentreIndex:
    """Nearest-centre lookup over a table of ``city_id, centre``.

    A small table is collected once and inlined as a single expression, so lookups need neither a join
    nor a shuffle. Larger tables are searched with ``with_nearest_site``.
    """

    def __init__(self, centres_df: DataFrame):
        inline_limit = MAX_INLINE_CITIES.of(centres_df.sparkSession)
        head = centres_df.limit(inline_limit + 1).toArrow()
        self.table, self._rows = centres_df, None
        if 0 < head.num_rows <= inline_limit:
            self.table = centres_df.sparkSession.createDataFrame(
                head.sort_by("city_id"), centres_df.schema
            )
            self._rows = self.table.select("city_id", "centre").collect()

    def place(self, df: DataFrame) -> DataFrame:
        """Add the ``city_id`` nearest to each row's ``lat, lon`` and its ``distance_km``.

        Ties within ``site_search.TIE_TOLERANCE`` go to the smallest id. A third column, ``closeness``,
        is a sort key that orders by distance, then id; decode it with ``city_of`` and ``millimetres_of``.
        All three columns are null when ``lat`` is null.
        """
        return self._place_inline(df) if self._rows else self._place_by_search(df)

    def city_of(self, closeness: Column) -> Column:
        """Decode the ``city_id`` from a ``closeness`` value."""
        if not self._rows:
            return closeness["city_id"]
        city_ids = F.expr(
            "array(" + ", ".join(f"{row.city_id}L" for row in self._rows) + ")"
        )
        return F.get(city_ids, (closeness % len(self._rows)).cast("int"))

    def millimetres_of(self, closeness: Column) -> Column:
        """Decode the distance in millimetres from a ``closeness`` value."""
        return (
            F.call_function("div", closeness, F.lit(len(self._rows)))
            if self._rows
            else closeness["millimetres"]
        )

    def attach(
        self, df: DataFrame, *columns: Column | str, on: str = "city_id"
    ) -> DataFrame:
        """Left join the given city columns onto ``df``, using the city id column ``on`` as the join key."""
        lookup_df = self.table.select(F.col("city_id").alias(on), *columns)
        return df.join(F.broadcast(lookup_df) if self._rows else lookup_df, on, "left")

    def _place_inline(self, df: DataFrame) -> DataFrame:
        centres = [row.centre for row in self._rows]
        centre_array = F.expr("array(" + ", ".join(map(_point_sql, centres)) + ")")
        axis_cols = {
            f"_{axis}": F.coalesce(position_point()[axis], F.lit(0.0)) for axis in AXES
        }
        point = F.struct(*(F.col(f"_{axis}").alias(axis) for axis in AXES))
        indexed_df = _with_unambiguous_nearest(df.withColumns(axis_cols), centres)
        index = F.coalesce(
            "_index",
            F.when(
                F.col("lat").isNotNull(), _nearest_centre_index(centre_array, point)
            ),
        )
        return (
            with_column_evaluated_once(indexed_df, "_index", index)
            .withColumn("_centre", F.get(centre_array, "_index"))
            .withColumn(
                "distance_km",
                F.when(F.col("lat").isNotNull(), distance_km(point, F.col("_centre"))),
            )
            # Encode as a single number rather than a struct so ``min(closeness)`` stays a hash aggregation.
            .withColumn(
                "closeness",
                millimetres(F.col("distance_km")) * len(centres) + F.col("_index"),
            )
            .withColumn(
                "city_id",
                F.when(F.col("lat").isNotNull(), self.city_of(F.col("_index"))),
            )
            .drop("_index", "_centre", *axis_cols)
        )

    def _place_by_search(self, df: DataFrame) -> DataFrame:
        sites_df = self.table.select(
            F.col("city_id").alias("site"), F.col("centre").alias("point")
        )
        return (
            with_nearest_site(df.where(F.col("lat").isNotNull()), sites_df)
            .withColumnRenamed("site", "city_id")
            .withColumn(
                "closeness",
                F.struct(
                    millimetres(F.col("distance_km")).alias("millimetres"), "city_id"
                ),
            )
            .unionByName(df.where(F.col("lat").isNull()), allowMissingColumns=True)
        )


class Cities(CentreIndex):
    """The validated city dimension, with each city's ``centre`` as a point."""

    def __init__(self, dimension_df: DataFrame):
        super().__init__(dimension_df.withColumn("centre", centre_point()))
        _validate_city_dimension(self.table)
        if duplicate := self._repeated_city():
            raise ValueError(f"city {duplicate.city_id} is listed more than once")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load the dimension. Raises ``ValueError`` if a city fails validation."""
        return cls(read_table(spark, path, schemas.CITIES))

    def _repeated_city(self) -> Row | None:
        if self._rows:
            return next(
                (
                    row
                    for row, next_row in pairwise(self._rows)
                    if row.city_id == next_row.city_id
                ),
                None,
            )
        return self.table.groupBy("city_id").count().where(F.col("count") > 1).first()


def _validate_city_dimension(dimension_df: DataFrame) -> None:
    in_range = (F.abs(F.degrees("rad_latitude")) <= 90.000001) & (
        F.abs(F.degrees("rad_longitude")) <= 180.000001
    )
    error_message = (
        F.when(
            F.col("city_id").isNull() | F.col("city_name").isNull(),
            "lacks an id or a name",
        )
        .when(
            ~is_valid_time_zone(F.col("timezone")),
            F.format_string("has the unknown time zone '%s'", "timezone"),
        )
        .when(~in_range.eqNullSafe(True), "has no centre on the sphere")
    )
    invalid_row = (
        dimension_df.select("city_id", error_message.alias("fault"))
        .where(F.col("fault").isNotNull())
        .first()
    )
    if invalid_row:
        raise ValueError(f"city {invalid_row.city_id} {invalid_row.fault}")


def _with_unambiguous_nearest(df: DataFrame, centres: list[Row]) -> DataFrame:
    """Add the ``_index`` of the centre with the highest cosine similarity, or null if there may be a tie.

    Adding ``index * _TILT`` to each cosine raises the maximum by the argmax, in units of ``_TILT``; subtracting it
    lowers the maximum equally. In a near tie another centre wins in one of the two cases, so the rise exceeds the fall.
    """
    # Skip duplicate centres, since ties always go to the first occurrence.
    cosines = {
        i: _cosine_sql(centre)
        for i, centre in enumerate(centres)
        if centres.index(centre) == i
    }

    def get_max_score(bias: float) -> Column:
        scores = [f"{cosine} + {i * bias!r}D" for i, cosine in cosines.items()]
        batch_maxima = [
            f"greatest(-2D, {', '.join(batch)})"
            for batch in batched(scores, _CENTRES_PER_METHOD)
        ]
        # Reference each batch twice so that subexpression elimination generates it once, as a separate method.
        return F.expr(f"greatest({', '.join(batch_maxima * 2)})")

    baseline, biased_up, biased_down = map(get_max_score, (0.0, _TILT, -_TILT))
    scored_df = df.withColumns(
        {
            "_rise": (biased_up - baseline) / _TILT,
            "_fall": (baseline - biased_down) / _TILT,
        }
    )
    index = F.when(
        F.col("_rise") - F.col("_fall") < 0.25, (F.col("_rise") + 0.5).cast("int")
    )
    return with_column_evaluated_once(scored_df, "_index", index).drop("_rise", "_fall")


def _nearest_centre_index(centres: Column, point: Column) -> Column:
    """Return the index of the first centre within ``TIE_TOLERANCE`` of the shortest chord, as in ``site_search``."""

    def find_first_nearest(squared_chords: Column) -> Column:
        tie_threshold = F.pow(F.sqrt(F.array_min(squared_chords)) + TIE_TOLERANCE, 2)
        return (
            F.array_position(
                F.transform(squared_chords, lambda x: x <= tie_threshold), True
            ).cast("int")
            - 1
        )

    return F.transform(
        F.array(F.transform(centres, lambda centre: squared_chord(point, centre))),
        find_first_nearest,
    )[0]


def _cosine_sql(centre: Row) -> str:
    return " + ".join(f"_{axis} * {centre[axis]!r}D" for axis in AXES)


def _point_sql(centre: Row) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{axis}', {centre[axis]!r}D" for axis in AXES)
        + ")"
    )
