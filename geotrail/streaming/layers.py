"""Streaming jobs that populate the operational and located layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.geo import millimetres
from geotrail.functions.times import assume_utc
from geotrail.operators.cities import Cities
from geotrail.operators.events import get_geotagged_messages
from geotrail.operators.located import MESSAGE_KEY, to_layer_schema
from geotrail.operators.ranking import first_per_key
from geotrail.periods import collect_distinct_dates
from geotrail.plans.feed import write_new_lines, read_stored_lines
from geotrail.sources import schemas
from geotrail.sources.layers import located_files, located_layer
from geotrail.sources.scratch import checkpoint
from geotrail.streaming.job import StreamJob

_CLOSEST_FIRST = ["distance_mm", "city_id"]


class FeedToEvents(StreamJob):
    """Ingest each line of the JSON feed exactly once into the operational layer or the quarantine table."""

    source_schema = schemas.FEED_LINES

    def __init__(
        self, spark: SparkSession, root: str, events_path: str, quarantine_path: str
    ):
        super().__init__(spark, root)
        self._paths = (events_path, quarantine_path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_new_lines(batch, *self._paths)

    def result(self) -> DataFrame:
        return (
            read_stored_lines(self.spark, *self._paths)
            .groupBy("status", "date", "event_type")
            .agg(
                F.count("*").alias("line_count"),
                assume_utc(F.max("received_at")).alias("last_received_at"),
            )
        )


class LocateMessages(StreamJob):
    """Assign incoming messages to their nearest city and upsert them into the located layer for the marts.

    New messages are appended to their date partition. A partition is rewritten only when a duplicate of a stored
    message is closer to its city, with ties broken by smallest city id.
    """

    def __init__(
        self, spark: SparkSession, root: str, cities_path: str, located_path: str
    ):
        super().__init__(spark, root)
        self._cities = Cities.read(spark, cities_path)
        self._layer = located_files(spark, located_path)

    def transform(self, stream: DataFrame) -> DataFrame:
        located = self._cities.place(get_geotagged_messages(stream))
        return located.withColumn(
            "distance_mm", millimetres(F.col("distance_km"))
        ).select(*MESSAGE_KEY, *_CLOSEST_FIRST)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(first_per_key(batch, MESSAGE_KEY, _CLOSEST_FIRST))
        dates = collect_distinct_dates(incoming)
        # Wrap the join key in a struct so that null timestamps compare as equal.
        join_key = F.struct(*MESSAGE_KEY).alias("key")
        sort_key = F.struct(*_CLOSEST_FIRST)
        existing = self._layer.read_so_far(dates).select(
            join_key, sort_key.alias("to_beat")
        )
        joined = incoming.select("*", join_key).join(existing, "key", "left")
        upserts = checkpoint(
            joined.where(F.isnull("to_beat") | (sort_key < F.col("to_beat")))
        )

        rewrite_dates = collect_distinct_dates(
            upserts.where(F.col("to_beat").isNotNull())
        )
        needs_rewrite = F.col("date").isin(rewrite_dates)
        upserts = upserts.select(incoming.columns)
        if rewrite_dates:
            combined = (
                self._layer.read_so_far(rewrite_dates)
                .select(incoming.columns)
                .union(upserts.where(needs_rewrite))
            )
            self._layer.rewrite(
                to_layer_schema(
                    first_per_key(combined, MESSAGE_KEY, _CLOSEST_FIRST), self._cities
                ),
                rewrite_dates,
            )
        append_dates = [date for date in dates if date not in rewrite_dates]
        self._layer.append(
            to_layer_schema(upserts.where(~needs_rewrite), self._cities), append_dates
        )
        self._layer.finish_opened(dates)

    def result(self) -> DataFrame:
        return located_layer(self.spark, self._layer.folder.path).read()
