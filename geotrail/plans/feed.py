"""Parse the JSON feed into events and write each line exactly once.

Feed rows are never a substitute for a day's raw load, which overwrites the whole day, including any feed rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.times import parse_day
from geotrail.operators.columns import with_column_evaluated_once
from geotrail.sources import schemas
from geotrail.sources.files import read_table
from geotrail.sources.layers import event_layer
from geotrail.sources.period_table import PeriodTable
from geotrail.sources.scratch import checkpoint

OK = "ok"

# Stored events reference their source line for lineage. Readers using the event schema do not see these columns.
_FEED_EVENTS_SCHEMA = f"{schemas.EVENTS}, line_id bigint, received_at timestamp_ntz"
_QUARANTINE_SCHEMA = f"{schemas.FEED_LINES}, status string, received_date date"
_EVENT_COLUMNS = ["date", "event_type", "lat", "lon", "event"]

# A string field accepts any JSON value, so every JSON object parses with the minimal schema.
_MINIMAL_JSON_SCHEMA = "struct<date: string>"
_EVENT_JSON_SCHEMA = f"struct<date: string, event_type: string, lat: double, lon: double, event: {schemas.EVENT_STRUCT}>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, for 'ok' lines, the parsed event columns.

    The status is the first that applies: 'empty', 'malformed' (not a single JSON object), 'bad_type' (a type
    mismatch with the event schema), 'bad_key' (no valid date or no event type), otherwise 'ok'. Only lines
    that do not match the event schema are parsed a second time, to classify the failure.
    """
    matches_schema = _is_single_object(F.col("_typed"))
    is_object = _is_single_object(_parse_with_sentinel(_MINIMAL_JSON_SCHEMA))
    event = F.get("_typed.objects", 0)
    fields = {name: event[name] for name in _EVENT_COLUMNS} | {
        "date": parse_day(event["date"])
    }
    status = (
        F.when(F.col("payload").isNull() | (F.trim("payload") == ""), "empty")
        .when(~matches_schema, F.when(is_object, "bad_type").otherwise("malformed"))
        .when(
            fields["date"].isNull()
            | (F.coalesce(fields["event_type"], F.lit("")) == ""),
            "bad_key",
        )
        .otherwise(OK)
    )
    return (
        with_column_evaluated_once(
            lines, "_typed", _parse_with_sentinel(_EVENT_JSON_SCHEMA)
        )
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == OK, value)
                for name, value in fields.items()
            }
        )
        .drop("_typed")
    )


def ingest_feed(
    spark: SparkSession, feed_path: str, events_path: str, quarantine_path: str
) -> None:
    """Append a stored feed's valid lines to the operational layer and quarantine the rest. Reruns are idempotent."""
    write_new_lines(
        read_table(spark, feed_path, schemas.FEED_LINES), events_path, quarantine_path
    )


def write_new_lines(lines: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Write the lines that are not stored yet. Safe to retry after a failure at any point."""
    events, quarantine = _get_output_tables(
        lines.sparkSession, events_path, quarantine_path
    )
    parsed = checkpoint(parse_lines(lines.distinct()))
    _append_new_lines(
        events,
        parsed.where(F.col("status") == OK).select(
            *_EVENT_COLUMNS, "line_id", "received_at"
        ),
    )
    rejected_lines = parsed.where(F.col("status") != OK).drop(*_EVENT_COLUMNS)
    _append_new_lines(
        quarantine,
        rejected_lines.withColumn("received_date", F.col("received_at").cast("date")),
    )


def read_stored_lines(
    spark: SparkSession, events_path: str, quarantine_path: str
) -> DataFrame:
    """Return every stored line with its status: valid lines with their event, quarantined lines with their payload."""
    events, quarantine = _get_output_tables(spark, events_path, quarantine_path)
    valid_lines = (
        events.read_so_far()
        .where(F.col("line_id").isNotNull())
        .withColumn("status", F.lit(OK))
    )
    return valid_lines.unionByName(quarantine.read_so_far(), allowMissingColumns=True)


def _get_output_tables(
    spark: SparkSession, events_path: str, quarantine_path: str
) -> tuple[PeriodTable, PeriodTable]:
    return (
        event_layer(spark, events_path, _FEED_EVENTS_SCHEMA),
        PeriodTable(spark, quarantine_path, _QUARANTINE_SCHEMA, "received_date"),
    )


def _append_new_lines(table: PeriodTable, lines: DataFrame) -> None:
    """Append lines not yet in the table. Duplicates are identical, so only the batch's dates and id range are checked."""
    dates, min_line_id, max_line_id = lines.agg(
        F.collect_set(table.column), F.min("line_id"), F.max("line_id")
    ).first()
    if dates:
        existing = table.read_so_far(dates).where(
            F.col("line_id").between(min_line_id, max_line_id)
        )
        table.append(lines.join(existing, "line_id", "left_anti"), dates)


def _parse_with_sentinel(object_schema: str) -> Column:
    """Parse the payload as the first of two ``objects``, followed by a sentinel containing the payload's hash.

    Spark's JSON parser ignores trailing content after the first value. Here such content fails the sentinel check.
    """
    wrapped_json = F.concat(
        F.lit('{"objects":['),
        "payload",
        F.lit(',{"date":"'),
        _payload_hash(),
        F.lit('"}]}'),
    )
    return F.from_json(
        wrapped_json,
        f"objects array<{object_schema}>, unread string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_object(parsed: Column) -> Column:
    """Return whether ``_parse_with_sentinel`` found exactly one object matching its schema."""
    content = F.get(parsed["objects"], 0)
    sentinel = F.get(parsed["objects"], 1)
    return (
        parsed["unread"].isNull()
        & content.isNotNull()
        & sentinel["date"].eqNullSafe(_payload_hash())
    )


def _payload_hash() -> Column:
    return F.xxhash64("payload").cast("string")
