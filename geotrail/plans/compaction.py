"""Compact the small files that the live feed writes to the operational layer."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrail.functions.fields import actor
from geotrail.functions.geo import has_valid_coordinates
from geotrail.periods import collect_distinct_dates
from geotrail.session import NO_SHUFFLE_COPY_SETTINGS, with_settings
from geotrail.settings import ROWS_PER_FILE
from geotrail.sources.layers import event_files, restore_event_type
from geotrail.sources.period_table import FILE_NUMBER
from geotrail.sources.scratch import stage

_PARTITION_COLUMNS = ["date", "event_type"]


def compact_events(
    spark: SparkSession, events_path: str, rows_per_file: int = 1_000_000
) -> None:
    """Rewrite each ``date, event_type`` partition that has more than ``ceil(row_count / rows_per_file)`` files.

    Row contents, other files and each date's completion status are unchanged. A rerun completes an interrupted
    compaction and is otherwise a no-op.
    """
    if rows_per_file < 1:
        raise ValueError(f"a file must hold at least one row, got {rows_per_file}")
    layer = event_files(spark, events_path)
    if not layer.started():
        return
    window = Window.partitionBy(_PARTITION_COLUMNS)
    row_count = F.col("count")
    files = (
        layer.read_so_far()
        .groupBy(*_PARTITION_COLUMNS, F.col("_metadata.file_name").alias("file"))
        .count()
    )
    files_to_compact = stage(
        files.withColumn(
            "rows_before", F.sum(row_count).over(window.orderBy("file")) - row_count
        )
        .withColumn(
            "excess",
            F.count("*").over(window)
            - F.ceil(F.sum(row_count).over(window) / rows_per_file),
        )
        .withColumn(
            "is_large",
            F.least(F.sum(row_count).over(window), F.lit(rows_per_file))
            >= ROWS_PER_FILE.of(spark),
        )
        .where(F.col("excess") > 0)
    )
    if dates := collect_distinct_dates(files_to_compact):
        metadata_cols = [
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ]
        copy_source = event_files(
            with_settings(spark, NO_SHUFFLE_COPY_SETTINGS), events_path
        )
        events = copy_source.read_so_far(dates).select("*", *metadata_cols)
        small_df = _assign_file_numbers(
            events, files_to_compact.where(~F.col("is_large")), rows_per_file
        )
        large_dfs = _split_by_output_file(
            events, files_to_compact.where("is_large"), rows_per_file
        )
        layer.refile(
            small_df,
            large_dfs,
            files_to_compact.agg(F.sum(row_count)).first()[0],
            rows_per_file,
        )


def event_inventory(spark: SparkSession, events_path: str) -> DataFrame:
    """Count rows, geotagged rows, distinct actors and files per date and event type, including incomplete dates."""
    events = (
        event_files(spark, events_path)
        .read_so_far()
        .withColumn("file", F.input_file_name())
    )
    return (
        restore_event_type(events)
        .groupBy(_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_valid_coordinates()).alias("positioned_rows"),
            F.count_distinct(actor()).alias("user_count"),
            F.count_distinct("file").alias("files"),
        )
    )


def _assign_file_numbers(
    df: DataFrame, files: DataFrame, rows_per_file: int
) -> DataFrame:
    """Return the rows of the given input files with their output file number. Other partitions are pruned."""
    partition_key = F.concat_ws("/", *_PARTITION_COLUMNS)
    pruned = df.where(
        partition_key.isin(files.agg(F.collect_set(partition_key)).first()[0])
    )
    file_number = F.floor((F.col("rows_before") + F.col("row")) / rows_per_file).alias(
        FILE_NUMBER
    )
    return (
        pruned.join(F.broadcast(files), [*_PARTITION_COLUMNS, "file"])
        .select(*df.columns, file_number)
        .drop("file", "row")
    )


def _split_by_output_file(
    df: DataFrame, files: DataFrame, rows_per_file: int
) -> Iterator[DataFrame]:
    """Like ``_assign_file_numbers``, but yield one DataFrame per output file, scanning only the input files it needs."""
    row_offset = F.col("rows_before")
    file_numbers = F.sequence(
        F.floor(row_offset / rows_per_file),
        F.floor((row_offset + F.col("count") - 1) / rows_per_file),
    )
    first_row = F.col(FILE_NUMBER) * rows_per_file - row_offset
    output_files = (
        files.withColumn(FILE_NUMBER, F.explode(file_numbers))
        .groupBy(*_PARTITION_COLUMNS, FILE_NUMBER)
        .agg(
            F.sort_array(F.collect_list("file")),
            F.max(first_row),
            F.min(first_row) + rows_per_file - 1,
        )
    )
    for (
        date,
        event_type,
        file_number,
        file_names,
        start_row,
        end_row,
    ) in output_files.collect():
        in_files = (
            (F.col("date") == date)
            & (F.col("event_type") == event_type)
            & F.col("file").isin(file_names)
        )
        endpoints = ((file_names[0], start_row), (file_names[-1], end_row))
        bounds = [
            F.struct(F.lit(name).alias("file"), F.lit(row).cast("bigint").alias("row"))
            for name, row in endpoints
        ]
        output_df = df.where(in_files & F.struct("file", "row").between(*bounds))
        yield output_df.drop("file", "row").withColumn(FILE_NUMBER, F.lit(file_number))
