"""Date-partitioned Parquet datasets for layers and marts, written and overwritten by period (e.g. day or month)."""

import datetime as dt
import json
import logging
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geotrail.concurrency import run_concurrently
from geotrail.periods import parse_date
from geotrail.session import PER_FILE_COPY_SETTINGS, with_settings
from geotrail.sources.files import Folder, create_empty_df, read_table
from geotrail.sources.scratch import stage

SUCCESS_MARKER = "_SUCCESS"
_OPENED_MARKER = "_OPENED"

# Column that ``refile`` uses to assign each row to an output file within its partition.
FILE_NUMBER = "_file_number"

# Rows that will overwrite their own source are staged here. The plan file signals that staging is complete.
_STAGING = "_rewrite"
_STAGED_ROWS = "_rewrite/rows"
_PLAN = "_rewrite/plan.json"

_log = logging.getLogger(__name__)


class IncompletePeriodError(RuntimeError):
    """Raised when a requested period is missing or only partially written."""


class PeriodTable:
    """A dataset with one ``<column>=<date>`` partition per period.

    A period is *finished* once its partition has a success marker, which is written after the last data file
    and removed on overwrite. Only finished periods can be read. An empty period is a partition containing only
    the marker. A period that has only been appended to is *opened*: its data may be incomplete and is visible
    only through ``read_so_far``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period_col: str,
        subpartition_cols: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = schema
        self.column = period_col
        self._split_by = list(subpartition_cols)

    @property
    def columns(self) -> list[str]:
        """The column names exposed to readers."""
        return StructType.fromDDL(self._schema).fieldNames()

    def folder_name(self, period: dt.date) -> str:
        """Return the partition directory name for a period."""
        return f"{self.column}={period}"

    def started(self) -> list[dt.date]:
        """Return all periods that have a partition directory, oldest first."""
        return sorted(
            self._period_of(name) for name in self.folder.find(f"{self.column}=*")
        )

    def periods(self) -> list[dt.date]:
        """Return finished and partially written periods, excluding opened ones, oldest first."""
        return sorted(set(self.started()) - self._opened())

    def finished(self) -> dict[dt.date, int]:
        """Return the finished periods, mapped to their completion times."""
        markers = self.folder.find(f"{self.column}=*/{SUCCESS_MARKER}")
        return {
            self._period_of(name): written_at for name, written_at in markers.items()
        }

    def pending(
        self,
        periods: Iterable[dt.date],
        inputs_finished_at: Mapping[dt.date, int] | None = None,
    ) -> list[dt.date]:
        """Return the given periods that are unfinished or stale (finished before their input)."""
        output_times = self.finished()
        input_times = inputs_finished_at or {}
        return [
            period
            for period in periods
            if output_times.get(period, -1) < input_times.get(period, 0)
        ]

    def read(self, periods: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the given periods (all by default) without listing data files in other partitions."""
        target_periods = self.periods() if periods is None else sorted(set(periods))
        unfinished = self.pending(target_periods)
        if unfinished:
            raise IncompletePeriodError(
                f"{self.folder.path} is not finished for {', '.join(map(str, unfinished))}"
            )
        if self.folder.find(_PLAN):
            raise IncompletePeriodError(
                f"a job stopped while rewriting {self.folder.path}; run it again"
            )
        return self._read(target_periods)

    def read_so_far(self, periods: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the given periods (all by default), including unfinished ones. Intended for the table's writer."""
        self.finish_rewrite()
        return self._read(
            self.started()
            if periods is None
            else sorted(set(self.started()).intersection(periods))
        )

    def replace(
        self, df: DataFrame, periods: Iterable[dt.date], clustered: bool = False
    ) -> None:
        """Overwrite each given period with its rows from ``df``, leaving other periods untouched.

        New periods are written together in one job. Each existing period gets a static overwrite of its own
        directory, because a dynamic overwrite would leave stale subpartitions that have no new rows.
        Set ``clustered`` if ``df`` is read directly from files already clustered by period. This skips both
        the shuffle that prevents small files and the staged copy.
        """
        target_periods = sorted(set(periods))
        if not target_periods:
            return
        self.finish_rewrite()
        df = self._to_files(df)
        _log.info(
            "writing %d period(s) of %s, from %s to %s",
            len(target_periods),
            self.folder.path,
            target_periods[0],
            target_periods[-1],
        )
        if len(target_periods) == 1:
            self._overwrite(df, target_periods[0])
            return
        df = df.where(F.col(self.column).isin(target_periods))
        existing_periods = set(self.started()).intersection(target_periods)
        if not clustered:
            df = df.hint("rebalance", self.column, *self._split_by)
            if existing_periods:
                df = stage(df, self.column)
        self._for_each(existing_periods, partial(self._overwrite, df))
        if new_periods := [
            period for period in target_periods if period not in existing_periods
        ]:
            writer = df.where(
                ~F.col(self.column).isin(existing_periods)
            ).write.partitionBy(self.column, *self._split_by)
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.folder.path)
            self._for_each(new_periods, self._mark)

    def append(
        self, df: DataFrame, periods: Sequence[dt.date], clustered: bool = False
    ) -> None:
        """Append rows to the given periods, refreshing existing success markers without creating new ones."""
        if not periods:
            return
        self.finish_rewrite()
        _log.info("adding to %d period(s) of %s", len(periods), self.folder.path)
        self._for_each(
            set(periods).difference(self.started()),
            partial(self._mark, marker=_OPENED_MARKER),
        )
        df = self._to_files(df)
        writer = (
            df if clustered else df.hint("rebalance", self.column, *self._split_by)
        ).write.mode("append")
        # A random attempt id prevents this job from committing files left behind by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.partitionBy(self.column, *self._split_by).parquet(self.folder.path)
        self._for_each(self.finished().keys() & periods, self._mark)

    def finish_opened(self, periods: Iterable[dt.date]) -> None:
        """Mark the given opened periods as finished. Use when the caller's appends are their only source of data."""
        self._for_each(self._opened().intersection(periods), self._mark)

    def rewrite(
        self, df: DataFrame, periods: Sequence[dt.date], clustered: bool = False
    ) -> None:
        """Like ``replace``, for rows read from the periods being overwritten.

        Finished periods get a new success marker, and unfinished periods stay unfinished.

        The rows are first staged inside the table directory. If the commit is interrupted, the next writer
        completes it and reads fail until then, so no row is lost or duplicated.
        """
        self._stage(
            df if clustered else df.hint("rebalance", self.column, *self._split_by)
        )
        self._put_in_place({"periods": list(map(str, periods)), "rows_per_file": 0})

    def refile(
        self,
        df: DataFrame,
        large_file_dfs: Iterable[DataFrame],
        expected_count: int,
        rows_per_file: int,
    ) -> None:
        """Rewrite partitions holding ``expected_count`` rows in total into new files, one per ``FILE_NUMBER``.

        ``df`` is shuffled by output file. Each of ``large_file_dfs`` holds the rows of one additional file, which a
        single task copies without a shuffle. This has the same recovery guarantees as ``rewrite``, and leaves the
        markers untouched because the data does not change.
        """
        self._stage(
            df.repartition(self.column, *self._split_by, FILE_NUMBER), FILE_NUMBER
        )
        copy_tasks = (
            partial(self._stage, file_df.coalesce(1), FILE_NUMBER, overwrite="dynamic")
            for file_df in large_file_dfs
        )
        run_concurrently(
            self.spark, copy_tasks, self.spark.sparkContext.defaultParallelism
        )
        if (staged_count := self._staged_rows(self.spark).count()) != expected_count:
            raise RuntimeError(
                f"the new files for {self.folder.path} hold {staged_count} rows instead of {expected_count}"
            )
        self._put_in_place({"periods": [], "rows_per_file": rows_per_file})

    def _opened(self) -> set[dt.date]:
        marked_periods = {
            self._period_of(name)
            for name in self.folder.find(f"{self.column}=*/{_OPENED_MARKER}")
        }
        return marked_periods and marked_periods - self.finished().keys()

    def _stage(
        self, df: DataFrame, *extra_partition_cols: str, overwrite: str = "static"
    ) -> None:
        writer = (
            self._to_files(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
        )
        writer.partitionBy(self.column, *self._split_by, *extra_partition_cols).parquet(
            self.folder.child(_STAGED_ROWS)
        )

    def _staged_rows(self, spark: SparkSession) -> DataFrame:
        partition_ddl = ", ".join(
            [f"{self.column} date", *(f"{name} string" for name in self._split_by)]
        )
        path = self.folder.child(_STAGED_ROWS)
        data_schema = spark.read.parquet(path).drop(self.column, *self._split_by).schema
        return spark.read.schema(
            StructType([*data_schema, *StructType.fromDDL(partition_ddl)])
        ).parquet(path)

    def _put_in_place(self, plan: dict) -> None:
        self.folder.publish_text(
            _PLAN, json.dumps(plan | {"finished": list(map(str, self.finished()))})
        )
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Commit the staged rewrite, if one is pending."""
        if not self.folder.find(_PLAN):
            return
        plan = json.loads(self.folder.read_text(_PLAN))
        partition_cols = [self.column, *self._split_by]
        empty_writer = (
            create_empty_df(self.spark, self._schema)
            .drop(*partition_cols)
            .write.mode("overwrite")
        )
        empty_writer = empty_writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        partition_glob = "/".join(f"{column}=*" for column in partition_cols)
        if staged_partitions := Folder(
            self.spark, self.folder.child(_STAGED_ROWS)
        ).find(partition_glob):
            staged_df = self._staged_rows(
                with_settings(self.spark, PER_FILE_COPY_SETTINGS)
            ).drop(FILE_NUMBER)
            writer = staged_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.option("maxRecordsPerFile", plan["rows_per_file"]).partitionBy(
                *partition_cols
            ).parquet(self.folder.path)
        for partition in self.folder.find(partition_glob).keys() - staged_partitions:
            if str(self._period_of(partition)) in plan["periods"]:
                empty_writer.parquet(self.folder.child(partition))
        self._for_each(
            map(parse_date, set(plan["periods"]).intersection(plan["finished"])),
            self._mark,
        )
        # Retire the plan file with an atomic rename before deleting any staged rows.
        self.folder.move(_PLAN, f"{_PLAN}.done-{secrets.token_hex(8)}")
        empty_writer.parquet(self.folder.child(_STAGING))

    def _to_files(self, df: DataFrame) -> DataFrame:
        """Convert rows to their storage representation. A no-op unless overridden."""
        return df

    def _read(self, periods: Iterable[dt.date]) -> DataFrame:
        return read_table(
            self.spark,
            self.folder.path,
            self._schema,
            [self.folder_name(period) for period in periods],
        )

    def _overwrite(self, df: DataFrame, period: dt.date) -> None:
        period_df = df.where(F.col(self.column) == period).drop(self.column)
        writer = period_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*self._split_by).parquet(
            self.folder.child(self.folder_name(period))
        )
        self._mark(period)

    def _mark(self, period: dt.date, marker: str = SUCCESS_MARKER) -> None:
        self.folder.write_text(f"{self.folder_name(period)}/{marker}")

    def _for_each(
        self, periods: Iterable[dt.date], action: Callable[[dt.date], None]
    ) -> None:
        run_concurrently(self.spark, [partial(action, period) for period in periods])

    def _period_of(self, relative_path: str) -> dt.date:
        return parse_date(relative_path.split("/")[0].removeprefix(f"{self.column}="))
