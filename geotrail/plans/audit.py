"""Audit the lake against the raw source and rebuild missing or stale periods."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.concurrency import run_concurrently
from geotrail.operators.cities import Cities
from geotrail.operators.erased import exclude_erased_users
from geotrail.operators.events import flatten_event
from geotrail.operators.located import to_layer_schema, locate_messages
from geotrail.periods import collect_distinct_dates
from geotrail.plans.candidates import Relationships
from geotrail.plans.lake import Lake
from geotrail.plans.recommend_mart import recommend_mart
from geotrail.plans.user_mart import (
    ORDERED_COLLECT_SETTINGS,
    materialize_home_cities,
    user_mart,
)
from geotrail.plans.zone_mart import zone_mart
from geotrail.session import with_settings
from geotrail.sources import schemas
from geotrail.sources.files import Folder, create_empty_df, read_table
from geotrail.sources.scratch import stage

_LAYERS = ("ods_events", "city_events")

# Row hashes are summed in chunks of this many bits to avoid integer overflow.
_PART_BITS = 22


def audit_lake(
    spark: SparkSession,
    raw_path: str,
    cities_path: str,
    lake_root: str,
    repair: bool = False,
    erased_path: str | None = None,
) -> DataFrame:
    """Compare both layers and all marts, row by row, against a full rebuild from the raw source.

    Returns the findings per ``dataset`` and ``period``, and also writes them under ``audits`` in the lake. Duplicates
    are counted, and a changed row is reported as both missing and surplus. With ``repair``, only the mismatched periods
    are overwritten, layers before marts. Recommendations keep their run dates. Dates that contain only live feed data
    and are not yet in the source are skipped. Users at ``erased_path`` are excluded from the expected data, so a
    repair does not restore them and removes any that have reappeared.
    """
    schemas.require_schema(spark, raw_path, schemas.EVENTS)
    cities = Cities.read(spark, cities_path)
    tables = Lake(lake_root).period_tables(spark)
    source = read_table(
        with_settings(spark, ORDERED_COLLECT_SETTINGS), raw_path, schemas.EVENTS
    )
    dates = collect_distinct_dates(source)
    raw = exclude_erased_users(source, erased_path)
    run_dates = tables["recommend_mart"].periods() or dates[-1:]
    expected, period_counts = {}, {}

    def build_recommendations() -> DataFrame:
        if not run_dates:
            return create_empty_df(spark, schemas.RECOMMEND_MART)
        return stage(
            recommend_mart(
                raw, Relationships.of(raw, max(run_dates)), cities, run_dates
            )
        )

    def compare(name: str, build: Callable[[], DataFrame]) -> None:
        expected[name] = build()
        stored = tables[name].read_so_far([*tables[name].periods(), *dates])
        period_counts[name] = _compare_periods(
            stored, expected[name], tables[name].column
        )

    def compare_located_datasets() -> None:
        located = to_layer_schema(stage(locate_messages(raw, cities)), cities)
        builders = {
            "user_mart": lambda: stage(
                user_mart(located, materialize_home_cities(located))
            ),
            "zone_mart": lambda: stage(zone_mart(raw, located)),
            "city_events": lambda: located,
        }
        run_concurrently(
            spark, [partial(compare, name, build) for name, build in builders.items()]
        )

    raw_checks = [
        partial(compare, "recommend_mart", build_recommendations),
        partial(compare, "ods_events", lambda: raw),
    ]
    run_concurrently(spark, [compare_located_datasets, *raw_checks])
    has_mismatch = (F.col("missing_rows") > 0) | (F.col("surplus_rows") > 0)
    all_counts = reduce(
        DataFrame.union,
        (
            period_counts[name].select(F.lit(name).alias("dataset"), "*")
            for name in tables
        ),
    )
    findings = _write_findings(
        all_counts.withColumn("repaired", has_mismatch & F.lit(repair)), lake_root
    )

    def rebuild(name: str) -> None:
        periods = collect_distinct_dates(
            findings.where((F.col("dataset") == name) & F.col("repaired")), "period"
        )
        tables[name].replace(expected[name], periods)

    if repair:
        for name in _LAYERS:
            rebuild(name)
        run_concurrently(
            spark, [partial(rebuild, name) for name in tables if name not in _LAYERS]
        )
    return findings


def _compare_periods(
    stored: DataFrame, expected: DataFrame, period_col: str
) -> DataFrame:
    """Count stored, expected, missing and surplus rows per period. Only checksum mismatches are shuffled and diffed."""
    combined = stored.withColumn("sign", F.lit(1)).union(
        expected.select(*stored.columns, F.lit(-1))
    )
    combined = flatten_event(combined) if "event" in combined.columns else combined
    columns = [name for name in combined.columns if name != "sign"]
    # xxhash64 skips nulls, so each column's null flag is hashed as well.
    hashed = combined.select(
        period_col, "sign", F.xxhash64(*columns, *map(F.isnull, columns)).alias("hash")
    )
    chunks = [
        F.shiftrightunsigned("hash", shift).bitwiseAND(2**_PART_BITS - 1)
        for shift in range(0, 64, _PART_BITS)
    ]
    totals = stage(
        hashed.groupBy(period_col).agg(
            F.count_if(F.col("sign") > 0).alias("stored_rows"),
            F.count_if(F.col("sign") < 0).alias("expected_rows"),
            F.greatest(*(F.sum(chunk * F.col("sign")) != 0 for chunk in chunks)).alias(
                "is_suspect"
            ),
        )
    )
    rows_to_diff = combined.where(
        F.col(period_col).isin(
            collect_distinct_dates(totals.where("is_suspect"), period_col)
        )
    )
    net_count = F.col("sum(sign)")
    counts = {
        "missing_rows": F.greatest(-net_count, F.lit(0)),
        "surplus_rows": F.greatest(net_count, F.lit(0)),
    }
    by_period = rows_to_diff.groupBy(columns).sum("sign").groupBy(period_col)
    diffs = by_period.agg(*(F.sum(count).alias(name) for name, count in counts.items()))
    return (
        totals.drop("is_suspect")
        .join(diffs, period_col, "left")
        .fillna(0)
        .withColumnRenamed(period_col, "period")
    )


def _write_findings(findings: DataFrame, lake_root: str) -> DataFrame:
    """Write the findings to the next numbered audit directory and read them back."""
    audits = Folder(findings.sparkSession, f"{lake_root}/audits")
    audit_number = 1 + max(
        (int(name.split("=")[1]) for name in audits.find("audit=*")), default=0
    )
    findings.repartition(1).write.parquet(audits.child(f"audit={audit_number}"))
    return findings.sparkSession.read.parquet(audits.child(f"audit={audit_number}"))
