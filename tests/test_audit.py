"""Tests for audit concurrency."""

import threading

from geotrail.plans import audit
from geotrail.sources.inputs import CITIES, EVENTS
from tests.compare import values
from tests.rows import message, reaction


def test_audit_builds_marts_concurrently(spark, tables, tmp_path, monkeypatch):
    marts = ["user_mart", "zone_mart", "recommend_mart"]
    start_barrier = threading.Barrier(len(marts), timeout=120)

    def with_barrier(build_mart):
        def wait_and_build(*inputs):
            start_barrier.wait()
            return build_mart(*inputs)

        return wait_and_build

    for name in marts:
        monkeypatch.setattr(audit, name, with_barrier(getattr(audit, name)))
    data_dir = tables(message(1), reaction(1))
    findings_df = audit.audit_lake(
        spark, EVENTS.path(data_dir), CITIES.path(data_dir), str(tmp_path / "lake")
    )
    expected_missing = [
        ("city_events", 1),
        ("ods_events", 2),
        ("user_mart", 1),
        ("zone_mart", 1),
    ]
    assert values(findings_df, "dataset", "missing_rows") == expected_missing
