"""The audit archive: each event once, in the folder of its day."""

from datetime import date, datetime
from pathlib import Path

from pyspark.sql import functions as F

from stockpulse.plans import audit_archive as aa
from stockpulse.sources.tables import SCHEMAS, read_table


def log(spark, rows):
    """Invented events (event_id, timestamp, entity_id)."""
    some = spark.createDataFrame([(e, datetime.fromisoformat(t), x) for e, t, x in rows], "event_id string, timestamp timestamp_ntz, entity_id string")
    return spark.createDataFrame([], SCHEMAS["audit_log"]).unionByName(some, allowMissingColumns=True)


def test_events_are_archived_once_under_their_day(spark, scratch_dir):
    first = log(spark, [("1", "2025-12-31 23:59:59", "a"), ("1", "2025-12-31 23:59:59", "a"), ("2", "2026-01-01 00:00:00", "A"), ("3", "2026-01-02 08:00:00", None)])
    late = log(spark, [("1", "2025-12-31 23:59:59", "a"), ("4", "2025-12-31 07:00:00", "b"), ("5", "2026-04-01 07:00:00", "a")])
    for events in (first, late, late, log(spark, [])):
        aa.archive_events(events, scratch_dir)
    assert sorted(r.event_id for r in aa.search_archive(spark, scratch_dir, "2025-01-01", "2026-12-31").collect()) == list("12345")
    report = {(r.period, r.start): (r.events, r.entities) for r in aa.period_report(spark, scratch_dir).collect()}
    assert report == {
        ("month", date(2025, 12, 1)): (2, 2), ("quarter", date(2025, 10, 1)): (2, 2), ("year", date(2025, 1, 1)): (2, 2),
        ("month", date(2026, 1, 1)): (2, 1), ("quarter", date(2026, 1, 1)): (2, 1), ("year", date(2026, 1, 1)): (3, 2),
        ("month", date(2026, 4, 1)): (1, 1), ("quarter", date(2026, 4, 1)): (1, 1),
    }

    # A search for one day reads no other: it doesn't notice that another day's folder holds a broken file.
    Path(scratch_dir, "events", "day=2026-01-01", "broken.parquet").write_text("not a Parquet file")
    day = aa.search_archive(spark, scratch_dir, "2025-12-31 00:00:00", "2025-12-31 12:00:00")
    assert [r.event_id for r in day.collect()] == ["4"]


def test_report_against_exact_counts(spark, sf001, scratch_dir):
    events = read_table(spark, sf001, "audit_log").select("event_id", "entity_id", "timestamp").distinct()
    exact = {
        (p, r.start): r
        for p in aa.PERIODS
        for r in events.groupBy(F.trunc("timestamp", p).alias("start")).agg(F.count("*").alias("events"), F.countDistinct("entity_id").alias("entities")).collect()
    }
    report = aa.audit_archive(spark, sf001, scratch_dir).collect()
    assert {(r.period, r.start) for r in report} == set(exact)
    for r in report:
        want = exact[r.period, r.start]
        assert r.events == want.events and abs(r.entities - want.entities) <= 0.05 * want.entities
