"""Runnable jobs: each takes a session and the folder of raw exports.

Every job reads the raw Parquet exports in ``source_dir`` (one
``<table>.parquet`` per raw table), runs on Spark and returns its result
as a DataFrame.  Jobs that store tables write them under a fresh folder
below the session's checkpoint directory and return what was written.
Jobs with a ``state_dir`` keep their tables there instead when it is given:
the next run overwrites them or continues from them.
Parameters default to the reporting setup: a 2025 date spine, run date
2025-12-31, same-day creation events only and documented semantics.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.config import AS_WRITTEN, DOCUMENTED, BuildParams
from slotlake.operators import analytics, dimensions, engagement, events, forecast, grid, month_close, monitoring
from slotlake.operators import quality, staging
from slotlake.operators.marts import monthly_kpi_summary as kpi_summary
from slotlake.plans import event_loads as loads
from slotlake.plans import mart_changes, publish, quarantine, release
from slotlake.plans.build import PARTITIONING, STORED_TABLES, WarehouseBuild
from slotlake.plans.declared_tests import (
    ACCEPTED_VALUES, COMPOSITE_KEYS, FOREIGN_KEYS, RAW_NOT_NULL, TIME_COLUMNS, UNIQUE,
    declared_suite)
from slotlake.session import (
    apply_session_conf,
    expect_wide_rows,
    new_run_dir,
    tune_shuffle_partitions,
)
from slotlake.sources.raw import RawTables, load_raw, read_source, table_path
from slotlake.sources.schemas import (
    ARRIVAL_COLUMN, BOOKING_FEEDS, DECLARED_COLUMNS, EVENT_COLUMNS, EVENT_FEEDS, RAW_TABLES)
from slotlake.sources.store import TableStore
from slotlake.streaming import engagement as live
from slotlake.streaming import events as streams

# Arrival time splitting "already loaded" from "new" in the load examples.
LOADED_BEFORE = dt.datetime(2025, 7, 1)
# Lookback re-read by the tolerant incremental load.
LOOKBACK = dt.timedelta(hours=1)
# Check time and limit of source freshness monitoring.
MONITOR_AS_OF = dt.datetime(2026, 2, 1)
FRESHNESS_HOURS = 24.0
# Raw tables that carry no time of their own rows' arrival.
SNAPSHOT_TABLES = ("clinics", "patient_bookings", "external_bookings")
# New files that one streaming micro-batch takes from each feed.
FILES_PER_BATCH = 1_000
# Month whose engagement is forecast, on its first day.
FORECAST_MONTH = dt.date(2025, 12, 1)
# First night whose changes to the doctor mart are published.
FIRST_PUBLISHED_NIGHT = dt.datetime(2025, 12, 1)
# First night of the event load that keeps a log.
FIRST_LOGGED_NIGHT = dt.datetime(2025, 12, 1)
# Load stamp of a full-refresh event load.
FULL_REFRESH_LOADED_AT = dt.datetime(2026, 2, 1)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    """The raw export, with session settings sized to it."""
    apply_session_conf(spark)
    tune_shuffle_partitions(spark, [table_path(source_dir, t) for t in RAW_TABLES])
    return load_raw(spark, source_dir)


def _store(spark: SparkSession, label: str, state_dir: str | None = None) -> TableStore:
    return TableStore(spark, state_dir or new_run_dir(spark, label))


def _build(spark: SparkSession, source_dir: str, params: BuildParams = DOCUMENTED,
           stored: str | None = None) -> WarehouseBuild:
    """A build; with ``stored`` every model is written on the way."""
    store = _store(spark, stored) if stored else None
    return WarehouseBuild(spark, _raw(spark, source_dir), params, store)


def _warehouse(spark: SparkSession, source_dir: str, label: str, state_dir: str | None = None) -> WarehouseBuild:
    """A stored build; with ``state_dir`` each rebuild overwrites the tables there."""
    return WarehouseBuild(spark, _raw(spark, source_dir), DOCUMENTED, _store(spark, label, state_dir))


def _shared_build(spark: SparkSession, source_dir: str, params: BuildParams = DOCUMENTED,
                  keep_pairs: bool = True) -> WarehouseBuild:
    """A build that stores only what several parts of a result read."""
    return WarehouseBuild(spark, _raw(spark, source_dir), params, keep_pairs=keep_pairs, scratch=_store(spark, "shared"))


def _model(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Build one model and store it.

    The doctor marts read the confirmed pairs twice, so these are stored on
    the way.
    """
    build = _shared_build(spark, source_dir, keep_pairs=name.startswith("mart_doctors"))
    table = build.table(name)
    if build.scratch.exists(name):
        return table
    return _store(spark, name).write(name, table, PARTITIONING.get(name))


# ----------------------------------------------------------- staging views
def stg_patients(spark, source_dir):
    """Staging view of patients: the declared columns of every raw row, unchanged."""
    return staging.stg_patients(_raw(spark, source_dir).patients)


def stg_doctors(spark, source_dir):
    """Staging view of doctors, both versions of a doctor exported twice included."""
    return staging.stg_doctors(_raw(spark, source_dir).doctors)


def stg_clinics(spark, source_dir):
    """Staging view of clinics, unchanged."""
    return staging.stg_clinics(_raw(spark, source_dir).clinics)


def stg_calendars(spark, source_dir):
    """Staging view of calendars; removal dates stay NULL while open."""
    return staging.stg_calendars(_raw(spark, source_dir).calendars)


def stg_patient_bookings(spark, source_dir):
    """Staging view of patient-side bookings, repeated rows kept."""
    return staging.stg_patient_bookings(_raw(spark, source_dir).patient_bookings)


def stg_external_bookings(spark, source_dir):
    """Staging view of doctor- and secretary-side bookings, repeated rows kept."""
    return staging.stg_external_bookings(_raw(spark, source_dir).external_bookings)


def _staged_feed(spark, source_dir, feed: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    src = raw.patient_booking_events if feed == "patient" else raw.external_booking_events
    bounds = loads.cutoff_range(spark, src)
    tables = loads.replay_event_loads(spark, {feed: src}, *bounds)
    name = loads.STAGING_NAMES[feed]
    store = _store(spark, name)
    return store.write(name, tables[name]).select(*loads.OUTPUT_COLUMNS)


def stg_patient_booking_events(spark, source_dir):
    """Patient-feed staging after nightly strict loads over its arrivals."""
    return _staged_feed(spark, source_dir, "patient")


def stg_external_booking_events(spark, source_dir):
    """External-feed staging after nightly strict loads over its arrivals."""
    return _staged_feed(spark, source_dir, "external")


def load_raw_sources(spark, source_dir):
    """Read each raw table with its declared schema and report rows read."""
    frames = []
    for t in RAW_TABLES:
        df = read_source(spark, table_path(source_dir, t), t)
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(t).alias("table_name"), "row_count",
                              F.lit(len(DECLARED_COLUMNS[t])).alias("column_count")))
    return _union(frames)


# --------------------------------------------------------------- dimensions
def _check_calendars(spark, source_dir) -> None:
    """Validate the calendars export that date tables are laid against."""
    _raw(spark, source_dir).get("calendars")


def date_spine(spark, source_dir):
    """Days of the reporting spine."""
    _check_calendars(spark, source_dir)
    from slotlake.functions.dates import date_spine as spine
    return spine(spark, DOCUMENTED.start, DOCUMENTED.end)


def dim_dates(spark, source_dir):
    """Date dimension of the reporting spine, stored as a table."""
    _check_calendars(spark, source_dir)
    return _model(spark, source_dir, "dim_dates")


def dim_dates_as_written(spark, source_dir):
    """Date dimension under the literal rules (no week end before the first Monday)."""
    _check_calendars(spark, source_dir)
    return _build(spark, source_dir, AS_WRITTEN).dim_dates


def full_weeks_per_month(spark, source_dir):
    """Number of Monday-to-Sunday weeks lying wholly in each month of the spine."""
    _check_calendars(spark, source_dir)
    b = _build(spark, source_dir)
    return dimensions.full_weeks_per_month(b.dim_dates)


def dim_patients(spark, source_dir):
    """Patient dimension (staged rows), stored as the target of patient keys."""
    return _model(spark, source_dir, "dim_patients")


def dim_doctors(spark, source_dir):
    """Doctor dimension (staged rows), stored as the target of doctor keys."""
    return _model(spark, source_dir, "dim_doctors")


def dim_clinics(spark, source_dir):
    """Clinic dimension (staged rows), stored as the target of clinic keys."""
    return _model(spark, source_dir, "dim_clinics")


def dim_calendars(spark, source_dir):
    """Calendar dimension with open removal dates set to the far-future sentinel."""
    return _model(spark, source_dir, "dim_calendars")


def dim_bookings(spark, source_dir):
    """Both booking feeds stacked, calendar renamed booked_calendar_id, stored."""
    return _model(spark, source_dir, "dim_bookings")


# -------------------------------------------------------------------- facts
def fact_booking_events(spark, source_dir):
    """Unified event log (latest version of each event id), stored."""
    return _model(spark, source_dir, "fact_booking_events")


def calendar_active_days(spark, source_dir):
    """Every spine day of each calendar's active months, up to the run month."""
    b = _build(spark, source_dir)
    p = b.params
    return (grid.active_days(b.stg_calendars.select(
        "calendar_id", "created_at", F.coalesce("removed_at", F.lit(p.open_end).cast("timestamp_ntz"))
        .alias("removed_at")), b.dim_dates, p.start, p.end, p.as_of)
        .select("calendar_id", "date_day", "year_month"))


def fact_booking_calendar_daily(spark, source_dir):
    """Dense calendar-day grid with that day's bookings, stored by month."""
    return _model(spark, source_dir, "fact_booking_calendar_daily")


def fact_booking_calendar_daily_as_written(spark, source_dir):
    """Calendar-day grid keyed by day and booking only (literal key rule)."""
    return _build(spark, source_dir, AS_WRITTEN).fact_booking_calendar_daily


def confirmed_bookings(spark, source_dir):
    """Grid bookings paired with their confirmed creation events made on the visit day."""
    return _build(spark, source_dir).confirmed_bookings


def doctor_weekly_engagement(spark, source_dir):
    """Doctor-made confirmed bookings per doctor and full week, with the 5/1 thresholds."""
    return _build(spark, source_dir).doctor_weekly


def doctor_monthly_engagement(spark, source_dir):
    """Engaged full weeks per doctor-month and whether every full week was engaged."""
    return _build(spark, source_dir).doctor_monthly


def doctor_first_engaged_month(spark, source_dir):
    """First engaged month and number of engaged months per doctor ever engaged."""
    return engagement.doctor_first_engaged_month(_build(spark, source_dir).doctor_monthly)


def fact_doctors_engagement(spark, source_dir):
    """Monthly doctor engagement with the running first engaged month, stored."""
    return _model(spark, source_dir, "fact_doctors_engagement")


def fact_doctors_engagement_as_written(spark, source_dir):
    """Doctor engagement under the literal rules (calendar-day fan-out join)."""
    return _build(spark, source_dir, AS_WRITTEN).fact_doctors_engagement


def patient_rebooking_flags(spark, source_dir):
    """Per confirmed patient-side booking: previous and next booking dates, 30-day rebooking."""
    b = _build(spark, source_dir)
    return engagement.patient_rebooking_flags(b.patient_instances, b.params.rebooking_within_days)


def patient_monthly_channel_counts(spark, source_dir):
    """Confirmed patient-side bookings and mobile ones per patient-month."""
    return engagement.patient_monthly_channel_counts(_build(spark, source_dir).patient_instances)


def patient_consecutive_month_engagement(spark, source_dir):
    """Whether a patient-month follows an active month and meets the 2/1 thresholds."""
    return _build(spark, source_dir).patient_monthly.select(
        "year_month", "patient_id", "follows_active_month", "is_engaged_month")


def fact_patients_engagement(spark, source_dir):
    """Monthly patient engagement and rebooking, stored."""
    return _model(spark, source_dir, "fact_patients_engagement")


def fact_patients_engagement_as_written(spark, source_dir):
    """Patient engagement under the literal rules (one row per rebooking flag value)."""
    return _build(spark, source_dir, AS_WRITTEN).fact_patients_engagement


# -------------------------------------------------------------------- marts
def mart_doctors_monthly(spark, source_dir):
    """Bookings and distinct patients per doctor-month, split by engagement, stored."""
    return _model(spark, source_dir, "mart_doctors_monthly")


def mart_doctors_monthly_as_written(spark, source_dir):
    """Doctor monthly mart under the literal rules (NULL-doctor rows kept)."""
    return _build(spark, source_dir, AS_WRITTEN).mart_doctors_monthly


def mart_doctors_metrics(spark, source_dir):
    """Eleven monthly doctor KPIs, stored."""
    return _model(spark, source_dir, "mart_doctors_metrics")


def mart_doctors_metrics_as_written(spark, source_dir):
    """Monthly doctor KPIs under the literal rules (false flags counted)."""
    return _build(spark, source_dir, AS_WRITTEN).mart_doctors_metrics


def mart_patient_metrics(spark, source_dir):
    """Six monthly patient KPIs, stored."""
    return _model(spark, source_dir, "mart_patient_metrics")


def mart_patient_metrics_as_written(spark, source_dir):
    """Monthly patient KPIs under the literal rules (every row counted)."""
    return _build(spark, source_dir, AS_WRITTEN).mart_patient_metrics


def doctor_kpis_with_advance_bookings(spark, source_dir):
    """Doctor KPIs counting confirmed creations made on any day."""
    return _shared_build(spark, source_dir, DOCUMENTED.with_(same_day_only=False)).mart_doctors_metrics


def patient_kpis_with_advance_bookings(spark, source_dir):
    """Patient KPIs counting confirmed creations made on any day."""
    return _build(spark, source_dir, DOCUMENTED.with_(same_day_only=False)).mart_patient_metrics


def monthly_kpi_summary(spark, source_dir):
    """Doctor and patient KPIs side by side, one row per month in either."""
    b = _shared_build(spark, source_dir)
    return kpi_summary(b.mart_doctors_metrics, b.mart_patient_metrics)


def kpi_changes_after_month_close(spark, source_dir):
    """Doctor KPIs of each month as known at its close and as they stand now."""
    b = _build(spark, source_dir)
    expect_wide_rows(spark)
    versions = events.stacked_feeds(b.raw.patient_booking_events, b.raw.external_booking_events)
    return month_close.kpi_changes(b.booked_rows, versions, b.month_weeks, b.params)


def publish_kpi_changes(spark, source_dir, state_dir=None):
    """Doctor-months of the monthly mart that each night's events added, changed or removed.

    With the same ``state_dir`` only nights not yet published are worked out."""
    b = _build(spark, source_dir)
    expect_wide_rows(spark)
    store = _store(spark, "kpi-changes", state_dir)
    feeds = b.raw.patient_booking_events, b.raw.external_booking_events
    bounds = loads.cutoff_range(spark, *feeds)
    if bounds:
        mart_changes.publish_missing_nights(store, b.booked_rows, events.stacked_feeds(*feeds), b.month_weeks,
                                            b.params, FIRST_PUBLISHED_NIGHT, bounds[1])
    return mart_changes.published_changes(store)


def forecast_doctor_engagement(spark, source_dir):
    """Probability that each known doctor's coming month is an engaged one, from what is known as it starts."""
    raw, start = _raw(spark, source_dir), F.lit(FORECAST_MONTH).cast("timestamp_ntz")
    time_columns = dict.fromkeys(EVENT_FEEDS, ARRIVAL_COLUMN) | dict.fromkeys(BOOKING_FEEDS, "booking_date_time")
    past = {t: raw.get(t).where(F.col(c) < start) for t, c in time_columns.items()}
    store = _store(spark, "forecast")
    b = WarehouseBuild(spark, RawTables(calendars=raw.calendars, **past), DOCUMENTED, scratch=store)
    signals = forecast.doctor_month_signals(b.fact_doctors_engagement, b.doctor_weekly, b.dim_dates, FORECAST_MONTH)
    return forecast.engagement_probability(store.write("doctor_month_signals", signals), FORECAST_MONTH)


def calendar_monthly_utilization(spark, source_dir):
    """Active days, booked days and bookings per calendar and month."""
    return analytics.calendar_monthly_utilization(_build(spark, source_dir).fact_booking_calendar_daily)


def approx_unique_patients_per_doctor_month(spark, source_dir):
    """Bookings and approximate distinct patients per doctor-month (HyperLogLog)."""
    return analytics.approx_unique_patients(_build(spark, source_dir).confirmed_bookings)


def advance_booking_lead_days(spark, source_dir):
    """Median and 90th-percentile days from confirmed creation to visit, per month and feed."""
    b = _build(spark, source_dir)
    bookings = dimensions.dim_bookings(b.stg_patient_bookings, b.stg_external_bookings, with_feed=True)
    return analytics.advance_booking_lead_days(bookings, b.creations)


def clinic_monthly_bookings(spark, source_dir):
    """Confirmed same-day bookings, patients, doctors and mobile share per clinic-month."""
    b = _build(spark, source_dir)
    return analytics.clinic_monthly_bookings(b.confirmed_bookings, b.dim_calendars)


def doctor_engagement_streaks(spark, source_dir):
    """Longest and latest run of consecutive engaged months per doctor."""
    return analytics.engagement_streaks(_build(spark, source_dir).doctor_monthly)


def patient_cohort_retention(spark, source_dir):
    """Share of each first-booking-month cohort of patients active in later
    months, by confirmed bookings made on the visit day."""
    return analytics.patient_cohort_retention(_build(spark, source_dir).patient_instances)


def bookings_outside_active_range(spark, source_dir):
    """Bookings the calendar-day grid leaves out, with the reason."""
    b = _build(spark, source_dir)
    p = b.params
    bookings = dimensions.dim_bookings(b.stg_patient_bookings, b.stg_external_bookings, with_feed=True)
    return analytics.bookings_outside_active_range(bookings, b.stg_calendars, p.start, p.end, p.as_of)


def event_restatements(spark, source_dir):
    """Events delivered in several versions, per feed and month, with what changed."""
    raw = _raw(spark, source_dir)
    return analytics.event_restatements(events.stacked_feeds(raw.patient_booking_events,
                                                             raw.external_booking_events))


def doctor_kpis_by_specialization(spark, source_dir):
    """Monthly doctor engagement and bookings per normalised specialization."""
    b = _build(spark, source_dir)
    return analytics.doctor_kpis_by_specialization(b.mart_doctors_monthly, b.stg_doctors)


def patient_engagement_by_segment(spark, source_dir):
    """Monthly patient engagement per age band and gender."""
    b = _build(spark, source_dir)
    return analytics.patient_engagement_by_segment(b.fact_patients_engagement, b.stg_patients)


def clinic_capacity_utilisation(spark, source_dir):
    """Share of active calendar-days with a booking per clinic and month."""
    b = _build(spark, source_dir)
    util = analytics.calendar_monthly_utilization(b.fact_booking_calendar_daily)
    return analytics.clinic_capacity_utilisation(util, b.stg_calendars)


def doctor_engagement_churn(spark, source_dir):
    """Engaged doctors per month and how many stay engaged the next month."""
    b = _build(spark, source_dir)
    last_day = min(b.params.end - dt.timedelta(days=1), b.params.as_of)
    return analytics.doctor_engagement_churn(b.fact_doctors_engagement, last_day.replace(day=1))


def walk_in_share(spark, source_dir):
    """External bookings per clinic-month and the share made for walk-in patients."""
    b = _build(spark, source_dir)
    bookings = dimensions.dim_bookings(b.stg_patient_bookings, b.stg_external_bookings, with_feed=True)
    return analytics.walk_in_share(bookings, b.stg_calendars)


def cancellation_rate_by_lead_time(spark, source_dir):
    """Share of confirmed bookings later cancelled, by feed and lead-time band."""
    b = _build(spark, source_dir)
    bookings = dimensions.dim_bookings(b.stg_patient_bookings, b.stg_external_bookings, with_feed=True)
    return analytics.cancellation_rate_by_lead_time(bookings, b.fact_booking_events)


def reschedule_patterns(spark, source_dir):
    """How far rescheduled bookings move, per feed and month of the old slot."""
    raw = _raw(spark, source_dir)
    stacked = events.stacked_feeds(raw.patient_booking_events, raw.external_booking_events)
    latest = events.latest_versions(stacked, keep=[c for c in stacked.columns if c != events.EVENT_KEY])
    return analytics.reschedule_patterns(latest)


def doctor_engagement_shortfall(spark, source_dir):
    """Weeks, bookings and mobile bookings lacking in each doctor-month that missed engagement."""
    b = _shared_build(spark, source_dir)
    return analytics.doctor_engagement_shortfall(b.doctor_monthly, b.doctor_weekly, b.params.doctor_min_bookings)


def booking_lifecycle(spark, source_dir):
    """When each booking was made, moved or cancelled, and its current status."""
    b = _build(spark, source_dir)
    bookings = dimensions.dim_bookings(b.stg_patient_bookings, b.stg_external_bookings, with_feed=True)
    return analytics.booking_lifecycle(bookings, events.stacked_feeds(b.raw.patient_booking_events,
                                                                      b.raw.external_booking_events))


def doctor_bookings_not_counted(spark, source_dir):
    """How many bookings of each doctor and month the KPIs leave out, and why."""
    b = _build(spark, source_dir)
    p = b.params
    months = grid.calendar_months(b.stg_calendars, p.start, p.end, p.as_of)
    return analytics.doctor_bookings_not_counted(b.dim_bookings, months, b.fact_booking_events, p.start, p.end)


def same_day_cancellations(spark, source_dir):
    """Confirmed bookings made on the visit day, per doctor and month, and
    how many of them were cancelled that day."""
    b = _build(spark, source_dir)
    return analytics.same_day_cancellations(b.confirmed_bookings, b.fact_booking_events)


# ------------------------------------------------------------------- builds
def build_doctor_kpis(spark, source_dir, state_dir=None):
    """Nightly build of every table up to the monthly doctor KPIs."""
    b = _warehouse(spark, source_dir, "doctor-kpis", state_dir)
    return b.build(["dim_dates", "dim_calendars", "dim_bookings", "fact_booking_events",
                    "fact_booking_calendar_daily", "fact_doctors_engagement", "mart_doctors_monthly",
                    "mart_doctors_metrics"])["mart_doctors_metrics"]


def build_patient_kpis(spark, source_dir, state_dir=None):
    """Nightly build of every table up to the monthly patient KPIs."""
    b = _warehouse(spark, source_dir, "patient-kpis", state_dir)
    return b.build(["dim_dates", "dim_calendars", "dim_bookings", "fact_booking_events",
                    "fact_booking_calendar_daily", "fact_patients_engagement",
                    "mart_patient_metrics"])["mart_patient_metrics"]


def _test_tables(b: WarehouseBuild, staged_events: dict[str, DataFrame]) -> dict[str, DataFrame]:
    tables = b.build_all()
    for name in ("stg_patients", "stg_doctors", "stg_clinics", "stg_calendars",
                 "stg_patient_bookings", "stg_external_bookings"):
        tables[name] = b.table(name)
    tables.update(staged_events)
    return tables


def _staged_events(spark, raw: RawTables, store: TableStore | None) -> dict[str, DataFrame]:
    """Both staging event tables after nightly strict loads (feeds in parallel)."""
    def one(feed_src):
        feed, src = feed_src
        name = loads.STAGING_NAMES[feed]
        tables = loads.replay_event_loads(spark, {feed: src}, *loads.cutoff_range(spark, src))
        return name, (store.write(name, tables[name]) if store else tables[name])

    feeds = [("patient", raw.patient_booking_events), ("external", raw.external_booking_events)]
    with ThreadPoolExecutor(max_workers=2) as pool:
        return dict(pool.map(one, feeds))


def build_warehouse(spark, source_dir, state_dir=None):
    """Build and store all thirteen tables, run the declared data tests
    (results stored beside them) and report each table's row count."""
    b = _warehouse(spark, source_dir, "warehouse", state_dir)
    built = b.build_all()
    results = quality.run_tests(declared_suite(), _test_tables(b, _staged_events(spark, b.raw, b.store)))
    b.store.write("data_test_results", results)
    return _union([built[n].agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "row_count") for n in STORED_TABLES])


def run_data_tests(spark, source_dir, state_dir=None):
    """Evaluate the 52 declared tests on a documented build; store and
    return one status row per test.  From the command line a failed test
    fails the run, after its results are stored."""
    b = _warehouse(spark, source_dir, "data-tests", state_dir)
    results = quality.run_tests(declared_suite(), _test_tables(b, _staged_events(spark, b.raw, b.store)))
    return b.store.write("data_test_results", results)


def release_warehouse(spark, source_dir, state_dir=None):
    """Build every model apart from those in use, test it, and release what
    passes and rests on released models; one row per model.

    From the command line a failed test fails the run, after the release."""
    releases = _store(spark, "release", state_dir)
    candidates = TableStore(spark, releases.path(f"candidates/{uuid.uuid4().hex[:12]}"))
    b = WarehouseBuild(spark, _raw(spark, source_dir), DOCUMENTED, candidates)
    results = quality.run_tests(declared_suite(), _test_tables(b, _staged_events(spark, b.raw, b.store)))
    folders = {m: source_dir if m in release.STAGING_VIEWS else candidates.path(m) for m in release.MODELS}
    return release.release(releases, folders, results)


def publish_warehouse(spark, source_dir, state_dir=None, database=None):
    """Register all models under their names in the catalog and profile every column as read back by name."""
    store = _store(spark, "published", state_dir)
    # A folder of its own for each publication, so that readers of the one before are not disturbed.
    tables = TableStore(spark, store.path(uuid.uuid4().hex[:12]))
    b = WarehouseBuild(spark, _raw(spark, source_dir), DOCUMENTED, tables, partitioning={})
    built = b.build_all() | {n: df.select(*loads.OUTPUT_COLUMNS) for n, df in _staged_events(spark, b.raw, tables).items()}
    views = {view: (table_path(source_dir, t), DECLARED_COLUMNS[t]) for view, t in release.STAGING_VIEWS.items()}
    names = publish.publish(spark, views, {n: (tables.path(n), df.schema) for n, df in built.items()}, database)
    return publish.profile(spark, names)


def quarantine_failing_rows(spark, source_dir, state_dir=None):
    """Set aside the raw rows that fail a data test, build the warehouse from
    the others and test it; one row for each row id and test that it failed."""
    store = _store(spark, "quarantine", state_dir)
    accepted = quarantine.set_aside(store, _raw(spark, source_dir))
    b = WarehouseBuild(spark, accepted, DOCUMENTED, store)
    results = quality.run_tests(declared_suite(), _test_tables(b, _staged_events(spark, accepted, store)))
    quality.raise_on_failures(store.write("data_test_results", results))
    return quarantine.quarantine_report(store)


# ---------------------------------------------------------- quality checks
def check_not_null(spark, source_dir):
    """NULL counts of the columns declared not null on the raw tables."""
    raw = _raw(spark, source_dir)
    by_table: dict[str, list[str]] = {}
    for t, c in RAW_NOT_NULL:
        by_table.setdefault(t, []).append(c)
    return _union([quality.check_not_null(raw.get(t), t, cols) for t, cols in by_table.items()])


def check_primary_keys(spark, source_dir):
    """NULL or repeated primary keys of the raw tables and the stacked bookings."""
    raw = _raw(spark, source_dir)
    keys = [("patients", "patient_id"), ("doctors", "doctor_id"), ("clinics", "clinic_id"),
            ("calendars", "calendar_id"), ("patient_bookings", "booking_id"),
            ("external_bookings", "booking_id"), ("patient_booking_events", "booking_event_id"),
            ("external_booking_events", "booking_event_id")]
    checks = [quality.check_primary_key(raw.get(t), t, c) for t, c in keys]
    stacked = dimensions.dim_bookings(raw.patient_bookings, raw.external_bookings)
    checks.append(quality.check_primary_key(stacked, "dim_bookings", "booking_id"))
    return _union(checks)


def check_unique(spark, source_dir):
    """Repeated values of the columns declared unique on the built tables."""
    b = _build(spark, source_dir, stored="check-unique")
    b.build([t for t, _ in UNIQUE])
    return _union([quality.check_unique(b.table(t), t, c) for t, c in UNIQUE])


def check_composite_keys(spark, source_dir):
    """NULL parts or repeats of the month-and-entity keys of the built tables."""
    b = _build(spark, source_dir, stored="check-keys")
    b.build([t for t, _ in COMPOSITE_KEYS])
    frames = []
    for t, (month, entity) in COMPOSITE_KEYS:
        frames.append(quality.check_composite_key(b.table(t), t, [month, entity])
                      .select("table_name", "year_month", F.col(entity).alias("entity_id"), "row_count"))
    return _union(frames)


def check_foreign_keys(spark, source_dir):
    """Orphan rows and values for each declared relationship of the built tables."""
    b = _build(spark, source_dir, stored="check-fk")
    tables = b.build(sorted({t for fk in FOREIGN_KEYS for t in (fk[0], fk[2])}))
    return quality.foreign_key_report(FOREIGN_KEYS, tables)


def check_accepted_values(spark, source_dir):
    """Values outside the declared booked_by and event_owner_type lists."""
    raw = _raw(spark, source_dir)
    raw_name = {"stg_patient_bookings": "patient_bookings", "stg_external_bookings": "external_bookings",
                "stg_patient_booking_events": "patient_booking_events",
                "stg_external_booking_events": "external_booking_events"}
    return _union([quality.check_accepted_values(raw.get(raw_name[t]), raw_name[t], c, list(v))
                   for t, c, v in ACCEPTED_VALUES])


def check_source_freshness(spark, source_dir):
    """Age of each raw table's newest row against a 24-hour limit."""
    raw = _raw(spark, source_dir)
    return _union([monitoring.check_freshness(raw.get(t) if col else None, t, col, MONITOR_AS_OF,
                                              FRESHNESS_HOURS, spark=spark)
                   for t, col in TIME_COLUMNS.items()])


def check_volume_anomalies(spark, source_dir):
    """Days whose row count deviates from the preceding 14 days of a raw table."""
    raw = _raw(spark, source_dir)
    return monitoring.check_volume({t: (raw.get(t), col) for t, col in TIME_COLUMNS.items() if col})


def monitor_sources(spark, source_dir):
    """Freshness and volume status per raw table, stored as a monitoring table."""
    fresh = check_source_freshness(spark, source_dir).select(
        "table_name", F.lit("freshness").alias("check"), "status",
        F.when(F.col("status") == "skipped", F.lit(None).cast("bigint"))
        .otherwise(F.when(F.col("status") == "fail", 1).otherwise(0).cast("bigint")).alias("failures"))
    anomalies = check_volume_anomalies(spark, source_dir).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("_bad"))
    tables = spark.createDataFrame([(t, c is not None) for t, c in TIME_COLUMNS.items()],
                                   "table_name string, _checked boolean")
    volume = (tables.join(anomalies, "table_name", "left")
              .select("table_name", F.lit("volume").alias("check"),
                      F.when(~F.col("_checked"), F.lit("skipped"))
                      .when(F.coalesce("_bad", F.lit(0)) > 0, F.lit("fail")).otherwise(F.lit("pass"))
                      .alias("status"),
                      F.when(F.col("_checked"), F.coalesce("_bad", F.lit(0)).cast("bigint"))
                      .alias("failures")))
    out = fresh.unionByName(volume)
    return _store(spark, "monitoring").write("source_monitoring", out)


def log_source_snapshot(spark, source_dir, state_dir=None, observed_at=None):
    """Append the row counts of the tables without a load time to their snapshot log, and check the whole log."""
    raw = _raw(spark, source_dir)
    log = _store(spark, "snapshots", state_dir).path("source_snapshots")
    observed = observed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    monitoring.snapshot({t: raw.get(t) for t in SNAPSHOT_TABLES}, observed).coalesce(1).write.mode("append").parquet(log)
    return monitoring.check_snapshots(spark.read.parquet(log))


def booking_id_feed_clashes(spark, source_dir):
    """Booking ids used by both booking feeds, with row counts and patient agreement."""
    raw = _raw(spark, source_dir)
    return analytics.booking_id_feed_clashes(raw.patient_bookings, raw.external_bookings)


# -------------------------------------------------------------- event loads
def _feeds(raw: RawTables) -> dict[str, DataFrame]:
    return {"patient": raw.patient_booking_events, "external": raw.external_booking_events}


def _replayed(spark, source_dir, lookback=None, label="event-load", state_dir=None) -> DataFrame:
    """Event fact after nightly loads at every midnight of the arrivals.

    With a ``state_dir`` that was loaded before only the missing nights run;
    otherwise history is backfilled in one pass before the last night."""
    raw = _raw(spark, source_dir)
    p, e = raw.patient_booking_events, raw.external_booking_events
    first, last = loads.cutoff_range(spark, p, e)
    fact = loads.backfill_then_run_nightly(spark, _store(spark, label, state_dir), p, e, first, last, lookback)
    return fact.select(*loads.OUTPUT_COLUMNS)


def incremental_event_load(spark, source_dir, state_dir=None):
    """Event fact after strict nightly loads at every midnight of the arrivals."""
    return _replayed(spark, source_dir, state_dir=state_dir)


def incremental_event_load_lookback(spark, source_dir, state_dir=None):
    """Event fact after nightly loads that re-read one hour behind the mark."""
    return _replayed(spark, source_dir, LOOKBACK, "event-load-lookback", state_dir)


def resume_event_load(spark, source_dir, state_dir=None):
    """Run the nightly loads that the stored event tables lack, and return the log of every night and feed.

    The first night takes all history; each later one continues from the
    tables that the night before stored."""
    raw = _raw(spark, source_dir)
    p, e = raw.patient_booking_events, raw.external_booking_events
    bounds = loads.cutoff_range(spark, p, e)
    last = max(FIRST_LOGGED_NIGHT, bounds[1]) if bounds else FIRST_LOGGED_NIGHT
    return loads.load_missing_nights(_store(spark, "resumed-load", state_dir), p, e, FIRST_LOGGED_NIGHT, last)


def late_events_lost_by_strict_load(spark, source_dir):
    """Events the strict nightly load never stores, with how late they arrived."""
    raw = _raw(spark, source_dir)
    feeds = _feeds(raw)
    tables = loads.replay_event_loads(spark, feeds, *loads.cutoff_range(spark, *feeds.values()))
    return loads.late_events_lost(raw.patient_booking_events, raw.external_booking_events,
                                  tables[loads.FACT_NAME])


def full_refresh_event_load(spark, source_dir):
    """Discard stored event tables and load both feeds whole."""
    raw = _raw(spark, source_dir)
    store = _store(spark, "full-refresh")
    fact = loads.full_refresh_event_load(store, raw.patient_booking_events,
                                         raw.external_booking_events, FULL_REFRESH_LOADED_AT)
    return fact.select(*loads.OUTPUT_COLUMNS)


def daily_incremental_refresh(spark, source_dir, state_dir=None):
    """Nightly refresh: load the nights that the stored events lack (all
    history at first, in one pass), then rebuild and store every downstream
    table; returns tonight's doctor KPIs."""
    raw = _raw(spark, source_dir)
    feeds = _feeds(raw)
    first, last = loads.cutoff_range(spark, *feeds.values())
    store = _store(spark, "nightly", state_dir)
    fact = loads.backfill_then_run_nightly(spark, store, raw.patient_booking_events,
                                           raw.external_booking_events, first, last)
    build = WarehouseBuild(spark, raw, DOCUMENTED, TableStore(spark, store.path("tonight")),
                           event_log=fact.select(*EVENT_COLUMNS))
    tables = build.build(["fact_booking_calendar_daily", "fact_doctors_engagement", "fact_patients_engagement",
                          "mart_doctors_monthly", "mart_doctors_metrics", "mart_patient_metrics"])
    return tables["mart_doctors_metrics"]


def new_events_by_event_time(spark, source_dir):
    """Event rows newer, by event time, than the newest already stored."""
    raw = _raw(spark, source_dir)
    src = raw.patient_booking_events
    target = src.where(F.col(ARRIVAL_COLUMN) < F.lit(LOADED_BEFORE).cast("timestamp_ntz"))
    return events.new_by_event_time(src, target)


def new_events_by_load_time(spark, source_dir):
    """Event rows of both feeds that arrived after the latest stored arrival."""
    raw = _raw(spark, source_dir)
    p, e = raw.patient_booking_events, raw.external_booking_events
    cut = F.lit(LOADED_BEFORE).cast("timestamp_ntz")
    target = p.where(F.col(ARRIVAL_COLUMN) < cut).unionByName(e.where(F.col(ARRIVAL_COLUMN) < cut))
    return events.new_by_load_time(p, e, target).select("feed", *EVENT_COLUMNS, ARRIVAL_COLUMN)


def upsert_booking_events(spark, source_dir):
    """Merge the events that arrived on one day into the stored fact."""
    raw = _raw(spark, source_dir)
    p, e = raw.patient_booking_events, raw.external_booking_events
    cut = F.lit(LOADED_BEFORE).cast("timestamp_ntz")
    day_end = F.lit(LOADED_BEFORE + dt.timedelta(days=1)).cast("timestamp_ntz")

    def before(df):
        return df.where(F.col(ARRIVAL_COLUMN) < cut)

    def on_day(df):
        return df.where((F.col(ARRIVAL_COLUMN) >= cut) & (F.col(ARRIVAL_COLUMN) < day_end))

    store = _store(spark, "upsert")
    part = events.event_partition()
    store.write_partitioned("fact_booking_events", events.fact_booking_events(before(p), before(e)), part)
    batch = events.fact_booking_events(on_day(p), on_day(e))
    merged = store.merge_partitions("fact_booking_events", batch, [events.EVENT_KEY], part)
    return merged.select(*EVENT_COLUMNS)


def _stream_run(spark, source_dir, label: str, state_dir: str | None) -> str:
    """Folder of a stream's tables and checkpoint, with the session sized for its feeds."""
    apply_session_conf(spark)
    tune_shuffle_partitions(spark, [table_path(source_dir, t) for t in ("patient_booking_events", "external_booking_events")])
    return state_dir or new_run_dir(spark, label)


def stream_booking_events(spark, source_dir, state_dir=None):
    """Stream both feeds into the event table (checkpointed upserts).

    With the same ``state_dir`` the next run takes only new files."""
    run = _stream_run(spark, source_dir, "stream-events", state_dir)
    store = TableStore(spark, f"{run}/tables")
    streams.stream_booking_events(spark, table_path(source_dir, "patient_booking_events"),
                                  table_path(source_dir, "external_booking_events"),
                                  store, f"{run}/checkpoint", FILES_PER_BATCH)
    return streams.streamed_event_table(store)


def stream_event_volume_by_day(spark, source_dir, state_dir=None):
    """Stream both feeds into per-day delivery, distinct and late counts.

    With the same ``state_dir`` the next run takes only new files."""
    run = _stream_run(spark, source_dir, "stream-volume", state_dir)
    store = TableStore(spark, f"{run}/tables")
    streams.stream_event_volume_by_day(spark, table_path(source_dir, "patient_booking_events"),
                                       table_path(source_dir, "external_booking_events"),
                                       store, f"{run}/checkpoint", FILES_PER_BATCH)
    return streams.event_volume_table(store)


def live_doctor_engagement(spark, source_dir, state_dir=None):
    """Weekly doctor engagement brought up to date with the new files of both event streams.

    With the same ``state_dir`` the next run revises the weeks it stored."""
    run = _stream_run(spark, source_dir, "live-engagement", state_dir)
    store = TableStore(spark, f"{run}/tables")
    live.stream_doctor_engagement(spark, table_path(source_dir, "patient_booking_events"),
                                  table_path(source_dir, "external_booking_events"), _build(spark, source_dir).booked_rows,
                                  store, f"{run}/checkpoint", FILES_PER_BATCH)
    return live.live_weeks(store)
