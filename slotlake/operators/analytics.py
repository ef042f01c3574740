"""Operational analytics over the grid, the bookings and the event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.functions.numeric import percent


def calendar_monthly_utilization(daily: DataFrame) -> DataFrame:
    """Per calendar and month: active days, booked days and bookings.

    Days are collected as 31-bit day-of-month masks (bitwise OR), which
    combine map-side at calendar-month grain; the distinct day counts are
    the masks' popcounts, so no day-level row is shuffled.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("date_day") - 1)
    booked = F.col("booking_id").isNotNull()
    return (daily.groupBy("calendar_id", "year_month")
            .agg(F.bit_or(bit).alias("_active"),
                 F.bit_or(F.when(booked, bit).otherwise(F.lit(0).cast("long"))).alias("_booked"),
                 F.count("booking_id").alias("bookings"))
            .select("calendar_id", "year_month",
                    F.bit_count("_active").cast("bigint").alias("active_days"),
                    F.bit_count("_booked").cast("bigint").alias("booked_days"),
                    "bookings"))


def approx_unique_patients(pairs: DataFrame, rsd: float = 0.05,
                           keep_null_doctor: bool = False) -> DataFrame:
    """Bookings and HyperLogLog++ distinct patients per doctor-month.

    The sketch has a fixed size per group, so a doctor with a huge number
    of patients costs the same memory as a small one.
    """
    src = pairs if keep_null_doctor else pairs.where(F.col("doctor_id").isNotNull())
    return (src.groupBy("year_month", "doctor_id")
            .agg(F.count("booking_id").alias("nb_of_bookings"),
                 F.approx_count_distinct("patient_id", rsd).alias("approx_unique_patients")))


def advance_booking_lead_days(bookings_with_feed: DataFrame, creations: DataFrame,
                              accuracy: int = 10_000) -> DataFrame:
    """Days from confirmed creation to visit, per visit month and feed.

    Median and 90th percentile come from ``percentile_approx`` (a bounded
    quantile sketch per group; rank error about 1/accuracy of the rows).
    """
    b = (bookings_with_feed.where(F.col("booking_date_time").isNotNull())
         .select("booking_id", "booking_date_time", "feed"))
    e = creations.select("booking_id", "event_day")
    pairs = (b.join(e, "booking_id")
             .select("feed", F.trunc(F.to_date("booking_date_time"), "month").alias("year_month"),
                     F.datediff(F.to_date("booking_date_time"), F.col("event_day")).alias("lead_days")))
    return (pairs.groupBy("year_month", "feed")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 (F.count_if(F.col("lead_days") == 0) / F.count(F.lit(1))).alias("same_day_share"),
                 F.percentile_approx("lead_days", 0.5, accuracy).cast("int").alias("median_lead_days"),
                 F.percentile_approx("lead_days", 0.9, accuracy).cast("int").alias("p90_lead_days")))


def booking_id_feed_clashes(patient: DataFrame, external: DataFrame) -> DataFrame:
    """Booking ids present in both feeds, with row counts per feed and
    whether all their rows name the same non-NULL patient."""
    def per_id(df: DataFrame, prefix: str) -> DataFrame:
        return (df.where(F.col("booking_id").isNotNull()).groupBy("booking_id")
                .agg(F.count(F.lit(1)).alias(f"{prefix}_rows"),
                     F.count("patient_id").alias(f"{prefix}_with_patient"),
                     F.min("patient_id").alias(f"{prefix}_min"),
                     F.max("patient_id").alias(f"{prefix}_max")))
    p, e = per_id(patient, "patient"), per_id(external, "external")
    same = ((F.col("patient_with_patient") == F.col("patient_rows"))
            & (F.col("external_with_patient") == F.col("external_rows"))
            & (F.col("patient_min") == F.col("patient_max"))
            & (F.col("external_min") == F.col("external_max"))
            & (F.col("patient_min") == F.col("external_min")))
    return (p.join(e, "booking_id")
            .select("booking_id", "patient_rows", "external_rows",
                    F.coalesce(same, F.lit(False)).alias("same_patient")))


def clinic_monthly_bookings(pairs: DataFrame, calendars: DataFrame) -> DataFrame:
    """Confirmed same-day bookings per clinic and month.

    Each confirmed pair is attributed to the clinic of its calendar (via a
    per-calendar lookup reduced to distinct (calendar_id, clinic_id) first),
    then counted with distinct patients and doctors and the mobile share.
    """
    clinic_of = calendars.select("calendar_id", "clinic_id").distinct()
    joined = pairs.join(clinic_of, "calendar_id")
    return (joined.groupBy("clinic_id", "year_month")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_distinct("patient_id").alias("distinct_patients"),
                 F.count_distinct("doctor_id").alias("distinct_doctors"),
                 F.count_if("is_mobile").alias("mobile_bookings"))
            .withColumn("mobile_share", F.col("mobile_bookings") / F.col("bookings")))


def engagement_streaks(monthly: DataFrame, entity: str = "doctor_id") -> DataFrame:
    """Longest and latest run of consecutive engaged months per entity.

    Gaps and islands over engaged months only: months minus their rank
    within the entity give a constant per run of consecutive months.  The
    window per entity holds at most one row per month.
    """
    from pyspark.sql import Window
    engaged = (monthly.where(F.col("is_engaged_month") & F.col(entity).isNotNull())
               .select(entity, "year_month"))
    w = Window.partitionBy(entity).orderBy("year_month")
    index = F.year("year_month") * 12 + F.month("year_month")
    runs = (engaged.withColumn("_island", index - F.row_number().over(w))
            .groupBy(entity, "_island")
            .agg(F.min("year_month").alias("start"), F.max("year_month").alias("end"),
                 F.count(F.lit(1)).alias("months")))
    return (runs.groupBy(entity)
            .agg(F.max("months").alias("longest_streak_months"),
                 F.max_by("months", "end").alias("latest_streak_months"),
                 F.max("end").alias("latest_engaged_month"),
                 F.sum("months").alias("engaged_months")))


def patient_cohort_retention(instances: DataFrame) -> DataFrame:
    """Monthly retention of patients grouped by their first booking month.

    Patient-months are reduced to distinct pairs first (one row per patient
    and month, whatever the booking volume); the cohort of a patient is its
    earliest month.  Patients without an id are left out.
    """
    from slotlake.functions.dates import month_gap
    active = (instances.where(F.col("patient_id").isNotNull())
              .select("patient_id", "year_month").distinct())
    first = active.groupBy("patient_id").agg(F.min("year_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_month = (active.join(first, "patient_id")
                 .groupBy("cohort_month", "year_month")
                 .agg(F.count(F.lit(1)).alias("active_patients")))
    return (per_month.join(F.broadcast(sizes), "cohort_month")
            .select("cohort_month", "year_month",
                    month_gap("cohort_month", "year_month").alias("months_since_first"),
                    "cohort_size", "active_patients",
                    (F.col("active_patients") / F.col("cohort_size")).alias("retention_rate")))


def bookings_outside_active_range(bookings_with_feed: DataFrame, calendars: DataFrame,
                                  start, end, as_of) -> DataFrame:
    """Bookings the calendar-day grid leaves out, with the reason.

    A booking is on the grid when it has a calendar and a visit time, the
    calendar is active in the visit month and the visit lies in the
    reporting period.  Calendars are looked up by id (one row per calendar),
    so the join is a many-to-one equi-join.
    """
    from slotlake.functions.dates import month_start
    b = bookings_with_feed
    cal = calendars.select(F.col("calendar_id").alias("_cal"), F.col("created_at").alias("_created"),
                           F.col("removed_at").alias("_removed"))
    visit = F.to_date("booking_date_time")
    visit_month = F.trunc(visit, "month")
    last_month = F.trunc(F.lit(min(end - dt.timedelta(days=1), as_of)), "month")
    reason = (F.when(F.col("booked_calendar_id").isNull(), F.lit("no_calendar"))
              .when(F.col("booking_date_time").isNull(), F.lit("no_visit_time"))
              .when(F.col("_cal").isNull(), F.lit("unknown_calendar"))
              .when((visit < F.lit(start)) | (visit >= F.lit(end)) | (visit_month > last_month),
                    F.lit("outside_reporting_period"))
              .when(F.col("_created").isNull(), F.lit("calendar_without_creation_date"))
              .when(visit_month < month_start(F.col("_created")), F.lit("before_calendar_created"))
              .when(F.col("_removed").isNotNull() & (visit_month > month_start(F.col("_removed"))),
                    F.lit("after_calendar_removed")))
    joined = b.join(cal, b["booked_calendar_id"] == cal["_cal"], "left")
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("feed", "booking_id", "booked_calendar_id", "booking_date_time", "reason"))


def _varies(column: str):
    """Whether a group's values differ, NULL being a value of its own."""
    missing = F.col(column).isNull()
    return (F.coalesce(F.min(column) < F.max(column), F.lit(False))
            | (F.bool_or(missing) & ~F.bool_and(missing)))


def event_restatements(stacked_events: DataFrame) -> DataFrame:
    """Events delivered in more than one version, per feed and month of
    their first version: how many, how many changed status or source, and
    the average hours between first and last version.

    Versions are reduced per (feed, event id) first; the per-month counts
    then aggregate one row per event.
    """
    per_event = (stacked_events.groupBy("feed", "booking_event_id")
                 .agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"),
                      _varies("status").alias("_status_changed"), _varies("source").alias("_source_changed"))
                 .where(F.col("_last") > F.col("_first")))
    lag_hours = (F.timestamp_diff("MICROSECOND", "_first", "_last").cast("double")
                 / F.lit(3_600_000_000.0))
    return (per_event.groupBy("feed", F.trunc(F.to_date("_first"), "month").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("restated_events"),
                 F.count_if("_status_changed").alias("status_changes"),
                 F.count_if("_source_changed").alias("source_changes"),
                 F.avg(lag_hours).alias("avg_restatement_lag_hours")))


# Spellings of one specialization that the doctor export mixes.
SPECIALIZATION_ALIASES = {"dentist": "dentistry"}
# Patient standing for unregistered walk-ins (booked by secretaries).
WALK_IN_PATIENT_ID = 1
# Upper bounds (exclusive) and labels of the patient age bands.
AGE_BANDS = [(18, "0-17"), (35, "18-34"), (50, "35-49"), (65, "50-64"), (121, "65+")]


def current_doctors(doctors: DataFrame) -> DataFrame:
    """One row per doctor: the version with the latest update (a doctor
    exported twice keeps its current version), specialization normalised:
    lower-cased, trimmed, aliases merged, missing as 'unknown'."""
    from slotlake.functions.rows import latest_per_key
    latest = latest_per_key(doctors.select("doctor_id", "specialization", "updated_at", "created_at"),
                            ["doctor_id"], ["updated_at", "created_at", "specialization"])
    spec = F.lower(F.trim("specialization"))
    for alias, canonical in SPECIALIZATION_ALIASES.items():
        spec = F.when(spec == alias, F.lit(canonical)).otherwise(spec)
    spec = F.when(spec.isNull() | (spec == ""), F.lit("unknown")).otherwise(spec)
    return latest.select("doctor_id", spec.alias("specialization"))


def doctor_kpis_by_specialization(monthly: DataFrame, doctors: DataFrame) -> DataFrame:
    """Monthly doctor figures per specialization from the doctor mart."""
    joined = monthly.join(current_doctors(doctors), "doctor_id", "left")
    spec = F.coalesce("specialization", F.lit("unknown"))
    out = (joined.groupBy("year_month", spec.alias("specialization"))
           .agg(F.count("doctor_id").alias("doctors"),
                F.count_if("is_engaged_month").alias("engaged_doctors"),
                F.count_if("is_first_engaged_month").alias("new_engaged_doctors"),
                F.sum("nb_of_bookings").cast("bigint").alias("bookings"),
                F.sum("nb_of_unique_patient_visits").cast("bigint").alias("unique_patient_visits")))
    return out.withColumn("percent_engaged", percent("engaged_doctors", "doctors"))


def patient_segments(patients: DataFrame) -> DataFrame:
    """One row per patient id with age band and normalised gender.

    Ages outside 0-120 or missing are 'unknown'; the walk-in placeholder
    patient is its own band.
    """
    band = F.lit("unknown")
    for upper, label in reversed(AGE_BANDS):
        band = F.when((F.col("patient_age") >= 0) & (F.col("patient_age") < upper), F.lit(label)).otherwise(band)
    band = F.when(F.col("patient_id") == WALK_IN_PATIENT_ID, F.lit("walk_in")).otherwise(band)
    g = F.lower(F.trim("gender"))
    gender = (F.when(g.isin("female", "f"), F.lit("female"))
              .when(g.isin("male", "m"), F.lit("male"))
              .when(g == "other", F.lit("other")).otherwise(F.lit("unknown")))
    per_row = patients.select("patient_id", band.alias("age_band"), gender.alias("gender"))
    return per_row.groupBy("patient_id").agg(F.min("age_band").alias("age_band"),
                                            F.min("gender").alias("gender"))


def patient_engagement_by_segment(engagement: DataFrame, patients: DataFrame) -> DataFrame:
    """Monthly patient engagement per age band and gender.

    Bookings without a patient id form a segment of their own, 'no patient
    id', that counts bookings but no patients: nobody knows how many made
    them.
    """
    seg = patient_segments(patients)
    joined = engagement.join(seg, "patient_id", "left")
    known = F.col("patient_id").isNotNull()

    def segment(column):
        return F.when(known, F.coalesce(column, F.lit("unknown"))).otherwise(F.lit("no patient id")).alias(column)

    return (joined.groupBy("year_month", segment("age_band"), segment("gender"))
            .agg(F.count("patient_id").alias("patients"),
                 F.count_if(known & F.col("is_engaged_month")).alias("engaged_patients"),
                 F.count_if(known & F.col("is_rebooking")).alias("rebooking_patients"),
                 F.sum("number_of_bookings").cast("bigint").alias("bookings"),
                 F.sum("number_of_bookings_w_mobile_app").cast("bigint").alias("mobile_bookings")))


def clinic_capacity_utilisation(utilisation: DataFrame, calendars: DataFrame) -> DataFrame:
    """Share of active calendar-days with at least one booking, per clinic
    and month, from the per-calendar utilisation (calendars weighted by
    their active days)."""
    clinic_of = calendars.select("calendar_id", "clinic_id").distinct()
    per_clinic = (utilisation.join(clinic_of, "calendar_id")
                  .groupBy("clinic_id", "year_month")
                  .agg(F.count(F.lit(1)).alias("calendars"),
                       F.sum("active_days").cast("bigint").alias("active_calendar_days"),
                       F.sum("booked_days").cast("bigint").alias("booked_calendar_days"),
                       F.sum("bookings").cast("bigint").alias("bookings")))
    return per_clinic.withColumn("utilisation_percent",
                                 percent("booked_calendar_days", "active_calendar_days"))


def doctor_engagement_churn(engagement: DataFrame, last_month: dt.date) -> DataFrame:
    """Per month: engaged doctors, how many stay engaged the next month and
    how many drop out, for the months before ``last_month``.

    Each doctor's next month comes from a window over that doctor's months
    (at most one row per month).
    """
    from pyspark.sql import Window
    w = Window.partitionBy("doctor_id").orderBy("year_month")
    nxt = F.lead("year_month").over(w)
    nxt_engaged = F.lead("is_engaged_month").over(w)
    doc = (engagement.where(F.col("doctor_id").isNotNull())
           .select("doctor_id", "year_month", "is_engaged_month",
                   nxt.alias("_next_month"), nxt_engaged.alias("_next_engaged")))
    stays = (F.col("_next_month") == F.add_months("year_month", 1)) & F.col("_next_engaged")
    engaged = doc.where("is_engaged_month").withColumn("_stays", F.coalesce(stays, F.lit(False)))
    out = (engaged.where(F.col("year_month") < F.lit(last_month))
           .groupBy("year_month")
           .agg(F.count(F.lit(1)).alias("engaged_doctors"),
                F.count_if("_stays").alias("retained_next_month"))
           .withColumn("churned_next_month", F.col("engaged_doctors") - F.col("retained_next_month")))
    return out.withColumn("churn_percent", percent("churned_next_month", "engaged_doctors"))


# Lead-time bands (days from creation to visit), inclusive upper bounds.
LEAD_TIME_BANDS = [(0, "same day"), (7, "1-7 days"), (30, "8-30 days")]
LONGEST_LEAD_BAND = "over 30 days"


def walk_in_share(bookings_with_feed: DataFrame, calendars: DataFrame,
                  walk_in_patient: int = WALK_IN_PATIENT_ID) -> DataFrame:
    """Per clinic and visit month: external bookings and the share made for
    the walk-in placeholder patient (unregistered demand)."""
    ext = (bookings_with_feed.where((F.col("feed") == "external") & F.col("booking_date_time").isNotNull())
           .select(F.col("booked_calendar_id").alias("calendar_id"), "patient_id",
                   F.trunc(F.to_date("booking_date_time"), "month").alias("year_month")))
    clinic_of = calendars.select("calendar_id", "clinic_id").distinct()
    walk_in = F.coalesce(F.col("patient_id") == walk_in_patient, F.lit(False))
    out = (ext.join(clinic_of, "calendar_id")
           .groupBy("clinic_id", "year_month")
           .agg(F.count(F.lit(1)).alias("external_bookings"), F.count_if(walk_in).alias("walk_in_bookings")))
    return out.withColumn("walk_in_percent", percent("walk_in_bookings", "external_bookings"))


def cancellation_rate_by_lead_time(bookings_with_feed: DataFrame, events: DataFrame) -> DataFrame:
    """Share of confirmed bookings later cancelled, by feed and lead-time band.

    Both feeds may use one booking id, so events belong to a booking when
    id and calendar match; it is cancelled when any of them is a
    'booking-cancelled' event.  A booking exported twice counts once.
    """
    creations = (events.where((F.col("event_type") == "booking-created")
                              & (F.lower("status") == "confirmed"))
                 .groupBy("booking_id", "calendar_id").agg(F.min(F.to_date("created_at")).alias("_created_day")))
    cancelled = (events.where(F.col("event_type") == "booking-cancelled")
                 .select("booking_id", "calendar_id").distinct().withColumn("_cancelled", F.lit(True)))
    b = (bookings_with_feed.where(F.col("booking_date_time").isNotNull() & F.col("booking_id").isNotNull())
         .select("booking_id", F.col("booked_calendar_id").alias("calendar_id"), "feed",
                 F.to_date("booking_date_time").alias("_visit")).distinct())
    lead = F.datediff("_visit", "_created_day")
    band = F.lit(LONGEST_LEAD_BAND)
    for upper, label in reversed(LEAD_TIME_BANDS):
        band = F.when(lead <= upper, F.lit(label)).otherwise(band)
    band = F.when(lead < 0, F.lit("created after visit")).otherwise(band)
    pair = ["booking_id", "calendar_id"]
    joined = b.join(creations, pair).join(cancelled, pair, "left")
    out = (joined.groupBy("feed", band.alias("lead_time_band"))
           .agg(F.count(F.lit(1)).alias("confirmed_bookings"),
                F.count_if(F.coalesce("_cancelled", F.lit(False))).alias("cancelled_bookings")))
    return out.withColumn("cancellation_percent", percent("cancelled_bookings", "confirmed_bookings"))


# Text layout of the old and new slot carried by reschedule events.
SLOT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def reschedule_patterns(events_with_feed: DataFrame) -> DataFrame:
    """How far rescheduled bookings move, per feed and month of the old slot.

    Reschedule events carry the old and new slot as text; values that are
    not a slot (free-text notes) count as unparsed and are kept out of the
    shift statistics.
    """
    fmt = F.lit(SLOT_FORMAT)
    old = F.try_to_timestamp(F.col("old_value"), fmt)
    new = F.try_to_timestamp(F.col("new_value"), fmt)
    r = (events_with_feed.where(F.col("event_type") == "booking-reschedules")
         .select("feed", old.alias("_old"), new.alias("_new")))
    parsed = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    shift_days = (F.unix_seconds("_new") - F.unix_seconds("_old")).cast("double") / F.lit(86400.0)
    return (r.groupBy("feed", F.trunc(F.to_date("_old"), "month").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("reschedules"),
                 F.count_if(~parsed).alias("unparsed_slots"),
                 F.count_if(parsed & (F.col("_new") > F.col("_old"))).alias("moved_later"),
                 F.count_if(parsed & (F.col("_new") < F.col("_old"))).alias("moved_earlier"),
                 F.avg(F.when(parsed, shift_days)).alias("avg_shift_days")))


def same_day_cancellations(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Per doctor and visit month: confirmed bookings and how many were
    cancelled on the visit day itself (a proxy for no-shows).

    Cancellations are reduced to distinct (booking, calendar, day) keys
    before they meet the pairs, so repeated cancellation events count once.
    """
    cancels = (events.where(F.col("event_type") == "booking-cancelled")
               .select("booking_id", "calendar_id", F.to_date("created_at").alias("date_day"))
               .distinct().withColumn("_cancelled", F.lit(True)))
    rows = pairs.where(F.col("doctor_id").isNotNull())
    joined = rows.join(cancels, ["booking_id", "calendar_id", "date_day"], "left")
    out = (joined.groupBy("year_month", "doctor_id")
           .agg(F.count(F.lit(1)).alias("confirmed_bookings"),
                F.count_if(F.coalesce("_cancelled", F.lit(False))).alias("cancelled_on_visit_day")))
    return out.withColumn("same_day_cancel_percent", percent("cancelled_on_visit_day", "confirmed_bookings"))


def doctor_engagement_shortfall(monthly: DataFrame, weekly: DataFrame, min_total: int = 5) -> DataFrame:
    """What each doctor lacked in the months they missed engagement.

    Weeks without any booking have no row in ``weekly``; they lack all their
    bookings, so they follow from the month's number of full weeks.
    """
    short = F.greatest(F.lit(min_total) - F.col("number_of_bookings"), F.lit(0))
    seen = (weekly.groupBy("year_month", "doctor_id")
            .agg(F.count(F.lit(1)).alias("_weeks"), F.sum(short).alias("_short"),
                 F.count_if(F.col("number_of_bookings_w_mobile_app") == 0).alias("_no_mobile")))
    empty = F.col("number_of_full_weeks") - F.coalesce("_weeks", F.lit(0))
    return (monthly.where(~F.col("is_engaged_month")).join(seen, ["year_month", "doctor_id"], "left")
            .select("year_month", "doctor_id", "number_of_full_weeks",
                    (F.col("number_of_full_weeks") - F.coalesce("count_of_engagement_week", F.lit(0))).alias("missed_weeks"),
                    (F.coalesce("_short", F.lit(0)) + empty * min_total).alias("missing_bookings"),
                    (F.coalesce("_no_mobile", F.lit(0)) + empty).alias("weeks_without_mobile")))


def booking_lifecycle(bookings_with_feed: DataFrame, events_with_feed: DataFrame) -> DataFrame:
    """Where each booking of each feed stands after all its events.

    An event counts in its latest version.  Events are reduced to one row
    per booking before they meet the bookings.
    """
    from slotlake.functions.rows import latest_per_key
    latest = latest_per_key(events_with_feed, ["feed", "booking_event_id"], ["created_at", "ingested_at"],
                            ["booking_id", "event_type", "status", "created_at"])

    def when_type(name):
        return F.when(F.col("event_type") == name, F.col("created_at"))

    last = F.max_by(F.struct("event_type", "created_at", "status"), F.struct("created_at", "booking_event_id"))
    stands = (latest.where(F.col("booking_id").isNotNull()).groupBy("feed", "booking_id")
              .agg(F.min(when_type("booking-created")).alias("booked_at"), F.count(F.lit(1)).alias("_events"),
                   F.count(when_type("booking-reschedules")).alias("_reschedules"),
                   F.max(when_type("booking-cancelled")).alias("cancelled_at"), last.alias("_last")))
    bookings = bookings_with_feed.select("feed", "booking_id", F.col("booked_calendar_id").alias("calendar_id"),
                                         "booking_date_time").distinct()
    return (bookings.join(stands, ["feed", "booking_id"], "left")
            .select("feed", "booking_id", "calendar_id", "booking_date_time", "booked_at",
                    F.coalesce("_events", F.lit(0)).alias("number_of_events"),
                    F.coalesce("_reschedules", F.lit(0)).alias("number_of_reschedules"), "cancelled_at",
                    F.col("_last.event_type").alias("last_event_type"), F.col("_last.created_at").alias("last_event_at"),
                    F.col("_last.status").alias("current_status")))


def doctor_bookings_not_counted(bookings: DataFrame, active_months: DataFrame, events: DataFrame, start, end) -> DataFrame:
    """Per doctor and visit month: bookings that the KPIs count, and the others by the first reason that applies.

    Creations are reduced to one row per booking and calendar with the days
    of the confirmed ones, so no booking is doubled.  Bookings without a
    doctor or a visit time in the period are left out.
    """
    visit = F.to_date("booking_date_time")
    rows = (bookings.where(F.col("doctor_id").isNotNull() & (visit >= F.lit(start)) & (visit < F.lit(end)))
            .select("doctor_id", "booking_id", F.col("booked_calendar_id").alias("calendar_id"),
                    visit.alias("date_day"), F.trunc(visit, "month").alias("year_month")))
    active = active_months.select("calendar_id", "year_month").distinct().withColumn("_active", F.lit(True))
    confirmed_day = F.when(F.lower("status") == "confirmed", F.to_date("created_at"))
    creations = (events.where(F.col("event_type") == "booking-created").groupBy("booking_id", "calendar_id")
                 .agg(F.collect_set(confirmed_day).alias("_days")))
    reason = (F.when(F.col("_active").isNull(), "outside_grid")
              .when(F.col("_days").isNull(), "without_creation")
              .when(F.size("_days") == 0, "unconfirmed")
              .when(~F.array_contains("_days", F.col("date_day")), "created_other_day")
              .otherwise("counted"))
    found = (rows.join(active, ["calendar_id", "year_month"], "left").join(creations, ["booking_id", "calendar_id"], "left")
             .select("year_month", "doctor_id", reason.alias("reason")))
    reasons = ("outside_grid", "without_creation", "unconfirmed", "created_other_day", "counted")
    return found.groupBy("year_month", "doctor_id").agg(
        F.count(F.lit(1)).alias("number_of_bookings"), *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
