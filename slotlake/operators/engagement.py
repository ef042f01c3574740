"""Engagement analytics: confirmed bookings, weekly/monthly doctor
engagement, first engaged month, patient rebooking and monthly engagement.

All steps are parameterised by thresholds and work on any grid of
bookings with their creation events.  Per-entity ordering (previous
booking date) is computed on *distinct days* per patient, never on raw
booking rows, so one very busy patient costs at most one row per day in
its window partition; counts are combined map-side before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlake.functions.dates import month_gap
from slotlake.functions.rows import replicate

PAIR_COLUMNS = ["date_day", "year_month", "beginning_of_week", "is_full_week", "calendar_id",
                "booking_id", "patient_id", "doctor_id", "booked_by", "booking_event_id",
                "source", "is_mobile"]


# ---------------------------------------------------------------- pairs
def confirmed_bookings(daily: DataFrame, creations: DataFrame, same_day_only: bool = True,
                       extra: list[str] | None = None) -> DataFrame:
    """Pair each booked grid row with its confirmed creation event(s).

    Match on booking_id and on the event's calendar equal to the row's
    calendar; with ``same_day_only`` the event must also be made on the
    visit day.  A booking with two confirmed creations gives two pairs.
    """
    extra = extra or []
    rows = (daily.where(F.col("booking_id").isNotNull())
            .select("date_day", "year_month", "beginning_of_week", "is_full_week", "calendar_id",
                    "booking_id", "patient_id", "doctor_id", "booked_by", *extra))
    ev = creations.select("booking_event_id", "booking_id", "calendar_id", "event_day",
                          "source", "is_mobile")
    keys = ["booking_id", "calendar_id"]
    if same_day_only:
        ev = ev.withColumnRenamed("event_day", "date_day")
        keys.append("date_day")
    else:
        ev = ev.drop("event_day")
    return rows.join(ev, keys).select(*PAIR_COLUMNS, *extra)


# -------------------------------------------------------------- doctors
def doctor_weekly_engagement(pairs: DataFrame, min_total: int = 5,
                             min_channel: int = 1) -> DataFrame:
    """Doctor-made confirmed bookings per doctor and full week."""
    src = pairs.where((F.col("booked_by") == "doctor") & F.col("doctor_id").isNotNull()
                      & F.col("is_full_week"))
    weekly = (src.groupBy("doctor_id", "beginning_of_week", "year_month")
              .agg(F.count(F.lit(1)).alias("number_of_bookings"),
                   F.count_if("is_mobile").alias("number_of_bookings_w_mobile_app")))
    return weekly.select(
        "year_month", "beginning_of_week", "doctor_id", "number_of_bookings",
        "number_of_bookings_w_mobile_app",
        ((F.col("number_of_bookings") >= min_total)
         & (F.col("number_of_bookings_w_mobile_app") >= min_channel)).alias("is_engaged_week"))


def doctor_weekly_engagement_fanout(daily: DataFrame, creations: DataFrame, min_total: int = 5,
                                    min_channel: int = 1) -> DataFrame:
    """Weekly doctor counts of the literal SQL: calendar-day fan-out.

    Every doctor-made row of a calendar-day pairs with every confirmed
    creation made on that calendar that day, whatever its booking.  The
    n x m pairs are never materialised: doctor rows and events are counted
    per calendar-day first and the products summed per week.
    """
    within_week = F.to_date("booking_date_time").between(F.col("beginning_of_week"),
                                                         F.col("end_of_week"))
    rows = (daily.where((F.col("booked_by") == "doctor") & F.col("is_full_week") & within_week)
            .groupBy("calendar_id", "date_day", "doctor_id", "year_month", "beginning_of_week")
            .agg(F.count("booking_id").alias("_n")))
    ev = (creations.groupBy("calendar_id", "event_day")
          .agg(F.count(F.lit(1)).alias("_m"), F.count_if("is_mobile").alias("_mm"))
          .withColumnRenamed("event_day", "date_day"))
    weekly = (rows.join(ev, ["calendar_id", "date_day"])
              .groupBy("doctor_id", "beginning_of_week", "year_month")
              .agg(F.sum(F.col("_n") * F.col("_m")).alias("number_of_bookings"),
                   F.sum(F.col("_n") * F.col("_mm")).alias("number_of_bookings_w_mobile_app")))
    return weekly.select(
        "year_month", "beginning_of_week", "doctor_id", "number_of_bookings",
        "number_of_bookings_w_mobile_app",
        ((F.col("number_of_bookings") >= min_total)
         & (F.col("number_of_bookings_w_mobile_app") >= min_channel)).alias("is_engaged_week"))


def doctor_monthly_engagement(population: DataFrame, weekly: DataFrame,
                              month_weeks: DataFrame) -> DataFrame:
    """Engaged full weeks per (year_month, doctor) of the population.

    count_of_engagement_week is NULL (not 0) without engaged weeks; the
    month is engaged when that count reaches the month's full weeks.
    Equality joins: a NULL doctor never matches an engaged week.
    """
    engaged = (weekly.where(F.col("is_engaged_week") & F.col("doctor_id").isNotNull())
               .groupBy("year_month", "doctor_id")
               .agg(F.count(F.lit(1)).alias("count_of_engagement_week")))
    joined = (population
              .join(engaged, (population["year_month"] == engaged["year_month"])
                    & (population["doctor_id"] == engaged["doctor_id"]), "left")
              .select(population["year_month"], population["doctor_id"],
                      engaged["count_of_engagement_week"])
              .join(F.broadcast(month_weeks), "year_month", "left"))
    return joined.select(
        "year_month", "doctor_id", "number_of_full_weeks", "count_of_engagement_week",
        F.coalesce(F.col("count_of_engagement_week") >= F.col("number_of_full_weeks"),
                   F.lit(False)).alias("is_engaged_month"))


def first_engaged_period(monthly: DataFrame, entity: str = "doctor_id",
                         period: str = "year_month", flag: str = "is_engaged_month") -> DataFrame:
    """Running first engaged period per entity (NULL before the first).

    The window partition per entity holds one row per period, bounded by
    the spine's months whatever the data volume.
    """
    w = (Window.partitionBy(entity).orderBy(period)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.min(F.when(F.col(flag), F.col(period))).over(w)
    return (monthly.withColumn("first_engaged_month", first)
            .withColumn("is_first_engaged_month",
                        F.coalesce(F.col("first_engaged_month") == F.col(period), F.lit(False))))


def doctor_first_engaged_month(monthly: DataFrame) -> DataFrame:
    """Per doctor ever engaged: first engaged month and engaged months."""
    return (monthly.where(F.col("is_engaged_month") & F.col("doctor_id").isNotNull())
            .groupBy("doctor_id")
            .agg(F.min("year_month").alias("first_engaged_month"),
                 F.count(F.lit(1)).alias("engaged_months")))


# ------------------------------------------------------------- patients
def patient_instances(pairs: DataFrame) -> DataFrame:
    """Confirmed bookings made on the patient side (booked_by has 'patient')."""
    return pairs.where(F.col("booked_by").contains("patient"))


def patient_days(instances: DataFrame, with_keys: bool = False) -> DataFrame:
    """Per (patient, day): instances, mobile instances, and the patient's
    previous and next booking days (distinct days, across months).

    NULL patient ids form one group, as in a SQL window.  ``with_keys``
    adds the smallest and largest (booking_id, booking_event_id) of the day.
    """
    aggs = [F.count(F.lit(1)).alias("instances"), F.count_if("is_mobile").alias("mobile_instances")]
    if with_keys:
        aggs += [F.min(F.struct("booking_id", "booking_event_id")).alias("_first_key"),
                 F.max(F.struct("booking_id", "booking_event_id")).alias("_last_key")]
    days = instances.groupBy("patient_id", "date_day").agg(*aggs)
    w = Window.partitionBy("patient_id").orderBy("date_day")
    return (days.withColumn("prev_day", F.lag("date_day").over(w))
            .withColumn("next_day", F.lead("date_day").over(w))
            .withColumn("year_month", F.trunc("date_day", "month")))


def patient_rebooking_flags(instances: DataFrame, within_days: int = 30) -> DataFrame:
    """One row per instance with previous/next booking dates and the flag.

    Instances are ordered by (date_day, booking_id, booking_event_id).  Only
    the first instance of a day looks back to an earlier day; later ones
    on the same day have that day as previous date (same-day rebooking),
    and symmetrically for the next date.  Identical instances are counted
    and replicated, so no window ever spans raw rows of one patient.
    """
    counted = (instances.groupBy("patient_id", "date_day", "booking_id", "booking_event_id")
               .agg(F.count(F.lit(1)).alias("_copies")))
    days = patient_days(instances, with_keys=True).select("patient_id", "date_day", "prev_day", "next_day",
                                          "_first_key", "_last_key")
    joined = counted.join(days, counted["patient_id"].eqNullSafe(days["patient_id"])
                          & (counted["date_day"] == days["date_day"])) \
        .drop(days["patient_id"]).drop(days["date_day"])
    rows = replicate(joined, "_copies", "_copy")
    key = F.struct("booking_id", "booking_event_id")
    is_first = (key == F.col("_first_key")) & (F.col("_copy") == 1)
    is_last = (key == F.col("_last_key")) & (F.col("_copy") == F.col("_copies"))
    prev = F.when(is_first, F.col("prev_day")).otherwise(F.col("date_day"))
    nxt = F.when(is_last, F.col("next_day")).otherwise(F.col("date_day"))
    gap = F.datediff(F.col("booked_date"), F.col("previous_booking_date"))
    return (rows.select("patient_id", "booking_id", "booking_event_id",
                        F.col("date_day").alias("booked_date"),
                        prev.alias("previous_booking_date"), nxt.alias("next_booking_date"))
            .withColumn("days_since_previous", gap)
            .withColumn("is_rebooking", F.col("days_since_previous") <= within_days))


def patient_monthly_channel_counts(instances: DataFrame) -> DataFrame:
    """Instances and mobile instances per (year_month, patient)."""
    return (instances.groupBy("year_month", "patient_id")
            .agg(F.count(F.lit(1)).alias("number_of_bookings"),
                 F.count_if("is_mobile").alias("number_of_bookings_w_mobile_app")))


def patient_monthly_engagement(days: DataFrame, within_days: int = 30, min_total: int = 2,
                               min_channel: int = 1) -> DataFrame:
    """Per (year_month, patient): counts, rebooking and engagement flags.

    Rebooking: some instance follows the previous one within
    ``within_days`` (a second booking on the same day counts).  Engaged:
    some instance's previous booking lies in the previous calendar month,
    with at least ``min_total`` bookings and ``min_channel`` mobile ones.
    """
    rebooks = ((F.datediff("date_day", "prev_day") <= within_days) | (F.col("instances") >= 2))
    follows = month_gap("prev_day", "date_day") == 1
    monthly = (days.groupBy("year_month", "patient_id")
               .agg(F.sum("instances").alias("number_of_bookings"),
                    F.sum("mobile_instances").alias("number_of_bookings_w_mobile_app"),
                    F.coalesce(F.bool_or(rebooks), F.lit(False)).alias("is_rebooking"),
                    F.coalesce(F.bool_or(follows), F.lit(False)).alias("follows_active_month")))
    return monthly.withColumn(
        "is_engaged_month",
        F.col("follows_active_month") & (F.col("number_of_bookings") >= min_total)
        & (F.col("number_of_bookings_w_mobile_app") >= min_channel))


def patient_monthly_engagement_split(days: DataFrame, within_days: int = 30, min_total: int = 2,
                                     min_channel: int = 1) -> DataFrame:
    """Per (year_month, patient, rebooking flag value) of the literal SQL.

    Each instance carries its own flag (NULL for the patient's first), and
    a patient-month yields one row per flag value present, each with the
    month's counts.  The engagement flag is the SQL maximum (NULLs
    ignored) of the per-instance condition in three-valued logic.  Per
    day, the first instance contributes its own flag; the others on that
    day are same-day rebookings whose condition is false.  The literal SQL
    looks the counts up by patient id, so a NULL patient has none.
    """
    w_month = Window.partitionBy("patient_id", "year_month")
    known = F.col("patient_id").isNotNull()
    d = (days.withColumn("_nb", F.when(known, F.sum("instances").over(w_month)))
         .withColumn("_mob", F.when(known, F.sum("mobile_instances").over(w_month))))
    thresholds = (F.col("_nb") >= min_total) & (F.col("_mob") >= min_channel)
    first_flag = F.datediff("date_day", "prev_day") <= within_days
    first_cond = (month_gap("prev_day", "date_day") == 1) & thresholds
    classes = F.array(
        F.struct(first_flag.alias("flag"), first_cond.alias("cond")),
        F.when(F.col("instances") >= 2,
               F.struct(F.lit(True).alias("flag"), F.lit(False).alias("cond"))))
    exploded = (d.select("year_month", "patient_id", "_nb", "_mob",
                         F.explode(F.filter(classes, lambda x: x.isNotNull())).alias("_c"))
                .select("year_month", "patient_id", "_nb", "_mob",
                        F.col("_c.flag").alias("is_rebooking"), F.col("_c.cond").alias("_cond")))
    return (exploded.groupBy("year_month", "patient_id", "is_rebooking")
            .agg(F.first("_nb").alias("number_of_bookings"),
                 F.first("_mob").alias("number_of_bookings_w_mobile_app"),
                 F.max("_cond").alias("is_engaged_month"))
            .select("year_month", "patient_id", "number_of_bookings",
                    "number_of_bookings_w_mobile_app", "is_rebooking", "is_engaged_month"))
