"""KPI marts: doctor monthly figures, doctor and patient monthly metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.functions.numeric import percent

MART_DOCTORS_MONTHLY_COLUMNS = [
    "year_month", "doctor_id", "is_engaged_month", "first_engaged_month", "is_first_engaged_month",
    "nb_of_bookings", "nb_of_unique_patient_visits", "nb_of_bookings_first_engaged_month",
    "nb_of_unique_patient_visits_first_engaged_month", "nb_of_bookings_engaged_month",
    "nb_of_unique_patient_visits_engaged_month", "has_at_least_3_patient_bookings_in_engaged_month",
    "has_at_least_1_patient_bookings_in_first_engaged_month",
    "has_at_least_2_patient_bookings_in_first_engaged_month"]

MART_DOCTORS_METRICS_COLUMNS = [
    "year_month", "number_of_doctors", "number_of_engaged_doctors", "number_of_new_engaged_doctors",
    "nb_of_unique_patient_visits_for_engaged_doctors",
    "nb_of_unique_patient_visits_for_new_engaged_doctors",
    "number_of_engaged_doctors_w_at_least_3_patient_bookings",
    "number_of_new_engaged_doctors_w_at_least_1_patient_bookings",
    "number_of_new_engaged_doctors_w_at_least_2_patient_bookings", "percent_of_engaged_doctors",
    "perc_of_engaged_doctors_w_at_least_3_patient_bookings",
    "perc_of_new_engaged_doctors_w_at_least_1_patient_bookings"]

MART_PATIENT_METRICS_COLUMNS = [
    "year_month", "nb_of_patient_bookings", "nb_of_patient_bookings_w_mobile_app",
    "nb_of_patient_rebookings", "nb_of_engaged_patients", "rebooking_patient_booking_rate",
    "mobile_booking_patient_rate"]


def mart_doctors_monthly(pairs: DataFrame, engagement: DataFrame,
                         keep_null_doctor: bool = False) -> DataFrame:
    """Bookings and distinct patients per doctor-month with confirmed pairs.

    Counting happens once per (year_month, doctor); the engagement flags
    are constant per group, so they are joined afterwards and applied to
    the counts instead of multiplying distinct aggregates.  The join uses
    equality, so a NULL doctor (kept only with ``keep_null_doctor``) gets
    NULL flags, zero engaged counts and false thresholds.
    """
    src = pairs if keep_null_doctor else pairs.where(F.col("doctor_id").isNotNull())
    counts = (src.groupBy("year_month", "doctor_id")
              .agg(F.count("booking_id").alias("nb_of_bookings"),
                   F.count_distinct("patient_id").alias("nb_of_unique_patient_visits")))
    flags = engagement.select("year_month", "doctor_id", "is_engaged_month",
                              "first_engaged_month", "is_first_engaged_month")
    joined = (counts.join(flags, (counts["year_month"] == flags["year_month"])
                          & (counts["doctor_id"] == flags["doctor_id"]), "left")
              .select(counts["*"], flags["is_engaged_month"], flags["first_engaged_month"],
                      flags["is_first_engaged_month"]))
    first = F.coalesce(F.col("is_first_engaged_month"), F.lit(False))
    engaged = F.coalesce(F.col("is_engaged_month"), F.lit(False))
    zero = F.lit(0).cast("bigint")
    out = (joined
           .withColumn("nb_of_bookings_first_engaged_month", F.when(first, F.col("nb_of_bookings")).otherwise(zero))
           .withColumn("nb_of_unique_patient_visits_first_engaged_month",
                       F.when(first, F.col("nb_of_unique_patient_visits")).otherwise(zero))
           .withColumn("nb_of_bookings_engaged_month", F.when(engaged, F.col("nb_of_bookings")).otherwise(zero))
           .withColumn("nb_of_unique_patient_visits_engaged_month",
                       F.when(engaged, F.col("nb_of_unique_patient_visits")).otherwise(zero)))
    out = (out
           .withColumn("has_at_least_3_patient_bookings_in_engaged_month",
                       F.col("nb_of_unique_patient_visits_engaged_month") >= 3)
           .withColumn("has_at_least_1_patient_bookings_in_first_engaged_month",
                       F.col("nb_of_unique_patient_visits_first_engaged_month") >= 1)
           .withColumn("has_at_least_2_patient_bookings_in_first_engaged_month",
                       F.col("nb_of_unique_patient_visits_first_engaged_month") >= 2))
    return out.select(*MART_DOCTORS_MONTHLY_COLUMNS)


def mart_doctors_metrics(monthly: DataFrame, count_false_flags: bool = False) -> DataFrame:
    """Eleven doctor KPIs per month.

    ``count_false_flags`` reproduces the literal SQL, whose threshold
    counts count every non-NULL flag, true or false.
    """
    engaged = F.col("is_engaged_month")

    def flag_count(c: str):
        return F.count(c) if count_false_flags else F.count_if(c)

    m = (monthly.groupBy("year_month")
         .agg(F.count("doctor_id").alias("number_of_doctors"),
              F.count_if(engaged).alias("number_of_engaged_doctors"),
              F.count_if("is_first_engaged_month").alias("number_of_new_engaged_doctors"),
              F.sum(F.when(engaged, F.col("nb_of_unique_patient_visits_engaged_month")))
              .alias("nb_of_unique_patient_visits_for_engaged_doctors"),
              F.sum(F.when(engaged, F.col("nb_of_unique_patient_visits_first_engaged_month")))
              .alias("nb_of_unique_patient_visits_for_new_engaged_doctors"),
              flag_count("has_at_least_3_patient_bookings_in_engaged_month")
              .alias("number_of_engaged_doctors_w_at_least_3_patient_bookings"),
              flag_count("has_at_least_1_patient_bookings_in_first_engaged_month")
              .alias("number_of_new_engaged_doctors_w_at_least_1_patient_bookings"),
              flag_count("has_at_least_2_patient_bookings_in_first_engaged_month")
              .alias("number_of_new_engaged_doctors_w_at_least_2_patient_bookings")))
    return m.select(
        "*",
        percent("number_of_engaged_doctors", "number_of_doctors").alias("percent_of_engaged_doctors"),
        percent("number_of_engaged_doctors_w_at_least_3_patient_bookings", "number_of_engaged_doctors")
        .alias("perc_of_engaged_doctors_w_at_least_3_patient_bookings"),
        percent("number_of_new_engaged_doctors_w_at_least_1_patient_bookings",
                "number_of_new_engaged_doctors")
        .alias("perc_of_new_engaged_doctors_w_at_least_1_patient_bookings"),
    ).select(*MART_DOCTORS_METRICS_COLUMNS)


def mart_patient_metrics(engagement: DataFrame, count_every_row: bool = False) -> DataFrame:
    """Six patient KPIs per month.

    ``count_every_row`` reproduces the literal SQL, which counts every row
    as a rebooking and as an engaged patient.
    """
    if count_every_row:
        reb, eng = F.count(F.lit(1)), F.count(F.lit(1))
    else:
        reb, eng = F.count_if("is_rebooking"), F.count_if("is_engaged_month")
    m = (engagement.groupBy("year_month")
         .agg(F.sum("number_of_bookings").cast("bigint").alias("nb_of_patient_bookings"),
              F.sum("number_of_bookings_w_mobile_app").cast("bigint")
              .alias("nb_of_patient_bookings_w_mobile_app"),
              reb.alias("nb_of_patient_rebookings"), eng.alias("nb_of_engaged_patients")))
    return m.select(
        "*",
        percent("nb_of_patient_rebookings", "nb_of_patient_bookings").alias("rebooking_patient_booking_rate"),
        percent("nb_of_patient_bookings_w_mobile_app", "nb_of_patient_bookings")
        .alias("mobile_booking_patient_rate"),
    ).select(*MART_PATIENT_METRICS_COLUMNS)


def monthly_kpi_summary(doctor_metrics: DataFrame, patient_metrics: DataFrame) -> DataFrame:
    """Doctor and patient KPIs side by side, one row per month in either."""
    d = doctor_metrics.select("year_month", "number_of_doctors", "number_of_engaged_doctors",
                              "number_of_new_engaged_doctors", "percent_of_engaged_doctors",
                              "perc_of_engaged_doctors_w_at_least_3_patient_bookings",
                              "perc_of_new_engaged_doctors_w_at_least_1_patient_bookings")
    p = patient_metrics.select("year_month", "nb_of_patient_bookings", "nb_of_engaged_patients",
                               "rebooking_patient_booking_rate", "mobile_booking_patient_rate")
    return d.join(p, "year_month", "full_outer")
