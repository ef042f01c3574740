"""How likely each doctor's coming month will be an engaged one.

A logistic regression learns from all past months how the full weeks of one
month tell whether the next is engaged, and applies this to the coming month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What the weeks of the month before tell, and how many weeks the month asks for.
SIGNALS = ["bookings_per_week", "bookings_in_lowest_week", "bookings_in_last_week", "engaged_share", "number_of_full_weeks"]
REGULARISATION = 1e-3


def doctor_month_signals(engagement: DataFrame, weekly: DataFrame, dates: DataFrame, month: dt.date) -> DataFrame:
    """(doctor_id, year_month, signals, is_engaged) from each doctor's second month up to ``month``.

    A doctor without bookings in the month before has signals of zero.
    """
    months = dates.where("is_full_week").groupBy("year_month").agg(
        F.count_distinct("beginning_of_week").alias("number_of_full_weeks"), F.max("beginning_of_week").alias("last_week"))
    weeks = weekly.join(F.broadcast(months), "year_month").groupBy("doctor_id", F.add_months("year_month", 1).alias("year_month"))
    per_week = F.first("number_of_full_weeks")
    before = weeks.agg(
        F.log1p(F.sum("number_of_bookings") / per_week).alias("bookings_per_week"),
        F.when(F.count(F.lit(1)) == per_week, F.log1p(F.min("number_of_bookings"))).alias("bookings_in_lowest_week"),
        F.log1p(F.sum(F.when(F.col("beginning_of_week") == F.col("last_week"), F.col("number_of_bookings")))).alias("bookings_in_last_week"),
        (F.count_if("is_engaged_week") / per_week).alias("engaged_share"))
    following = F.add_months(F.min("year_month"), 1)
    known = (engagement.where(F.col("year_month") < F.lit(month)).groupBy("doctor_id").agg(following.alias("following"))
             .select("doctor_id", F.explode(F.sequence("following", F.lit(month), F.expr("interval 1 month"))).alias("year_month")))
    return (known.join(before, ["doctor_id", "year_month"], "left")
            .join(engagement.select("doctor_id", "year_month", "is_engaged_month"), ["doctor_id", "year_month"], "left")
            .join(F.broadcast(months.drop("last_week")), "year_month", "left")
            .select("doctor_id", "year_month", *[F.coalesce(F.col(s).cast("double"), F.lit(0.0)).alias(s) for s in SIGNALS],
                    F.coalesce("is_engaged_month", F.lit(False)).cast("double").alias("is_engaged")))


def engagement_probability(signals: DataFrame, month: dt.date) -> DataFrame:
    """(doctor_id, probability) for ``month``, learnt from the months before it.

    Without any earlier month to learn from, every probability is 0.5.
    """
    rows = VectorAssembler(inputCols=SIGNALS, outputCol="features").transform(signals)
    past, coming = rows.where(F.col("year_month") < F.lit(month)), rows.where(F.col("year_month") == F.lit(month))
    if past.isEmpty():
        return coming.select("doctor_id", F.lit(0.5).alias("probability"))
    model = LogisticRegression(labelCol="is_engaged", regParam=REGULARISATION).fit(past)
    # Sums of floats depend on their order; rounding keeps reruns equal.
    return model.transform(coming).select("doctor_id", F.round(vector_to_array("probability")[1], 6).alias("probability"))
