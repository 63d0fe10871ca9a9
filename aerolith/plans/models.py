"""Learned models on schedule data: cancellation chance and arrival delay.

Both train on flights scheduled before a cut-off date and score the flights
of the following period, using only what is known before departure: airline,
flight number, line type, route and the schedule itself.  They are MLlib
pipelines, so feature encoding and optimisation run distributed (gradient
sums are tree-aggregated across partitions; only the coefficient vector
lives on the driver).

* Cancellations are rare and spread evenly, so the model is a strongly
  regularised logistic regression on unstandardised one-hot features: the
  penalty then weighs every category alike, and the effects of rare
  categories are shrunk toward the overall rate instead of being blown up.
* Arrival delays are skewed (a long tail of very late arrivals), so the
  delay model uses the Huber loss, which is robust to that tail and scores
  better on absolute error than a mean fit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith import tables as T
from aerolith.functions import CANCELLED, FLOWN, minutes_between
from aerolith.plans.flights import latest_flights
from aerolith.session import checkpoint_root

SCORE_FROM = dt.datetime(2022, 1, 1)
SCORE_UNTIL = dt.datetime(2023, 1, 1)

CATEGORICAL = ["airline_icao", "line_type", "origin_icao", "dest_icao", "dep_hour",
               "dep_weekday", "dep_month"]
NUMERIC = ["planned_block_hours"]
# Both optimisers stop by their tolerance long before this.
MAX_ITERATIONS = 10_000
# Flight columns the features are derived from (besides the flight key).
MODEL_INPUTS = ["line_type", "origin_icao", "dest_icao", "scheduled_arrival"]


def schedule_features(df: DataFrame) -> DataFrame:
    """Columns known before departure, as model inputs."""
    dep = F.col("scheduled_departure")
    planned = minutes_between(dep, F.col("scheduled_arrival"))
    return df.select(
        "*",
        F.hour(dep).cast("string").alias("dep_hour"),
        F.dayofweek(dep).cast("string").alias("dep_weekday"),
        F.month(dep).cast("string").alias("dep_month"),
        F.coalesce(planned / F.lit(60.0), F.lit(0.0)).alias("planned_block_hours"),
    )


def _encoder_stages() -> list:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return [
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features", handleInvalid="keep"),
    ]


KEY_COLUMNS = ["airline_icao", "flight_number", "scheduled_departure"]


def _moment(when: dt.datetime):
    """A zone-free timestamp literal (independent of the session time zone)."""
    return F.lit(when.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _split(examples: DataFrame, score_from: dt.datetime, score_until: dt.datetime):
    """Training and scoring rows from one materialised feature table.

    Fitting reads the training rows several times (indexing, encoding and
    every optimiser pass), so the features are checkpointed once instead of
    re-deriving the merged flight table on each pass.
    """
    checkpoint_root(examples.sparkSession)
    dep = F.col("scheduled_departure")
    examples = (schedule_features(examples)
                .select(*dict.fromkeys(KEY_COLUMNS + CATEGORICAL + NUMERIC + ["label"]))
                .where(dep < _moment(score_until))
                .checkpoint(eager=True))
    train = examples.where(dep < _moment(score_from))
    score = examples.where((dep >= _moment(score_from)) & (dep < _moment(score_until)))
    return train, score


def cancellation_model(flights: DataFrame, score_from: dt.datetime = SCORE_FROM,
                       score_until: dt.datetime = SCORE_UNTIL,
                       reg_param: float = 0.05) -> DataFrame:
    """Chance that each flight of the scoring period is cancelled."""
    return scored_cancellations(flights, score_from, score_until, reg_param).drop("label")


def scored_cancellations(flights: DataFrame, score_from: dt.datetime = SCORE_FROM,
                         score_until: dt.datetime = SCORE_UNTIL, reg_param: float = 0.05) -> DataFrame:
    """``cancellation_model`` with the true ``label`` (1 if cancelled) of each flight."""
    examples = (latest_flights(flights, MODEL_INPUTS).where(F.col("status").isin(FLOWN, CANCELLED))
                .withColumn("label", (F.col("status") == CANCELLED).cast("double")))
    train, score = _split(examples, score_from, score_until)
    model = Pipeline(stages=_encoder_stages() + [
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           elasticNetParam=0.0, standardization=False, maxIter=MAX_ITERATIONS,
                           tol=1e-7)]).fit(train)
    scored = model.transform(score)
    return scored.select("airline_icao", "flight_number", "scheduled_departure",
                         vector_to_array("probability")[1].alias("p_cancel"), "label")


def calibration(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Predicted against observed rates in groups of equal size, from the lowest to the highest ``p_cancel``.

    Rows are sorted in ranges.  The places in all ranges follow from their sizes, so no task sees
    more than its own range.
    """
    checkpoint_root(scored.sparkSession)
    ordered = (scored.repartitionByRange("p_cancel").sortWithinPartitions("p_cancel")
               .select("p_cancel", "label", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("id"))
               .checkpoint())
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    ranges = ordered.groupBy("range").agg(F.count("*").alias("n"), F.min("id").alias("first")).select(
        "range", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    total = ordered.count()
    size, larger = divmod(total, groups)
    place = F.col("before") + F.col("id") - F.col("first")
    beyond = place - larger * (size + 1)
    decile = F.when(beyond < 0, F.floor(place / (size + 1))).otherwise(larger + F.floor(beyond / max(size, 1))) + 1
    p = F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), F.col("p_cancel")))
    loss = -F.log(F.when(F.col("label") == 1, p).otherwise(1 - p))
    return ordered.join(ranges, "range").groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("flights"), F.avg("p_cancel").alias("predicted"), F.avg("label").alias("observed"),
        F.avg(loss).alias("log_loss"))


def arrival_delay_model(flights: DataFrame, score_from: dt.datetime = SCORE_FROM,
                        score_until: dt.datetime = SCORE_UNTIL,
                        reg_param: float = 0.01) -> DataFrame:
    """Predicted arrival delay (minutes) of each flown flight of the scoring period."""
    examples = (latest_flights(flights, MODEL_INPUTS + ["arrived_at"])
                .where((F.col("status") == FLOWN) & F.col("arrived_at").isNotNull()
                       & F.col("scheduled_arrival").isNotNull())
                .withColumn("label", minutes_between(F.col("scheduled_arrival"), F.col("arrived_at"))))
    train, score = _split(examples, score_from, score_until)
    model = Pipeline(stages=_encoder_stages() + [
        LinearRegression(featuresCol="features", labelCol="label", loss="huber",
                         regParam=reg_param, elasticNetParam=0.0, maxIter=MAX_ITERATIONS,
                         tol=1e-6)]).fit(train)
    scored = model.transform(score)
    return scored.select("airline_icao", "flight_number", "scheduled_departure",
                         F.col("prediction").alias("predicted_delay_min"))


def cancellation_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellation_model(T.flights(spark, tables_dir))


def arrival_delay_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_delay_model(T.flights(spark, tables_dir))


def cancellation_model_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibration(scored_cancellations(T.flights(spark, tables_dir)))
