"""Held-out quality of the models against simple per-group baselines."""

import numpy as np
import pytest

from aerolith.plans import models
from tests.helpers import data_dir, duckdb_result

LATEST = """
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\\s+|\\s+$', '', 'g'))) AS status
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
)"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cancellation_model_beats_airline_rate(spark, scale):
    folder = data_dir(scale)
    truth = duckdb_result(folder, LATEST + """,
      ex AS (SELECT *, CAST(status = 'CANCELADO' AS DOUBLE) AS y FROM latest
             WHERE status IN ('REALIZADO', 'CANCELADO')),
      rates AS (SELECT airline_icao, avg(y) AS r FROM ex WHERE scheduled_departure < '2022-01-01' GROUP BY 1),
      overall AS (SELECT avg(y) AS r FROM ex WHERE scheduled_departure < '2022-01-01')
      SELECT ex.airline_icao, ex.flight_number, ex.scheduled_departure, ex.y,
             least(greatest(coalesce(rates.r, (SELECT r FROM overall)), 0.001), 0.999) AS base
      FROM ex LEFT JOIN rates USING (airline_icao)
      WHERE ex.scheduled_departure >= '2022-01-01' AND ex.scheduled_departure < '2023-01-01'""")
    got = models.cancellation_model_job(spark, folder).toPandas()
    assert len(got) == len(truth)
    assert got["p_cancel"].between(0, 1).all()
    merged = truth.merge(got, on=["airline_icao", "flight_number", "scheduled_departure"])
    assert len(merged) == len(truth)

    def log_loss(p):
        p = np.clip(p, 1e-15, 1 - 1e-15)
        return float(np.mean(-(merged["y"] * np.log(p) + (1 - merged["y"]) * np.log(1 - p))))

    assert log_loss(merged["p_cancel"]) < log_loss(merged["base"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_model_beats_route_mean(spark, scale):
    folder = data_dir(scale)
    truth = duckdb_result(folder, LATEST + """,
      ex AS (SELECT *, date_diff('microsecond', scheduled_arrival, arrived_at) / 60000000.0 AS y FROM latest
             WHERE status = 'REALIZADO' AND arrived_at IS NOT NULL AND scheduled_arrival IS NOT NULL),
      means AS (SELECT origin_icao, dest_icao, avg(y) AS m FROM ex WHERE scheduled_departure < '2022-01-01' GROUP BY 1, 2),
      overall AS (SELECT avg(y) AS m FROM ex WHERE scheduled_departure < '2022-01-01')
      SELECT ex.airline_icao, ex.flight_number, ex.scheduled_departure, ex.y,
             coalesce(means.m, (SELECT m FROM overall)) AS base
      FROM ex LEFT JOIN means ON means.origin_icao IS NOT DISTINCT FROM ex.origin_icao
                             AND means.dest_icao IS NOT DISTINCT FROM ex.dest_icao
      WHERE ex.scheduled_departure >= '2022-01-01' AND ex.scheduled_departure < '2023-01-01'""")
    got = models.arrival_delay_model_job(spark, folder).toPandas()
    assert len(got) == len(truth)
    merged = truth.merge(got, on=["airline_icao", "flight_number", "scheduled_departure"])
    assert len(merged) == len(truth)
    model_mae = float(np.mean(np.abs(merged["y"] - merged["predicted_delay_min"])))
    base_mae = float(np.mean(np.abs(merged["y"] - merged["base"])))
    assert model_mae < base_mae


@pytest.mark.parametrize("count", [0, 7, 1003])
def test_calibration_groups_are_equal_and_ordered(spark, count):
    dice = np.random.default_rng(count)
    p = np.round(dice.random(count), 2)  # made-up chances with many ties
    label = (dice.random(count) < p).astype(float)
    scored = spark.createDataFrame([(float(a), float(b)) for a, b in zip(p, label)], "p_cancel double, label double")
    rows = models.calibration(scored).orderBy("decile").collect()
    groups = [g for g in np.array_split(np.sort(p), 10) if len(g)]
    assert [(r.decile, r.flights) for r in rows] == [(i + 1, len(g)) for i, g in enumerate(groups)]
    assert [r.predicted for r in rows] == pytest.approx([g.mean() for g in groups])
    assert sum(r.flights * r.observed for r in rows) == pytest.approx(label.sum())
    clipped = np.clip(p, 1e-15, 1 - 1e-15)
    loss = -np.log(np.where(label == 1, clipped, 1 - clipped)).sum()
    assert sum(r.flights * r.log_loss for r in rows) == pytest.approx(loss)
