"""Taxi fares that distance and duration do not explain."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import new_output_dir
from lodestar.sources.tables import read_table

TERMS = ["trip_distance", "minutes"]

# DuckDB: fares against their least-squares fit on distance and minutes, from covariances.
ODD_FARES_SQL = """
WITH t AS (
  SELECT *, (epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 6e7 AS minutes
  FROM trips WHERE lpep_dropoff_datetime > lpep_pickup_datetime),
known AS (SELECT * FROM t WHERE fare_amount IS NOT NULL AND trip_distance IS NOT NULL),
c AS (
  SELECT count(*) AS n, avg(fare_amount) AS my, avg(trip_distance) AS md, avg(minutes) AS mm,
         var_pop(trip_distance) AS dd, var_pop(minutes) AS mi, covar_pop(trip_distance, minutes) AS dm,
         covar_pop(fare_amount, trip_distance) AS yd, covar_pop(fare_amount, minutes) AS ym FROM known),
b AS (SELECT *, (yd * mi - ym * dm) / (dd * mi - dm * dm) AS b1, (ym * dd - yd * dm) / (dd * mi - dm * dm) AS b2 FROM c),
r AS (SELECT t.*, my + b1 * (trip_distance - md) + b2 * (minutes - mm) AS expected_fare, n FROM t CROSS JOIN b),
s AS (SELECT sqrt(sum((fare_amount - expected_fare) ** 2) / (max(n) - 3)) AS s FROM r)
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, vendorid, trip_distance, fare_amount, expected_fare,
       fare_amount - expected_fare AS residual, abs(fare_amount - expected_fare) > 3 * s AS odd
FROM r CROSS JOIN s
"""


def odd_fares(trips: DataFrame, out_dir: str) -> DataFrame:
    """Every trip that ends after it starts, with its expected fare, and whether it is over three errors off.

    The fit takes one pass for means and one for sums of centred products, which stay exact where
    times and distances are large; the residuals' error takes a third.  Trips without a fare or a
    distance stay out of the fit and have no residual.  Up to three trips leave no error to judge by, so none of
    them is odd.  Writes ``out_dir/report``: trips, root mean squared error and R squared.
    """
    minutes = (F.unix_micros(F.col("lpep_dropoff_datetime").cast("timestamp"))
               - F.unix_micros(F.col("lpep_pickup_datetime").cast("timestamp"))) / 60e6
    rides = trips.where("lpep_dropoff_datetime > lpep_pickup_datetime").withColumn("minutes", minutes)
    known = rides.select("fare_amount", *TERMS).dropna()
    columns = ["fare_amount", *TERMS]
    mean = [value or 0.0 for value in known.agg(*(F.avg(c) for c in columns)).first()]
    off = {c: F.col(c) - F.lit(m) for c, m in zip(columns, mean)}
    pairs = [(i, j) for i in range(3) for j in range(3)]
    sums = known.agg(F.count(F.lit(1)), *(F.coalesce(F.sum(off[columns[i]] * off[columns[j]]), F.lit(0.0)) for i, j in pairs)).first()
    n, products = sums[0], np.array(sums[1:]).reshape(3, 3)
    slopes = np.linalg.lstsq(products[1:, 1:], products[1:, 0])[0]
    expected = F.lit(mean[0]) + sum(F.lit(float(slope)) * off[term] for slope, term in zip(slopes, TERMS))
    judged = rides.withColumn("expected_fare", expected).withColumn("residual", F.col("fare_amount") - F.col("expected_fare"))
    squares = judged.agg(F.sum(F.col("residual") * F.col("residual"))).first()[0] or 0.0
    limit = 3 * (squares / (n - 3)) ** 0.5 if n > 3 else float("inf")
    report = [(n, (squares / n) ** 0.5 if n else None, 1 - squares / float(products[0, 0]) if products[0, 0] else None)]
    trips.sparkSession.createDataFrame(report, "trips long, root_mean_squared_error double, r_squared double").write.json(
        f"{out_dir}/report")
    return judged.select("lpep_pickup_datetime", "lpep_dropoff_datetime", "vendorid", "trip_distance", "fare_amount",
                         "expected_fare", "residual", (F.abs("residual") > limit).alias("odd"))


def flag_odd_fares(spark: SparkSession, root: str) -> DataFrame:
    return odd_fares(read_table(spark, root, "trips"), new_output_dir(spark, "odd-fares"))
