"""Forecasts that know nothing of the future, and stock between visits."""

from pyspark.sql import functions as F

from lodestar.plans import station_planning as sp
from lodestar.session import new_output_dir
from lodestar.sources.tables import read_table
from tests.oracle import assert_matches_sql, duck

# DuckDB: root mean squared error of the plain average for the same station, weekday and hour.
PLAIN_AVERAGE_ERROR_SQL = """
WITH hours AS (SELECT h AS hour FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR) t(h)),
moves AS (SELECT start_terminal AS station_id, date_trunc('hour', start_date) AS hour, -1 AS change FROM bike_trips
          UNION ALL SELECT end_terminal, date_trunc('hour', end_date), 1 FROM bike_trips),
net AS (SELECT station_id, hour, sum(change) AS net FROM moves GROUP BY ALL),
grid AS (SELECT s.station_id, h.hour, coalesce(net, 0) AS net FROM stations s CROSS JOIN hours h
         LEFT JOIN net ON net.station_id = s.station_id AND net.hour = h.hour),
plain AS (SELECT station_id, isodow(hour) AS d, hour(hour) AS h, avg(net) AS mean FROM grid
          WHERE hour < TIMESTAMP '2024-10-01' GROUP BY ALL)
SELECT sqrt(avg((net - mean) ** 2)), CAST(sum(net) AS BIGINT), count(*)
FROM grid JOIN plain p ON p.station_id = grid.station_id AND p.d = isodow(hour) AND p.h = hour(hour)
WHERE hour >= TIMESTAMP '2024-10-01'
"""


def test_stock_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(sp.plan_station_stock(spark, root), sp.STATION_STOCK_SQL, root)


def test_forecast_beats_the_plain_average(spark, sf0001, sf001, data_dir):
    for root in (sf0001, sf001, f"{data_dir}/sf0.1"):
        error, net, rows = sp.forecast_station_net(spark, root).agg(
            F.sqrt(F.avg(F.pow(F.col("net") - F.col("predicted"), 2))), F.sum("net"), F.count("*")).first()
        plain, net_of_all, hours = duck(root).execute(PLAIN_AVERAGE_ERROR_SQL).fetchone()
        assert (net, rows) == (net_of_all, hours) and error <= plain


def test_later_trips_change_no_forecast(spark, sf001):
    trips, stations = read_table(spark, sf001, "bike_trips"), read_table(spark, sf001, "stations")
    future = F.lit(sp.FORECAST_START).cast("timestamp_ntz")
    fewer = trips.where(F.col("start_date") < future).withColumn(
        "end_date", F.when(F.col("end_date") < future, F.col("end_date")))
    one, two = (sp.forecast_net(some, stations, new_output_dir(spark, "forecast-test")) for some in (trips, fewer))
    assert one.where("net <> 0").count() > 0 == two.where("net <> 0").count()
    both = one.join(two.withColumnRenamed("predicted", "other").drop("net"), ["station_id", "hour"])
    assert both.where("abs(predicted - other) > 1e-9").count() == 0 < both.count() == one.count()
