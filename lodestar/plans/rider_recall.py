"""How low the recall of a rider-type classifier may fall: many models on resampled trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.bagging import judged, sampled_counts
from lodestar.plans.rider_models import earlier, later
from lodestar.session import new_output_dir
from lodestar.sources.tables import read_table

MODELS = 2_500
SAMPLE_SHARE = 0.25
QUANTILES = [0.05, 0.1, 0.5]
#: Stands for a missing value, which is a value of its own.
MISSING = -2 ** 63


def with_cell(trips: DataFrame) -> DataFrame:
    """Trips with ``cell``: 1 for casual riders, then start hour, weekday, both terminals and ten-minute steps."""
    casual = ~F.col("subscriber_type").eqNullSafe("Subscriber")
    fields = [F.hour("start_date"), F.weekday("start_date"), F.col("start_terminal"), F.col("end_terminal"),
              F.floor(F.col("duration") / 600)]
    return trips.withColumn("cell", F.array(casual.cast("long"), *(
        F.coalesce(field.cast("long"), F.lit(MISSING)) for field in fields)))


def recall_of_resampled_models(trips: DataFrame, out_dir: str, models: int = MODELS, seed: int = 1) -> DataFrame:
    """Quantiles of the models' recall of casual riders on later trips.

    Writes ``out_dir/recalls`` (model, recall; 1 without any casual rider) and ``out_dir/wrong_shares``
    (trip_id, share of the models that got the trip wrong).  Without earlier trips, no trip is predicted casual.
    """
    spark = trips.sparkSession
    known, unseen = with_cell(earlier(trips)), with_cell(later(trips))
    for name, side in (("known", known), ("unseen", unseen)):
        side.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{out_dir}/{name}_cells")
    cells = spark.read.parquet(f"{out_dir}/unseen_cells")
    sampled_counts(spark.read.parquet(f"{out_dir}/known_cells"), models, SAMPLE_SHARE, seed).write.parquet(f"{out_dir}/models")
    judged(spark.read.parquet(f"{out_dir}/models"), cells, models).write.parquet(f"{out_dir}/judged")
    parts = spark.read.parquet(f"{out_dir}/judged")

    casual = cells.where(F.col("cell")[0] == 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("casual"))
    found = parts.where("model IS NOT NULL").groupBy(F.col("model").alias("id")).agg(F.sum("n").alias("found"))
    (spark.range(models).join(found, "id", "left").crossJoin(F.broadcast(casual))
     .select(F.col("id").alias("model"), F.when(F.col("casual") == 0, 1.0).otherwise(
         F.coalesce("found", F.lit(0)) / F.greatest("casual", F.lit(1))).alias("recall"))
     .write.parquet(f"{out_dir}/recalls"))
    wrong = parts.where("cell IS NOT NULL").groupBy("cell").agg((F.sum("n") / models).alias("wrong_share"))
    # Without any model, every trip counts as a subscriber's.
    (unseen.join(wrong, "cell", "left")
     .select("trip_id", F.coalesce("wrong_share", F.col("cell")[0].cast("double")).alias("wrong_share"))
     .write.parquet(f"{out_dir}/wrong_shares"))
    quantiles = F.percentile("recall", F.array(*map(F.lit, QUANTILES)))
    return (spark.read.parquet(f"{out_dir}/recalls").agg(quantiles.alias("recalls"))
            .select(F.inline(F.arrays_zip(F.array(*map(F.lit, QUANTILES)).alias("p"), F.col("recalls").alias("recall")))))


def bag_rider_models(spark: SparkSession, root: str) -> DataFrame:
    return recall_of_resampled_models(read_table(spark, root, "bike_trips"), new_output_dir(spark, "rider-recall"))
