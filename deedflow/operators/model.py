"""Learn unit price from district, floors, building type, area and date.

A Spark ML pipeline (string indexing and one-hot encoding of the city's
district and of the building type, numeric floors, log area and fractional
year) fits a linear model of the log unit price on a deterministic
training share of the priced sales and predicts every landed sale.  The
split is a hash of each line's position, so it does not depend on
partitioning.  Fitting is distributed (tree aggregation of gradient
statistics); nothing is collected to the driver but the coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.dates import roc_date
from deedflow.functions.floors import floor_count

HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def model_features(data_with_city: DataFrame) -> DataFrame:
    """Per data line: the model's inputs and label columns."""
    date = roc_date("trans_date")
    return data_with_city.select(
        "release", "file_name", "line_no", "city", "district", "building_state", "unit_price_NTD",
        F.concat_ws("/", F.coalesce("city", F.lit("?")), F.coalesce("district", F.lit("?"))).alias("place"),
        F.concat(F.lit("type:"), F.coalesce(F.col("building_state"), F.lit("?"))).alias("kind"),
        F.coalesce(floor_count("total_floor"), F.lit(0)).cast("double").alias("floors"),
        F.log1p(F.greatest(F.coalesce(F.col("area"), F.lit(0.0)), F.lit(0.0))).alias("log_area"),
        F.coalesce(F.year(date) + (F.dayofyear(date) - 1) / 366.0, F.lit(0.0)).alias("year_frac"),
        date.isNull().cast("double").alias("no_date"),
        F.when(F.col("unit_price_NTD") > 0, F.log(F.col("unit_price_NTD").cast("double"))).alias("label"),
        (F.abs(F.xxhash64("release", "file_name", "line_no")) % HOLDOUT_BUCKETS == 0).alias("held_out"),
    )


def unit_price_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["place", "kind"], outputCols=["place_ix", "kind_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["place_ix", "kind_ix"], outputCols=["place_vec", "kind_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["place_vec", "kind_vec", "floors", "log_area", "year_frac", "no_date"], outputCol="features"
            ),
            LinearRegression(featuresCol="features", labelCol="label", predictionCol="log_prediction",
                             regParam=0.01, elasticNetParam=0.0, maxIter=50),
        ]
    )


def fit_unit_price_model(features: DataFrame) -> PipelineModel:
    training = features.where(F.col("label").isNotNull() & ~F.col("held_out"))
    return unit_price_pipeline().fit(training)


def predict_unit_prices(data_with_city: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Predictions for every data line and the fitted model."""
    features = model_features(data_with_city)
    model = fit_unit_price_model(features)
    scored = model.transform(features).select(
        "release", "file_name", "line_no", "city", "district", "building_state", "unit_price_NTD",
        F.exp("log_prediction").alias("predicted_unit_price"),
        "held_out",
    )
    return scored, model


def held_out_error(scored: DataFrame) -> dict[str, float]:
    """Mean absolute error of log price on held-out priced lines, for the
    model and for predicting the training median log price."""
    priced = scored.where(F.col("unit_price_NTD") > 0).withColumn("y", F.log(F.col("unit_price_NTD").cast("double")))
    median = priced.where(~F.col("held_out")).agg(F.percentile_approx("y", 0.5, 10000)).first()[0]
    row = priced.where(F.col("held_out")).agg(
        F.avg(F.abs(F.log("predicted_unit_price") - F.col("y"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("y"))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return {"model_mae_log": row["model"], "baseline_mae_log": row["baseline"], "n_held_out": row["n"]}
