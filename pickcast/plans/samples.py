"""The flat-file experiment: ten predictors and boxes, no keys.

The training file is split by an exact-size seeded draw, scaled to the unit
interval, and used to compare a linear model, a small logistic network and a
random forest; the scoring file is then scored with the network.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.operators.boosting import forest_by_predictors
from pickcast.operators.features import minmax_scale, minmax_unscale, range_row, table_range
from pickcast.operators.linear import complete_rows, fit_ols, ols_prediction
from pickcast.operators.metrics import error_summary
from pickcast.operators.neural import fit_network, forward_column
from pickcast.operators.split import random_split
from pickcast.schemas import FILE_PREDICTORS
from pickcast.sources.tables import Tables

log = logging.getLogger(__name__)

COLUMNS = FILE_PREDICTORS + ["boxes"]

# Output unit of the fixed two-unit network: bias, then the weights of hidden units 1 and 2.
FIXED_OUTPUT = [-0.2, 0.7, -0.4]


def fixed_network():
    """The fixed two-unit network used to check the forward pass.

    Hidden unit j (1, 2) has bias 0.1*j and weight 0.05*i*(-1)**(i+j) on input
    i (1..10); the output unit has bias -0.2 and weights 0.7 and -0.4.
    """
    import numpy as np
    hidden = np.zeros((11, 2))
    for j in (1, 2):
        hidden[0, j - 1] = 0.1 * j
        for i in range(1, 11):
            hidden[i, j - 1] = 0.05 * i * (-1) ** (i + j)
    out = np.array(FIXED_OUTPUT).reshape(3, 1)
    return [hidden, out]


def samples_value_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The least and greatest cell over all columns and rows of the training file."""
    return table_range(Tables(spark, base_dir).volume_samples, COLUMNS)


def scaled_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of the training file min-max scaled by its range over all rows."""
    samples = Tables(spark, base_dir).volume_samples
    return minmax_scale(samples, range_row(samples, COLUMNS), COLUMNS)


def random_split_samples(spark: SparkSession, base_dir: str, p: float = 0.75, seed: int = 500) -> DataFrame:
    """Exact-size seeded draw of training rows from the training file."""
    return random_split(Tables(spark, base_dir).volume_samples, p, seed)


def glm_samples_holdout_mse(spark: SparkSession, base_dir: str, p: float = 0.75, seed: int = 500) -> DataFrame:
    """Gaussian linear model fitted on the draw; holdout mean squared error over complete rows."""
    split = random_split(Tables(spark, base_dir).volume_samples, p, seed).cache()
    complete = complete_rows(split, COLUMNS)
    coefs = fit_ols(complete.where("is_train"), "boxes", FILE_PREDICTORS)
    hold = error_summary(complete.where("not is_train").withColumn("prediction", ols_prediction(coefs)))
    n_train = complete.where("is_train").count()
    return hold.select(F.lit(n_train).cast("long").alias("n_train"),
                       F.col("n").cast("long").alias("n_holdout"), "mse")


def _scaled_split(spark: SparkSession, base_dir: str, p: float, seed: int):
    samples = Tables(spark, base_dir).volume_samples
    split = complete_rows(random_split(samples, p, seed), COLUMNS).cache()
    ranges = range_row(complete_rows(samples, COLUMNS), COLUMNS).cache()
    return split, ranges


def _network_predictions(split: DataFrame, ranges: DataFrame, hidden=(2,), seed: int = 1):
    scaled = minmax_scale(split, ranges, COLUMNS, keep=["is_train", F.col("boxes").alias("boxes_raw")])
    train = scaled.where("is_train").cache()
    net = fit_network(train, FILE_PREDICTORS, "boxes", list(hidden), seed=seed)
    train.unpersist()
    log.info("network: %d steps, converged=%s", net.steps, net.converged)
    return net, scaled


def file_model_errors(spark: SparkSession, base_dir: str, p: float, seed: int = 500,
                      forest_trees: int = 500, models=("linear", "neural_net", "forest")) -> DataFrame:
    """Holdout mean squared error of the file models on one draw (complete rows only)."""
    split, ranges = _scaled_split(spark, base_dir, p, seed)
    hold = split.where("not is_train")
    parts = []
    if "linear" in models:
        coefs = fit_ols(split.where("is_train"), "boxes", FILE_PREDICTORS)
        parts.append(error_summary(hold.withColumn("prediction", ols_prediction(coefs)))
                     .withColumn("model", F.lit("linear")))
    if "neural_net" in models:
        net, scaled = _network_predictions(split, ranges)
        out = forward_column(net.weights, [F.col(c) for c in FILE_PREDICTORS])
        scored = (scaled.where("not is_train").crossJoin(F.broadcast(ranges))
                  .select(F.col("boxes_raw").alias("boxes"),
                          minmax_unscale(out, "boxes_lo", "boxes_hi").alias("prediction")))
        parts.append(error_summary(scored).withColumn("model", F.lit("neural_net")))
    if "forest" in models:
        forest = forest_by_predictors(split, FILE_PREDICTORS, "boxes", forest_trees)
        parts.append(error_summary(hold.join(forest, FILE_PREDICTORS))
                     .withColumn("model", F.lit("forest")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("model", F.col("n").cast("long").alias("n"), "mse")


def compare_file_models(spark: SparkSession, base_dir: str, p: float = 0.99, seed: int = 500) -> DataFrame:
    """Linear model, network and forest on a 99/1 draw of the training file."""
    return file_model_errors(spark, base_dir, p, seed)


def score_file(spark: SparkSession, base_dir: str, p: float = 0.75, seed: int = 500) -> DataFrame:
    """Fit the two-unit network on the training file and score the scoring file.

    The holdout errors of the linear model and the network are logged. The
    scoring file's predictors are scaled by its own complete rows' ranges and
    the output is unscaled with the training file's boxes range.
    """
    t = Tables(spark, base_dir)
    errors = file_model_errors(spark, base_dir, p, seed, models=("linear",)).collect()
    split, ranges = _scaled_split(spark, base_dir, p, seed)
    net, scaled = _network_predictions(split, ranges)
    out = forward_column(net.weights, [F.col(c) for c in FILE_PREDICTORS])
    hold = (scaled.where("not is_train").crossJoin(F.broadcast(ranges))
            .select(F.col("boxes_raw").alias("boxes"),
                    minmax_unscale(out, "boxes_lo", "boxes_hi").alias("prediction")))
    net_mse = error_summary(hold).first()
    log.warning("holdout mse: linear %s, neural_net %s", [r["mse"] for r in errors], net_mse["mse"])
    return score_future(t.volume_future, ranges, net.weights)


def score_future(future: DataFrame, sample_ranges: DataFrame, weights) -> DataFrame:
    """Forward pass over the scoring file scaled by its own complete rows; unscaled boxes."""
    own = range_row(complete_rows(future, FILE_PREDICTORS), FILE_PREDICTORS)
    scaled = minmax_scale(future, own, FILE_PREDICTORS,
                          keep=[F.col(c).alias(f"_raw_{c}") for c in FILE_PREDICTORS])
    out = forward_column(weights, [F.col(c) for c in FILE_PREDICTORS])
    boxes_range = sample_ranges.select("boxes_lo", "boxes_hi")
    return scaled.crossJoin(F.broadcast(boxes_range)).select(
        *[F.col(f"_raw_{c}").alias(c) for c in FILE_PREDICTORS],
        minmax_unscale(out, "boxes_lo", "boxes_hi").alias("prediction"))


def neural_net_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the scoring file with the fixed two-unit network.

    Each predictor is scaled by its own non-null range over the scoring file;
    the output is unscaled with the training file's non-null boxes range.
    """
    t = Tables(spark, base_dir)
    future = t.volume_future
    own = range_row(future, FILE_PREDICTORS)
    scaled = minmax_scale(future, own, FILE_PREDICTORS,
                          keep=[F.col(c).alias(f"_raw_{c}") for c in FILE_PREDICTORS])
    boxes = t.volume_samples.agg(F.min(F.col("boxes").cast("double")).alias("boxes_lo"),
                                 F.max(F.col("boxes").cast("double")).alias("boxes_hi"))
    out = forward_column(fixed_network(), [F.col(c) for c in FILE_PREDICTORS])
    return scaled.crossJoin(F.broadcast(boxes)).select(
        *[F.col(f"_raw_{c}").alias(c) for c in FILE_PREDICTORS],
        minmax_unscale(out, "boxes_lo", "boxes_hi").alias("prediction"))
