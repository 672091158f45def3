"""Model experiments on one equipment type's hourly boxes (the notebook's study).

All models share the table of one equipment type at one site and one
stratified split (seed 222), so their holdout errors are comparable. Every
fit is distributed (``pyspark.ml`` or a Spark aggregate); predictions are
column expressions or ``transform`` calls evaluated where the rows are.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.operators import volume as volume_ops
from pickcast.operators.boosting import (
    BoostSettings, fit_boosted, fit_shared, forest_predictions, importance_shares, predict_boosted)
from pickcast.operators.features import cached_for_fitting, minmax_scale, minmax_unscale, range_row
from pickcast.operators.formula import fit_formula
from pickcast.operators.linear import coefficient_table, fit_ols, ols_prediction
from pickcast.operators.metrics import binned_residuals, compare_models as compare_errors
from pickcast.operators.neural import fit_network, forward_column
from pickcast.operators.split import stratified_split
from pickcast.operators.trees import (
    fit_tree, pruned_leaves, tree_nodes_with_root_sse)
from pickcast.schemas import FILE_PREDICTORS, NUMERIC_PREDICTORS
from pickcast.session import checkpoint_dir
from pickcast.sources.tables import Tables

KEYS = ["work_date", "hour"]
# The linear model's terms: hour and the nine calendar columns (no year).
LINEAR_TERMS = FILE_PREDICTORS
# Trees, forests, networks and boosting use hour, the calendar columns and year.
PREDICTORS = NUMERIC_PREDICTORS


def equipment_table(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2,
                    equip: str = "PALLETJACK") -> DataFrame:
    t = Tables(spark, base_dir)
    return volume_ops.equipment_volume(t.case_history, t.workdays, warehouse, building, equip)


def equipment_split(spark: SparkSession, base_dir: str, seed: int = 222, **site) -> DataFrame:
    """The equipment table with ``is_train`` from the stratified split, cached for fitting."""
    table = equipment_table(spark, base_dir, **site)
    return cached_for_fitting(stratified_split(table, KEYS, "boxes", 0.75, seed))


def assemble(df: DataFrame, cols=PREDICTORS) -> tuple[VectorAssembler, DataFrame]:
    asm = VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="keep")
    return asm, asm.transform(df).withColumn("label", F.col("boxes").cast("double"))


def _holdout_rows(scored: DataFrame, prediction) -> DataFrame:
    return scored.where(~F.col("is_train")).select(
        *KEYS, "boxes", prediction.alias("prediction"),
        (F.col("boxes") - prediction).alias("residual"))


# ---- linear --------------------------------------------------------------------------------

def linear_volume_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS coefficients of boxes on hour and calendar terms over every row; aliased terms NULL."""
    coefs = fit_ols(equipment_table(spark, base_dir), "boxes", LINEAR_TERMS)
    return coefficient_table(spark, coefs)


def linear_predictions(split: DataFrame):
    coefs = fit_ols(split.where("is_train"), "boxes", LINEAR_TERMS)
    return ols_prediction(coefs)


def linear_volume_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear model fitted on the training split; holdout rows with prediction and residual."""
    split = equipment_split(spark, base_dir)
    return _holdout_rows(split, linear_predictions(split))


# ---- regression tree -----------------------------------------------------------------------

def tree_leaves(split: DataFrame) -> list[dict]:
    spark = split.sparkSession
    _, rows = assemble(split.where("is_train"))
    model = fit_tree(rows)
    return pruned_leaves(tree_nodes_with_root_sse(spark, model), list(PREDICTORS))


def tree_prediction(leaves: list[dict]):
    """The pruned tree as a CASE expression over the predictor columns."""
    expr = None
    for leaf in leaves:
        cond = F.expr(leaf["rule"])
        expr = F.when(cond, F.lit(leaf["mean"])) if expr is None else expr.when(cond, F.lit(leaf["mean"]))
    return expr


def regression_tree_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaves of the pruned variance tree: rule, rows, share of training rows, mean boxes."""
    split = equipment_split(spark, base_dir)
    leaves = tree_leaves(split)
    total = sum(leaf["rows"] for leaf in leaves)
    data = [(i, leaf["rule"], leaf["rows"], leaf["rows"] / total, leaf["mean"]) for i, leaf in enumerate(leaves)]
    return spark.createDataFrame(data, "leaf_id int, rule string, rows long, share double, mean_boxes double")


# ---- random forest -------------------------------------------------------------------------

def forest_scored(split: DataFrame, trees: int = 500) -> DataFrame:
    """The rows with the ``prediction`` of a bootstrap forest fitted on the training rows."""
    return forest_predictions(split, KEYS, PREDICTORS, "boxes", trees)


def random_forest_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 500-tree bootstrap forest fitted on the training split; holdout predictions."""
    scored = forest_scored(equipment_split(spark, base_dir))
    return _holdout_rows(scored, F.col("prediction"))


# ---- neural network ------------------------------------------------------------------------

def network_scored(split: DataFrame, hidden=(8, 4), seed: int = 1) -> DataFrame:
    """Min-max scale over all rows, fit on scaled training rows, unscale holdout predictions."""
    cols = list(PREDICTORS) + ["boxes"]
    ranges = range_row(split, cols).cache()
    scaled = minmax_scale(split, ranges, cols, keep=[
        "work_date", F.col("hour").alias("hour_key"), "is_train", F.col("boxes").alias("boxes_raw")])
    train = scaled.where("is_train").dropna(subset=cols).cache()
    net = fit_network(train, list(PREDICTORS), "boxes", list(hidden), seed=seed)
    train.unpersist()
    out = forward_column(net.weights, [F.col(c) for c in PREDICTORS])
    with_ranges = scaled.crossJoin(F.broadcast(ranges))
    pred = minmax_unscale(out, "boxes_lo", "boxes_hi")
    return with_ranges.select("work_date", F.col("hour_key").alias("hour"), "is_train",
                              F.col("boxes_raw").alias("boxes"), pred.alias("prediction"))


def neural_net_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 8-4 logistic network on min-max scaled data; unscaled holdout predictions."""
    scored = network_scored(equipment_split(spark, base_dir))
    return _holdout_rows(scored, F.col("prediction"))


# ---- boosting ------------------------------------------------------------------------------

def boost_equipment(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2,
                    equip: str = "PALLETJACK", seed: int = 222,
                    settings: BoostSettings = BoostSettings(0.1, 7, 100_000, 100)) -> tuple[DataFrame, DataFrame]:
    """The notebook's boosted model, as a table of one model, and the rows of its split."""
    split = equipment_split(spark, base_dir, seed, warehouse=warehouse, building=building, equip=equip)
    return fit_shared(split, settings, PREDICTORS, label="boxes").checkpoint(), split


def boosting_learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and holdout RMSE after every round up to the stop, with the best round flagged."""
    models, _ = boost_equipment(spark, base_dir)
    rounds = models.select("best_round", F.posexplode(F.arrays_zip("train_rmse", "holdout_rmse")).alias("at", "of"))
    return rounds.select((F.col("at") + 1).alias("round"), "of.train_rmse", "of.holdout_rmse",
                         (F.col("at") + 1 == F.col("best_round")).alias("is_best"))


# Settings of the notebook's boosting examples: (setting, rounds, trees per round, learning rate).
SWEEP_SETTINGS = [(1, 1, 1, 0.1), (2, 2, 1, 0.1), (3, 20, 20, 0.1), (4, 250, 20, 0.1)]


def boosting_sweep(spark: SparkSession, base_dir: str, depth: int = 7) -> DataFrame:
    """Train and holdout RMSE of the example settings on one shared split.

    The settings share depth and learning rate and sample nothing, so the
    model of ``k`` rounds is the first ``k`` rounds of the longest one: one
    fit serves all settings, read off its per-round error curves.
    """
    longest = max(rounds for _, rounds, _, _ in SWEEP_SETTINGS)
    models, _ = boost_equipment(spark, base_dir, settings=BoostSettings(0.1, depth, longest, None))
    settings = spark.createDataFrame(SWEEP_SETTINGS, "setting int, rounds int, trees_per_round int, learning_rate double")
    return settings.crossJoin(models).select(*settings.columns, *(
        F.get(c, F.col("rounds") - 1).alias(c) for c in ("train_rmse", "holdout_rmse")))


def boosted_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the notebook's split with the boosted model's ``prediction``."""
    models, rows = boost_equipment(spark, base_dir)
    return predict_boosted(models, rows, [], PREDICTORS)


def actual_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binned actual-versus-predicted summary of the boosted model on the holdout."""
    return binned_residuals(_holdout_rows(boosted_rows(spark, base_dir), F.col("prediction")))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout error of five model families on one shared split."""
    split = equipment_split(spark, base_dir)
    linear = linear_predictions(split)
    tree = tree_prediction(tree_leaves(split))
    forest = forest_scored(split).select(*KEYS, F.col("prediction").alias("forest"))
    net = network_scored(split).select(*KEYS, F.col("prediction").alias("neural_net"))
    boosted = boosted_rows(spark, base_dir).select(*KEYS, F.col("prediction").alias("boosted"))
    hold = (split.where(~F.col("is_train"))
            .select(*KEYS, *PREDICTORS, "boxes", linear.alias("linear"), tree.alias("tree"))
            .join(forest, KEYS).join(net, KEYS).join(boosted, KEYS))
    names = {m: m for m in ("linear", "tree", "forest", "neural_net", "boosted")}
    return compare_errors(hold, "boxes", names).select("model", "n", "mse", "rmse")


def boosted_feature_importance(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2,
                               settings: BoostSettings | None = None) -> DataFrame:
    """Share of gain, cover and splits per feature in the production boxes model."""
    t = Tables(spark, base_dir)
    volume = volume_ops.hourly_volume(t.case_history, t.workdays, warehouse, building)
    rows = stratified_split(volume, ["work_date", "equip", "hour"], "boxes", 0.75, 111)
    return importance_shares(fit_shared(rows, settings or BoostSettings(), PREDICTORS, "equip", "boxes"), PREDICTORS, "equip")


# Settings to choose from: (setting, depth, trees per round, share of the training rows for each tree).
TUNING_SETTINGS = [(1, 7, 1, 1.0), (2, 10, 1, 1.0), (3, 7, 20, 0.5), (4, 10, 20, 0.5)]
FOLDS = 5


def tune_boosted_forest(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2,
                        settings=TUNING_SETTINGS, max_rounds: int = 100_000, patience: int = 100) -> DataFrame:
    """Cross-validated error of the production boxes model for each depth and sampling setting; the best is marked.

    Days are dealt over five folds. Each fold is predicted by a model that three others teach and one stops.
    """
    t = Tables(spark, base_dir)
    checkpoint_dir(spark)
    day = F.pmod(F.datediff("work_date", F.lit("1970-01-01").cast("date")), F.lit(FOLDS))
    volume = volume_ops.hourly_volume(t.case_history, t.workdays, warehouse, building).withColumn("day_fold", day).checkpoint()
    folds = F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))
    rows = volume.withColumn("fold", folds).where("fold != day_fold").withColumn(
        "is_train", F.col("day_fold") != (F.col("fold") + 1) % FOLDS)
    models = None
    for setting, depth, trees, share in sorted(settings, key=lambda s: -s[1] * s[2]):  # long fits start first
        one = fit_boosted(rows, ["fold"], BoostSettings(0.1, depth, max_rounds, patience, trees, share), PREDICTORS, "equip", "boxes")
        one = one.withColumn("setting", F.lit(setting))
        models = one if models is None else models.unionByName(one)
    models = models.checkpoint()  # all settings and folds are fitted side by side
    listed = spark.createDataFrame(settings, "setting int, max_depth int, trees_per_round int, row_share double")
    cells = volume.withColumn("fold", F.col("day_fold")).crossJoin(F.broadcast(listed.select("setting")))
    scored = predict_boosted(models, cells, ["setting", "fold"], PREDICTORS, "equip").join(models.select("setting", "fold", "start"), ["setting", "fold"])
    rmse = lambda guess: F.sqrt(F.avg((F.col("boxes") - F.col(guess)) ** 2))
    errors = scored.groupBy("setting").agg(F.count("*").alias("n"), rmse("prediction").alias("rmse"), rmse("start").alias("baseline_rmse"))
    best = errors.agg(F.min_by("setting", F.struct("rmse", "setting")).alias("best"))
    return listed.join(errors, "setting").crossJoin(F.broadcast(best)).select(
        *listed.columns, "n", "rmse", "baseline_rmse", (F.col("setting") == F.col("best")).alias("is_best"))


# Formulas of the linear models by name, for the production training table and for the sample file.
_TERMS = "equip + hour + workday + monthweek + weekday + monthday + month + year + befvac + aftvac + befchrist + aftchrist"
VOLUME_FORMULAS = {"boxes": f"boxes ~ {_TERMS}", "cube": f"cube_total ~ {_TERMS}"}
SAMPLE_FORMULAS = {"file": "boxes ~ ."}


def formula_models(spark: SparkSession, base_dir: str, volume_formulas: dict[str, str] | None = None,
                   sample_formulas: dict[str, str] | None = None) -> DataFrame:
    """Coefficients of the linear models that the formulas describe, one row per model and term."""
    t = Tables(spark, base_dir)
    volume = volume_ops.hourly_volume(t.case_history, t.workdays).cache()
    wanted = [(name, volume, f) for name, f in (volume_formulas or VOLUME_FORMULAS).items()]
    wanted += [(name, t.volume_samples, f) for name, f in (sample_formulas or SAMPLE_FORMULAS).items()]
    rows = [(name, term, value) for name, table, f in wanted for term, value in fit_formula(table, f).coefficients.items()]
    volume.unpersist()
    return spark.createDataFrame(rows, "model string, term string, estimate double")
