"""Regression trees and forests with ``pyspark.ml``, and what their nodes tell.

Fitting is MLlib's distributed level-wise learner. A fitted model's node
table (saved by MLlib as Parquet) is read back as a DataFrame; it is
bounded by the tree's size, not by the training rows.
"""

from __future__ import annotations

from pyspark.ml.regression import (
    DecisionTreeRegressionModel, DecisionTreeRegressor, RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.session import work_path

# Bins per feature: features with at most this many distinct values (every
# calendar feature has at most 31) are split between every pair of values.
MAX_BINS = 32


def fit_tree(train: DataFrame, label: str = "label", features: str = "features",
             min_leaf: int = 7, max_depth: int = 30, seed: int = 1) -> DecisionTreeRegressionModel:
    """A variance-reduction tree grown without a gain threshold (pruned afterwards)."""
    return DecisionTreeRegressor(labelCol=label, featuresCol=features, impurity="variance",
                                 minInstancesPerNode=min_leaf, maxDepth=max_depth,
                                 maxBins=MAX_BINS, seed=seed).fit(train)


# Row-tree visits per task in one pass of a forest fit: every pass reads each row once per tree.
FOREST_VISITS_PER_TASK = 250_000


def forest_partitions(rows: int, trees: int) -> int:
    """Tasks for a forest fit. MLlib seeds its draws per task, so the number must not follow the cluster."""
    return max(1, -(-rows * trees // FOREST_VISITS_PER_TASK))


def fit_forest(train: DataFrame, n_predictors: int, label: str = "label", features: str = "features",
               trees: int = 500, min_leaf: int = 5, max_depth: int = 30, seed: int = 1):
    """Bootstrap forest: a third of the predictors tried per split, mean of the trees.

    The training rows are dealt over ``forest_partitions`` tasks by their content for the fit.
    """
    spread = train.repartition(forest_partitions(train.count(), trees), features, label).sortWithinPartitions(
        F.hash(features), label).cache()
    try:
        return RandomForestRegressor(
            labelCol=label, featuresCol=features, numTrees=trees, bootstrap=True, subsamplingRate=1.0,
            featureSubsetStrategy=str(max(n_predictors // 3, 1)), minInstancesPerNode=min_leaf,
            maxDepth=max_depth, maxBins=MAX_BINS, maxMemoryInMB=1024, seed=seed).fit(spread)
    finally:
        spread.unpersist()


def node_table(spark: SparkSession, model, path: str | None = None) -> DataFrame:
    """The nodes of a fitted tree model as a DataFrame.

    Columns: ``tree`` (0 for a single tree), ``id``, ``count``, ``sum``,
    ``sse_drop`` (count x gain: the split's drop in squared error, 0 for
    leaves), ``feature`` (index, -1 for leaves), ``threshold``, ``left``,
    ``right``.
    """
    path = path or work_path(spark, "model")
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        data = data.select(F.col("treeID").alias("tree"), "nodeData.*")
    else:
        data = data.select(F.lit(0).alias("tree"), "*")
    is_split = F.col("leftChild") >= 0
    return data.select(
        "tree", "id",
        F.col("impurityStats")[0].alias("count"),
        F.col("impurityStats")[1].alias("sum"),
        F.when(is_split, F.col("impurityStats")[0] * F.col("gain")).otherwise(0.0).alias("sse_drop"),
        F.col("split.featureIndex").alias("feature"),
        F.get(F.col("split.leftCategoriesOrThreshold"), 0).alias("threshold"),
        F.col("leftChild").alias("left"), F.col("rightChild").alias("right"))


def pruned_leaves(nodes: list, feature_names: list[str], min_split: int = 20,
                  min_drop_share: float = 0.01) -> list[dict]:
    """Leaves after the split rule: a node splits only if it holds at least
    ``min_split`` rows and its split lowers squared error by at least
    ``min_drop_share`` of the root's total squared error.

    ``nodes`` are the rows of one tree's node table (a model, not data).
    Root SSE is recovered from the root's variance: the drop of a split is
    compared with ``min_drop_share * root_sse``.
    """
    by_id = {r["id"]: r for r in nodes}
    root_sse = _root_sse(nodes)
    leaves: list[dict] = []

    def walk(node_id: int, rule: list[str]) -> None:
        node = by_id[node_id]
        splits = (node["left"] >= 0 and node["count"] >= min_split
                  and node["sse_drop"] >= min_drop_share * root_sse)
        if not splits:
            leaves.append({"rule": " AND ".join(rule) if rule else "TRUE",
                           "rows": int(node["count"]), "mean": node["sum"] / node["count"]})
            return
        name = feature_names[node["feature"]]
        walk(node["left"], rule + [f"{name} <= {node['threshold']:g}"])
        walk(node["right"], rule + [f"{name} > {node['threshold']:g}"])

    walk(0, [])
    return leaves


def _root_sse(nodes: list) -> float:
    """The root's total squared error, attached by ``tree_nodes_with_root_sse``."""
    return next(r for r in nodes if r["id"] == 0)["root_sse"]


def tree_nodes_with_root_sse(spark: SparkSession, model, path: str | None = None) -> list:
    """One tree's nodes (as dicts) with the root's total squared error attached."""
    path = path or work_path(spark, "model")
    table = node_table(spark, model, path)
    root = spark.read.parquet(f"{path}/data").where("id = 0").select(
        (F.col("impurityStats")[2] - F.col("impurityStats")[1] * F.col("impurityStats")[1]
         / F.col("impurityStats")[0]).alias("root_sse")).first()["root_sse"]
    rows = [r.asDict() for r in table.collect()]
    for r in rows:
        r["root_sse"] = root
    return rows
