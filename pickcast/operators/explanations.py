"""Why a boosted model predicts what it does: each predictor's share in every prediction, as exact Shapley values.

A set of predictors is worth what the model predicts if its trees follow the row at splits on the set and average both
branches elsewhere, weighted by the training rows that went there. For one leaf this worth is a product with a factor for
each predictor: whether the row takes the leaf's side at that predictor's splits, or the share of training rows that did. The
Shapley value of such a product is the integral of a polynomial, which a few Gauss-Legendre points give exactly. So no sets
are listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickcast.operators.boosting import arrow_schema, predictors

TREES_PER_TASK = 100
ROWS_PER_TASK = 20_000
ROWS_AT_ONCE = 500  # bounds the arrays of rows by leaves by predictors


def tree_contributions(tree: dict, x: np.ndarray, owner: np.ndarray) -> tuple[float, np.ndarray]:
    """The tree's mean over its training rows, and what each owner of its columns adds for each row.

    ``owner`` numbers the predictor that each column of ``x`` belongs to. The mean and a row's values add up to the tree's prediction.
    """
    left, feature, threshold, value, cover = (np.array(tree[k]) for k in ("left", "feature", "threshold", "value", "cover"))
    owners = owner.max() + 1
    share = np.ones((len(left), owners))  # of the training rows that take a node's side at each owner's splits
    follows = np.ones((len(x), len(left), owners), bool)  # whether a row does
    level = np.array([0])
    while (inner := level[left[level] > 0]).size:
        right = x[:, feature[inner]] > threshold[inner]
        who = owner[feature[inner]]
        for child, taken in ((left[inner], ~right), (left[inner] + 1, right)):
            share[child], follows[:, child] = share[inner], follows[:, inner]
            share[child, who] *= cover[child] / cover[inner]
            follows[:, child, who] &= taken
        level = np.concatenate([left[inner], left[inner] + 1])
    leaf = left == 0
    share, follows, value = share[leaf], follows[:, leaf], value[leaf]
    points, weights = np.polynomial.legendre.leggauss((owners + 1) // 2)
    added = np.zeros((len(x), owners))
    for at, weight in zip((points + 1) / 2, weights / 2, strict=True):
        factors = share * (1 - at) + follows * at
        added += weight * np.einsum("rl,rlp->rp", factors.prod(axis=2) * value, (follows - share) / factors)
    return float(value @ share.prod(axis=1)), added


def explain_boosted(models: DataFrame, rows: DataFrame, keys: list[str], ids: list[str], numeric: list[str],
                    category: str | None = None) -> DataFrame:
    """One row per row and predictor: ``ids``, ``predictor``, ``base``, ``contribution`` and ``prediction``.

    ``base`` is the model's mean over its training rows; with a row's contributions it adds up to the prediction. A predictor
    that no split uses contributes 0. All levels of the category count as one predictor. ``keys`` name the groups that have their own
    models, and ``ids``, which include them, tell the rows apart. Rows of groups without a model drop out, as do null keys.

    Trees and rows are both dealt over tasks, as contributions of different trees simply add up.
    """
    names = [*([category] if category else []), *numeric]
    spark_type = {f.name: f.dataType.simpleString() for f in rows.schema}
    sums = ["base", *(f"of_{i}" for i in range(len(names)))]
    schema = ", ".join([*(f"`{c}` {spark_type[c]}" for c in ids), *(f"{c} double" for c in sums)])
    arrow = arrow_schema(schema)

    def explain(model: pa.Table, table: pa.Table) -> pa.Table:
        if not table.num_rows:
            return arrow.empty_table()
        fitted = model.to_pylist()[0]
        x = predictors(table, numeric, category, fitted["levels"])
        owner = np.array([0] * len(fitted["levels"]) + [i + bool(category) for i in range(len(numeric))])
        base, added = fitted["start"], np.zeros((len(x), len(names)))
        for tree in fitted["trees"]:
            for i in range(0, len(x), ROWS_AT_ONCE):
                mean, values = tree_contributions(tree, x[i:i + ROWS_AT_ONCE], owner)
                added[i:i + ROWS_AT_ONCE] += values
            base += mean
        columns = [np.full(len(x), base), *added.T]
        return pa.table([*(table.column(c) for c in ids), *map(pa.array, columns)], names=[*ids, *sums])

    one, wanted = F.lit(0).alias("_all"), list(dict.fromkeys([*ids, *names]))
    own = [*keys, "_all"]
    numbers = F.sequence(F.lit(0), F.greatest(F.ceil(F.size("trees") / TREES_PER_TASK).cast("int"), F.lit(1)) - 1)
    blocks = models.select(*keys, one, "levels", "start", "trees", F.explode(numbers).alias("_block")).select(
        *own, "_block", "levels", F.when(F.col("_block") == 0, F.col("start")).otherwise(0.0).alias("start"),
        F.slice("trees", F.col("_block") * TREES_PER_TASK + 1, F.lit(TREES_PER_TASK)).alias("trees"))
    parts = rows.select(*keys, one).groupBy(*own).agg(F.ceil(F.count("*") / ROWS_PER_TASK).cast("int").alias("_parts"))
    copies = blocks.join(parts, own).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    dealt = (rows.select(*wanted, one).join(parts, own).withColumn("_part", F.pmod(F.xxhash64(*ids), F.col("_parts")).cast("int"))
             .join(models.select(*keys, one, numbers.alias("_numbers")), own).withColumn("_block", F.explode("_numbers")).drop("_numbers"))
    task = [*own, "_part", "_block"]
    added = (copies.groupBy(*task).cogroup(dealt.groupBy(*task)).applyInArrow(explain, schema)
             .groupBy(*ids).agg(*(F.sum(c).alias(c) for c in sums)))
    each = F.array(*(F.struct(F.lit(name).alias("predictor"), F.col(c).alias("contribution")) for name, c in zip(names, sums[1:], strict=True)))
    prediction = sum((F.col(c) for c in sums[1:]), F.col("base"))
    return added.select(*ids, "base", prediction.alias("prediction"), F.explode(each).alias("of")).select(
        *ids, "of.predictor", "base", "of.contribution", "prediction")
