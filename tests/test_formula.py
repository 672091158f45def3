"""Linear models from formulas, on made-up rows."""

import numpy as np
import pytest

from pickcast.operators.formula import fit_formula
from pickcast.plans import models


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(6)
    kinds = ["b", "a ", "a", "C"]
    rows = [(float(3 * x + (k == "a") * 5 + rng.normal()), float(x), float(2 * x), kinds[i % 4]) for i, (x, k) in
            enumerate((x, kinds[i % 4]) for i, x in enumerate(rng.normal(size=80)))]
    rows += [(1.0, None, 1.0, "only here"), (None, 1.0, 1.0, "a")]
    return spark.createDataFrame(rows, "y double, x double, twice double, kind string")


def test_a_dot_stands_for_all_other_columns(table):
    assert fit_formula(table, "y ~ .").coefficients == fit_formula(table, "y ~ x + twice + kind").coefficients
    with pytest.raises(ValueError, match="colour"):
        fit_formula(table, "y ~ x + colour")


def test_listed_formulas_have_one_row_per_term(spark, small_dir):
    rows = models.formula_models(spark, small_dir).collect()
    assert {r["model"] for r in rows} == {"boxes", "cube", "file"} and len({(r["model"], r["term"]) for r in rows}) == len(rows)
