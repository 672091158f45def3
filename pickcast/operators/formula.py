"""Linear models from formulas such as ``boxes ~ equip + hour`` or ``boxes ~ .``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.operators.linear import INTERCEPT, fit_ols


def formula_columns(df: DataFrame, formula: str) -> tuple[str, list[str]]:
    """Target and predictors of a formula; ``.`` stands for all columns but the target, in table order."""
    target, _, right = (part.strip() for part in formula.partition("~"))
    names = [c for c in df.columns if c != target] if right == "." else [name.strip() for name in right.split("+")]
    unknown = [c for c in [target, *names] if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns in the formula: {unknown}")
    return target, names


@dataclass(frozen=True)
class FormulaModel:
    """Coefficients by term, the intercept first; those of terms that follow from earlier ones are None."""

    coefficients: dict[str, float | None]
    terms: dict[str, Column]

    def prediction(self) -> Column:
        """The model as an expression over the columns that it was fitted on."""
        value = F.lit(self.coefficients[INTERCEPT])
        for name, term in self.terms.items():
            value = value + F.lit(self.coefficients[name] or 0.0) * term
        return value


def fit_formula(df: DataFrame, formula: str) -> FormulaModel:
    """Ordinary least squares on all rows without a null in a used column.

    A text column becomes a 0/1 term ``column=value`` for each of its values but the first.
    """
    target, names = formula_columns(df, formula)
    rows = df.select(target, *names).dropna()
    written = f"{target} ~ {' + '.join(names)}"
    encoded = RFormula(formula=written, labelCol="_label", stringIndexerOrderType="alphabetDesc").fit(rows).transform(rows)
    attributes = encoded.schema["features"].metadata["ml_attr"]["attrs"]
    place = {a["name"]: a["idx"] for kind in attributes.values() for a in kind}
    slots: dict[str, int] = {}
    terms: dict[str, Column] = {}
    for name in names:
        if isinstance(df.schema[name].dataType, T.StringType):
            values = sorted(r[0] for r in rows.select(name).distinct().collect())[1:]
            slots |= {f"{name}={v}": place[f"{name}_{v}"] for v in values}
            terms |= {f"{name}={v}": (F.col(name) == v).cast("double") for v in values}
        else:
            slots[name], terms[name] = place[name], F.col(name).cast("double")
    at = vector_to_array("features")
    flat = encoded.select(F.col(target).cast("double").alias("y"), *(at[i].alias(f"x{i}") for i in slots.values()))
    found = fit_ols(flat, "y", [f"x{i}" for i in slots.values()])
    return FormulaModel({INTERCEPT: found[INTERCEPT]} | {name: found[f"x{i}"] for name, i in slots.items()}, terms)
