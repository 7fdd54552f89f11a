"""Ridge regression from Gram matrices that Spark aggregates in a single pass.

Gram matrices of disjoint groups are additive, so one pass yields a model per group or per
leave-one-group-out split, whereas an estimator would need a pass for each model.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Regularisation keeps the weight at zero for features absent from the training data.
_RIDGE_PENALTY = 1.0


def compute_gram_matrices(
    df: DataFrame, features: Sequence[str], label: str, group_expr: str, num_groups: int
) -> np.ndarray:
    """Compute the Gram matrix (summed pairwise products) of the features and label per group.

    ``features``, ``label`` and ``group_expr`` (a zero-based group index) are SQL expressions.
    """
    terms = [f"double({term}) AS x{i}" for i, term in enumerate([*features, label])]
    upper_indices = np.triu_indices(len(terms))
    products = ", ".join(f"sum(x{i} * x{j})" for i, j in zip(*upper_indices))
    grouped = df.selectExpr(f"{group_expr} AS part", *terms).groupBy("part")
    gram_matrices = np.zeros((num_groups, len(terms), len(terms)))
    for group_id, values in grouped.agg(expr(f"array({products})")).collect():
        gram_matrices[group_id][upper_indices] = gram_matrices[group_id].T[
            upper_indices
        ] = values
    return gram_matrices


def build_prediction_sql(
    gram_matrices: Iterable[np.ndarray], features: Sequence[str], group_expr: str
) -> str:
    """Fit a ridge model per Gram matrix and return SQL that applies each to its group's rows."""
    cases = []
    for group_id, gram in enumerate(gram_matrices):
        ridge = _RIDGE_PENALTY * np.eye(len(features))
        weights = np.linalg.solve(gram[:-1, :-1] + ridge, gram[:-1, -1])
        terms = (f"{weight:.12e} * ({term})" for weight, term in zip(weights, features))
        cases.append(f"WHEN {group_id} THEN {' + '.join(terms)}")
    return f"CASE {group_expr} {' '.join(cases)} END"
