"""Effects of features on a label among otherwise alike rows (least squares with group constants)."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this share of its scale, a direction of the features counts as not varying.
LEAST_VARIATION = 1e-10
ZERO = 1e-12


def within_groups(rows: DataFrame, alike: list[str], columns: list[str]) -> tuple[np.ndarray, int, int]:
    """Products of the columns' deviations from their group means, summed over all groups; rows; groups.

    One aggregate a group, combined before the shuffle; a column that is constant
    in every group gives exactly 0.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    groups = rows.groupBy(*alike).agg(
        F.count("*").alias("n"),
        *[F.covar_pop(columns[i], columns[j]).alias(f"c_{i}_{j}") for i, j in pairs],
        *[(F.max(c) > F.min(c)).alias(f"moves_{i}") for i, c in enumerate(columns)],
    )
    sums = [F.sum(F.when(F.col(f"moves_{i}") & F.col(f"moves_{j}"), F.col("n") * F.col(f"c_{i}_{j}"))) for i, j in pairs]
    total = groups.agg(F.sum("n"), F.count("*"), *sums).first()
    out = np.zeros((len(columns), len(columns)))
    for (i, j), v in zip(pairs, total[2:]):
        out[i, j] = out[j, i] = v or 0.0
    return out, total[0] or 0, total[1]


def feature_effects(rows: DataFrame, alike: list[str], features: list[str], label: str) -> DataFrame:
    """feature, effect and std_error of ``label`` = constant of the group + sum of effect x feature.

    A group is all rows equal in ``alike``, null included.  Rows that lack a
    feature or the label are left out.  The effect is null where the rows leave
    it undetermined, its error also where no degrees of freedom remain.
    """
    known = rows.select(*alike, *[F.col(c).cast("double").alias(c) for c in [*features, label]]).dropna(subset=[*features, label])
    products, n, groups = within_groups(known, alike, [*features, label])
    scale = np.sqrt(np.diag(products)[:-1])
    scale[scale == 0] = 1.0
    values, axes = np.linalg.eigh(products[:-1, :-1] / np.outer(scale, scale))
    varies = values > LEAST_VARIATION
    inverse = (axes[:, varies] / values[varies]) @ axes[:, varies].T
    effects = inverse @ (products[:-1, -1] / scale) / scale
    open_ended = np.abs(axes[:, ~varies]).max(axis=1, initial=0) > math.sqrt(LEAST_VARIATION)

    # The errors are summed from the residuals: as a difference of sums, small ones would drown.
    residual = F.col(label) - sum((F.col(f) * float(e) for f, e in zip(features, effects)), F.lit(0.0))
    errors = within_groups(known.select(*alike, residual.alias("residual")), alike, ["residual"])[0][0, 0]
    freedom = n - groups - int(varies.sum())
    spread = np.sqrt(errors / freedom * np.diag(inverse)) / scale if freedom > 0 else None

    def clean(x: float) -> float:
        return 0.0 if abs(x) < ZERO else float(x)

    found = [
        (f, None if open_ended[i] else clean(effects[i]), None if open_ended[i] or spread is None else clean(spread[i]))
        for i, f in enumerate(features)
    ]
    return rows.sparkSession.createDataFrame(found, "feature string, effect double, std_error double")
