"""Tail probabilities of Student's t distribution, for which Spark has no built-in function."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_FRACTION_DEPTH = 120


def two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value with ``dof`` degrees of freedom, or null if ``t`` is null."""

    @arrow_udf("double")
    def tail_probability(t_values: pa.Array, dof_values: pa.Array) -> pa.Array:
        null_mask = t_values.is_null().to_numpy(zero_copy_only=False)
        filled_dof = np.where(null_mask, 1.0, dof_values.fill_null(1.0).to_numpy())
        return pa.array(
            _tail_probability(t_values.fill_null(1.0).to_numpy(), filled_dof),
            mask=null_mask,
        )

    return tail_probability(t.cast("double"), dof.cast("double"))


def _tail_probability(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Evaluate the regularized incomplete beta function I(dof / (dof + t^2); dof / 2, 1 / 2).

    See Abramowitz and Stegun, 26.5.8 and 26.7.1.
    """
    half_dof = dof / 2
    ratio = np.clip(np.abs(t), 1e-100, 1e100) ** 2 / dof
    prefactor = np.exp(
        _log_gamma_step(half_dof)
        - (half_dof + 0.5) * np.log1p(ratio)
        + np.log(ratio / np.pi) / 2
    )
    # The continued fraction converges quickly only in the tail, so use the complement near 0.
    in_tail = ratio * (dof + 2) > 3
    a = np.where(in_tail, half_dof, 0.5)
    b = np.where(in_tail, 0.5, half_dof)
    x = np.where(in_tail, 1, ratio) / (1 + ratio)
    fraction = np.ones_like(x)
    for m in range(_FRACTION_DEPTH, -1, -1):
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd / (1 + even / fraction)
    probability = prefactor / (a * fraction)
    return np.where(in_tail, probability, 1 - probability)


def _log_gamma_step(a: np.ndarray) -> np.ndarray:
    """Return lgamma(a + 1/2) - lgamma(a).

    Uses an asymptotic series for large ``a``, where direct subtraction would lose precision.
    """
    distinct, inverse = np.unique(np.minimum(a, 500), return_inverse=True)
    direct = np.array(
        [math.lgamma(value + 0.5) - math.lgamma(value) for value in distinct]
    )
    return np.where(
        a < 500, direct[inverse], np.log(a) / 2 - 1 / (8 * a) + 1 / (192 * a**3)
    )
