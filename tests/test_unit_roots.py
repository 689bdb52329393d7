"""Lag selection of the unit-root test."""

import numpy as np

from panelcast.operators.series import nested_errors


def test_one_factorisation_gives_the_error_of_every_nested_fit():
    rng = np.random.default_rng(1)
    y, x = rng.normal(size=80), rng.normal(size=(80, 6)) * [1e6, 1, 1, 1e-3, 1, 1]
    for columns in (x, np.column_stack([x[:, :3], x[:, 0] - x[:, 1], x[:, 3:]]), x[:, :1] * np.arange(3)):
        alone = [np.sum((y - columns[:, :k] @ np.linalg.pinv(columns[:, :k]) @ y) ** 2) if k else y @ y
                 for k in range(columns.shape[1] + 1)]
        assert np.allclose(nested_errors(y, columns), alone, rtol=1e-9)
