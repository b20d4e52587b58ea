"""Elias-Fano sequences against a plain binary search."""

import numpy as np
import pytest

from parlor.llm.elias_fano import EliasFano


@pytest.mark.parametrize("reach", [1, 300, 10**5, 10**9, 2**62])
@pytest.mark.parametrize("size", [1, 2, 70, 5000])
def test_successor(reach, size, tmp_path):
    rng = np.random.default_rng(size)
    values = np.unique(np.r_[rng.integers(-reach, reach, size), rng.integers(0, 50, size // 3)])
    built = EliasFano.of(values)
    kept = EliasFano.mapped(built.first, built.size, built.save(str(tmp_path / "levels")))
    asked = np.r_[values, values + 1, values - 1, rng.integers(-reach, reach, 500), -2**63, 2**63 - 1]
    at, found = kept.successor(asked)
    assert (at == np.searchsorted(values, asked)).all()
    assert (found == np.isin(asked, values)).all()
