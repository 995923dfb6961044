"""Whitening against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from pluvia.llm import whitening
from pluvia.llm.spectra import Spectrum


def _scatter(rows):
    away = rows - rows.mean(axis=0)
    return away.T @ away


@pytest.mark.parametrize("kind", ["spread", "whole numbers", "few rows", "repeated", "one axis", "equal"])
def test_rank_one_updates_match_direct_solution(kind):
    rng = np.random.default_rng(4)
    rows = {
        "spread": rng.normal(size=(400, 12)) * np.geomspace(1e-3, 1e3, 12) + 500, "whole numbers": np.round(rng.normal(size=(300, 9)) * 5), "few rows": rng.normal(size=(4, 20)),
        "repeated": np.eye(7)[rng.integers(0, 7, 300)], "one axis": rng.normal(size=(50, 1)), "equal": np.ones((30, 3)),
    }[kind]
    whole, halves = Spectrum.empty(rows.shape[1]), [Spectrum.empty(rows.shape[1]) for _ in range(2)]
    for i, row in enumerate(rows):
        whole.add(row)
        halves[i % 2].add(row)
    halves[0].merge(halves[1])
    want = _scatter(rows)
    for s in (whole, halves[0]):
        assert s.n == len(rows) and np.allclose(s.mean, rows.mean(axis=0))
        assert np.abs(s.vectors * s.values @ s.vectors.T - want).max() <= 1e-11 * max(1.0, want.max())
        assert np.abs(s.vectors.T @ s.vectors - np.eye(len(want))).max() < 1e-11


def test_odd_vectors(spark, tmp_path):
    """Null, broken, empty and shorter vectors are left out; repeated and null ids are rows like others."""
    rng = np.random.default_rng(1)
    good = rng.normal(size=(40, 3)) * [3, 2, 1] / 10
    good[:, 2] = good[:, 0]  # one component has no variance
    rows = [(i if i % 9 else None, v.tolist(), "clash") for i, v in enumerate(good)] + [(3, good[3].tolist(), "")]
    odd = [(90, None, ""), (91, [], ""), (92, [1.0, None, 1.0], ""), (93, [1.0, float("nan"), 1.0], ""), (94, [1.0, float("inf"), 1.0], ""), (95, [1.0], "")]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string").repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 41 * 3 and {r.n for r in got} == {41} and {r.component for r in got} == {1, 2, 3}
    x = np.floor(1024 * np.array([r[1] for r in rows])).astype(int) + 100_000
    deviations = ((41 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted(r.deviation for r in got if r.component == 1) == sorted(deviations)
    values, vectors = np.linalg.eigh(_scatter(x.astype(float)) / 41)
    top = np.abs((x - x.mean(axis=0)) @ vectors[:, -1] / np.sqrt(values[-1]))
    assert np.allclose(sorted(abs(r.whitened) for r in got if r.component == 1), sorted(top))
    assert all((r.whitened is None) == (r.component == 3) for r in got)
    assert got[0].identity_error < 1e-9 and abs(sum({r.component: r.explained for r in got}.values()) - 1) < 1e-9


def test_equal_vectors_and_empty_tables(spark, tmp_path):
    for name, rows in {"equal": [(i, [1.0, 2.0]) for i in range(5)], "none": []}.items():
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / name / "embeddings.parquet"))
    equal = whitening.whitened_embeddings(spark, str(tmp_path / "equal")).collect()
    assert [(r.deviation, r.whitened) for r in equal] == [(0, None)] * 10
    none = whitening.whitened_embeddings(spark, str(tmp_path / "none"))
    assert none.count() == 0 and none.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
