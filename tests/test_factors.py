"""ALS training minimizes its objective and can resume from existing factors."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col
from playweave.operators.factors import TRACK_SETTINGS, FactorModel, FactorSettings
from playweave.operators.hybrid import HybridModel
from playweave.plans.common import read_history, build_training_cells
from tests.support import configured, collect_tuples


class DenseModel:
    """Dense NumPy reference implementation of a small implicit-feedback ALS model."""

    def __init__(
        self, users: dict, items: dict, pairs: list[tuple], settings: FactorSettings
    ):
        self.settings = settings
        self.users = np.array([users[key] for key in sorted(users)])
        self.items = np.array([items[key] for key in sorted(items)])
        user_index = {key: i for i, key in enumerate(sorted(users))}
        item_index = {key: i for i, key in enumerate(sorted(items))}
        self.confidence = np.zeros((len(users), len(items)))
        for user, item, confidence in pairs:
            self.confidence[user_index[user], item_index[item]] = confidence
        self.liked = self.confidence > 0
        self.weights = 1 + settings.alpha * self.confidence
        self.scores = self.users @ self.items.T

    @classmethod
    def of(cls, model: FactorModel) -> "DenseModel":
        users = dict(collect_tuples(model.users.select("user_id", "vector")))
        items = dict(collect_tuples(model.items.select("item_id", "vector")))
        return cls(users, items, collect_tuples(model.pairs), model.settings)

    @classmethod
    def of_rows(cls, rows: list[tuple], pairs: list[tuple]) -> "DenseModel":
        users = {key: vector for side, key, _, vector in rows if side == "user"}
        items = {key: vector for side, key, _, vector in rows if side != "user"}
        return cls(users, items, pairs, TRACK_SETTINGS)

    def best_users(self) -> np.ndarray:
        return self._minimisers(self.items, self.weights, self.liked)

    def best_items(self) -> np.ndarray:
        return self._minimisers(self.users, self.weights.T, self.liked.T)

    def _minimisers(
        self, fixed_factors: np.ndarray, weights: np.ndarray, preferences: np.ndarray
    ) -> np.ndarray:
        """Solve the normal equations for each ID in turn, over both observed and unobserved pairs."""
        ridge = self.settings.regularization * np.eye(fixed_factors.shape[1])
        solutions = []
        for row_weights, row_preferences in zip(weights, preferences):
            weighted = fixed_factors.T * row_weights
            penalty = max(row_preferences.sum(), 1) * ridge
            solutions.append(
                np.linalg.solve(
                    weighted @ fixed_factors + penalty, weighted @ row_preferences
                )
            )
        return np.array(solutions)

    def assert_learned(self) -> None:
        """Assert lower error than all-zero factors and a near-zero projected gradient for users."""
        residuals = self.scores - self.liked
        assert (self.weights * residuals**2).sum() < (self.weights * self.liked).sum()
        penalty = (
            self.settings.regularization
            * self.liked.sum(axis=1, keepdims=True)
            * self.users
        )
        gradient = (self.weights * residuals) @ self.items + penalty
        if self.settings.nonnegative:
            assert min(self.users.min(), self.items.min()) >= 0
            gradient = np.where(self.users > 0, gradient, np.minimum(gradient, 0))
        assert (
            np.abs(gradient).sum()
            < 1e-3 * np.abs((self.weights * self.liked) @ self.items).sum()
        )


@pytest.fixture
def factor_dir(spark, model_dir, tmp_path) -> str:
    HybridModel.load(spark, model_dir).factors.save(spark, str(tmp_path / "factors"))
    return str(tmp_path / "factors")


@pytest.mark.parametrize(
    "settings, partners_per_task",
    [
        (TRACK_SETTINGS, 30),
        (FactorSettings(factors=8, iterations=2, nonnegative=True), 12),
    ],
    ids=["in full", "nonnegative"],
)
def test_splitting_skewed_ids_does_not_change_model(
    spark, odd, settings, partners_per_task
):
    history = read_history(spark, odd.folder)
    cells = build_training_cells(
        history.filter("user_id IN (3, 20, 21) OR item_id IN (7, 11, 12)")
    )
    baseline_model = FactorModel.fit(cells, settings)
    for factors_df in (baseline_model.users, baseline_model.items):
        assert factors_df.filter(col("positive_pairs") > partners_per_task).count() > 0
    with configured(
        spark, {"spark.playweave.als.partnersPerTask": str(partners_per_task)}
    ):
        split_model = DenseModel.of(FactorModel.fit(cells, settings))
    split_model.assert_learned()
    assert (
        np.abs(split_model.scores - DenseModel.of(baseline_model).scores).max() < 1e-3
    )


def test_refit_resumes_from_existing_factors(spark, odd):
    cells = build_training_cells(read_history(spark, odd.folder))
    model_iter1, model_iter3 = FactorModel.fit_stages(
        cells, FactorSettings(factors=8), [1, 3]
    )
    refitted = DenseModel.of(model_iter1.refit(cells, 2))
    assert np.abs(refitted.scores - DenseModel.of(model_iter3).scores).max() < 1e-5
