"""Single-machine reference implementations used to validate the distributed models."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from clickrank.plans import features_sql, selection_sql
from tests.comparing import run_sql

BASELINE = ["NDF", "US", "other", "FR", "IT"]


class DatasetSplit(NamedTuple):
    """User ids, feature values and labels for one split, sorted by user id."""

    ids: np.ndarray
    values: np.ndarray
    labels: np.ndarray


class ModelInput(NamedTuple):
    train: DatasetSplit
    score: DatasetSplit
    features: list[str]

    @property
    def classes(self) -> list[str]:
        return sorted(set(self.train.labels))

    @property
    def truth(self) -> dict[str, str]:
        return dict(zip(self.train.ids, self.train.labels))

    @property
    def commonest_share(self) -> float:
        return pd.Series(self.train.labels).value_counts(normalize=True).max()


def model_input_by_sql(data_dir: str) -> ModelInput:
    dataset = run_sql(data_dir, features_sql.PREPARE_DATASET).to_pandas()
    features = (
        run_sql(data_dir, selection_sql.SELECTED_FEATURES)
        .sort_by("position")["feature"]
        .to_pylist()
    )

    def build_split(name: str) -> DatasetSplit:
        split_df = dataset[dataset.side == name]
        ids, first_indices, row_indices = np.unique(
            split_df.id.to_numpy(), return_index=True, return_inverse=True
        )
        values = np.zeros((len(ids), len(features)))
        values[row_indices, split_df.position] = split_df.value
        return DatasetSplit(ids, values, split_df.label.to_numpy()[first_indices])

    return ModelInput(build_split("train"), build_split("score"), features)


def standardised(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf
    )


def pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(points - query, axis=1) for query in queries])


def mean_ndcg(rankings: dict[str, list[str]], labels: dict[str, str]) -> float:
    gains = [
        1 / np.log2(top.index(labels[user]) + 2) if labels[user] in top else 0
        for user, top in rankings.items()
    ]
    return float(np.mean(gains))


def rankings_by_user(ranking: pd.DataFrame) -> dict[str, list[str]]:
    return ranking.sort_values("rank").groupby("id").country.agg(list).to_dict()


def softmax(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return class probabilities. ``weights`` has one row per class, with the intercept in the last column."""
    logits = values @ weights[:, :-1].T + weights[:, -1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logistic_objective(
    values: np.ndarray, one_hot: np.ndarray, weights: np.ndarray
) -> float:
    likelihoods = np.maximum(softmax(values, weights)[one_hot], 1e-300)
    return -np.log(likelihoods).sum() + (weights[:, :-1] ** 2).sum() / 2


def fit_logistic(values: np.ndarray, one_hot: np.ndarray) -> np.ndarray:
    """Return the weights that minimise the logistic objective, using Newton's method."""
    design = np.c_[values, np.ones(len(values))]
    num_classes = one_hot.shape[1]
    num_coefs = design.shape[1]
    penalty = np.r_[np.ones(num_coefs - 1), 0]
    weights = np.zeros((num_classes, num_coefs))
    while True:
        probabilities = softmax(values, weights)
        prev_objective = logistic_objective(values, one_hot, weights)
        weighted_design = (probabilities[:, :, None] * design[:, None, :]).reshape(
            len(design), -1
        )
        hessian = (
            np.diag(np.tile(penalty, num_classes) + 1e-7)
            - weighted_design.T @ weighted_design
        )
        for block in (
            slice(start, start + num_coefs)
            for start in range(0, num_classes * num_coefs, num_coefs)
        ):
            hessian[block, block] += weighted_design[:, block].T @ design
        gradient = (probabilities - one_hot).T @ design + weights * penalty
        step = np.linalg.solve(hessian, gradient.ravel()).reshape(weights.shape)
        while logistic_objective(values, one_hot, weights - step) > prev_objective:
            step /= 2
        weights -= step
        if prev_objective - logistic_objective(values, one_hot, weights) < 1e-4:
            return weights


def top_five(probabilities: np.ndarray, classes: list[str]) -> list[list[str]]:
    return np.array(classes)[np.argsort(-probabilities, kind="stable")[:, :5]].tolist()


def gini_gain(one_hot: np.ndarray, left_mask: np.ndarray) -> float:
    """Return a split's decrease in user-weighted Gini impurity. ``one_hot`` may be scaled by sample weights."""
    parent, left, right = (
        node.sum(axis=0) for node in (one_hot, one_hot[left_mask], one_hot[~left_mask])
    )
    return (
        (left @ left) / left.sum()
        + (right @ right) / right.sum()
        - (parent @ parent) / parent.sum()
    )


def radial_kernel(points: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    return np.exp(-((points[:, None] - landmarks) ** 2).mean(axis=2))


def svm_objective(values, signs, landmarks, weights) -> tuple[float, np.ndarray]:
    """Return the smoothed hinge loss plus half the squared kernel norm, and its gradient.

    The last row of ``weights`` holds the biases.
    """
    design = np.c_[radial_kernel(values, landmarks), np.ones(len(values))]
    reg_grad = np.pad(radial_kernel(landmarks, landmarks), (0, 1)) @ weights
    slack = 1 - signs * (design @ weights)
    loss = np.select([slack <= -0.25, slack >= 0.25], [0, slack], (slack + 0.25) ** 2)
    return loss.sum() + (weights * reg_grad).sum() / 2, reg_grad - design.T @ (
        signs * np.clip(2 * slack + 0.5, 0, 1)
    )


def converged_svm_objective(values, signs, landmarks) -> float:
    """Return the minimum of the SVM objective, using gradient descent with Barzilai-Borwein step sizes."""
    weights = np.zeros((len(landmarks) + 1, signs.shape[1]))
    step_size = 1e-3
    objective, gradient = svm_objective(values, signs, landmarks, weights)
    while np.abs(gradient).max() > 1e-4:
        step = -step_size * gradient
        weights, prev_gradient = weights + step, gradient
        objective, gradient = svm_objective(values, signs, landmarks, weights)
        step_size = (step * (gradient - prev_gradient)).sum() / (
            (gradient - prev_gradient) ** 2
        ).sum()
    return objective
