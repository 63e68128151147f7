"""Brute-force reference implementations used to verify the distributed models."""

import math
from collections import defaultdict

import numpy as np


def scaled(scores: dict) -> dict:
    low = min(scores.values(), default=0)
    high = max(scores.values(), default=0)
    return {
        item: (score - low) / (high - low) if high - low >= 1e-8 else 0.0
        for item, score in scores.items()
    }


def cosine(a: dict, b: dict) -> float:
    return sum(weight * b.get(term, 0.0) for term, weight in a.items())


def text_scores(vectors: dict, history: list) -> dict:
    history_vecs = [vectors[item] for item in history if item in vectors]
    return {
        item: sum(cosine(v, w) for w in history_vecs) / max(1, len(history_vecs))
        for item, v in vectors.items()
    }


def top(scores: dict, seen, k: int) -> list[tuple]:
    unseen = [entry for entry in scores.items() if entry[0] not in seen]
    return sorted(unseen, key=lambda entry: (-round(entry[1], 9), entry[0]))[
        : max(k, 0)
    ]


def hybrid_list(
    vectors: dict,
    item_factors: dict,
    popular: list,
    user_vec,
    history: list,
    seen,
    k: int,
) -> list[tuple]:
    """Return the top ``k`` ``(item, score)`` pairs for the default blend; ``user_vec`` is None for an unknown user."""
    if history and user_vec is not None:
        predicted = scaled(
            {
                item: float(np.dot(user_vec, factors))
                for item, factors in item_factors.items()
            }
        )
        boost = {item: 0.65 * score for item, score in predicted.items()}
    else:
        boost = {
            item: 0.1 / (popular.index(item) + 1)
            for item in vectors
            if item in popular[:5000]
        }
    content = scaled(text_scores(vectors, history))
    ranked = top(
        {
            item: 0.35 * content.get(item, 0) + boost.get(item, 0)
            for item in content | boost
        },
        seen,
        k,
    )
    fallback = [
        (item, None)
        for item in popular
        if item not in seen and item not in dict(ranked)
    ]
    return (ranked + fallback)[: max(k, 0)]


def rating_matrix(ratings: list[tuple]) -> tuple[list, list, np.ndarray, float]:
    """Return the user ids, item ids, dense mean-centred rating matrix and mean rating."""
    valid_rows = [row for row in ratings if None not in row[:3]]
    mean = float(np.mean([row[2] for row in valid_rows]))
    users, items = (sorted({row[column] for row in valid_rows}) for column in (0, 1))
    ratings_by_pair = defaultdict(list)
    for user, item, rating, ts in valid_rows:
        ratings_by_pair[user, item].append((-math.inf if ts is None else ts, rating))
    pairs = np.array(list(ratings_by_pair))
    matrix = np.zeros((len(users), len(items)))
    indices = np.searchsorted(users, pairs[:, 0]), np.searchsorted(items, pairs[:, 1])
    matrix[indices] = [
        max(pair_ratings)[1] - mean for pair_ratings in ratings_by_pair.values()
    ]
    return users, items, matrix, mean


def mean_ranking_metrics(
    recommendations: dict, relevant: dict, k: int = 10
) -> list[float]:
    """Return mean precision, recall, NDCG and average precision over the users in ``relevant``."""
    hits = np.zeros((len(relevant), k))
    for row, (user, relevant_items) in zip(hits, relevant.items()):
        user_hits = [
            item in relevant_items for item in recommendations.get(user, [])[:k]
        ]
        row[: len(user_hits)] = user_hits
    n_relevant = np.array([len(relevant_items) for relevant_items in relevant.values()])
    ranks = np.arange(1, k + 1)
    discounts = 1 / np.log2(ranks + 1)
    max_hits = np.minimum(n_relevant, k)
    ndcg = hits @ discounts / discounts.cumsum()[max_hits - 1]
    average_precision = (hits * hits.cumsum(1) / ranks).sum(1) / max_hits
    return [
        hits.mean(),
        (hits.sum(1) / n_relevant).mean(),
        ndcg.mean(),
        average_precision.mean(),
    ]


def predict_proba(x: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((parameters[0] + x @ parameters[1:]) / 2)


def losses(y: np.ndarray, p: np.ndarray) -> np.ndarray:
    return -np.log(np.maximum(np.where(y == 1, p, 1 - p), 1e-15))


def auc(y: np.ndarray, p: np.ndarray) -> float:
    return float((np.sign(p[y == 1][:, None] - p[y == 0]).mean() + 1) / 2)


def logistic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the intercept and coefficients that minimise the L2-regularised, weighted mean log loss."""
    weights = (
        np.full(len(y), 1 / len(y)) if weights is None else weights / weights.sum()
    )
    design = np.column_stack([np.ones(len(y)), x])
    penalty = np.diag([0] + [1e-4] * x.shape[1])
    parameters = np.zeros(design.shape[1])
    for _ in range(120):
        p = predict_proba(x, parameters)
        gradient = design.T @ (weights * (p - y)) + penalty @ parameters
        parameters -= 0.5 * np.linalg.solve(
            design.T * (weights * p * (1 - p)) @ design + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-12
    return parameters


class LinearStudy:
    """Reference implementation of the four linear training methods on one split in a pandas DataFrame."""

    def __init__(self, sessions, features):
        splits = (
            sessions[sessions.split_name == name].sort_values("session_id")
            for name in ("train", "val", "test")
        )
        self.train, self.val, self.test = splits
        raw = self.train[list(features)]
        std = raw.std().where(raw.nunique() > 1, np.inf)
        self.x, self.x_val, self.x_test = (
            ((split[list(features)] - raw.mean()) / std).to_numpy()
            for split in (self.train, self.val, self.test)
        )
        self.y, self.y_val, self.y_test = (
            split.y.to_numpy(float) for split in (self.train, self.val, self.test)
        )

    def target_chance(self) -> np.ndarray:
        is_test = np.r_[np.zeros(len(self.x)), np.ones(len(self.x_test))]
        return predict_proba(
            self.x, logistic(np.vstack([self.x, self.x_test]), is_test)
        )

    def importance(self) -> np.ndarray:
        p = self.target_chance()
        with np.errstate(divide="ignore"):
            return np.minimum(10, p / (1 - p) * len(self.x) / len(self.x_test))

    def aligned(self) -> np.ndarray:
        def covariance_sqrt(x):
            u, s, _ = np.linalg.svd(np.cov(x.T) + np.eye(x.shape[1]))
            return u @ np.diag(np.sqrt(s)) @ u.T

        return (
            self.x
            @ np.linalg.inv(covariance_sqrt(self.x))
            @ covariance_sqrt(self.x_test)
        )

    def worst_group_fit(self) -> tuple[np.ndarray, dict]:
        groups, group_idx = np.unique(self.train.group_id, return_inverse=True)
        sizes = np.bincount(group_idx)
        weights = np.full(len(groups), 1 / len(groups))
        for _ in range(15):
            parameters = logistic(self.x, self.y, (weights / sizes)[group_idx])
            weights *= np.exp(
                0.05
                * np.bincount(
                    group_idx, losses(self.y, predict_proba(self.x, parameters))
                )
                / sizes
            )
            weights /= weights.sum()
        return parameters, dict(zip(groups.tolist(), weights))

    def parameters(self, method: str) -> np.ndarray:
        if method == "groupdro":
            return self.worst_group_fit()[0]
        x = self.aligned() if method == "coral" else self.x
        return logistic(x, self.y, self.importance() if method == "iw" else None)
