"""Model selection and hyperparameter tuning for recommenders. All variants share one scoring pass."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.config import RecommenderConfig
from matinee.jobs.training import get_evaluation_users, split_ratings
from matinee.kernels.rules import FactorRule, RankingRule, TextRule
from matinee.operators.audience import Users
from matinee.operators.popularity import recommend_popular
from matinee.operators.ranking_metrics import evaluate_lists
from matinee.operators.recommend import HybridModel
from matinee.operators.scoring import Scorer
from matinee.operators.svd import fit_svd


def _recommend_by_rule(
    scorer: Scorer, users: Users, rules: Mapping[str | int, RankingRule], label_col: str
) -> DataFrame:
    recs = scorer.entries(users, list(rules.values()))
    return recs.select(
        F.lit(list(rules))[F.col("rule")].alias(label_col), "user_id", "rank", "item_id"
    )


def compare_recommenders(
    model: HybridModel, history: DataFrame, holdout: DataFrame, k: int = 10
) -> DataFrame:
    """Evaluate the hybrid model and each of its components on later, held-out interactions."""
    users = Users.among(holdout, history, k)
    rules = {
        "content": TextRule(),
        "svd": FactorRule(model.factors.mean),
        "hybrid": model.blend,
    }
    popular_recs = recommend_popular(model.popularity, users.log, k)
    recs = _recommend_by_rule(model.scorer(), users, rules, "model").union(
        popular_recs.selectExpr("'popular'", "user_id", "rank", "item_id")
    )
    return evaluate_lists(recs, holdout, [k], "model", ["popular", *rules]).drop("k")


def sweep_blend_weights(
    model: HybridModel,
    history: DataFrame,
    holdout: DataFrame,
    content_pcts: Sequence[int] = (0, 20, 35, 50, 80, 100),
    k: int = 10,
) -> DataFrame:
    """Evaluate the hybrid model on later, held-out interactions for each content weight (in percent)."""
    rules = {
        pct: replace(model.blend, content_weight=pct / 100, factor_weight=1 - pct / 100)
        for pct in content_pcts
    }
    recs = _recommend_by_rule(
        model.scorer(), Users.among(holdout, history, k), rules, "content_pct"
    )
    return evaluate_lists(recs, holdout, [k], "content_pct", list(rules)).drop("k")


def sweep_ranks(
    ratings: DataFrame,
    ranks: Sequence[int] = (10, 25, 50),
    config: RecommenderConfig = RecommenderConfig(),
) -> DataFrame:
    """Evaluate the factor model on held-out ratings for each number of components.

    A lower-rank SVD is a truncation of a higher-rank one, so a single fit covers all ranks.
    """
    train, test = split_ratings(ratings, config)
    if test.isEmpty():
        recs = test.selectExpr("0 AS n_components", "user_id", "1 AS rank", "item_id")
    else:
        factors = fit_svd(train, max(ranks), config.seed).model
        rules = {rank: FactorRule(factors.mean, rank) for rank in ranks}
        users = get_evaluation_users(train, test, config.k)
        recs = _recommend_by_rule(Scorer(factors=factors), users, rules, "n_components")
    return evaluate_lists(recs, test, [config.k], "n_components", list(ranks)).drop("k")
