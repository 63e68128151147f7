"""Retrain the hybrid model and promote it only if it outperforms the deployed version."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from matinee.concurrency import run_in_parallel
from matinee.config import RecommenderConfig
from matinee.kernels.chunks import TIE_DECIMALS
from matinee.kernels.rules import BlendRule
from matinee.operators.audience import Users
from matinee.operators.content import StopWords
from matinee.operators.ranking_metrics import evaluate_lists
from matinee.operators.ratings import filter_valid_interactions
from matinee.operators.recommend import fit_hybrid
from matinee.operators.scoring import Scorer
from matinee.sources import files, models
from matinee.sources.scratch import measured


class ModelQuality(NamedTuple):
    """A model's mean ranking metrics and cold-start user count."""

    users_evaluated: int
    n_cold: int
    precision_at_k: float
    recall_at_k: float
    ndcg_at_k: float
    map_at_k: float


class PromotionResult(NamedTuple):
    """Metrics for both models, the promotion decision and the result of retiring old versions."""

    deployed: ModelQuality
    retrained: ModelQuality
    promoted: bool
    retirement: models.RetirementResult


def measure_quality(
    scorer: Scorer, blend: BlendRule, users: Users, holdout: DataFrame
) -> ModelQuality:
    """Evaluate a model's recommendations against the users' ``holdout`` interactions. Releases the scorer."""
    recommendations, n_cold = measured(scorer.lists(users, [blend]), "count_if(cold)")
    scorer.release()
    exploded_df = recommendations.selectExpr(
        "user_id", "posexplode(entries.item_id) AS (place, item_id)"
    )
    metrics_df = evaluate_lists(
        exploded_df.selectExpr("user_id", "place + 1 AS rank", "item_id"),
        holdout,
        [users.k],
    )
    return ModelQuality(n_cold=n_cold, **metrics_df.drop("k").first().asDict())


def retrain_and_promote(
    ratings: DataFrame,
    holdout: DataFrame,
    items: DataFrame,
    stop_words: StopWords,
    model_dir: str,
    config: RecommenderConfig = RecommenderConfig(),
    keep: int = 3,
) -> PromotionResult:
    """Retrain the hybrid model on ``ratings`` and promote it if it beats the deployed NDCG on ``holdout``.

    The new model is saved as a candidate and is not served until promoted, so a complete model remains deployed if
    the job fails at any point. ``holdout`` contains later interactions and only determines the evaluated users and
    their relevant items. Metrics for both models are written to ``decisions/<version>.json`` in ``model_dir``. All
    but the newest ``keep`` versions are then retired, unless they are deployed or being read.
    """
    spark = ratings.sparkSession
    models.validate_retention(keep)
    with models.reading(spark, model_dir) as champion:
        deployed_model = champion.hybrid()
        retrained_model = fit_hybrid(
            ratings, items, stop_words, config, earlier=deployed_model
        )
        version = models.save_hybrid(
            retrained_model, model_dir, config, candidate=True
        ).version
        with models.reading(spark, model_dir, version) as challenger:
            users = Users.among(filter_valid_interactions(holdout), ratings, config.k)
            deployed_metrics, retrained_metrics = run_in_parallel(
                spark,
                lambda: measure_quality(
                    deployed_model.scorer(), deployed_model.blend, users, holdout
                ),
                lambda: measure_quality(
                    challenger.prepare_serving(), retrained_model.blend, users, holdout
                ),
            )
            promoted = round(retrained_metrics.ndcg_at_k, TIE_DECIMALS) > round(
                deployed_metrics.ndcg_at_k, TIE_DECIMALS
            )
            if promoted:
                models.promote(challenger)
    decision = {
        "k": config.k,
        "deployed": {"version": champion.version, **deployed_metrics._asdict()},
        "retrained": {"version": version, **retrained_metrics._asdict()},
        "in_service": models.latest_version(spark, model_dir),
    }
    files.write_json(
        spark, files.join(model_dir, "decisions", f"{version}.json"), decision
    )
    return PromotionResult(
        deployed_metrics,
        retrained_metrics,
        promoted,
        models.retire_versions(spark, model_dir, keep),
    )
