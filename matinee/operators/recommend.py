"""Content-based, latent factor and hybrid recommenders. Each scores a whole audience in one job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.concurrency import run_in_parallel
from matinee.config import RecommenderConfig
from matinee.kernels.arrays import lists_to_matrix
from matinee.kernels.rules import BlendRule, FactorRule, ProbeRule, TextRule
from matinee.operators.audience import Audience, RequestAudience
from matinee.operators.content import ContentModel, StopWords, fit_content
from matinee.operators.factors import FactorModel
from matinee.operators.item_index import ItemIndex
from matinee.operators.popularity import fit_popularity
from matinee.operators.scoring import Scorer
from matinee.operators.svd import WarmStart, fit_svd


@dataclass(frozen=True)
class HybridModel:
    """The fitted popularity, content and factor models, and the rule that blends them.

    Without factors, every user is treated as a cold-start user. A saved model may include a prebuilt
    ``index`` for a large catalogue; otherwise the index is built on demand.
    """

    popularity: DataFrame
    content: ContentModel
    factors: FactorModel | None
    blend: BlendRule = BlendRule()
    index: ItemIndex | None = None

    def scorer(self) -> Scorer:
        """Build a scorer that holds the item data needed for serving."""
        return Scorer(self.content.vectors, self.factors, self.popularity, self.index)


def fit_hybrid(
    ratings: DataFrame,
    items: DataFrame,
    stop_words: StopWords,
    config: RecommenderConfig = RecommenderConfig(),
    earlier: HybridModel | None = None,
) -> HybridModel:
    """Fit popularity and factors on the ratings, and text vectors on the catalogue.

    The factors of an ``earlier`` model, such as the deployed one, are only a warm start to speed up convergence.
    """
    warm_start = (
        WarmStart(earlier.factors, earlier.popularity)
        if earlier and earlier.factors
        else None
    )
    popularity, content, factors = run_in_parallel(
        ratings.sparkSession,
        lambda: fit_popularity(ratings),
        lambda: fit_content(items, stop_words, config.max_terms),
        lambda: fit_svd(
            ratings, config.n_components, config.seed, warm=warm_start
        ).model,
    )
    return HybridModel(popularity, content, factors, config.blend)


def fit_hybrid_from_factors(
    factors: FactorModel | None,
    ratings: DataFrame,
    items: DataFrame,
    stop_words: StopWords,
    config: RecommenderConfig = RecommenderConfig(),
) -> HybridModel:
    """Build a hybrid model from existing factors, refitting only popularity and text vectors."""
    popularity, content = run_in_parallel(
        ratings.sparkSession,
        lambda: fit_popularity(ratings),
        lambda: fit_content(items, stop_words, config.max_terms),
    )
    return HybridModel(popularity, content, factors, config.blend)


def recommend_content(content: ContentModel, audience: Audience) -> DataFrame:
    """Recommend the unseen catalogue items whose text is most similar to each history, including zero scores."""
    return (
        Scorer(vectors=content.vectors)
        .entries(audience, [TextRule()])
        .drop("rule", "cold")
    )


def recommend_factors(factors: FactorModel, audience: Audience) -> DataFrame:
    """Recommend the unseen items with the highest predicted rating."""
    return (
        Scorer(factors=factors)
        .entries(audience, [FactorRule(factors.mean)])
        .drop("rule", "cold")
    )


def recommend_factors_approx(
    factors: FactorModel,
    audience: Audience,
    recall: float = ProbeRule.recall,
    sample_users: int = 256,
) -> DataFrame:
    """Approximate :func:`recommend_factors` by probing a few item clusters per user. Scores are exact.

    ``recall`` is the target mean recall of the true top items, measured on a hash-based sample of
    ``sample_users`` users with non-zero factors.
    """
    nonzero_users = factors.users.filter("exists(factors, x -> x != 0)")
    sample = nonzero_users.orderBy(F.xxhash64("user_id")).limit(sample_users).toArrow()
    rule = ProbeRule(
        factors.mean, lists_to_matrix(sample["factors"], factors.rank), recall
    )
    return Scorer(factors=factors).entries(audience, [rule]).drop("rule", "cold")


def recommend_hybrid(model: HybridModel, audience: Audience) -> DataFrame:
    """Recommend the top unseen items by blended score, with ``cold`` flagging cold-start lists."""
    return model.scorer().entries(audience, [model.blend]).drop("rule")


def answer_requests(scorer: Scorer, blend: BlendRule, requests: DataFrame) -> DataFrame:
    """Return exactly one ``request_id, user_id, cold, item_ids`` row per request."""
    lists = scorer.lists(RequestAudience(requests), [blend])
    return lists.selectExpr(
        "list_id AS request_id", "user_id", "cold", "entries.item_id AS item_ids"
    )
