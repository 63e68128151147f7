"""Recommendation audiences: users in an interaction log, explicit requests, or items for similarity search.

An audience is a set of recommendation lists to generate, each with a ``list_id``, a ``user_id``, a length
``k``, a history and a set of seen items. The scorer reads it in one of two layouts. If the items can be
broadcast, it uses ``packed``, which has one denormalized row per list. Otherwise it uses ``lists``,
``profiles`` and ``seen`` as separate tables, because a history may then be too large for one row.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee import limits
from matinee.operators import skew
from matinee.operators.content import build_user_profiles
from matinee.operators.factors import FactorModel
from matinee.operators.ratings import distinct_pairs, distinct_users, history_sizes
from matinee.sources.scratch import measured


class Audience(Protocol):
    """A set of recommendation lists to generate. ``key`` is the output column name for ``list_id``."""

    key: str

    def size(self) -> int:
        """Return the approximate number of lists."""

    def lists(self, factors: FactorModel | None) -> DataFrame:
        """Return ``list_id, user_id, k, has_history, factors`` for each list."""

    def packed(
        self, factors: FactorModel | None, item_ids: DataFrame, n_tasks: int
    ) -> DataFrame:
        """Return :meth:`lists` with ``seen`` and either ``history`` or ``profile``, repartitioned across tasks."""

    def profiles(self, vectors: DataFrame) -> DataFrame:
        """Return ``list_id, profile``, where a profile has at most one entry per vocabulary term."""

    def seen(self) -> DataFrame:
        """Return the seen items as ``list_id, item_id`` pairs."""


def normalize_list_schema(lists: DataFrame) -> DataFrame:
    """Cast an audience's lists to the types that scoring tasks expect and add the ``cold`` (cold-start) flag."""
    return lists.withColumns(
        {
            "list_id": F.expr("bigint(list_id)"),
            "user_id": F.expr("bigint(user_id)"),
            "k": F.expr("int(k)"),
            "factors": F.expr("CAST(factors AS array<double>)"),
            "cold": F.expr("NOT has_history OR factors IS NULL"),
        }
    )


def _with_null_factors(lists: DataFrame) -> DataFrame:
    return lists.withColumn("factors", F.expr("CAST(NULL AS array<double>)"))


def _aggregate_views(views: DataFrame) -> DataFrame:
    return views.groupBy("user_id", "scored_id").agg(F.sum("views").alias("views"))


def _build_packed_profiles(history: DataFrame, vectors: DataFrame) -> DataFrame:
    profile = F.expr("collect_list(struct(term, weight)) AS profile")
    return (
        build_user_profiles(history, vectors, "list_id").groupBy("list_id").agg(profile)
    )


@dataclass(frozen=True)
class Users:
    """One list per user in an interaction log. A user's logged items serve as both history and seen items.

    Pass ``n_users`` to skip counting the users when their approximate number is known.
    """

    log: DataFrame
    k: int = 10
    n_users: int | None = None
    key = "user_id"

    def __post_init__(self):
        skew.validate_k(self.k)

    @classmethod
    def among(cls, users: DataFrame, log: DataFrame, k: int = 10) -> "Users":
        """Create an audience of exactly the users in ``users``, including those missing from the log."""
        user_ids, n_users = measured(distinct_users(users), "count(*)")
        filtered_log = skew.join_lookup(log, user_ids, "user_id", "left_semi")
        return cls(
            filtered_log.unionByName(user_ids, allowMissingColumns=True), k, n_users
        )

    def size(self):
        return (
            self.log.agg(F.approx_count_distinct("user_id")).first()[0]
            if self.n_users is None
            else self.n_users
        )

    def _finish(self, users: DataFrame, factors: FactorModel | None) -> DataFrame:
        users = (
            users.join(factors.users, "user_id", "left")
            if factors
            else _with_null_factors(users)
        )
        return users.selectExpr("user_id AS list_id", f"{self.k} AS k", "*")

    def lists(self, factors):
        users = history_sizes(self.log).selectExpr(
            "user_id", "n_history > 0 AS has_history"
        )
        return self._finish(users, factors)

    def packed(self, factors, item_ids, n_tasks):
        # Unscored items collapse to a single null and duplicates are aggregated into counts, so even the most
        # active user's row has no more entries than the item block, whose size the scorer has checked.
        scored_items = F.broadcast(
            item_ids.selectExpr("item_id", "item_id AS scored_id")
        )
        valid_log = self.log.filter("user_id IS NOT NULL")
        views_sql = "bigint(item_id IS NOT NULL) AS views"
        views = valid_log.join(scored_items, "item_id", "left").selectExpr(
            "user_id", "scored_id", views_sql
        )
        # Pre-aggregate only hot keys before the shuffle. Most pairs occur once, so doing it for all would waste memory.
        if hot_keys := skew.find_hot_keys(valid_log, ["user_id"]):
            hot_views, other_views = hot_keys.split(views)
            views = other_views.union(_aggregate_views(hot_views))
        n_tasks = max(
            n_tasks,
            limits.task_count(
                valid_log.sparkSession, hot_keys.n_other_rows, limits.ROWS_PER_TASK
            ),
        )
        users = (
            _aggregate_views(views.repartition(n_tasks, "user_id"))
            .groupBy("user_id")
            .agg(
                F.expr("sum(views) > 0 AS has_history"),
                F.expr(
                    "collect_list(struct(scored_id AS item_id, views)) "
                    "FILTER (WHERE scored_id IS NOT NULL) AS history"
                ),
            )
        )
        return self._finish(users.selectExpr("*", "history.item_id AS seen"), factors)

    def profiles(self, vectors):
        return _build_packed_profiles(
            self.log.selectExpr("user_id AS list_id", "item_id"), vectors
        )

    def seen(self):
        return distinct_pairs(self.log).withColumnRenamed("user_id", "list_id")


@dataclass(frozen=True)
class RequestAudience:
    """One list per row of ``request_id, user_id, k, history_ids, seen_ids``.

    Null arrays are treated as empty, null elements are ignored, and a null ``k`` falls back to ``default_k``.
    """

    requests: DataFrame
    default_k: int = 10
    key = "request_id"

    def _cleaned(self) -> DataFrame:
        return self.requests.selectExpr(
            "request_id AS list_id",
            "user_id",
            f"coalesce(k, {self.default_k}) AS k",
            "transform(array_compact(history_ids), id -> named_struct('item_id', id, 'views', 1L))"
            " AS history",
            "array_compact(seen_ids) AS seen",
        )

    def _with_factors(self, factors: FactorModel | None) -> DataFrame:
        requests = self._cleaned().selectExpr(
            "*", "coalesce(array_size(history), 0) > 0 AS has_history"
        )
        if factors is None:
            return _with_null_factors(requests)
        return skew.join_lookup(
            requests, factors.users, "user_id", "left", factors.row_bytes, few_rows=True
        )

    def size(self):
        return self.requests.count()

    def lists(self, factors):
        return self._with_factors(factors).drop("history", "seen")

    def packed(self, factors, item_ids, n_tasks):
        return self._with_factors(factors).repartition(n_tasks, "list_id")

    def profiles(self, vectors):
        return _build_packed_profiles(
            self._cleaned().select("list_id", F.inline("history")), vectors
        )

    def seen(self):
        return self._cleaned().selectExpr(
            "list_id", "explode(array_distinct(seen)) AS item_id"
        )


@dataclass(frozen=True)
class ItemAudience:
    """One list per row of ``item_id, vector``, using the vector as the list's profile."""

    vectors: DataFrame
    k: int = 10
    exclude_self: bool = True
    key = "source_id"

    def __post_init__(self):
        skew.validate_k(self.k)

    def _rows(self) -> DataFrame:
        return _with_null_factors(self.vectors).selectExpr(
            "item_id AS list_id",
            "CAST(NULL AS bigint) AS user_id",
            f"{self.k} AS k",
            "true AS has_history",
            "factors",
            "vector AS profile",
            f"slice(array(item_id), 1, {int(self.exclude_self)}) AS seen",
        )

    def size(self):
        return self.vectors.count()

    def lists(self, factors):
        return self._rows().drop("profile", "seen")

    def packed(self, factors, item_ids, n_tasks):
        return self._rows().repartition(n_tasks, "list_id")

    def profiles(self, vectors):
        return self._rows().select("list_id", "profile")

    def seen(self):
        return self._rows().selectExpr("list_id", "explode(seen) AS item_id")
