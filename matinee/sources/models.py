"""Saving and loading fitted models.

A model folder holds numbered versions. Each has its Parquet tables, a ``model.json`` manifest with the
parameters, and a completion marker that is written last. The latest complete version is the active one.
This makes publishing atomic: a failed save leaves the previous version active, and jobs that are still
reading it can finish. A new version must contain every table of the current one, since running jobs
will switch to it. A version saved as a *candidate* is not served until it is promoted.

Old versions are retained until :func:`retire_versions` is called, which skips any leased through :func:`reading`.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.concurrency import run_in_parallel
from matinee.config import RecommenderConfig
from matinee.kernels.rules import BlendRule
from matinee.operators.content import ContentModel
from matinee.operators.factors import FactorModel
from matinee.operators.item_index import ItemIndex
from matinee.operators.logistic import LinearModel
from matinee.operators.network import Classifier, NetworkModel
from matinee.operators.recommend import HybridModel
from matinee.operators.scoring import Scorer
from matinee.operators.study import Scaler
from matinee.sources import files, leases

_CANDIDATE = "_CANDIDATE"
_PROMOTED = "_PROMOTED"
_RETIRED = "_RETIRED"
_LEASES, _INDEX = "_readers", "index"


@dataclass(frozen=True)
class SavedModel:
    """A fully written model version, with methods to load its components."""

    spark: SparkSession
    path: str
    version: int
    manifest: dict

    def _table(self, name: str) -> DataFrame:
        path = files.join(self.path, name)
        table_metadata = self.manifest["tables"].get(name)
        if (
            table_metadata is None
            or _count_parts(self.spark, path) != table_metadata["n_files"]
        ):
            raise FileNotFoundError(
                f"the model in {self.path} has no whole table {name}"
            )
        return self.spark.read.schema(
            StructType.fromJson(table_metadata["schema"])
        ).parquet(path)

    def content(self) -> ContentModel:
        """Load the vocabulary and the item vectors."""
        return ContentModel(self._table("vocabulary"), self._table("item_vectors"))

    def factors(self) -> FactorModel:
        """Load the user and item factors, with the mean rating and the rank."""
        return FactorModel(
            self._table("user_factors"),
            self._table("item_factors"),
            **self.manifest["factors"],
        )

    def hybrid(self) -> HybridModel:
        """Load the hybrid model with all components needed for serving."""
        factors = self.factors() if "factors" in self.manifest else None
        blend = BlendRule(**self.manifest["blend"])
        return HybridModel(
            self._table("popularity"), self.content(), factors, blend, self._index()
        )

    def _index(self) -> ItemIndex | None:
        if latest_version(self.spark, files.join(self.path, _INDEX)) is None:
            return None
        saved = open_model(self.spark, files.join(self.path, _INDEX))
        return ItemIndex(
            saved._table("items"), saved._table("pages"), **saved.manifest["sizes"]
        )

    def prepare_serving(self) -> Scorer:
        """Build the hybrid model's scorer, saving any newly built item index for later jobs to reuse."""
        model = self.hybrid()
        scorer = model.scorer()
        if scorer.index and not model.index:
            sizes = vars(scorer.index).copy()
            tables = {name: sizes.pop(name) for name in ("items", "pages")}
            _save(self.spark, files.join(self.path, _INDEX), tables, sizes=sizes)
        return scorer

    def training_config(self) -> RecommenderConfig:
        """Return the config used to train the hybrid model."""
        return RecommenderConfig(**self.manifest["config"])

    def classifier(self) -> Classifier:
        """Load the linear model or neural network, with its scaler."""
        fields = _lists_to_tuples(self.manifest["classifier"])
        fields["scaler"] = Scaler(**_lists_to_tuples(fields["scaler"]))
        return (NetworkModel if "sizes" in fields else LinearModel)(**fields)


def _lists_to_tuples(fields: Mapping) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }


def _count_parts(spark: SparkSession, table_path: str) -> int:
    return files.count_matching(spark, table_path, "part-*")


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    names = (
        name
        for name in files.list_names(spark, folder)
        if re.fullmatch(r"v\d{6,}", name)
    )
    return sorted((int(name[1:]) for name in names), reverse=True)


def _version_path(folder: str, version: int) -> str:
    return files.join(folder, f"v{version:06d}")


def _is_usable(spark: SparkSession, path: str) -> bool:
    return files.is_complete(spark, path) and not files.exists(
        spark, files.join(path, _RETIRED)
    )


def _is_servable(spark: SparkSession, path: str) -> bool:
    if not _is_usable(spark, path):
        return False
    return not files.exists(spark, files.join(path, _CANDIDATE)) or files.exists(
        spark, files.join(path, _PROMOTED)
    )


def latest_version(spark: SparkSession, folder: str) -> int | None:
    """Return the active version number, or None if no version is servable."""
    return next(
        (
            v
            for v in _list_versions(spark, folder)
            if _is_servable(spark, _version_path(folder, v))
        ),
        None,
    )


def open_model(
    spark: SparkSession, folder: str, version: int | None = None
) -> SavedModel:
    """Open the given version, or the active one by default. Raise if it is missing, incomplete or retired."""
    version = version or latest_version(spark, folder)
    if version is None or not _is_usable(spark, _version_path(folder, version)):
        raise FileNotFoundError(
            f"{folder} holds no completely written model, or not the version asked for"
        )
    path = _version_path(folder, version)
    return SavedModel(
        spark, path, version, files.read_json(spark, files.join(path, "model.json"))
    )


@contextmanager
def reading(
    spark: SparkSession, folder: str, version: int | None = None
) -> Iterator[SavedModel]:
    """Call :func:`open_model` under a lease, so that no job retires the version before the block exits."""
    while True:
        if (target_version := version or latest_version(spark, folder)) is None:
            raise FileNotFoundError(f"{folder} holds no completely written model")
        with leases.hold(spark, files.join(folder, _LEASES), str(target_version)):
            # The version may have been replaced and retired before the lease was acquired.
            if version or _is_usable(spark, _version_path(folder, target_version)):
                yield open_model(spark, folder, target_version)
                return


def promote(candidate: SavedModel) -> None:
    """Make a candidate the active version, unless a newer version is already active."""
    files.touch(candidate.spark, files.join(candidate.path, _PROMOTED))


class RetirementResult(NamedTuple):
    """Paths of old versions by outcome: ``removed``, ``closed`` (retired but still on disk) or ``being_read``."""

    removed: list[str]
    closed: list[str]
    being_read: list[str]


def validate_retention(keep: int) -> None:
    """Require at least one retained version, since version numbers would otherwise be reused."""
    if keep < 1:
        raise ValueError(f"at least the newest version must be kept, got {keep}")


def retire_versions(spark: SparkSession, folder: str, keep: int) -> RetirementResult:
    """Retire all but the latest ``keep`` complete versions, skipping the active version and any that are leased.

    A retired version can no longer be opened. Its files are deleted only if this application wrote them.
    Other versions are just marked ``_RETIRED``, and are then safe for their owner to delete.

    A reader acquires its lease and then checks for the marker, while this function writes the marker and then
    rechecks the leases. In a race, at least one of the two therefore detects the other.
    """
    validate_retention(keep)
    complete = [
        v
        for v in _list_versions(spark, folder)
        if files.is_complete(spark, _version_path(folder, v))
    ]
    result = RetirementResult([], [], [])

    def has_reader(version: int) -> bool:
        return str(version) in leases.get_leased_subjects(
            spark, files.join(folder, _LEASES)
        )

    for version in reversed(complete[keep:]):
        # Candidates are promoted under a lease, so check leases before checking the active version.
        path = _version_path(folder, version)
        is_leased = has_reader(version)
        if version == latest_version(spark, folder):
            continue
        if not is_leased:
            files.touch(spark, files.join(path, _RETIRED))
        if is_leased or has_reader(version):
            result.being_read.append(path)
        else:
            (
                result.removed
                if files.remove_owned_path(spark, path)
                else result.closed
            ).append(path)
    return result


def _save(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    candidate: bool = False,
    **parameters,
) -> SavedModel:
    current = latest_version(spark, folder)
    if current and (
        missing := open_model(spark, folder, current).manifest["tables"].keys()
        - tables.keys()
    ):
        raise ValueError(
            f"the model in {folder} cannot be replaced by one without {', '.join(sorted(missing))}"
        )
    version = max(_list_versions(spark, folder), default=0) + 1
    path = _version_path(folder, version)
    files.create_owned_path(spark, path)
    if candidate:
        files.touch(spark, files.join(path, _CANDIDATE))

    def write_table(name: str) -> dict:
        table_path = files.join(path, name)
        tables[name].write.parquet(table_path)
        return {
            "schema": tables[name].schema.jsonValue(),
            "n_files": _count_parts(spark, table_path),
        }

    table_metadata = run_in_parallel(
        spark, *(partial(write_table, name) for name in tables)
    )
    manifest = {**parameters, "tables": dict(zip(tables, table_metadata))}
    files.write_json(spark, files.join(path, "model.json"), manifest)
    files.mark_complete(spark, path)
    return open_model(spark, folder, version)


def _content_tables(model: ContentModel) -> dict[str, DataFrame]:
    return {"vocabulary": model.vocabulary, "item_vectors": model.vectors}


def _factor_parts(model: FactorModel | None) -> tuple[dict[str, DataFrame], dict]:
    if model is None:
        return {}, {}
    tables = {"user_factors": model.users, "item_factors": model.items}
    return tables, {"factors": {"mean": model.mean, "rank": model.rank}}


def save_content(model: ContentModel, folder: str) -> SavedModel:
    """Publish a content model as the folder's latest version."""
    return _save(model.vectors.sparkSession, folder, _content_tables(model))


def save_factors(model: FactorModel, folder: str) -> SavedModel:
    """Publish a factor model as the folder's latest version."""
    tables, parameters = _factor_parts(model)
    return _save(model.users.sparkSession, folder, tables, **parameters)


def save_hybrid(
    model: HybridModel,
    folder: str,
    config: RecommenderConfig = RecommenderConfig(),
    candidate: bool = False,
    **origin,
) -> SavedModel:
    """Save a hybrid model as the folder's latest version, with its config and any ``origin`` metadata.

    It becomes active immediately, unless saved as a ``candidate``, which requires :func:`promote`.
    """
    factor_tables, parameters = _factor_parts(model.factors)
    tables = {
        "popularity": model.popularity,
        **_content_tables(model.content),
        **factor_tables,
    }
    parameters |= {
        "blend": asdict(model.blend),
        "config": asdict(config),
        "origin": origin,
    }
    return _save(model.popularity.sparkSession, folder, tables, candidate, **parameters)


def save_classifier(spark: SparkSession, model: Classifier, folder: str) -> SavedModel:
    """Publish a classifier, with its scaler's means and standard deviations, as the latest version."""
    return _save(spark, folder, {}, classifier=asdict(model))
