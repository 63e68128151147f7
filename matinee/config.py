"""Configuration for the recommender jobs and robustness experiments."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from matinee.kernels.rules import BlendRule
from matinee.sources.tables import SESSION_FEATURES


@dataclass(frozen=True)
class RecommenderConfig:
    """Train/test split, model size and score blending settings for the recommender."""

    test_ratio: float = 0.2
    min_interactions: int = 10
    seed: int = 42
    n_components: int = 50
    max_terms: int = 5000
    content_weight: float = 0.35
    factor_weight: float = 0.65
    prior_weight: float = 0.10
    prior_depth: int = 5000
    k: int = 10

    @property
    def blend(self) -> BlendRule:
        """The score blending rule for the hybrid model."""
        return BlendRule(
            self.content_weight, self.factor_weight, self.prior_weight, self.prior_depth
        )


@dataclass(frozen=True)
class ExperimentConfig:
    """Distribution shift, classifier and robust training settings for an experiment.

    ``split_ratio`` is the train/validation/test ratio before the shift is applied. In network training, each
    shard runs ``steps_per_average`` mini-batches, and ``shards_per_average`` shards are averaged at a time.
    """

    seed: int = 42
    features: tuple[str, ...] = SESSION_FEATURES
    shift_type: str = "region_device"
    severity: float = 0.7
    split_ratio: tuple[int, int, int] = (6, 1, 2)
    hidden_sizes: tuple[int, ...] = (64, 64)
    dropout: float = 0.1
    epochs: int = 15
    batch_size: int = 512
    learning_rate: float = 1e-3
    weight_decay: float = 1e-4
    patience: int = 3
    steps_per_average: int = 32
    shards_per_average: int = 4096
    dro_eta: float = 0.05
    coral_weight: float = 1.0
    weight_clip: float = 10.0
    out_dir: str = "runs"


# Maps each dotted config key to its ExperimentConfig field and type converter.
_EXPERIMENT_KEYS = {
    "seed": ("seed", int),
    "data.features": ("features", tuple),
    "data.shift.type": ("shift_type", str),
    "data.shift.severity": ("severity", float),
    "data.split_ratio": ("split_ratio", tuple),
    "model.hidden_sizes": ("hidden_sizes", tuple),
    "model.dropout": ("dropout", float),
    "train.epochs": ("epochs", int),
    "train.batch_size": ("batch_size", int),
    "train.lr": ("learning_rate", float),
    "train.weight_decay": ("weight_decay", float),
    "train.early_stop_patience": ("patience", int),
    "train.steps_per_average": ("steps_per_average", int),
    "train.shards_per_average": ("shards_per_average", int),
    "robust.groupdro.eta": ("dro_eta", float),
    "robust.coral.lambda": ("coral_weight", float),
    "robust.iw.clip": ("weight_clip", float),
    "outputs.out_dir": ("out_dir", str),
}
# Setting all three sizes is an alternative to data.split_ratio. They never limit the row count.
_SPLIT_SIZES = ("data.n_train", "data.n_val", "data.n_test")


def load_experiment_config(path: str) -> tuple[ExperimentConfig, list[str]]:
    """Load a nested JSON or YAML file and return the config and any unused keys."""
    text = Path(path).read_text(encoding="utf-8")
    if str(path).endswith((".yaml", ".yml")):
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                "reading YAML needs PyYAML; JSON works without it"
            ) from error
        raw_config = yaml.safe_load(text) or {}
    else:
        raw_config = json.loads(text)
    values = _flatten(raw_config)
    if "data.split_ratio" not in values and values.keys() >= set(_SPLIT_SIZES):
        values["data.split_ratio"] = [values.pop(key) for key in _SPLIT_SIZES]
    settings = {
        field: convert(values[key])
        for key, (field, convert) in _EXPERIMENT_KEYS.items()
        if key in values
    }
    return ExperimentConfig(**settings), sorted(set(values) - set(_EXPERIMENT_KEYS))


def _flatten(mapping: Mapping, prefix: str = "") -> dict:
    values = {}
    for key, value in mapping.items():
        if isinstance(value, Mapping):
            values.update(_flatten(value, f"{prefix}{key}."))
        else:
            values[f"{prefix}{key}"] = value
    return values
