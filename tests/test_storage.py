"""Tests for model versioning, merged tables, reports and the shared scratch directory."""

import os
import shutil
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matinee.operators.factors import FactorModel
from matinee.plans.deployed import CLASSIFIER
from matinee.sources import files, leases, models, outputs, scratch
from matinee.sources.merged_table import MergedTable
from matinee.sources.published import publish, read_published
from tests.compare import rows

COUNT_SCHEMA = "key bigint, n bigint"
PREDICTION_SCHEMA = "run_id string, train_method string, y_true int, y_prob double, group_id bigint, env string"


@pytest.fixture
def factor_model(table):
    def build(mean: float, users=None):
        users = users or table([(1, [1.0])], "user_id bigint, factors array<double>")
        return FactorModel(
            users, table([(2, [3.0])], "item_id bigint, factors array<double>"), mean, 1
        )

    return build


def fail_on_read(df):
    """Wrap a DataFrame so that any job that reads its rows fails."""
    return df.repartition(2).filter(
        F.raise_error(F.spark_partition_id().cast("string")).isNull()
    )


def test_opening_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no completely written model"):
        models.open_model(spark, str(tmp_path))


def test_failed_save_keeps_previous_model_available(spark, factor_model, tmp_path):
    model_dir = str(tmp_path)
    first = models.save_factors(factor_model(1.0), model_dir).factors()
    with pytest.raises(PySparkException):
        models.save_factors(factor_model(2.0, fail_on_read(first.users)), model_dir)
    assert models.open_model(spark, model_dir).factors().mean == 1.0
    with pytest.raises(FileNotFoundError):
        models.open_model(spark, model_dir, version=2)
    models.save_factors(factor_model(3.0), model_dir)
    assert models.open_model(spark, model_dir).factors().mean == 3.0
    assert rows(first.users) == [(1, [1.0])]


def test_loading_model_with_missing_part_file_raises(spark, factor_model, tmp_path):
    saved = models.save_factors(factor_model(1.0), str(tmp_path))
    next(Path(saved.path, "item_factors").glob("part-*")).unlink()
    with pytest.raises(FileNotFoundError, match="no whole table item_factors"):
        models.open_model(spark, str(tmp_path)).factors()


def test_rejects_backward_incompatible_model_version(spark, factor_model, tmp_path):
    models.save_factors(factor_model(1.0), str(tmp_path))
    with pytest.raises(ValueError, match="without item_factors, user_factors"):
        models.save_classifier(spark, CLASSIFIER, str(tmp_path))
    assert models.latest_version(spark, str(tmp_path)) == 1


def versions_on_disk(model_dir: Path) -> list[int]:
    return sorted(int(path.name[1:]) for path in model_dir.glob("v*"))


def test_old_versions_are_deleted_unless_leased(spark, factor_model, tmp_path):
    model_dir = str(tmp_path)
    first = models.save_factors(factor_model(1.0), model_dir)
    with models.reading(spark, model_dir) as saved:
        second, _, _ = (
            models.save_factors(factor_model(mean), model_dir)
            for mean in (2.0, 3.0, 4.0)
        )
        assert models.retire_versions(spark, model_dir, keep=2) == (
            [second.path],
            [],
            [first.path],
        )
        assert rows(saved.factors().users) == [(1, [1.0])]
    assert models.retire_versions(spark, model_dir, keep=2) == ([first.path], [], [])
    assert (
        versions_on_disk(tmp_path) == [3, 4]
        and models.save_factors(factor_model(5.0), model_dir).version == 5
    )
    with pytest.raises(ValueError, match="must be kept"):
        models.retire_versions(spark, model_dir, keep=0)


def test_version_owned_by_another_application_is_retired_but_not_deleted(
    spark, tmp_path
):
    model_dir = str(tmp_path / "shared")
    unowned_path = tmp_path / "shared" / "v000001"
    shutil.copytree(
        models.save_classifier(spark, CLASSIFIER, str(tmp_path / "elsewhere")).path,
        unowned_path,
    )
    models.save_classifier(spark, CLASSIFIER, model_dir)
    assert models.retire_versions(spark, model_dir, keep=1) == (
        [],
        [str(unowned_path)],
        [],
    )
    assert (unowned_path / "model.json").exists() and not files.remove_owned_path(
        spark, model_dir
    )
    with pytest.raises(FileNotFoundError):
        models.open_model(spark, model_dir, version=1)


def test_reader_retries_with_next_version_after_concurrent_retirement(
    spark, tmp_path, monkeypatch
):
    model_dir = str(tmp_path)
    original_hold = leases.hold
    models.save_classifier(spark, CLASSIFIER, model_dir)

    def retire_then_hold(*args):
        monkeypatch.setattr(leases, "hold", original_hold)
        models.save_classifier(spark, CLASSIFIER, model_dir)
        models.retire_versions(spark, model_dir, keep=1)
        return original_hold(*args)

    monkeypatch.setattr(leases, "hold", retire_then_hold)
    with models.reading(spark, model_dir) as saved:
        assert [saved.version] == versions_on_disk(tmp_path) == [2]


def test_lease_is_active_only_while_held(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(leases, "LEASE_SECONDS", 3)
    (tmp_path / "dead.job").touch()
    os.utime(tmp_path / "dead.job", (0, 0))
    with leases.hold(spark, str(tmp_path), "alive"):
        time.sleep(3.2)
        assert leases.get_leased_subjects(spark, str(tmp_path)) == {"alive"}
    assert leases.get_leased_subjects(spark, str(tmp_path)) == set()


def test_materialize_step_cleans_up_intermediate_tables(spark, table):
    scratch_dir = Path(scratch.get_shared_folder(spark))
    input_df = scratch.materialize(table([(1, 2)], COUNT_SCHEMA))
    before = set(scratch_dir.glob("temporary-*"))
    result = scratch.materialize_step(
        spark,
        lambda: scratch.materialize(scratch.materialize_step(spark, lambda: input_df)),
    )
    assert len(set(scratch_dir.glob("temporary-*")) ^ before) == 1 and rows(
        result
    ) == rows(input_df) == [(1, 2)]


def test_classifier_save_load_round_trip(spark, tmp_path):
    models.save_classifier(spark, CLASSIFIER, str(tmp_path))
    assert models.open_model(spark, str(tmp_path)).classifier() == CLASSIFIER


def test_merged_table_compacts_skips_replays_and_recovers_from_failure(
    spark, table, tmp_path
):
    counts = MergedTable(
        spark,
        str(tmp_path),
        COUNT_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
    )
    assert rows(counts.read()) == [] and counts.version() is None
    for batch_id in range(5):
        changes = table([(0, 1), (batch_id + 1, 10)], COUNT_SCHEMA)
        if batch_id == 3:
            with pytest.raises(PySparkException):
                counts.merge(fail_on_read(changes), batch_id)
            assert rows(counts.read())[0] == (0, 3)
        counts.merge(changes, batch_id)
        counts.merge(changes, batch_id)
    assert rows(counts.read()) == [(0, 5), *((key, 10) for key in range(1, 6))]
    assert rows(counts.read(version=1)) == [(0, 2), (1, 10), (2, 10)]
    assert len(counts.superseded()) == 3


def test_report_overwrite_preserves_types_and_unrelated_files(table, tmp_path):
    report = [("007", 0.1 + 0.2, None), ("été", 1e-300, 1.0)]
    (tmp_path / "notes.txt").write_text("kept")
    df = table(report, "run_id string, loss double, auc double")
    for _ in range(2):
        written = outputs.write_report(df, str(tmp_path), "metrics")
    assert rows(written) == report
    assert (tmp_path / "notes.txt").exists()


def test_rerun_overwrites_only_its_own_prediction_partition(table, tmp_path):
    initial_rows = [
        ("007", "erm", 1, 0.5, 2, "source"),
        ("007", "iw", 0, 0.9, 1, "target"),
    ]
    rerun_rows = [
        ("007", "iw", None, None, 1, ' a,"b" '),
        ("007", "iw", 0, 0.1 + 0.2, 1, ""),
    ]
    outputs.write_predictions(table(initial_rows, PREDICTION_SCHEMA), str(tmp_path))
    assert rows(
        outputs.write_predictions(table(rerun_rows, PREDICTION_SCHEMA), str(tmp_path))
    ) == [
        ("007", "erm", 1, 0.5, 1, 2, "source"),
        ("007", "iw", None, None, None, 1, ' a,"b" '),
        ("007", "iw", 0, 0.1 + 0.2, 0, 1, ""),
    ]
    headers = {
        part.read_text().splitlines()[0]
        for part in tmp_path.glob("predictions/*/*/part-*")
    }
    assert headers == {"y_true,y_prob,y_pred,group,env"}


def test_export_preserves_line_breaks_and_empty_run_ids(table, tmp_path):
    edge_cases = [("", "erm", 1, 0.5, 2, env) for env in ("a\nb", "a\r\nb", "a\rb")]
    exported = outputs.write_predictions(
        table(edge_cases, PREDICTION_SCHEMA), str(tmp_path)
    )
    assert rows(exported.drop("y_pred")) == edge_cases


def test_published_table_stays_readable_after_failures_and_replays(
    spark, table, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path), "counts")
    for version in range(5):
        publish(table([(0, version)], COUNT_SCHEMA), str(tmp_path), "counts", version)
    snapshot = read_published(spark, str(tmp_path), "counts")
    with pytest.raises(PySparkException):
        publish(fail_on_read(table([(0, 5)], COUNT_SCHEMA)), str(tmp_path), "counts", 5)
    publish(fail_on_read(table([(0, 4)], COUNT_SCHEMA)), str(tmp_path), "counts", 4)
    assert rows(read_published(spark, str(tmp_path), "counts")) == [(0, 4)]
    publish(table([(0, 5)], COUNT_SCHEMA), str(tmp_path), "counts", 5)
    assert rows(snapshot) + rows(read_published(spark, str(tmp_path), "counts")) == [
        (0, 4),
        (0, 5),
    ]
    assert len(list((tmp_path / "counts").iterdir())) == 3


@pytest.mark.parametrize("n_rows", [0, 5])
def test_checkpoint_collects_metrics_during_write(spark, n_rows):
    counts = (
        spark.range(5)
        .filter(f"id + 0 < {n_rows}")
        .groupBy("id")
        .count()
        .join(spark.range(5).distinct(), "id")
    )
    checkpointed, *metrics = scratch.measured(counts, "count(*)", F.sum("id"))
    assert (
        metrics == ([5, 10] if n_rows else [0, None]) and checkpointed.count() == n_rows
    )


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
