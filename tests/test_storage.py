"""Tests for table, model and threshold persistence."""

import json
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from hushmark import (
    ArtifactError,
    Cleaning,
    Features,
    HushmarkError,
    NaiveBayes,
    Threshold,
    load_model,
    load_release,
    load_threshold,
    promote,
    roll_back,
    save_model,
    save_threshold,
)
from hushmark.operators.frames import create_small_df, sum_by
from hushmark.runtime import new_scratch_path, get_shared_folder
from hushmark.sources import files
from hushmark.sources.scratch import ScratchStore
from hushmark.sources.tables import Table
from tests.awkward_data import generate_fuzz_texts
from tests.support import assert_same_rows, in_order, make_messages_df


def pairs(spark, *rows):
    return create_small_df(spark, rows, "key STRING, n BIGINT")


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


def test_cluster_without_shared_folder_raises():
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(HushmarkError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(ArtifactError, match="No table found"):
        table.read()
    initial_df = table.replace(pairs(spark, ("a", 1)))
    for write in (table.replace, table.add):
        with pytest.raises(PySparkException):
            write(initial_df.withColumn("n", raise_error("stopped").cast("long")))
        assert_same_rows(table.read(), [("a", 1)])
    assert_same_rows(table.replace(pairs(spark, ("b", 2))), [("b", 2)])
    assert_same_rows(initial_df, [("a", 1)])


def test_replayed_batches_are_ignored_and_parts_are_compacted(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), combine=lambda df: sum_by(df, "key"), compact_after=2
    )
    for batch_id in [0, 0, 1, 2, 2, 3, 4, 4]:
        table.add(pairs(spark, ("all", 1), (str(batch_id % 2), 10)), batch_id)
    assert_same_rows(table.read(), [("all", 5), ("0", 30), ("1", 20)])
    assert len(table.folders()) == 2
    with pytest.raises(ArtifactError, match="partial results"):
        Table(spark, str(tmp_path)).read()


def test_compaction_skips_parts_at_target_size(spark, tmp_path):
    table = Table(spark, str(tmp_path), compact_after=2, full_part_bytes=50_000)
    for n_rows in (1, 100_000, 2):
        table.add(spark.range(n_rows))
    assert [spark.read.parquet(folder).count() for folder in table.folders()] == [
        100_000,
        3,
    ]


def test_non_initial_batch_raises_when_table_is_missing(spark, tmp_path):
    with pytest.raises(ArtifactError, match="No table found"):
        Table(spark, str(tmp_path)).add(pairs(spark, ("a", 1)), batch_id=5)


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = Table(spark, str(tmp_path), key="key", compact_after=2)
    table.replace(pairs(spark, ("a", 0), ("b", 0), ("c", 0)))
    for row in [("a", 1), ("b", 2), ("a", 3), ("d", 4)]:
        table.add(pairs(spark, row))
    assert_same_rows(table.read(), [("a", 3), ("b", 2), ("c", 0), ("d", 4)])


def test_saved_model_overwrites_previous_and_reloads_with_identical_margins(
    spark, awkward, tmp_path
):
    features = Features(Cleaning(("emoji",), "replace(text, '.', '')"), 1, 3)
    model = NaiveBayes(awkward.corpus("train"), features).model("multinomial", 0.3)
    save_model(awkward.model, str(tmp_path))
    save_model(model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    messages_df = make_messages_df(spark, generate_fuzz_texts(500))
    assert (loaded.features, loaded.variant, loaded.alpha, loaded.bias) == (
        features,
        "multinomial",
        0.3,
        model.bias,
    )
    assert loaded.model_id == model.model_id != awkward.model.model_id
    before, after = (
        in_order(m.margins(messages_df, ["message_id"]), "margin")
        for m in (model, loaded)
    )
    assert before == after


def test_load_model_rejects_missing_or_partially_written_model(
    spark, awkward, tmp_path
):
    with pytest.raises(ArtifactError, match="No model found"):
        load_model(spark, str(tmp_path))
    save_model(awkward.model, str(tmp_path))
    next(tmp_path.glob("*/weights/*.parquet")).write_bytes(b"PAR1")
    with pytest.raises(ArtifactError, match="incomplete"):
        load_model(spark, str(tmp_path))
    (tmp_path / "model.json").write_text('{"model_id": ')
    with pytest.raises(ArtifactError, match="damaged"):
        load_model(spark, str(tmp_path))


def test_threshold_round_trip_preserves_precision_and_model_id(
    spark, awkward, tmp_path
):
    with pytest.raises(ArtifactError, match="No threshold found"):
        load_threshold(spark, str(tmp_path), awkward.model)
    for margin in (0.1 + 0.2, 1234.5678901234567):
        threshold = Threshold(margin, "thử", awkward.model.model_id, date(2025, 3, 3))
        save_threshold(spark, threshold, str(tmp_path))
        assert load_threshold(spark, str(tmp_path), awkward.model) == threshold
    with pytest.raises(ArtifactError, match="tuned for model"):
        load_threshold(spark, str(tmp_path), awkward.naive_bayes.model(alpha=0.5))


def test_manually_edited_threshold_is_loaded_and_validated(spark, awkward, tmp_path):
    save_threshold(spark, Threshold.shipped(), str(tmp_path))
    config = {
        "operating_threshold": 0.75,
        "selection_rule": "agreed",
        "date": "2025-03-03",
    }
    (tmp_path / "threshold.json").write_text(json.dumps(config))
    assert load_threshold(
        spark, str(tmp_path), awkward.model
    ).probability == pytest.approx(0.75)
    for invalid_entry in ({"operating_threshold": 1.0}, {"margin_threshold": 3.0}):
        (tmp_path / "threshold.json").write_text(json.dumps(config | invalid_entry))
        with pytest.raises(ArtifactError, match="invalid entry"):
            load_threshold(spark, str(tmp_path), awkward.model)


@pytest.fixture
def releases(awkward):
    """Return two models, each paired with its own threshold."""
    models = awkward.model, awkward.naive_bayes.model(alpha=0.5)
    return [
        (model, Threshold(model.alpha, "tuned", model.model_id)) for model in models
    ]


def get_serving_params(spark, folder):
    model, threshold = load_release(spark, folder)
    return model.alpha, threshold.margin


def test_model_and_threshold_are_replaced_atomically(
    spark, releases, tmp_path, monkeypatch
):
    (old_model, old_threshold), (new_model, new_threshold) = releases
    folder = str(tmp_path)
    observed_params = []
    original_write = files.write_json
    save_model(old_model, folder)
    save_threshold(spark, old_threshold, folder)

    def record_params_and_write(*args):
        observed_params.append(get_serving_params(spark, folder))
        original_write(*args)

    monkeypatch.setattr(files, "write_json", record_params_and_write)
    with pytest.raises(ArtifactError, match="tuned for model"):
        save_model(new_model, folder, old_threshold)
    save_model(new_model, folder, new_threshold)
    assert (observed_params, get_serving_params(spark, folder)) == (
        [(1.0, 1.0)],
        (0.5, 0.5),
    )


def test_promoted_model_can_be_retuned_and_rolled_back(spark, releases, tmp_path):
    live_folder = f"{tmp_path}/live"
    candidate_folder = f"{tmp_path}/candidate"
    manual_threshold = Threshold(7.0, "set by hand")
    for (model, threshold), folder in zip(releases, (live_folder, candidate_folder)):
        save_model(model, folder, threshold)
    with pytest.raises(ArtifactError, match="replaced none"):
        roll_back(spark, live_folder)
    save_threshold(spark, manual_threshold, live_folder)
    promote(spark, candidate_folder, live_folder)
    assert get_serving_params(spark, live_folder) == (0.5, 0.5)
    for expected in [(1.0, 7.0), (0.5, 0.5)]:
        roll_back(spark, live_folder)
        assert get_serving_params(spark, live_folder) == expected
    save_threshold(spark, manual_threshold, live_folder)
    assert get_serving_params(spark, live_folder) == (0.5, 7.0)


def test_scratch_store_deletes_only_its_own_tables_and_preserves_spark_conf(spark):
    scratch = ScratchStore(spark, "test")
    original_conf = spark.conf.getAll
    df = scratch.write(pairs(spark, ("a", 1)))
    (path,) = df.inputFiles()
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(path))
    scratch.release(df)
    assert not files.exists(spark, path) and spark.conf.getAll == original_conf
