"""Tests for the CLI, run in-process against the edge-case tables."""

import shutil

import pytest

from hushmark.cli import main
from hushmark.plans.serving import masked_history_table
from hushmark.sources.inputs import read_input
from tests import brute_force


@pytest.fixture
def run(spark, awkward, tmp_path):
    """Return a CLI runner that expands ``@table`` to an input table path and ``./name`` to a temporary path."""

    def expand_arg(arg):
        if arg.startswith("@"):
            return awkward.path(arg[1:])
        return str(tmp_path / arg) if arg.startswith("./") else arg

    return lambda command: main([expand_arg(arg) for arg in command.split()])


def test_end_to_end_from_ingest_to_review(spark, awkward, tmp_path, run, capsys):
    for command in [
        "ingest --files @split_files --output ./ingested",
        "export --corpus ./ingested/corpus --output ./splits",
        "profile --corpus ./splits --reports ./reports",
        "train --corpus ./splits --model ./model --reports ./reports --ngrams 2 3 --skip emoji --strict",
        "evaluate --corpus ./splits --model ./model --reports ./reports",
        "gate --cases @hard_cases --model ./model --lexicon @lexicon_terms --reports ./reports",
        "set-threshold --model ./model --probability 0.9",
        "moderate --messages @chat_messages --model ./model --lexicon @lexicon_terms --output ./out --spans flagged",
        "review --input ./out --output ./review",
    ]:
        assert run(command) == 0, command
    assert "multinomial" in capsys.readouterr().out
    moderated_df = read_input(spark, f"{tmp_path}/out")
    assert moderated_df.count() == len(brute_force.messages(awkward.folder))
    assert moderated_df.filter("blocked <> (p_toxic >= 0.9)").count() == 0
    assert (
        read_input(spark, f"{tmp_path}/review").count()
        == moderated_df.filter("flagged").count()
        > 0
    )


def test_unpack_and_retrain_commands(tmp_path, run, capsys):
    assert run("unpack --files @split_files --output ./folders") == 0
    input_args = "--corpus @labelled_comments --messages @chat_messages --decisions @moderator_decisions"
    assert run(f"retrain {input_args} --model ./model --reports ./reports") == 0
    assert (
        tmp_path / "folders/0/train.csv"
    ).exists() and "retrained" in capsys.readouterr().out


def test_mask_and_remask_commands(spark, tmp_path, run):
    assert run("mask --messages @chat_messages --output ./history") == 0
    assert run("remask --input ./history --lexicon @lexicon_terms --list proposed") == 0
    history_df = masked_history_table(spark, f"{tmp_path}/history").read()
    assert (
        history_df.filter("changed").count()
        == history_df.filter("n_masked > 0").count()
        > 0
    )
    assert read_input(spark, f"{tmp_path}/history").count() == history_df.count()


def test_stream_and_snapshot_commands(spark, awkward, model_folder, tmp_path, run):
    (tmp_path / "inbox").mkdir()
    shutil.copy(awkward.path("chat_messages"), tmp_path / "inbox")
    assert (
        run(
            f"stream-messages --messages ./inbox --model {model_folder} --output ./live --views history"
        )
        == 0
    )
    assert run("snapshot --input ./live --view history --output ./snapshot") == 0
    assert spark.read.parquet(f"{tmp_path}/snapshot").count() == len(
        brute_force.messages(awkward.folder)
    )


def test_runs_query_and_rebuilds_stage_by_name(spark, awkward, tmp_path, run):
    assert (
        run(
            f"query --name majority_baseline --data {awkward.folder} --output ./baseline"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/baseline").count() == 2
    assert (
        run(
            "rebuild --corpus @labelled_comments --messages @chat_messages --output ./chain --stage export"
        )
        == 0
    )
    assert (tmp_path / "chain/splits").exists() and not (
        tmp_path / "chain/model"
    ).exists()


@pytest.mark.parametrize(
    "command, message",
    [
        (
            "moderate --messages @chat_messages --model ./none --output ./out",
            "No model found",
        ),
        (
            "mask --messages @chat_messages --lexicon @lexicon_terms --list actve --output ./out",
            "no list named",
        ),
        ("profile --corpus @hard_cases --reports ./out", "Missing columns"),
        ("profile --corpus ./none --reports ./out", "does not exist"),
    ],
)
def test_expected_error_prints_message_and_returns_exit_code_one(
    run, capsys, command, message
):
    assert run(command) == 1
    assert message in capsys.readouterr().err
