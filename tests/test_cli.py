"""Tests for the CLI commands, in the order a user would run them."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import trade, write_rows
from tests.compare import assert_matches_sql, assert_rows
from tickloom.cli import main
from tickloom.feeds import TRADE
from tickloom.plans.end_to_end import Project
from tickloom.plans.training import scores_table
from tickloom.queries.definitions import build_definition_sql
from tickloom.streaming.quotes import forward_labels_table
from tickloom.streaming.windows import TradeWindows


def test_pipeline_end_to_end_from_frames_to_scores(spark, data_root, tmp_path, capsys):
    data_dir = f"{data_root}/sf0.01"
    project = Project(spark, f"{tmp_path}/root")
    root_args = ["--root", project.root]
    frames_args = ["--frames", f"{tmp_path}/frames"]
    (tmp_path / "frames").mkdir()
    raw_frames = pq.read_table(f"{data_dir}/raw_frames.parquet")
    is_late = np.arange(len(raw_frames)) % 10 == 0

    pq.write_table(raw_frames.filter(~is_late), tmp_path / "frames/first.parquet")
    main(
        [
            "run",
            *root_args,
            *frames_args,
            "--stage",
            "capture",
            "--stage",
            "stage",
            "--stage",
            "load",
        ]
    )
    main(["run", *root_args, *frames_args])
    initial_count = project.staging.staged(TRADE).count()
    pq.write_table(raw_frames.filter(is_late), tmp_path / "frames/late.parquet")
    main(["run", *root_args, *frames_args])
    assert 0 < project.staging.staged(TRADE).count() < initial_count / 5
    main(["compact", *root_args])
    assert_matches_sql(
        project.export.matrix(), data_dir, build_definition_sql("frame_feature_matrix")
    )

    main(["train", *root_args])
    main(["score", *root_args])
    assert (
        scores_table(project.warehouse).read().count()
        == project.export.manifest().row_count
    )

    late_dir = tmp_path / "late"
    late_dir.mkdir()
    (late_dir / "trade.csv").write_text(
        ",".join(TRADE.columns) + "\ntrade,1,NEW,1,2.5,4,,,1,False,1704067200.000,t\n"
    )
    main(["refresh", *root_args, "--landing", str(late_dir)])
    capsys.readouterr()
    main(
        [
            "sql",
            *root_args,
            "SELECT vwap FROM features_minute WHERE symbol = 'NEW' AND day = '2024-01-01'",
        ]
    )
    assert "|2.5 |" in capsys.readouterr().out


def test_publish_follow_and_backfill_trades(spark, tmp_path, capsys):
    root_args = ["--root", f"{tmp_path}/root"]
    log_file = tmp_path / "trade.csv"
    lines = (
        f"trade,1,AAA,{trade_id},2.5,4,,,1,False,1704067200.000,t"
        for trade_id in (1, 5, 6)
    )
    log_file.write_text("\n".join([",".join(TRADE.columns), *lines]))
    main(["publish", *root_args, "--database", "desk"])
    main(["follow", *root_args, "--landing", str(tmp_path)])
    assert_rows(spark.sql("SELECT trade_id FROM desk.trade"), [(1,), (5,)])
    spark.sql("DROP DATABASE desk CASCADE")
    main(["sql", *root_args, "SELECT sum(quantity) AS qty FROM desk.trade"])
    assert "|8.0|" in capsys.readouterr().out

    write_rows(tmp_path / "second", TRADE.schema, [trade(1, 0), trade(2, 0)])
    main(["backfill", *root_args, "--second", f"{tmp_path}/second"])
    assert (
        "|captured|2|\n|second|1|\n|stillmissing|2|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_row_streams_run_on_decoded_frames(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    project = Project(spark, str(tmp_path))
    arguments = ["--root", project.root, "--frames", f"{data_dir}/raw_frames.parquet"]
    main(["stream", "labels", *arguments])
    labels_df = forward_labels_table(project.live("labels")).read()
    assert_matches_sql(
        labels_df, data_dir, build_definition_sql("frame_forward_labels")
    )
    main(["stream", "windows", *arguments, "--end"])
    totals_df = (
        TradeWindows(project.live("windows"))
        .read()
        .select("symbol", "bucket_ms", "n_trades", "qty_sum", "vwap")
    )
    expected_sql = f"SELECT {', '.join(totals_df.columns)} FROM ({build_definition_sql('frame_features_minute')}) WHERE n_trades > 0"
    assert_matches_sql(totals_df, data_dir, expected_sql)


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["run"], "needs a path to read frames from"),
        (["run", "--stage", "stage"], "no CSV logs"),
        (["run", "--stage", "load"], "Path does not exist"),
        (["run", "--stage", "features"], "run the metrics stage first"),
        (["train"], "too few labelled minutes"),
    ],
)
def test_missing_input_exits_with_error_message(
    spark, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit):
        main([*arguments, "--root", str(tmp_path)])
    assert message in capsys.readouterr().err


def test_every_listed_query_has_a_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert lines and all(line.endswith(".") for line in lines)
