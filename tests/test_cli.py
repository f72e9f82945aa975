"""End-to-end CLI tests, from synthetic CSV files to the map output."""

import json

import pytest

from clearway.catalog import all_jobs
from clearway.cli import main
from clearway.models.store import ModelStore
from clearway.plans import patterns_sql, scoring_sql
from clearway.sources.tables import read_table
from clearway.streaming.consumer import ConsumerService
from tests import odd_tables
from tests.support import assert_matches_sql, run_sql


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Write sample exports and reports, and return a CLI runner that captures stdout."""
    tables = odd_tables.generate_learnable_tables()
    files = {
        "exports/all.csv": [line["line_text"] for line in tables["accident_csv_lines"]],
        "reports/all.json": [
            json.dumps(row, default=str) for row in tables["live_reports"]
        ],
        "named/two.csv": ["ID,Severity,Humidity(%)", "A-1,2,40.5", "A-9000,3,"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")

    def run_command(command: str, *args: str) -> str:
        main(
            [
                *command.split(),
                *(arg if arg[0] == "-" else str(tmp_path / arg) for arg in args),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_preview_load_merge_and_watch_commands(spark, run, tmp_path):
    assert "Humidity(%): double" in run("preview", "named")
    run("load", "named", "merged", "--by-name")
    run("merge", "exports", "merged")
    run("watch", "exports", "watched", "--once")
    for dir_name, n_accidents in {"merged": 2501, "watched": 2500}.items():
        assert (
            read_table(spark, f"{tmp_path}/{dir_name}", "accident_history").count()
            == n_accidents
        )


def test_merge_into_streamed_history_requires_watch_in_merge_mode(spark, run, tmp_path):
    run("watch", "exports", "appended", "--once")
    with pytest.raises(ValueError, match="A stream appends"):
        run("merge", "exports", "appended")
    run("load", "named", "merged", "--by-name")
    run("watch", "exports", "merged", "--once", "--merge")
    run("merge", "exports", "merged")
    assert read_table(spark, f"{tmp_path}/merged", "accident_history").count() == 2501
    output = run(f"superseded {tmp_path}/merged accident_history", "--keep=1")
    assert [path.rpartition("/")[2] for path in output.split()] == [
        "version=0",
        "version=1",
    ]


def test_training_and_scoring_by_header_names(spark, run, tmp_path):
    assert "all.csv" in run("train", "exports", "models", "--by-name", "--max-bins=300")
    run("score-csv", "models", "exports", "topic", "scorer")
    n_rejected = read_table(spark, f"{tmp_path}/scorer", "rejected_lines").count()
    assert spark.read.parquet(f"{tmp_path}/topic").count() + n_rejected == 2501


def test_imported_forest_becomes_the_next_version(spark, run, odd_dir, tmp_path):
    run("train", "exports", "models", "--hold-out")
    run("import-model duration", odd_dir, "models")
    versions = ModelStore(spark, f"{tmp_path}/models").latest_versions()
    assert versions == {"severity": 0, "duration": 1}


def test_end_to_end_from_exports_to_map(spark, run, learnable_dir, tmp_path):
    run("load", "exports", "tables")
    run("retrain", "tables", "models")
    run("export-models", "models", "tables")
    run("score", "models", "reports", "topic", "scorer", "--format=json", "--once")
    run("consume", "topic", "consumers", "--once")
    assert "Fatal" in run("show-map", "consumers", "--rows=50")
    ledger_df = ConsumerService(spark, f"{tmp_path}/consumers").result()
    assert ledger_df.count() == len(run_sql(scoring_sql.REPORT_VECTORS, learnable_dir))
    assert read_table(spark, f"{tmp_path}/tables", "model_inputs").count() == 21


def test_runs_job_by_name_and_writes_result(spark, odd_dir, tmp_path):
    main(["run", odd_dir, "weekly_risk_grid", "--output", str(tmp_path)])
    result_df = read_table(spark, str(tmp_path), "weekly_risk_grid")
    assert_matches_sql(result_df, patterns_sql.WEEKLY_GRID, odd_dir)


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {job.__doc__[:20]}" in help_text
        for name, job in all_jobs().items()
    )
