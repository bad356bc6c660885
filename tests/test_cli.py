"""Test the command-line interface."""

import json

from varve.cli import main


def test_loads_validates_and_logs_table(spark, tmp_path, capsys):
    config_path = tmp_path / "colour.json"
    config_path.write_text(
        json.dumps(
            {
                "kind": "store_history",
                "name": "colour",
                "columns": "id bigint",
                "keys": ["id"],
                "row_limits": {"lower": 2},
            }
        )
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    load_args = ["--session", "S1", "--package", "test", *warehouse_args]

    def run_load(num_rows: int) -> int:
        query = f"SELECT id FROM range({num_rows})"
        return main(
            [
                "load",
                str(config_path),
                *load_args,
                "--load-type",
                "full",
                "--query",
                query,
            ]
        )

    assert run_load(1) == 1 and "row_limits" in capsys.readouterr().err
    assert run_load(3) == 0 and json.loads(capsys.readouterr().out)["rows_new"] == 3
    assert run_load(3) == 0 and json.loads(capsys.readouterr().out) == {
        "status": "Skipped"
    }
    assert (
        main(["release", "colour", *load_args]) == main(["log", *warehouse_args]) == 0
    )
    assert "released by hand" in capsys.readouterr().out


def test_lists_and_runs_jobs(spark, data_root, tmp_path, capsys):
    assert main(["jobs"]) == 0 and "\nload_fact: " in capsys.readouterr().out
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    assert main(["run", "load_status", "--data", data_dir, "--output", output_dir]) == 0
    assert "may_run" in spark.read.parquet(output_dir).columns
