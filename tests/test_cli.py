"""End-to-end CLI tests covering load, report, restore and replay. All input files are synthetic."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

from flatbed import cli
from flatbed.plans import discover_jobs
from tests.support.compare import assert_same_rows

FILES = {
    "mail/good.json": '{"timestamp":0}\n{"timestamp":1}\n',
    "mail/bad.json": '{"event":"x"}\n',
}


def test_load_snapshot_report_restore_and_replay(spark, tmp_path, capsys):
    def run_cli(*args) -> int:
        return cli.main(list(map(str, args)))

    route = {"table_name": "mail", "dir": "mail/", "transforms": ["email"]}
    directories = {
        name: str(tmp_path / name) for name in ("landing", "warehouse", "journal")
    }
    config_path = tmp_path / "feeds.json"
    archive_dir = tmp_path / "archive"
    config_path.write_text(
        json.dumps(
            directories | {"routes": [route | {"schema_name": uuid.uuid4().hex}]}
        )
    )
    (tmp_path / "landing/mail").mkdir(parents=True)
    for name, content in FILES.items():
        (tmp_path / "landing" / name).write_text(content)

    assert run_cli("load", config_path) == 1
    summary = capsys.readouterr().out.splitlines()
    assert summary == ["mail\tfailed\t1 files\t0 rows", "mail\tloaded\t1 files\t2 rows"]

    assert run_cli("explain", config_path, tmp_path / "landing/mail/bad.json") == 0
    assert (
        "missing_field\tcolumn timestamp: no row has this field"
        in capsys.readouterr().out
    )

    assert run_cli("snapshot", config_path, archive_dir) == 0
    assert (
        run_cli(
            "run", "pending_failed_files", archive_dir, "--output", tmp_path / "pending"
        )
        == 0
    )
    pending_df = spark.read.parquet(str(tmp_path / "pending")).select(
        "file_name", "last_error"
    )
    assert_same_rows(pending_df, [("mail/bad.json", "missing_field")])

    assert run_cli("restore", archive_dir, tmp_path / "restored") == 0
    assert {name: (tmp_path / "restored" / name).read_text() for name in FILES} == FILES

    (tmp_path / "landing/mail/bad.json").write_text('{"timestamp":2}')
    assert run_cli("load", config_path, "REPLAY_ERRORS") == 0
    assert capsys.readouterr().out == "mail\tloaded\t1 files\t1 rows\n"
    assert run_cli("verify", config_path) == 0


def test_jobs_command_lists_every_job_with_description(capsys):
    assert cli.main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()


def test_example_config_builds_loader(spark):
    config = json.loads(
        (Path(__file__).parent.parent / "examples/feeds.json").read_text()
    )
    assert len(cli.build_loader(spark, config).routes) == len(config["routes"])
