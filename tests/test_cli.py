"""In-process CLI tests. The API and the malformed file are synthetic."""

import json
from datetime import date

import pytest

from daylake import cli
from daylake.jobs import feeds
from daylake.plans.inputs import TABLES
from daylake.runtime import create_small_df
from daylake.schemas import LOAD_DATE
from tests.support import rows, write_files

FRIDAY = date(2022, 1, 7)


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: cli.main(command.replace("~", str(tmp_path)).split())


@pytest.mark.parametrize("arguments", ["--env prod", "--run-date 31/02/2022"])
def test_rejects_invalid_arguments_before_running(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(f"feeds --config ~/absent.json {arguments}")


@pytest.mark.parametrize(
    ("line", "status", "message"),
    [
        (
            "load json --landing ~/typo/{day} --table ~/t --run-date 8/1/2022",
            1,
            "nothing to load",
        ),
        (
            "load csv --landing ~/{day} --table ~/t --run-date 8/1/2022",
            2,
            "need a schema",
        ),
        ("feeds --config ~/absent.json", 2, "there is no file"),
        ("plan backfill ~ day=1", 2, "are: first_day"),
    ],
)
def test_user_errors_print_message_and_set_exit_status(
    run, capsys, line, status, message
):
    assert run(line) == status
    assert message in capsys.readouterr().err


def test_datasets_command_reports_failure_in_exit_status(spark, run, tmp_path):
    config = {
        "manifest": f"{tmp_path}/{{env}}.json",
        "sources": {
            "default": {"format": "json", "options": {"path": f"{tmp_path}/{{name}}"}}
        },
        "trusted": f"{tmp_path}/trusted-{{env}}",
        "progress": f"{tmp_path}/progress",
    }
    manifests = {
        "dev.json": '{"a": [1, "", ""]}',
        "hlg.json": '{"absent": [1, "", ""]}',
    }
    write_files(
        tmp_path, {"config.json": json.dumps(config), "a/x": '{"n": 1}', **manifests}
    )
    assert run("datasets --config ~/config.json --run-date 7/1/2022") == 0
    assert rows(spark.read.parquet(f"{tmp_path}/trusted-dev")) == [
        (1, "1_a_trusted", FRIDAY)
    ]
    assert run("datasets --config ~/config.json --env hlg --stop-on-failure") == 1


def test_upload_copy_and_sync(run, tmp_path):
    write_files(tmp_path, {"job.sh": "true"})
    assert run("upload --store ~/store ~/job.sh one/jobs/job.sh") == 0
    assert run("copy --store ~/store one/jobs/job.sh two/copy.sh") == 0
    assert run("copy --store ~/store one/absent.sh two/other.sh") == 1
    assert run("sync --store ~/store two three") == 0
    assert run("upload --store ~/store ~/store/three four/all/") == 0
    assert (tmp_path / "store/four/all/copy.sh").read_text() == "true"


@pytest.mark.parametrize(
    ("option", "status", "made"), [("", 1, "ab"), ("--in-order", 0, "abc")]
)
def test_chained_copies_require_in_order_flag(
    spark, run, tmp_path, option, status, made
):
    write_files(tmp_path, {"store/lake/a.csv": "x"})
    requests = [
        (1, None, "lake", "a.csv", "lake", "b.csv"),
        (2, None, "lake", "b.csv", "lake", "c.csv"),
    ]
    create_small_df(spark, requests, TABLES["copy_requests"]).write.parquet(
        f"{tmp_path}/requests"
    )
    assert run(f"copies --store ~/store ~/requests {option}") == status
    assert sorted(path.stem for path in (tmp_path / "store/lake").iterdir()) == list(
        made
    )


def test_runs_plan_by_name(spark, run, tmp_path, data_dir):
    assert (
        run(f"plan stamp_load_date {data_dir} run_date=2/1/2022 --report ~/report") == 0
    )
    load_dates_df = (
        spark.read.parquet(f"{tmp_path}/report").select(LOAD_DATE).distinct()
    )
    assert rows(load_dates_df) == [(date(2022, 1, 1),)]
