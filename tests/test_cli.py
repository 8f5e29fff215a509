import pytest

from fleettune import cli
from fleettune.commands import discover_commands
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_all_commands(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_commands()
    )


def test_run_passes_options_and_saves_result(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "run",
            "top_waits",
            tiny_dir,
            "--set",
            "k=2",
            "--save",
            str(tmp_path / "waits"),
            "--format",
            "json",
        ]
    )
    assert collect_sorted_rows(
        spark.read.json(str(tmp_path / "waits")).select("rank_no").distinct()
    ) == [(1,), (2,)]


def test_multi_value_option_accepts_single_value(tiny_dir, capsys):
    cli.main(["run", "index_inventory", tiny_dir, "--set", "table_names=Orders"])
    report = capsys.readouterr().out
    assert "Orders" in report and "Employees" not in report


def test_show_displays_tables_published_by_run(tiny_dir, tmp_path, capsys):
    cli.main(
        [
            "run",
            "profile_tables",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--set",
            'names=["customers"]',
        ]
    )
    capsys.readouterr()
    cli.main(["show", str(tmp_path)])
    name, table_dir = capsys.readouterr().out.split()
    assert name == "table_statistics" and f"{tmp_path}/table_statistics/" in table_dir
    cli.main(["show", str(tmp_path), "table_statistics"])
    assert "customers" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "nonsense", "data"], "no command nonsense"),
        (["run", "wait_analysis_run", "data"], "needs --output"),
        (["run", "top_waits", "data", "--output", "out"], "takes no --output"),
        (["run", "top_waits", "data", "--set", "k"], "expected NAME=VALUE"),
        (["show", "no-such-store"], "nothing was published"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
