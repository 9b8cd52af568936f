import pytest

from baleyard import cli
from tests.support import assert_same_rows, read_files_recursively


def test_runs_job_with_job_specific_options(spark, odd, tmp_path, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "sample_payloads",
            odd.data_dir,
            "--size",
            "2",
            "--out-dir",
            out_dir,
            "--save",
            result_path,
        ]
    )
    assert_same_rows(spark.read.parquet(result_path), odd.sample_payloads(size=2))
    assert "rtt1.jsonl" in read_files_recursively(out_dir)


@pytest.mark.parametrize(
    "arguments", [["--help"], ["approx_frequent_clients", "--help"]]
)
def test_help_includes_job_description(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "Find clients with more than 0.5%" in " ".join(
        capsys.readouterr().out.split()
    )
