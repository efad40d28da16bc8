from reamwise.__main__ import main
from reamwise.jobs import report_names


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == report_names()
    assert "revenue_by_territory" in listed and "stream_web_sessions" in listed


def test_runs_a_report_to_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "revenue")
    assert main(["revenue_by_territory", small_dir, out]) == 0
    assert spark.read.parquet(out).count() >= 6
