import os

from citycast import __main__ as cli
from citycast.session import read_table


def test_lists_every_job_and_runs_one(spark, data_dir, scratch, capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "full_forecast_load" in listed and "slugify" in listed
    assert cli.main(["no_such_job", "a", "b"]) == 2
    out = os.path.join(scratch, "slugs")
    root = os.path.join(data_dir, "sf0.001")
    assert cli.main(["slugify", root, out]) == 0
    assert spark.read.parquet(out).count() == read_table(spark, root, "country_stats").count()
