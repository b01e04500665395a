"""The command line runs a job and writes its result."""

from panelmart.__main__ import main
from panelmart.plans.jobs import JOBS


def test_list_and_run(spark, small, scratch, capsys):
    assert main(["list"]) == 0
    assert "state_series" in capsys.readouterr().out
    assert main(["run", "recovery_summary", small, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == JOBS["recovery_summary"](spark, small).count()
