"""The command-line runner."""

from retailstar.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "monthly_revenue" in listed and "build_warehouse" in listed
    assert set(listed) == set(jobs())
