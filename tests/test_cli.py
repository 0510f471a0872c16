"""The command-line runner drives the jobs end to end."""

from __future__ import annotations

import os

import pytest

from tallyrank import cli


def test_cli_runs_jobs(spark, data_root, scratch, capsys):
    folder = f"{data_root}/sf0.001"
    assert cli.main(["word-count", folder, f"{scratch}/words"]) == 0
    assert "words written" in capsys.readouterr().out
    assert os.path.exists(f"{scratch}/words/_SUCCESS")
    assert cli.main(["country-top-tags", folder, f"{scratch}/tags", "--k", "2"]) == 0
    with open(next(os.path.join(f"{scratch}/tags", f) for f in os.listdir(f"{scratch}/tags") if f.startswith("part-")), encoding="utf-8") as handle:
        lines = handle.read().split("\n")[:-1]
    assert lines and all(" : " in line.split("\t", 1)[1] for line in lines)
    assert cli.main(["top-client", folder, f"{scratch}/client"]) == 0
    assert "purchases" in capsys.readouterr().out


def test_cli_rejects_bad_k(spark, scratch):
    with pytest.raises(SystemExit):
        cli.main(["country-top-tags", "x", f"{scratch}/out", "--k", "0"])
