"""Tests for the command-line interface."""

import pytest

from basketry.cli import main
from basketry.sources.store import Store


def test_job_accepts_options_and_writes_result(spark, odd, tmp_path, capsys):
    main(
        ["top_buyers", "--source", odd.source, "--output", str(tmp_path), "--size", "2"]
    )
    assert "reseller" in capsys.readouterr().out
    assert Store(spark, tmp_path / "top_buyers").read().count() == 2
