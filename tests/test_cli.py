"""The command line runs the whole analysis in its own process."""

from __future__ import annotations

import os
import subprocess
import sys

from conftest import tables_dir


def test_command_line_runs_all_stages():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    result = subprocess.run(
        [sys.executable, "-m", "loanlab", tables_dir("sf0.001"), "--master", "local[2]"],
        cwd=repo,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    for word in ("clean", "explore", "features", "regression", "classification", "linear_regression", "naive_bayes"):
        assert word in result.stdout
