"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import subprocess
import sys
import tempfile
from pathlib import Path

from fleetscope.plans.registry import JOBS

ROOT = Path(__file__).resolve().parents[1]


def test_registry_jobs_take_session_and_folder():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name


def test_cli_writes_a_job_result(data_root):
    out = Path(tempfile.mkdtemp(prefix="cli-")) / "result"
    done = subprocess.run(
        [sys.executable, "-m", "fleetscope", "vm_daily_rollup", str(data_root / "sf0.001"),
         "--output", str(out), "--master", "local[2]"],
        cwd=ROOT, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(out.glob("*.parquet"))
