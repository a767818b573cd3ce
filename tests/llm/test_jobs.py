import os
import subprocess
import sys
from pathlib import Path

import pytest

import ticketlens
from ticketlens import cli
from ticketlens.llm import jobs

RUN_ALL_JOBS_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from ticketlens import cli
from ticketlens.llm import jobs

for name in cli.jobs([jobs]):
    settings = ["--conf", "spark.master=local[2]", "--conf", "spark.sql.shuffle.partitions=2"]
    assert cli.main([name, "--data-dir", sys.argv[2], "--output", name, *settings], [jobs]) == 0
"""


@pytest.mark.slow
def test_all_jobs_run_without_package_installed_on_executors(small_dir, tmp_path):
    source_root = Path(ticketlens.__file__).parents[1]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", RUN_ALL_JOBS_SCRIPT, source_root, small_dir]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=900)
    assert {marker.parent.name for marker in tmp_path.glob("*/_SUCCESS")} == cli.jobs(
        [jobs]
    ).keys()
