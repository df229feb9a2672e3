"""Test cleanup of the shared checkpoint directory on application exit."""

import subprocess
import sys
from pathlib import Path

APPLICATION_SCRIPT = """
import sys
from tallyard.runtime import stage, work_folder
from tallyard.session import build_session

spark = build_session("local[1]", {"spark.checkpoint.dir": sys.argv[1]})
stage(spark.range(3)).write.parquet(work_folder(spark, "result"))
"""


def test_exit_removes_own_staging_dirs_but_keeps_results_and_other_runs(tmp_path):
    (tmp_path / "stage-of-another-run").mkdir()
    # Capturing the output also makes this wait for the JVM, which exits after Python does.
    command = [sys.executable, "-c", APPLICATION_SCRIPT, str(tmp_path)]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert [directory.name for directory in tmp_path.glob("stage-*")] == [
        "stage-of-another-run"
    ]
    assert len(list(tmp_path.glob("result-*/_SUCCESS"))) == 1
