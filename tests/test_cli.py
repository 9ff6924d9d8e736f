"""The command-line runner writes a job's result as Parquet."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_every_job_describes_itself():
    from sitelens.plans.registry import QUERIES

    undocumented = [name for name, job in QUERIES.items() if not (job.__doc__ or "").strip()]
    assert not undocumented
