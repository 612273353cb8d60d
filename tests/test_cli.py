"""The command-line runner finds jobs by name and refuses unknown ones."""

from __future__ import annotations

import pytest

from changeflow.__main__ import find_job
from changeflow.plans import feed_jobs, health_jobs


def test_finds_jobs_by_name():
    assert find_job("change_counts_hourly") is feed_jobs.change_counts_hourly
    assert find_job("connector_health_check") is health_jobs.connector_health_check


def test_refuses_unknown_and_private_names():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("_changes")
    with pytest.raises(SystemExit):
        find_job("of_topic")  # imported helper, not a job of the plans
