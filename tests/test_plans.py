"""Test the scans and shuffles in the physical plans of row-wise jobs."""

import re

import pytest

from tallyard.plans.catalog import all_jobs
from tests.support import get_executed_plan, settings


@pytest.fixture
def plan(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda job: get_executed_plan(all_jobs()[job](spark, data_dir))


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall("ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "job, shuffles",
    [
        ("passenger_text_fields", 0),
        ("listing_clean", 1),
        ("demographics_clean", 1),
    ],
)
def test_cleaning_avoids_python_udfs_and_shuffles_only_to_deduplicate(
    plan, job, shuffles
):
    executed_plan = plan(job)
    assert executed_plan.count("Exchange") == shuffles
    assert not re.search("Python|Join ", executed_plan)
