"""Attempt-log and landing-log reports compared with their reference SQL."""

import pytest

from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_rows
from userpulse.operators import ingest_sql as Q
from userpulse.plans import ingest, landing


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_source_availability(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(ingest.source_availability(spark, folder).collect(),
                     duckdb_rows(folder, Q.SOURCE_AVAILABILITY, ["api_responses"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_landing_report(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(landing.late_landing_report(spark, folder).collect(),
                     duckdb_rows(folder, Q.LATE_LANDING_REPORT, ["landed_lines"]))
