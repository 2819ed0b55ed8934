"""Compare the operators, run with production settings, against reference SQL on a sample corpus."""

import pytest

from millwright.llm import queries
from tests.comparing import assert_same_rows, run_reference_sql

QUERIES_WITH_REFERENCE_SQL = {
    "license_phrases": queries.license_scan,
    "near_duplicate_components": queries.near_duplicate_components,
    "quality_measures": queries.quality_verdicts,
    "warc_index": queries.warc_index,
}


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, small_fleet, name):
    expected = run_reference_sql(small_fleet, name)
    assert_same_rows(
        QUERIES_WITH_REFERENCE_SQL[name](spark, small_fleet).select(
            expected.column_names
        ),
        expected,
    )
