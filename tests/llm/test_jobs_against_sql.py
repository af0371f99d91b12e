"""Compare the corpus jobs with reference SQL queries on the sample tables."""

import pytest

from tests.compare import assert_same_table, run_sql
from wardscore.llm import inputs, jobs, jobs_sql
from wardscore.sources.tables import create_local_dataframe


def assert_same_rows(result_df, sql, data_dir):
    """Compare only the columns the SQL returns, which must be the leading columns of the job's result."""
    expected = run_sql(sql, data_dir)
    assert_same_table(
        result_df.select(result_df.columns[: expected.num_columns]).toArrow(), expected
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES),
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES),
        (jobs.benchmark_overlaps, jobs_sql.BENCHMARK_OVERLAPS),
        (jobs.quality_verdicts, jobs_sql.QUALITY_MEASURES),
        (jobs.license_labels, jobs_sql.LICENSE_PHRASES),
        (jobs.benchmark_rankings, jobs_sql.BENCHMARK_RANKINGS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, medium_data, job, sql):
    assert_same_rows(job(spark, medium_data), sql, medium_data)


def test_url_rules_match_reference_sql(spark, medium_data):
    # Both URLs are synthetic.
    labelled_urls = [
        ("http://casino.example.com/", True),
        ("http://library.example.org/", False),
    ]
    labelled_urls = create_local_dataframe(
        spark, labelled_urls, "url string, blocked boolean"
    )
    classified_df = jobs.classify_urls(
        inputs.read_pages(spark, medium_data), labelled_urls
    )
    assert_same_rows(classified_df, jobs_sql.URL_RULE_MATCHES, medium_data)
