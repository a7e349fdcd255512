"""Tests that the text jobs match reference SQL over the raw words of the sample corpus."""

import pytest

from fairfunnel.llm import jobs, statements
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.jaccard_join, statements.SIMILARITY_CLASSES_SQL),
        (jobs.decontamination, statements.CONTAMINATION_SQL),
        (jobs.source_divergence, statements.SOURCE_DIVERGENCE_SQL),
    ],
    ids=["similarity_classes", "contamination", "source_divergence"],
)
def test_full_job_output_matches_reference_sql(spark, shop, job, statement):
    assert_matches_sql(job(spark, shop), statement, shop)


def test_rule_statistics_match_reference_sql(spark, shop):
    statistics_df = jobs.quality_rules(spark, shop).drop("kept", "anomaly_score")
    assert_matches_sql(statistics_df, statements.RULE_STATISTICS_SQL, shop)


def test_collocations_match_reference_sql(spark, shop):
    collocations_df = jobs.collocations(spark, shop).drop(
        "n_left_extensions", "n_right_extensions"
    )
    assert_matches_sql(collocations_df, statements.COLLOCATIONS_SQL, shop)
