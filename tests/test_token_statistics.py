"""Approximate token statistics against exact counts."""
from sentiflow.plans import text_reports


def test_token_counts_laws(spark, small):
    counts = text_reports.token_counts(spark, small)
    assert counts.where("occurrences < messages or messages < 1").count() == 0
