"""Copied credentials; the keys are made up for the test."""

from orderlens.llm import secrets
from tests.llm.test_documents import documents


def test_a_key_in_many_repositories_of_one_owner_is_copied(spark):
    copied, own = "ghp_" + "aB3dE6gH9jK2mN5pQ8sT1vW4", "ghp_" + "zY4xW7vU1tS5rQ8pN2mL6kJ9"
    rows = secrets.secret_report(spark, documents(spark, [copied] * 10 + [own] * 2)).collect()
    assert [r.n_live for r in sorted(rows, key=lambda r: r.doc_id)] == [0] * 10 + [1] * 2
