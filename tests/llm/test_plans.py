"""Tests for the physical plans of the corpus jobs."""

import re

import pytest

from crashsift.llm import jobs


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain_job(job) -> str:
        job(spark, sample_data / "sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job", [jobs.pseudonymized_documents, jobs.documents_without_boilerplate]
)
def test_plan_has_no_python_operators(plan_of, job):
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plan_of(job))


@pytest.mark.parametrize(
    "job", [jobs.license_findings, jobs.document_languages, jobs.piece_segmentations]
)
def test_per_document_jobs_prune_columns_and_avoid_shuffles(plan_of, job):
    plan = plan_of(job)
    assert "Exchange" not in plan
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]
