"""Tests that the documented job list stays in sync with the code."""

from pathlib import Path

from outlay.registry import get_all_jobs


def test_every_job_is_listed_with_its_docstring():
    markdown = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    normalized = " ".join(markdown.split())
    missing = [
        name
        for name, job in get_all_jobs().items()
        if f"{name}**: {job.__doc__}" not in normalized
    ]
    assert missing == []
