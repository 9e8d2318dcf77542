"""Check that every named query is documented and has a SQL or brute-force comparison test."""

import re
from pathlib import Path

from linemill.plans import named_queries

TESTS_DIR = Path(__file__).parent


def test_all_queries_are_documented():
    markdown = (TESTS_DIR.parent / "QUERIES.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)` \|", markdown, re.MULTILINE)) == sorted(
        named_queries()
    )


def test_all_queries_are_referenced_in_tests():
    source_code = "".join(
        file.read_text(encoding="utf-8") for file in TESTS_DIR.glob("test_*.py")
    )
    referenced_names = set(re.findall(r"\w+\.\w+", source_code))
    for name, query in named_queries().items():
        assert f"{query.__module__.split('.')[-1]}.{name}" in referenced_names
