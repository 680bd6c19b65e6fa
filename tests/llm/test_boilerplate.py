"""Test boilerplate line removal against a reference that uses exact distinct site counts."""

import random
from collections import defaultdict

import pytest

from crashsift.llm.boilerplate import (
    explode_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, sort_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def remove_boilerplate_reference(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line, expected = defaultdict(set), []
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\r")] |= {site} - {None}
    boilerplate = {
        line for line in sites_by_line if line and len(sites_by_line[line]) >= min_sites
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if line.strip(" \t\r") not in boilerplate
        ]
        num_nonblank = sum(bool(line.strip(" \t\r")) for line in lines)
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                num_nonblank,
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(expected)


def test_counts_only_distinct_sites(spark):
    rows = [
        (n, f"Our motto\nstory {n}\n\n Share this\r\n", None, "home") for n in range(9)
    ]
    rows += [(9, "Share this\nOur motto", None, ""), (10, "Share this", None, "far")]
    rows.append((11, "Our motto\nshare this\n\tShare this", None, None))
    cleaned = dict(
        remove_boilerplate(corpus(spark, rows), min_sites=3)["doc_id", "text"].collect()
    )
    assert cleaned[0] == "Our motto\nstory 0\n\n"
    assert [cleaned[n] for n in (9, 10, 11)] == [
        "Our motto",
        "",
        "Our motto\nshare this",
    ]


def test_spare_mirrors_preserves_fully_mirrored_pages(spark):
    rows = [
        (n, "Title\n\nArticle" + "\nComment" * (n == 2), None, str(n)) for n in range(3)
    ]
    cleaned = remove_boilerplate(corpus(spark, rows), min_sites=3, spare_mirrors=True)
    assert sorted(cleaned.select(*RESULT_COLUMNS).collect()) == [
        (0, "Title\n\nArticle", 2, 0),
        (1, "Title\n\nArticle", 2, 0),
        (2, "\nComment", 3, 2),
    ]


def test_exact_counts_correct_sketch_errors_near_threshold(spark):
    rng = random.Random(0)
    lines_by_site = defaultdict(list)
    for line_id, num_sites in enumerate([*range(190, 210)] * 3 + [20, 600]):
        for site in rng.sample(range(600), num_sites):
            lines_by_site[site].append(f"line {line_id}")
    rows = [
        (site, "\n".join(lines), None, f"site {site}")
        for site, lines in lines_by_site.items()
    ]
    docs = corpus(spark, rows)
    site_counts = sorted(
        find_boilerplate_lines(explode_lines(docs), 200, 7)["sites", "exact"].collect()
    )
    assert site_counts[:-1] == sorted([(count, True) for count in range(200, 210)] * 3)
    assert site_counts[-1] == (pytest.approx(600, rel=0.3), False)
    cleaned = remove_boilerplate(docs, min_sites=200, sketch_bits=7).select(
        *RESULT_COLUMNS
    )
    assert sort_rows(cleaned.collect()) == remove_boilerplate_reference(rows, 200)


def test_handles_edge_case_rows_long_texts_and_empty_tables(spark):
    rows = [(doc_id, text, None, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "menu\nfirst", None, "a"), (None, "second\nmenu", None, "b")]
    rows += [(1, "menu\nthird", None, None)] * 2 + [
        (1, "own\nmenu\n" * 100_000, None, "c")
    ]
    cleaned = remove_boilerplate(corpus(spark, rows), min_sites=2)
    assert sort_rows(
        cleaned.select(*RESULT_COLUMNS).collect()
    ) == remove_boilerplate_reference(rows, 2)
    assert cleaned.select("key", "lines", "`a.b`").distinct().collect() == [
        ("extra",) * 3
    ]
    assert remove_boilerplate(corpus(spark, [])).collect() == []
