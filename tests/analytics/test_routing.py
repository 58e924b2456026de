from __future__ import annotations

from random import Random

import pytest

from claimloom.analytics import routing
from claimloom.config import DEFAULT_KINDS
from claimloom.sources.reports import inspect_reports
from tests.support.compare import assert_rows_equal
from tests.support.landing import make_single_run_archive


@pytest.mark.parametrize("max_rare_uses", [0, 5, 1000])
def test_route_by_header_matches_brute_force_jaccard_search(
    spark, monkeypatch, max_rare_uses
):
    monkeypatch.setattr(routing, "MAX_RARE_USES", max_rare_uses)
    rng = Random(7)

    def generate_header() -> set[str]:
        rare_columns = (f"rare {rng.randrange(150)}" for _ in range(rng.randint(1, 3)))
        return {*rng.sample("abcdefg", rng.randint(0, 5)), *rare_columns}

    unrouted = [generate_header() for _ in range(100)] + [{"alone"}]
    routed = [(kind, generate_header()) for kind in DEFAULT_KINDS for _ in range(30)]
    expected = []
    for file_id, columns in enumerate(unrouted):
        similarities = [
            len(columns & candidate) / len(columns | candidate)
            for _, candidate in routed
        ]
        best_score = max(similarities)
        expected.append(
            (
                file_id,
                (
                    routed[similarities.index(best_score)][0].name
                    if best_score >= 0.5
                    else None
                ),
                best_score,
            )
        )

    file_specs = [("Unknown", columns) for columns in unrouted] + [
        (kind.title_marker, candidate) for kind, candidate in routed
    ]
    reports = inspect_reports(
        make_single_run_archive(
            spark, [f"{title}\n{','.join(header)}" for title, header in file_specs]
        )
    )
    assert_rows_equal(
        routing.route_by_header(reports).select(
            "file_id", "suggested_kind", "similarity"
        ),
        expected,
    )
