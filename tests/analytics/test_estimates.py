"""Test sketch-based estimates against exact results, on groups large enough to force approximation."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from random import Random

from claimloom.analytics.billing import (
    approx_charge_quantiles,
    approx_distinct_patients,
)
from claimloom.analytics.quality import approx_frequent_values
from claimloom.sources.reports import inspect_reports
from tests.support import model
from tests.support.landing import (
    JAN_1,
    JAN_2,
    claims_file,
    make_single_run_archive,
    table,
)


def test_distinct_patient_estimates_are_within_five_percent(spark):
    rng = Random(3)
    days = [None, JAN_1, JAN_2, JAN_1.replace(month=2)]
    rows = [
        (rng.choice([None, 1, 1, 1]), rng.randrange(40_000), rng.choice(days))
        for _ in range(100_000)
    ]
    rows += [(2, 5, JAN_1), (2, 5, days[3]), (2, None, JAN_1), (3, 5, None)] * 2
    exact_patients = defaultdict(set)
    for payer, patient, day in rows:
        if patient is not None and day is not None:
            exact_patients[payer, day.replace(day=1)].add(patient)
            exact_patients[payer, None].add(patient)

    claims_df = table(
        spark, rows, "payer_id bigint, patient_id bigint, claim_created_date date"
    )
    estimates = {
        (payer, month): estimate
        for payer, month, estimate in approx_distinct_patients(claims_df).collect()
    }
    assert estimates.keys() == exact_patients.keys()
    assert all(
        abs(estimates[key] - len(patients)) <= 0.05 * len(patients)
        for key, patients in exact_patients.items()
    )


def test_charge_quantiles_are_observed_values_within_one_percent_rank_error(spark):
    rng = Random(4)
    charges = {
        None: [Decimal(rng.randrange(-500, 10**6)) / 100 for _ in range(60_000)],
        1: [Decimal("9999999999999999.99")],
        2: [Decimal(0)] * 95 + [Decimal(i) for i in range(5)],
    }
    claims = list(
        enumerate(
            (payer, charge) for payer in charges for charge in [*charges[payer], None]
        )
    )
    rows = [(claim_id, *claim) for claim_id, claim in claims + claims[:1] * 30_000] + [
        (-1, 3, None)
    ]
    result_df = approx_charge_quantiles(
        table(
            spark, rows, "claim_id bigint, payer_id bigint, total_charge decimal(18,2)"
        )
    )

    estimates = {payer: stats for payer, *stats in result_df.collect()}
    assert estimates.keys() == charges.keys()
    for payer, (n_claims, *quantiles) in estimates.items():
        sorted_charges = sorted(charges[payer])
        tolerance = n_claims / 100 + 1
        assert n_claims == len(sorted_charges) and quantiles == sorted(quantiles)
        for probability, charge in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_charges, charge) + 1
            max_rank = bisect_right(sorted_charges, charge)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * n_claims
                <= max_rank + tolerance
            )


def test_finds_all_frequent_values_and_excludes_rare_values(spark):
    rng = Random(5)

    def generate_note() -> str:
        return rng.choices(
            ["hot", " ", "NA", "rare", f"unique {rng.random()}"], [30, 2.2, 5, 0.7, 62]
        )[0]

    contents = [
        claims_file("id,note,unused", *(f"{i},{generate_note()}" for i in range(4000)))
        for _ in range(6)
    ]
    exact_counts = Counter(
        row[1]
        for text in contents
        for row in model.parse(text).cleaned
        if row[1] is not None
    )
    result_rows = approx_frequent_values(
        inspect_reports(make_single_run_archive(spark, contents))
    ).collect()
    assert {(row.column_name, row.cell_value) for row in result_rows} == {
        ("note", "hot"),
        ("note", ""),
    }
    for row in result_rows:
        assert (
            row.n_values == exact_counts.total()
            and abs(row.approx_count - exact_counts[row.cell_value])
            <= row.n_values / 100
        )
