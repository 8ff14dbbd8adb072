"""Tests that faults and site splits injected into synthetic series are detected without false positives."""

from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tallyway import Network
from tallyway.models.split_proposals import _nearest_pair_sums, propose_site_splits
from tallyway.plans import estimates
from tests.support import (
    assert_same_rows,
    daily_record,
    consecutive_dates,
    monthly_record,
    to_pandas,
    write_inputs,
)

DAYS = consecutive_dates("2011-01-01", 1000)


def generate_counts_with_anomalies() -> dict[str, np.ndarray]:
    """Generate daily counts per site and direction. On day 500 a simulated strike triples traffic network-wide."""
    rng = np.random.default_rng(5)
    day_index = np.arange(len(DAYS))
    is_weekend = np.array([day.weekday() >= 5 for day in DAYS])

    def generate_baseline(level: float = 400) -> np.ndarray:
        seasonality = rng.uniform(-0.8, 0.8) * is_weekend - rng.uniform(
            0.2, 0.6
        ) * np.cos(day_index * 2 * np.pi / 365.25)
        mean = (
            level
            * np.exp(seasonality + rng.normal(0, 0.08, len(day_index)))
            * np.where(day_index == 500, 3, 1)
        )
        return rng.poisson(mean[:, None], (len(day_index), 2)).astype(float)

    anomalous_sites = (
        "stuck dead weak repaired spike dropout drift shift one-way frozen".split()
    )
    counts = {
        site: generate_baseline()
        for site in [*anomalous_sites, *(f"healthy {i}" for i in range(40))]
    } | {"quiet": generate_baseline(1.5)}
    counts["stuck"][100:110] = counts["stuck"][100]
    counts["dead"][200:220, 0] = 0
    counts["weak"][600:, 1] *= 0.2
    counts["repaired"][300:450, 1] *= 0.1
    counts["spike"][300:302] *= 8
    counts["dropout"][310] *= 0.1
    counts["drift"][550:] *= np.exp(np.linspace(0, -1, 450))[:, None]
    counts["shift"][400:] *= 0.55
    counts["one-way"][:, 1] = 0
    counts["frozen"][:] = 70
    counts |= {
        "relapsing": generate_baseline(),
        "shift, then weak": generate_baseline(),
    }
    for start in (100, 330, 560, 800):
        counts["relapsing"][start : start + 100, 1] *= 0.1
    counts["shift, then weak"][300:] *= 0.5
    counts["shift, then weak"][700:820, 0] *= 0.1
    return counts


def test_distinguishes_injected_faults_from_real_changes(spark, tmp_path):
    records = [
        daily_record(0, site, day, sum(directions), directions)
        for site, counts in generate_counts_with_anomalies().items()
        for day, directions in zip(DAYS, counts.astype(int).tolist())
    ]
    diagnoses = estimates.diagnose_counter_faults(
        spark, write_inputs(tmp_path, daily_records=records)
    ).collect()
    episodes = sorted(
        (
            row.site_id,
            row.diagnosis,
            row.is_fault,
            DAYS.index(row.first_date),
            DAYS.index(row.last_date),
        )
        for row in diagnoses
    )
    assert episodes == [
        ("dead", "half_dead", True, 200, 219),
        ("drift", "drift", True, pytest.approx(550, abs=25), 999),
        ("dropout", "dropout", True, 310, 310),
        ("frozen", "stuck", True, 0, 999),
        *(
            ("relapsing", "half_dead", True, start, start + 99)
            for start in (100, 330, 560, 800)
        ),
        ("repaired", "half_dead", True, 300, 449),
        ("shift", "level_shift", False, 400, 999),
        ("shift, then weak", "half_dead", True, 700, 819),
        ("shift, then weak", "level_shift", False, 300, 699),
        ("spike", "spike", True, 300, 301),
        ("stuck", "stuck", True, 100, 109),
        ("weak", "half_dead", True, 600, 999),
    ]
    assert {row.site_id: row.ratio for row in diagnoses}["shift"] == pytest.approx(
        0.55, abs=0.03
    )


def test_episodes_are_well_formed(spark, input_dir):
    episodes_pdf = to_pandas(estimates.diagnose_counter_faults(spark, input_dir))
    assert (
        len(episodes_pdf)
        and not episodes_pdf.duplicated(["site_id", "diagnosis", "first_date"]).any()
    )
    assert episodes_pdf.notna().all(axis=None) and (episodes_pdf.ratio > 0).all()
    assert (
        episodes_pdf.n_days
        <= (episodes_pdf.last_date - episodes_pdf.first_date).dt.days + 1
    ).all()


def test_proposes_only_splits_without_existing_rule(spark, tmp_path):
    # site_id -> (ADT before January 2008, ADT from January 2008 onwards)
    adt_by_site = {
        **{f"steady {i}": (300 + 50 * i, 300 + 50 * i) for i in range(10)},
        **{"split": (1000, 600), "its donor": (0, 410), "far too busy": (0, 5000)},
        **{"listed": (800, 400), "listed donor": (0, 400), "road closed": (90, 30)},
    }
    records = [
        monthly_record(
            0,
            site,
            year,
            month,
            0,
            adt_by_site[site][year >= 2008] * (1 + month / 10) * 1.05 ** (year - 2008),
        )
        for site in adt_by_site
        for year in range(2005, 2011)
        for month in range(1, 13)
    ]
    input_dir = write_inputs(
        tmp_path,
        monthly_records=records,
        site_splits=[("listed", "listed donor", 2008)],
    )
    closure_row, split_row = sorted(
        estimates.propose_site_splits(spark, input_dir).collect()
    )
    assert (
        closure_row[:4] == ("road closed", None, 2008, 1)
        and closure_row.n_candidates == 0
    )
    assert (
        split_row[:4] == ("split", "its donor", 2008, 1) and split_row.probability > 0.8
    )
    assert split_row.drop_factor == pytest.approx(0.6, abs=0.01)


def test_recovers_at_least_half_of_held_out_splits(spark, sample_dir, table):
    rules_pdf = to_pandas(
        Network(spark, sample_dir).input("site_splits")
    ).drop_duplicates()
    network_without_rules = Network(spark, sample_dir, site_splits=table("site_splits"))
    proposals_pdf = to_pandas(
        propose_site_splits(
            network_without_rules.comparison,
            network_without_rules.monthly_counts,
            network_without_rules.daily_counts,
            table("site_splits"),
        )
    )
    n_splits = rules_pdf.groupby(["site_id", "split_year"]).ngroups
    assert (
        proposals_pdf.merge(rules_pdf).groupby(["site_id", "split_year"]).ngroups
        >= n_splits / 2
    )


def test_imputes_gaps_outside_default_calendar_and_negative_totals(spark, tmp_path):
    indexed_days = enumerate(consecutive_dates("2015-11-01", 120))
    records = [
        daily_record(i, "a", day, -1 if i == 100 else 500)
        for i, day in indexed_days
        if i % 15 != 7
    ]
    imputed_df = estimates.complete_daily_counts(
        spark, write_inputs(tmp_path, daily_records=records)
    )
    assert sorted(imputed_df.groupBy("estimated", "total").count().collect()) == [
        (False, 500, 111),
        (True, 500, 9),
    ]


def test_detects_fault_outside_default_calendar_despite_outlier_year(spark, tmp_path):
    totals = np.random.default_rng(1).poisson(400, 90).tolist()
    totals[40:50] = [totals[40]] * 10
    records = [
        daily_record(0, "a", *date_and_total)
        for date_and_total in zip(consecutive_dates("2017-03-01", 90), totals)
    ]
    input_dir = write_inputs(
        tmp_path, daily_records=[*records, daily_record(0, "a", (1012, 3, 2), 400)]
    )
    faults_df = estimates.diagnose_counter_faults(spark, input_dir).select(
        "diagnosis", "first_date", "n_days"
    )
    assert_same_rows(faults_df, [("stuck", date(2017, 4, 10), 10)])


def test_keeps_outlier_year_without_imputing_its_gap(spark, tmp_path):
    days_by_site = {
        "stray": [(1012, 5, 1), (2012, 5, 1), (2012, 5, 4)],
        "long outage": [(2015, 12, 31), (2018, 1, 1)],
    }
    days_by_site["closed"] = [(2014, 12, 31), (2018, 1, 1)]
    records = [
        daily_record(0, site, day, 500)
        for site in days_by_site
        for day in days_by_site[site]
    ]
    imputed_df = estimates.complete_daily_counts(
        spark, write_inputs(tmp_path, daily_records=records), max_silent_years=2
    )
    assert imputed_df.where("NOT estimated").count() == len(records)
    assert_same_rows(
        imputed_df.where("estimated").groupBy("site_id").count(),
        [("stray", 2), ("long outage", 366 + 365)],
    )


def test_matches_each_drop_to_closest_volume_donor_or_donor_pair(spark, tmp_path):
    adt_by_site = {f"steady {i}": (500, 500) for i in range(5)} | {
        "shared": (2000, 1000),
        "x": (0, 500),
        "y": (0, 500),
    }
    for i in range(6):
        adt_by_site |= {
            f"old {i}": (100_000, 60_000 - 50 * i),
            f"new {5 - i}": (0, 40_000 + 50 * i),
        }
    months = [(year, month) for year in range(2006, 2010) for month in range(1, 13)]
    records = [
        monthly_record(
            0, site, *year_month, 0, adt_by_site[site][year_month[0] >= 2008]
        )
        for site in adt_by_site
        for year_month in months
    ]
    proposals_df = estimates.propose_site_splits(
        spark, write_inputs(tmp_path, monthly_records=records)
    )
    top_matches = sorted(row[:2] for row in proposals_df.where("rank = 1").collect())
    assert top_matches == [
        *((f"old {i}", f"new {5 - i}") for i in range(6)),
        ("shared", "x"),
        ("shared", "y"),
    ]


def get_donor_volumes_by_rank(spark, input_dir, volumes: list[int]) -> list[list[int]]:
    """Return the donor volumes ranked 1-3 for a site that drops from 2,000 to 1,000 as counters with `volumes` open."""
    adt_by_site = (
        {f"steady {i}": (500, 500) for i in range(5)}
        | {"old": (2000, 1000)}
        | {str(volume): (0, volume) for volume in volumes}
    )
    months = [(year, month) for year in range(2006, 2010) for month in range(1, 13)]
    records = [
        monthly_record(
            0, site, *year_month, 0, adt_by_site[site][year_month[0] >= 2008]
        )
        for site in adt_by_site
        for year_month in months
    ]
    proposals = estimates.propose_site_splits(
        spark, write_inputs(input_dir, monthly_records=records)
    ).collect()
    return [
        sorted(int(row.donor_id) for row in proposals if row.rank == rank)
        for rank in (1, 2, 3)
    ]


def test_finds_best_donor_pairs_among_many_candidates(spark, tmp_path):
    volumes = [420, 580, 471, 474, 478, 541, 546, 557, 611, 623, 637]
    best_pairs = sorted(
        map(sorted, combinations(volumes, 2)),
        key=lambda pair: abs(np.log(sum(pair) / 1000)),
    )[:3]
    assert (
        best_pairs[0] == [420, 580]
        and get_donor_volumes_by_rank(spark, tmp_path, volumes) == best_pairs
    )


def test_exact_pair_ranks_above_marginal_single_donor(spark, tmp_path):
    assert get_donor_volumes_by_rank(spark, tmp_path, [420, 580, 1400]) == [
        [420, 580],
        [1400],
        [],
    ]


def test_pair_search_matches_brute_force():
    rng = np.random.default_rng(3)
    for lost_volume in rng.uniform(100, 2500, 200):
        volumes = np.sort(rng.integers(1, 1000, rng.integers(2, 30))).astype(float)
        expected_errors = sorted(
            abs(np.log(sum(pair) / lost_volume)) for pair in combinations(volumes, 2)
        )[:3]
        actual_errors = abs(
            np.log(
                volumes[_nearest_pair_sums(volumes, lost_volume, 1.5, 3)].sum(axis=1)
                / lost_volume
            )
        )
        assert actual_errors[actual_errors < np.log(1.5)].tolist() == pytest.approx(
            [error for error in expected_errors if error < np.log(1.5)]
        )
