"""Tests for split rule auditing, level break adjustment and legacy day type recovery."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyway import Network
from tallyway.jobs.continuity import audit_split_rules, homogenise_monthly_series
from tallyway.jobs.database import build_traffic_database
from tallyway.models.level_breaks import (
    BREAK_PENALTY,
    MIN_SEGMENT_LENGTH,
    RIDGE_PENALTY,
)
from tallyway.models.saturdays import recover_legacy_day_types
from tallyway.plans import estimates
from tests.support import (
    MONTHLY_COUNTS_SCHEMA,
    assert_same_rows,
    run_reference_sql,
    monthly_record,
    read_as_external_client,
    to_pandas,
    write_inputs,
)


def test_rejects_invalid_split_rules_and_builds_database_from_accepted_rules(
    spark, tmp_path
):
    # site_id -> ADT in May 2004 and May 2005; 0 means no data.
    adt_by_site = {
        "a": (100, 100),
        "b": (100, 120),
        "old": (100, 60),
        "new": (0, 30),
        "newer": (0, 20),
    }
    adt_by_site |= {"whole": (100, 110), "unrelated": (0, 50), "older": (10, 10)}
    records = [
        monthly_record(0, site, 2004 + i, 5, 0, adt)
        for site in adt_by_site
        for i, adt in enumerate(adt_by_site[site])
    ]
    expected_audit = [
        ("old", "new", 2005, 0.6, 1.1, 1.1, 2005, "confirmed"),
        ("old", "newer", 2005, 0.6, 1.1, 1.1, 2005, "confirmed"),
        ("whole", "unrelated", 2005, 1.1, 1.7, 1.1, 2005, "doubtful"),
        ("whole", "nobody", 2009, None, None, None, None, "untested"),
        ("whole", "older", 2005, 1.1, 1.7, 1.1, 2004, "wrong_start"),
        ("old", "old", 2005, 0.6, 1.1, 1.1, 2004, "self"),
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        monthly_records=records,
        site_splits=[row[:3] for row in expected_audit] * 2,
    )
    assert_same_rows(audit_split_rules(spark, input_dir, str(tmp_path)), expected_audit)
    assert_same_rows(
        read_as_external_client(tmp_path / "rejected_splits.parquet", "verdict"),
        [("self",), ("wrong_start",)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/site_splits.parquet"),
        [row[:3] for row in expected_audit[:4]],
    )

    build_traffic_database(spark, input_dir, f"{tmp_path}/db", splits_dir=str(tmp_path))
    assert_same_rows(
        spark.sql("SELECT adt FROM monthly_comparison WHERE site_id = 'whole'"),
        [(110 + 50,)],
    )
    with pytest.raises(ValueError, match="folder of its own"):
        audit_split_rules(spark, input_dir, input_dir)


def test_removes_injected_level_breaks_and_preserves_real_growth(spark, tmp_path):
    months = np.arange(72)
    baseline = 10_000 * (1 + 0.3 * np.sin(months * np.pi / 6)) * 1.003**months
    scale_by_site = {f"steady {i}": 1 for i in range(60)} | {
        "growing": 1.02**months,
        "halved": np.where(months < 30, 1, 0.5),
        "for a while": np.where((months >= 30) & (months < 40), 1.5, 1),
    }
    records = [
        monthly_record(0, site, 2006 + month // 12, month % 12 + 1, 0, adt)
        for site, scale in scale_by_site.items()
        for month, adt in enumerate((baseline * scale).tolist())
    ]
    records += [
        monthly_record(0, "too short", 2006 + month // 12, month % 12 + 1, 0, 100)
        for month in range(23)
    ]
    input_dir = write_inputs(tmp_path / "in", monthly_records=records)
    series_pdf = to_pandas(
        homogenise_monthly_series(spark, input_dir, str(tmp_path))
    ).sort_values(["year", "month"])

    detected_breaks = read_as_external_client(
        tmp_path / "level_breaks.parquet", "site_id", "year", "month", "factor"
    )
    expected_breaks = [
        ("halved", 2008, 7, 0.5),
        ("for a while", 2008, 7, 1.5),
        ("for a while", 2009, 5, 1 / 1.5),
    ]
    assert_same_rows(detected_breaks, expected_breaks, tolerance=0.02)
    assert set(series_pdf.site_id) == set(scale_by_site)
    assert series_pdf.query(
        "site_id == 'halved'"
    ).adjusted_adt.to_numpy() == pytest.approx(baseline / 2, rel=0.02)
    assert series_pdf.query("site_id == 'growing'").eval("adjusted_adt == adt").all()


def reference_ols_fit(site_pdf, breaks: list[int]) -> tuple[float, np.ndarray]:
    """Fit the given breaks by least squares and return the penalised cost and each row's segment level."""
    segment_dummies = np.eye(len(breaks) + 1)[
        np.searchsorted(breaks, np.arange(len(site_pdf)), side="right")
    ]
    design = np.column_stack(
        [
            np.eye(12)[site_pdf.month - 1],
            site_pdf.year + site_pdf.month / 12,
            segment_dummies,
        ]
    )
    design = np.vstack([design, np.sqrt(RIDGE_PENALTY) * np.eye(13, design.shape[1])])
    target = np.append(np.log(site_pdf.adt / site_pdf.traffic_index), np.zeros(13))
    coefficients = np.linalg.lstsq(design, target)[0]
    return (
        np.sum((target - design @ coefficients) ** 2) + BREAK_PENALTY * len(breaks),
        segment_dummies @ coefficients[13:],
    )


def test_detected_breaks_are_locally_optimal(spark, sample_dir):
    index_pdf = to_pandas(estimates.fit_network_index(spark, sample_dir)).query(
        "day_type == 'workday'"
    )
    series_pdf = (
        to_pandas(homogenise_monthly_series(spark, sample_dir))
        .merge(index_pdf)
        .sort_values(["year", "month"])
    )
    valid_pdf = (
        run_reference_sql("monthly_counts", sample_dir)
        .query("adt > 0")
        .merge(index_pdf)
    )
    assert (
        len(series_pdf)
        == (valid_pdf.groupby("site_id").adt.transform("size") >= 24).sum()
    )

    sites_by_break_count = (
        series_pdf.groupby("site_id").segment.max().sort_values().index
    )
    for _, site_pdf in series_pdf[
        series_pdf.site_id.isin([*sites_by_break_count[:3], *sites_by_break_count[-7:]])
    ].groupby("site_id"):
        breaks = (np.flatnonzero(np.diff(site_pdf.segment)) + 1).tolist()
        cost, levels = reference_ols_fit(site_pdf, breaks)
        assert site_pdf.adjusted_adt.to_numpy() == pytest.approx(
            site_pdf.adt * np.exp(levels[-1] - levels), rel=1e-8
        )
        leave_one_out = [
            [idx for idx in breaks if idx != removed] for removed in breaks
        ]
        candidates = leave_one_out + [
            sorted([*base_breaks, idx])
            for base_breaks in (breaks, *leave_one_out)
            for idx in range(len(site_pdf))
        ]
        feasible = [
            candidate
            for candidate in (breaks, *candidates)
            if min(np.diff([0, *candidate, len(site_pdf)])) >= MIN_SEGMENT_LENGTH
        ]
        assert (
            feasible[0] == breaks
            and min(reference_ols_fit(site_pdf, candidate)[0] for candidate in feasible)
            > cost - 1e-6
        )


def test_weighted_mean_of_recovered_day_types_equals_legacy_workday_adt(
    spark, input_dir
):
    day_counts_pdf = run_reference_sql("day_counts_wide", input_dir).query(
        "mon_fri > 0 and sat > 0"
    )
    workdays_pdf = run_reference_sql("monthly_counts", input_dir).query(
        "day_type == 'workday' and year <= 2010 and adt > 0"
    )
    recovered_pdf = to_pandas(
        estimates.recover_legacy_day_types(spark, input_dir)
    ).merge(day_counts_pdf)
    assert (
        len(recovered_pdf)
        == len(workdays_pdf.merge(day_counts_pdf))
        == len(recovered_pdf.merge(workdays_pdf).query("adt == workday_adt"))
    )
    weighted_mean = recovered_pdf.eval(
        "(mon_fri_adt * mon_fri + sat_adt * sat) / (mon_fri + sat)"
    )
    assert (
        np.allclose(weighted_mean, recovered_pdf.workday_adt, rtol=1e-12)
        and recovered_pdf.eval("mon_fri_adt > 0 and sat_adt > 0").all()
    )
    assert recovered_pdf.published_sat.isna().equals(recovered_pdf.kind == "estimated")
    assert (
        recovered_pdf.query("kind == 'published'")
        .eval("sat_adt == published_sat")
        .all()
    )


def test_estimates_holdout_saturdays_accurately_without_leakage(spark, sample_dir):
    network = Network(spark, sample_dir)
    recovered_df = recover_legacy_day_types(
        network.monthly_values, network.day_counts, 2010
    )
    holdout_pdf = to_pandas(recovered_df.where("kind = 'holdout'"))
    errors = [
        (holdout_pdf[estimate_col] - holdout_pdf.published_sat).abs().sum()
        for estimate_col in ("sat_adt", "workday_adt")
    ]
    assert len(holdout_pdf) >= 300 and errors[0] <= 0.2 * errors[1]

    is_holdout = (
        "day_type = 'sat' AND year <= 2010 AND (year + length(site_id)) % 4 = 0"
    )
    perturbed_df = network.monthly_values.withColumn(
        "adt", F.expr(f"if({is_holdout}, 1, adt)")
    )
    rerun_df = recover_legacy_day_types(perturbed_df, network.day_counts, 2010)
    assert_same_rows(
        rerun_df.drop("kind", "published_sat"),
        recovered_df.drop("kind", "published_sat"),
        tolerance=0,
    )


def test_falls_back_to_sundays_for_site_without_saturday_data(spark, austria):
    rows = [
        (2012, 3, "commuters", day_type, adt)
        for day_type, adt in (("mon_fri", 400), ("sat", 200), ("sun_holiday", 100))
    ]
    rows += [
        (2012, 3, "leisure", day_type, adt)
        for day_type, adt in (("mon_fri", 100), ("sat", 200), ("sun_holiday", 400))
    ]
    rows += [
        (2005, 3, "closed", "mon_fri", 100),
        (2005, 3, "closed", "sun_holiday", 900),
    ]
    recovered_df = recover_legacy_day_types(
        spark.createDataFrame(rows, MONTHLY_COUNTS_SCHEMA), austria.day_counts, 2010
    )
    assert_same_rows(
        recovered_df.selectExpr("kind", "sat_adt / mon_fri_adt"), [("estimated", 3.0)]
    )
