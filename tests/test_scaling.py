"""Scalability tests covering physical plan shape, skewed keys and long lineage chains."""

import re
from datetime import date

import numpy as np
import pytest

from tallyway.definitions import sql_definition
from tallyway.jobs.ingest import parse_pages
from tallyway.operators import pages
from tallyway.operators.lineage import resolve_split_lineage
from tallyway.operators.revisions import count_revision_history
from tallyway.plans import daily, growth, monthly, quality
from tallyway.session import CHECKPOINT_DIR_KEY, get_shared_storage_root
from tallyway.sources.tables import read_input
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    daily_record,
    write_inputs,
)


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast joins and AQE disabled, so it plans as it would for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    return re.findall(
        r"- Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


@pytest.mark.parametrize("query", [daily.daily_counts, monthly.monthly_values])
def test_old_versions_are_dropped_before_single_shuffle(
    large, hostile_dir, plan_of, query
):
    plan = plan_of(query(large, hostile_dir))
    assert len(extract_shuffle_keys(plan)) == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_scans_push_down_filters_and_prune_columns(large, hostile_dir, plan_of):
    assert "EqualTo(site_id,zirbelkai)" in plan_of(
        daily.weather_table(large, hostile_dir)
    )
    assert "EqualTo(month,10)" in plan_of(growth.month_snapshot(large, hostile_dir))
    assert "EqualTo(site_id,quay)" in plan_of(
        growth.site_growth(large, hostile_dir, site="quay")
    )
    assert "temp_max" not in plan_of(daily.daily_counts(large, hostile_dir))
    assert "body" not in plan_of(quality.key_violations(large, hostile_dir))


def test_annual_comparison_uses_one_scan_and_two_large_shuffles(
    large, hostile_dir, plan_of
):
    plan = plan_of(monthly.annual_comparison(large, hostile_dir))
    assert plan.count("monthly_records.parquet") == 1
    value_keys = ["site_id", "site_id, year, month, day_type"]
    donor_keys = ["site_id", "site_id, _groupingexpression", "donor_id, salt"]
    link_keys = ["donor_id", "donor_id, salt", "donor_id, salt", "site_id, donor_id"]
    # The remaining shuffles involve only calendar data.
    assert [
        keys for keys in extract_shuffle_keys(plan) if "_id" in keys
    ] == value_keys + donor_keys + link_keys


def test_each_json_layer_of_response_is_parsed_once(large, hostile_dir, plan_of):
    for page_type, n_layers in ((pages.DAILY_PAGES, 4), (pages.MONTHLY_PAGES, 3)):
        plan = plan_of(
            page_type.extract(
                page_type.screen(read_input(large, hostile_dir, page_type.responses))
            )
        )
        assert (
            plan.count("from_json(") == n_layers
            and "Exchange" not in plan
            and "Python" not in plan
        )


def test_parse_pages_keeps_only_rejected_bodies_and_does_not_shuffle(
    large, hostile_dir, plan_of
):
    parsed_df = parse_pages(
        read_input(large, hostile_dir, "raw_daily"), pages.DAILY_PAGES
    )
    assert "Exchange" not in plan_of(parsed_df)
    assert parsed_df.filter("reason IS NULL").select("body").distinct().collect() == [
        (None,)
    ]


@pytest.mark.parametrize(
    "query",
    [
        daily.holiday_effect,
        daily.expand_short_counts,
        monthly.shift_site_months,
        growth.trend_as_of,
        growth.growth_ranking,
        quality.detect_shifted_series,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    large, hostile_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        plan_of(query(large, hostile_dir)),
    )


def test_revision_history_is_complete_for_hot_key(large, tmp_path):
    rng = np.random.default_rng(6)
    day = date(2012, 1, 1)
    # Runs of equal totals, ranging from a single fetch to runs that span several slices of the hot key.
    totals = np.repeat(
        rng.integers(3, size=120),
        rng.choice([1, 2, 5, 900], 120, p=[0.5, 0.3, 0.17, 0.03]),
    )
    records = [
        daily_record(n, "hot", day, total or None, hours=n // 700)
        for n, total in enumerate(totals.tolist())
    ]
    records += records[:1] * 500 + [
        daily_record(-n, "quiet", day, n // 2) for n in range(1, 6)
    ]
    input_dir = write_inputs(tmp_path, daily_records=records)
    history_df = count_revision_history(read_input(large, input_dir, "daily_records"))
    assert_matches_sql(history_df, sql_definition("count_revision_history"), input_dir)


def test_revision_history_matches_sql_when_every_site_is_sliced(large, hostile_dir):
    history_df = count_revision_history(read_input(large, hostile_dir, "daily_records"))
    assert_matches_sql(
        history_df, sql_definition("count_revision_history"), hostile_dir
    )


def test_lineage_resolves_long_chain_ending_in_cycle(table):
    chain = [(str(n), str(n + 1), 2000) for n in range(70)] + [
        ("70", "68", 2000),
        ("3", "3", 2000),
    ]
    forward_paths = [
        (str(a), str(b), b - a, a >= 68) for a in range(71) for b in range(a + 1, 71)
    ]
    cycle_paths = [("70", "68", 1, True), ("70", "69", 2, True), ("69", "68", 2, True)]
    assert_same_rows(
        resolve_split_lineage(table("site_splits", chain)), forward_paths + cycle_paths
    )


def test_shared_storage_root_uses_checkpoint_dir_and_requires_it_on_cluster(
    spark, monkeypatch
):
    def get_unset_conf(self, key, default=None):
        assert key == CHECKPOINT_DIR_KEY

    assert get_shared_storage_root(spark) == spark.conf.get(
        CHECKPOINT_DIR_KEY, get_shared_storage_root(spark)
    )
    monkeypatch.setattr(type(spark.conf), "get", get_unset_conf)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_storage_root(spark)
