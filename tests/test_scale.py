"""Tests for properties that only matter at scale: skew handling, pruning and avoiding recomputation."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from firmwatch.operators import ranking, skew
from firmwatch.operators.skew import (
    ROWS_PER_SALT_CONF,
    find_hot_keys,
    lookup_join,
    filter_by_keys,
    salted_join,
)
from firmwatch.plans import build, ingest
from firmwatch.queries import quality, reporting
from firmwatch.queries.settings import create_book
from firmwatch.sources.buckets import NUM_BUCKETS_CONF_KEY
from tests.support import (
    PipelineEnv,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_reference_statement,
)


@pytest.fixture(scope="module")
def skewed(strained):
    """Return a skewed DataFrame (one third hot key, one third null keys) and a lookup DataFrame to join it to."""
    session = strained.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(ROWS_PER_SALT_CONF, "20")
    skewed_df = session.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    return skewed_df, session.range(3000).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    skewed_df, lookup_df = skewed
    assert collect_sorted_rows(
        salted_join(skewed_df, lookup_df, "key", "id", how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(skewed):
    joined_df = salted_join(*skewed, "key", "id", "left").selectExpr(
        "spark_partition_id() AS task", "value"
    )
    assert joined_df.toPandas().task.value_counts().max() < 1.5 * 6000 / 8


def test_lookup_join_broadcasts_only_when_measured_size_is_small(spark, strained):
    def get_join_strategy(session):
        left_df = session.range(100).selectExpr("id", "id % 5 AS key")
        plan = get_executed_plan(
            lookup_join(
                left_df,
                session.range(5).selectExpr("id AS key", "1 AS value"),
                "key",
                "id",
            )
        )
        return re.search(r"\w+Join", plan)[0]

    assert (get_join_strategy(spark), get_join_strategy(strained)) == (
        "BroadcastHashJoin",
        "SortMergeJoin",
    )


def test_positions_are_contiguous_across_partitions(strained, monkeypatch):
    df = strained.range(2000).selectExpr("id", "if(id % 3 = 0, 0, id % 7) AS score")
    order_by = [F.desc("score"), "id"]
    expected = list(
        enumerate(
            (
                row_id
                for row_id, _ in sorted(
                    collect_sorted_rows(df), key=lambda row: (-row[1], row[0])
                )
            ),
            1,
        )
    )
    ranked_df = ranking.with_position(df, order_by)
    assert ranked_df.rdd.getNumPartitions() == 8
    assert collect_sorted_rows(ranked_df, "position", "id") == expected
    assert (
        collect_sorted_rows(ranking.rank_top_n(df, order_by, 50), "position", "id")
        == expected[:50]
    )
    monkeypatch.setattr(ranking, "MAX_SINGLE_TASK_HEAD", 10)
    assert (
        collect_sorted_rows(ranking.rank_top_n(df, order_by, 50), "position", "id")
        == expected[:50]
    )
    assert (
        collect_sorted_rows(ranking.with_position(df.where("id < 0"), order_by)) == []
    )


def test_scoring_plan_avoids_python_udfs_and_prunes_columns(spark, data_root):
    plan = get_executed_plan(
        create_book(spark, str(data_root / "sf0.001"))["fact_risk_flag"]
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    scans = [
        re.sub(r"#\d+L?", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    assert "company_number,profile" in scans
    assert not any("filing_history" in scan for scan in scans)


def test_single_flag_query_scans_only_required_sources(spark, data_root):
    assert (
        get_executed_plan(quality.cohort_bias(spark, str(data_root / "sf0.001"))).count(
            "FileScan"
        )
        == 2
    )


def test_shared_addresses_applies_window_group_limit_before_shuffle(spark, data_root):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(
            reporting.shared_addresses(spark, str(data_root / "sf0.001"))
        ),
    )


def test_bucketed_tables_are_scored_without_shuffle(strained, data_root, tmp_path):
    writer_session = strained.newSession()
    writer_session.conf.set(NUM_BUCKETS_CONF_KEY, "4")
    site = PipelineEnv(writer_session, tmp_path / "with space")
    site.land_copy(data_root / "sf0.001", "model_calls")
    site.land("model_calls", [])
    build.build_silver(site.book())
    site.book().rebuild("company_network_flag", "extracted_flags")

    fact_df = PipelineEnv(strained, site.root).book()["fact_risk_flag"]
    plan = get_executed_plan(fact_df)
    assert plan.count("Bucketed: true") == 4
    assert "Exchange" not in plan
    assert_same_rows(fact_df, run_reference_statement(site.landing, "risk_fact_build"))


def test_filter_by_keys_returns_same_rows_for_every_size_based_strategy(
    spark, strained, monkeypatch
):
    def get_join_strategy_and_rows(session):
        df = session.range(100).selectExpr("id", "id % 10 AS key")
        filtered_df = filter_by_keys(df, session.range(2).toDF("key"), spread_by="id")
        return re.findall(r"\w+Join", get_executed_plan(filtered_df))[
            :1
        ], collect_sorted_rows(filtered_df)

    expected = [(row_id, row_id % 10) for row_id in range(100) if row_id % 10 < 2]
    assert (
        get_join_strategy_and_rows(spark),
        get_join_strategy_and_rows(strained),
    ) == (([], expected), (["SortMergeJoin"], expected))
    monkeypatch.setattr(skew, "LISTED_KEYS", 1)
    assert get_join_strategy_and_rows(spark) == (["BroadcastHashJoin"], expected)


def test_salts_every_hot_key_when_there_are_over_1000(strained):
    skewed_df = strained.range(1500 * 90).selectExpr("id", "id % 1500 AS key")
    assert collect_sorted_rows(find_hot_keys(skewed_df, "key")) == [
        (key, 30) for key in range(1500)
    ]
    joined_df = salted_join(skewed_df, strained.range(1500).toDF("key"), "key", "id")
    partitions_by_key = (
        joined_df.selectExpr("key", "spark_partition_id() AS task")
        .toPandas()
        .groupby("key")
        .task
    )
    assert (
        len(partitions_by_key) == 1500
        and partitions_by_key.size().min() == 90
        and partitions_by_key.nunique().min() > 1
    )


def test_watchlist_parses_only_required_fields_once_and_limits_checkpoints(
    spark, data_root
):
    dataframe_cls = type(spark.range(0))
    checkpointed_plans = []

    def checkpoint_spy(df, original_checkpoint=dataframe_cls.checkpoint):
        checkpointed_plans.append(df._jdf.queryExecution().optimizedPlan().toJSON())
        return original_checkpoint(df)

    with mock.patch.object(dataframe_cls, "checkpoint", checkpoint_spy):
        reporting.watchlist(spark, str(data_root / "sf0.001")).collect()
    assert len(checkpointed_plans) == 3
    assert sum("appointed_before" in plan for plan in checkpointed_plans) == 1
    assert not re.search(
        "nationality|person_number|has_charges|last_accounts|items_per_page",
        "".join(checkpointed_plans),
    )


def test_scoring_does_not_read_pdf_bytes_after_pdfs_are_stored(site, data_root):
    site.land_copy(data_root / "sf0.001")
    ingest.store_accounts_pdfs(site.book())
    assert "pdf_bytes" not in get_executed_plan(site.book()["fact_risk_flag"])
