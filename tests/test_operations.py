"""Test job execution: the CLI, shared storage, query plans and skew handling."""

from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast import cli, workspace
from holdfast.errors import InputError
from holdfast.operators import joins, ranges
from holdfast.plans import preparation, retention, thresholds
from tests.odd_tables import write_tables


def test_cli_forwards_cost_and_output_dir_options(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = ["--output-dir", str(tmp_path), "--needless-offer-cost", "9"]
    assert (
        cli.main(
            ["best_threshold", odd_dir, *options, "--save-to", f"{tmp_path}/result"]
        )
        == 0
    )
    assert "production" in set(pd.read_parquet(tmp_path / "result").model_name)
    assert set(pd.read_parquet(tmp_path / "thresholds").fp_cost) == {9}


def test_every_job_reports_missing_input_in_one_line(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    two_path_jobs = (
        "train_and_publish",
        "raw_files_to_predictions",
        "score_with_saved_model",
    )
    for name in cli.discover_jobs():
        paths = [str(tmp_path / "nowhere")] * (2 if name in two_path_jobs else 1)
        assert cli.main([name, *paths]) == 1
        assert "holdfast: There is no input at" in capsys.readouterr().err


def test_cluster_never_falls_back_to_local_storage():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="Set spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert workspace.resolve_output_dir(session, None, "job").startswith(
        "hdfs:///shared/holdfast/job-"
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, capsys):
    plan = get_query_plan(retention.rule_balance_decline(spark, odd_dir), capsys)
    assert "GreaterThan(balance_decline_percentage,15.0)" in plan
    columns = "customer_id:bigint,avg_monthly_balance:double,balance_decline_percentage:double"
    assert f"ReadSchema: struct<{columns}>" in plan


def test_cost_sensitivity_uses_single_scan_without_joins(spark, odd_dir, capsys):
    plan = get_query_plan(thresholds.cost_sensitivity(spark, odd_dir), capsys)
    assert plan.count("ReadSchema") == 1
    assert "Join" not in plan and "Python" not in plan


def test_only_features_with_unseen_categories_are_rescanned(spark, tmp_path, capsys):
    labelled_row = {"customer_id": 1, "gender": "f", "card_tier": "gold"}
    scoring_rows = [labelled_row, labelled_row | {"card_tier": "new"}]
    data_dir = write_tables(
        tmp_path, labelled_customers=[labelled_row], scoring_customers=scoring_rows
    )
    plan = get_query_plan(preparation.unseen_categories(spark, data_dir), capsys)
    assert "card_tier:string" in plan and "gender:string" not in plan
    assert "SortMergeJoin" not in plan


def test_range_boundaries_are_truncated_for_long_strings(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 20)
    df = spark.range(400).selectExpr("repeat(md5(string(id)), 200) AS text")
    boundaries = df.select(ranges.Cuts.balancing(df, "text").array).first()[0]
    assert len(boundaries) > 10 and set(map(len, boundaries)) == {ranges.CUT_CHARACTERS}


def test_detects_any_number_of_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    df = spark.range(90_000).selectExpr("IF(id < 60000, id % 3000, id) AS key")
    flagged_df = joins.HotKeys.of(df, "key").mark(df, "key", "is_hot")
    assert flagged_df.where("is_hot = (key < 3000)").count() == 90_000


def test_ranges_are_balanced_for_tightly_clustered_values(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 1_000)
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0.5D, 0.5D + id * 1e-15) AS value"
    )
    range_id = ranges.Cuts.balancing(df, "value").below("value")
    assert (
        df.distinct().groupBy(range_id).count().agg(F.max("count")).first()[0] < 3_000
    )


def test_running_totals_are_exact_with_max_range_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 1)
    monkeypatch.setattr(ranges, "DRAWS_PER_CUT", 1)
    df = spark.range(100_000).selectExpr("id % 2 AS side", "id")
    assert ranges.Cuts.balancing(df, "id").size == ranges.MAX_CUTS
    cumulative_df = ranges.running_counts(df, ["side"], "id", {"n": F.count("*")})
    assert (
        cumulative_df.where("n_so_far = id div 2 + 1 AND n_total = 50000").count()
        == 100_000
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 120_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key"
    )
    lookup_df = (
        spark.range(-1, 100_000).selectExpr("id AS key", "id AS found").hint("merge")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = joins.salted_lookup(df, lookup_df, "key").withColumn(
            "task", F.spark_partition_id()
        )
        result_pdf = joined_df.toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert (len(result_pdf), result_pdf.found.count()) == (120_000, 110_000)
    assert result_pdf.task[result_pdf.key == -1].value_counts().max() <= 60_000 * 3 / 8
