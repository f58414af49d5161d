import json
import math
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from holdfast.errors import InputError
from holdfast.operators.retention import ACTIONS
from holdfast.plans import retention, stored_model
from holdfast.sources.keyed_table import KeyedTable, partition_by_hash, make_sum_merge
from holdfast.sources.schemas import PREDICTION_COLUMNS, PREDICTIONS_SCHEMA
from holdfast.sources.sinks import Output
from holdfast.sources.storage import Storage
from tests.comparing import to_sorted_rows
from tests.odd_tables import EdgeCaseTableGenerator, write_tables


def read_output_lines(directory: Path) -> list[str]:
    return [
        line
        for path in directory.glob("part-*")
        for line in path.read_text().splitlines()
    ]


def published(*rows):
    return [dict(zip(PREDICTION_COLUMNS, row), line_no=i) for i, row in enumerate(rows)]


@pytest.mark.parametrize("writer", ["csv", "json", "table"])
def test_failed_write_preserves_previous_output(spark, tmp_path, writer):
    previous_df = getattr(Output(str(tmp_path)), writer)("kpis", spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('storage is gone')) AS id"
    )
    with pytest.raises(PySparkException, match="is gone"):
        getattr(Output(str(tmp_path)), writer)("kpis", failing_df)
    assert to_sorted_rows(previous_df) == [(0,), (1,), (2,)]


def test_next_run_completes_interrupted_swap(spark, tmp_path, monkeypatch):
    def move_then_exit(storage, source, target, original_move=Storage.move):
        original_move(storage, source, target)
        raise SystemExit

    Output(str(tmp_path)).json("kpis", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Storage, "move", move_then_exit)
        Output(str(tmp_path)).json("kpis", spark.range(5, 6))
    assert not (tmp_path / "kpis").exists()

    failing_df = spark.range(1).selectExpr(
        "IF(id < 0, id, raise_error('storage is gone')) AS id"
    )
    with pytest.raises(PySparkException, match="is gone"):
        Output(str(tmp_path)).json("kpis", failing_df)
    assert to_sorted_rows(spark.read.json(str(tmp_path / "kpis"))) == [(5,)]


def test_overwrite_only_deletes_output_from_the_same_run(spark, tmp_path):
    Output(str(tmp_path)).json("kpis", spark.range(1, 2))
    second_run = Output(str(tmp_path))
    for batch in (2, 3, 4):
        second_run.json("kpis", spark.range(batch, batch + 1))
    (backup_dir,) = (tmp_path / "_holdfast" / "_replaced").iterdir()
    assert (read_output_lines(backup_dir), read_output_lines(tmp_path / "kpis")) == (
        ['{"id":1}'],
        ['{"id":4}'],
    )


def test_action_lists_contain_flagged_customers(spark, odd_dir, tmp_path):
    plan = retention.retention_action_plan(spark, odd_dir, str(tmp_path)).toPandas()
    for action in ACTIONS:
        action_list = pd.read_parquet(tmp_path / "lists" / f"action={action}")
        assert sorted(action_list.customer_id) == sorted(plan.customer_id[plan[action]])


def test_stored_model_rejects_input_with_missing_feature_column(spark, tmp_path):
    generator = EdgeCaseTableGenerator()
    nodes = [
        n | {"feature_name": n["feature_name"] and "shoe_size"}
        for n in generator.model()
    ]
    input_dir = write_tables(
        tmp_path, model_nodes=nodes, scoring_customers=generator.scoring(3)
    )
    with pytest.raises(InputError, match="lacks the columns shoe_size"):
        stored_model.stored_model_scores(spark, input_dir)


@pytest.fixture
def totals(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint",
        make_sum_merge("id"),
        partition_by_hash("id"),
    )


def make_unit_counts(spark, num_keys):
    return spark.range(num_keys).selectExpr("id", "1L AS n")


def test_keyed_table_ignores_replays_across_compactions(spark, totals):
    assert to_sorted_rows(totals.read()) == []
    for version in (1, 1, 2, 3, 3, 4):
        totals.upsert(make_unit_counts(spark, version), version)
    with pytest.raises(InputError, match="is past version 2"):
        totals.upsert(make_unit_counts(spark, 2), 2)
    assert to_sorted_rows(totals.read()) == [(0, 4), (1, 3), (2, 2), (3, 1)]
    assert to_sorted_rows(totals.read(version=2)) == [(0, 2), (1, 1)]
    assert to_sorted_rows(totals.read(keys=spark.range(2, 9))) == [(2, 2), (3, 1)]


def test_keyed_table_stays_readable_after_failed_upsert(spark, totals):
    totals.upsert(make_unit_counts(spark, 2))
    failing_df = make_unit_counts(spark, 3).withColumn(
        "n", F.when(F.col("id") < 2, 1).otherwise(F.raise_error("x"))
    )
    with pytest.raises(PySparkException):
        totals.upsert(failing_df)
    assert to_sorted_rows(totals.read()) == [(0, 1), (1, 1)]
    totals.upsert(make_unit_counts(spark, 3))
    assert to_sorted_rows(totals.read()) == [(0, 2), (1, 2), (2, 1)]


def test_small_upserts_touch_one_partition_without_rewriting_base_files(
    spark, totals, tmp_path
):
    totals.upsert(make_unit_counts(spark, 4_000))
    base_files = set(tmp_path.glob("data/*/*/*.parquet"))
    for _ in range(12):
        totals.upsert(make_unit_counts(spark, 1))
    new_files = set(tmp_path.glob("data/*/*/*.parquet")) - base_files
    assert len({path.parent.name for path in base_files}) == 8
    assert sum(len(pd.read_parquet(path)) for path in new_files) == 12

    result_df = totals.read(keys=spark.range(1))
    assert to_sorted_rows(result_df) == [(0, 13)]
    scanned_dirs = [Path(name).parent.name for name in result_df.inputFiles()]
    assert len(scanned_dirs) <= 4 and set(scanned_dirs) == {
        path.parent.name for path in new_files
    } == {scanned_dirs[0]}
    totals.upsert(make_unit_counts(spark, 4_000))
    assert len(totals.read().inputFiles()) == 8
