"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyfit.events import clean_records, model_frame
from tallyfit.models.overlaps import Overlaps
from tallyfit.operators import lookup
from tallyfit.plans.catalog import discover_jobs
from tallyfit.plans.inputs import load_model_records
from tests.support import get_physical_plan, get_sample_dir


def get_job_plan(spark, name: str, mode: str = "simple") -> str:
    return get_physical_plan(
        discover_jobs()[name](spark, get_sample_dir("sf0.001")), mode
    )


def test_model_frame_pushes_down_filters_and_prunes_columns(spark):
    plan = get_job_plan(spark, "model_frame", "formatted")
    pushed_filters, read_schema = (
        re.search(f"{field}: (.*)", plan)[1]
        for field in ("PushedFilters", "ReadSchema")
    )
    assert (
        "LessThan(fatalities,40)" in pushed_filters
        and "IsNotNull(event_type)" in pushed_filters
    )
    assert "notes" not in read_schema and "latitude" not in read_schema


@pytest.mark.parametrize("name", ["clean_coordinates", "normalize_by_rules"])
def test_parsing_and_cleaning_avoid_shuffles_and_python_udfs(spark, name):
    plan = get_job_plan(spark, name)
    assert "Exchange" not in plan and "Python" not in plan


def test_filters_do_not_duplicate_csv_parsing(spark, configure):
    configure("spark.sql.debug.maxToStringFields", "1000")
    records_df = load_model_records(spark, get_sample_dir("sf0.001"))
    model_df = model_frame(clean_records(records_df), ["id"])
    unfiltered_plan, filtered_plan = (
        get_physical_plan(df) for df in (records_df, model_df)
    )
    assert filtered_plan.count("regexp_extract_all") == unfiltered_plan.count(
        "regexp_extract_all"
    )


@pytest.mark.parametrize("name", ["group_mean", "unseen_keys", "column_profile"])
def test_multiple_keys_are_aggregated_in_one_scan(spark, name):
    assert (
        len(
            re.findall(
                r"Location: .*conflict_events", get_job_plan(spark, name, "formatted")
            )
        )
        == 1
    )


def test_support_counts_require_no_extra_joins(spark):
    assert get_job_plan(spark, "rmse_by_support").count("Join") == 5


@pytest.mark.parametrize("name", ["model_leaderboard", "rmse"])
def test_only_test_rows_are_materialized_twice(spark, monkeypatch, name):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    discover_jobs()[name](spark, get_sample_dir("sf0.001"))
    assert sum(row_counts[1:]) < 0.11 * row_counts[0]


def test_sketches_are_merged_in_groups_before_final_aggregation(spark):
    exchanges = re.findall(
        r"Exchange (\w+)", get_job_plan(spark, "approx_frequent_keys")
    )
    assert len(exchanges) == 2 and exchanges[-1] == "hashpartitioning"


@pytest.mark.usefixtures("as_if_large")
def test_iterative_fits_shuffle_only_effects(spark, monkeypatch):
    key_exprs = ("IF(id % 2 = 0, 0, id) AS a", "id % 1500 AS b")
    split = spark.range(3000).selectExpr(*key_exprs, "id % 5 AS y", "false AS is_test")
    overlaps = Overlaps.count(split, ["a", "b"], "y")
    monkeypatch.setattr(
        lookup, "commonest_values", lambda *_: pytest.fail("scanned for hot keys")
    )
    counts_by_id = overlaps.by_id(
        overlaps.values.select("id", "n"), overlaps.places, n_numbers=1
    )

    pairs_df = overlaps.with_partners(counts_by_id, "place = 1 AND partner_place = 0")

    plan = get_physical_plan(pairs_df)
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["_key_0"]
        and "511" in plan
    )
    assert dict(pairs_df.groupBy("n").sum("shared").collect()) == {1500: 1500, 1: 1500}
