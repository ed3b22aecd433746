"""Tests for column expressions and row-level cleaning. All malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyfit.events import cleaned_event_type
from tallyfit.functions import parsing
from tallyfit.functions.metrics import rmse
from tallyfit.functions.sql_text import literal
from tallyfit.operators import cleaning
from tallyfit.operators.profiling import distinct_counts, filter_by_min_rows
from tallyfit.sources.tables import create_small_df


def results(spark, expression, texts):
    df = create_small_df(spark, [(text,) for text in texts], "event_type STRING")
    return dict(df.select("event_type", expression).collect())


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            parsing.parse_integer,
            {"+3": 3, "007": 7, "-2147483648": -(2**31)},
            ["3.0", "1e2", "1,200", "2147483648", "3\n", " 3", "+", "٣"],
        ),
        (
            parsing.parse_double,
            {"-1.5": -1.5, "1e2": 100.0, " .5\n": 0.5},
            ["1.2.3", ".", "5d", "NaN", "1,5"],
        ),
        (
            parsing.parse_coordinate,
            {"9.5": 9.5, "5.": 5.0, ".5": 0.5, "400": 400.0},
            ["-1.28", "+1", "1.2.3", ".", "1e2", "7\n", "7°"],
        ),
        (
            parsing.parse_day,
            {"29/02/2020": date(2020, 2, 29), "10/10/1582": date(1582, 10, 10)},
            [
                "29/02/2021",
                "1/2/2020",
                "01/02/20",
                "2020-02-01",
                "01/02/2020\n",
                "01/01/0000",
            ],
        ),
    ],
)
def test_invalid_text_parses_to_null(spark, parse, good, bad):
    expected = good | dict.fromkeys([*bad, "", None])
    assert results(spark, parse(F.col("event_type")), expected) == expected


def test_event_type_cleaning_is_idempotent(spark):
    expected = {
        "\t Remote violence\r\n": "Remote Violence",
        "Strategic developments": "Strategic Developments",
        "remote violence": "remote violence",
        "\N{NO-BREAK SPACE}Riots": "\N{NO-BREAK SPACE}Riots",
        " ": "",
        None: None,
    }
    expected |= {cleaned: cleaned for cleaned in expected.values()}
    assert results(spark, cleaned_event_type(), expected) == expected


def test_replacement_rules_apply_in_order_across_passes(spark):
    n_rules = 2 * cleaning.RULES_PER_PASS + 5
    rules_df = create_small_df(
        spark,
        [(i, "name", f"<{i}>", f"<{i + 1}>") for i in reversed(range(n_rules))],
        "rule_no LONG, column_name STRING, find_text STRING, replace_text STRING",
    )
    df = create_small_df(spark, [(1, " <0><0> "), (2, None)], "id INT, name STRING")
    cleaned_df = cleaning.apply_replacement_rules(df, rules_df, ["name"])
    assert dict(cleaned_df.collect()) == {1: f"<{n_rules}>" * 2, 2: None}


def test_rmse_is_null_if_any_prediction_is_null(spark):
    df = create_small_df(
        spark,
        [("whole", 0, 1.0), ("whole", 0, 7.0), ("gap", 0, 1.0), ("gap", 0, None)],
        "kind STRING, actual INT, pred DOUBLE",
    )
    scores_df = df.groupBy("kind").agg(rmse("actual", "pred"))
    assert dict(scores_df.collect()) == {"whole": 5.0, "gap": None}


def test_null_counts_as_one_distinct_value(spark):
    df = create_small_df(
        spark, [("a", "a"), ("a", None), ("", None)], "full STRING, gappy STRING"
    )
    assert dict(distinct_counts(df, df.columns).collect()) == {"full": 2, "gappy": 2}


def test_min_rows_filter_counts_summary_rows_not_events(spark):
    summary_df = create_small_df(
        spark, [("battle", 3), ("riot", 1)], "event_type STRING, n INT"
    )
    assert sorted(filter_by_min_rows(summary_df, [2, 3]).collect()) == [
        (2, "battle", 3),
        (2, "riot", 1),
    ]


def test_literals_round_trip_through_sql(spark):
    values = [
        None,
        True,
        -(2**63),
        1e-300,
        -float("inf"),
        "it's \\n ${spark.master}\n",
        [1, 2],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
