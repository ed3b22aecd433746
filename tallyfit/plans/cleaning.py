"""Jobs that run individual cleaning steps or the full pipeline, and report on dropped data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.events import (
    COORDINATE_COLUMNS,
    EFFECT_KEYS,
    MODEL_COLUMNS,
    OUTLIER_LIMIT,
    TARGET,
    cleaned_event_type,
    rejection_reason,
)
from tallyfit.functions import parsing, text
from tallyfit.functions.parsing import (
    SIGNED_COORDINATE_PATTERN,
    UNSIGNED_COORDINATE_PATTERN,
    parse_coordinate,
)
from tallyfit.operators import cleaning
from tallyfit.operators.profiling import find_spelling_variants
from tallyfit.plans.inputs import load_events, load_frame
from tallyfit.sources.store import Store
from tallyfit.sources.tables import read_table


def null_unless_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinate strings, set to null unless they consist only of digits and dots."""
    coordinate_cols = (
        text.null_unless_match(F.col(name), UNSIGNED_COORDINATE_PATTERN).alias(name)
        for name in COORDINATE_COLUMNS
    )
    return load_events(spark, data_dir).select("row_id", *coordinate_cols)


def parse_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse coordinates as doubles from any decimal notation, including signs and exponents."""
    parsed_cols = (
        parsing.parse_double(F.col(name)).alias(name) for name in COORDINATE_COLUMNS
    )
    return load_events(spark, data_dir).select("row_id", *parsed_cols)


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's coordinates with both the unsigned and the signed pattern."""
    return load_events(spark, data_dir).select("row_id", *_parse_coordinate_columns())


def coordinate_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per country by coordinate parsing outcome.

    Coordinates are either valid, rejected only because of a minus sign, or missing or invalid.
    """
    is_valid_unsigned = "latitude IS NOT NULL AND longitude IS NOT NULL"
    is_valid_signed = "signed_latitude IS NOT NULL AND signed_longitude IS NOT NULL"
    count_exprs = (
        "count(*) AS n",
        f"count_if({is_valid_unsigned}) AS kept",
        f"count_if({is_valid_signed} AND NOT ({is_valid_unsigned})) AS lost_to_sign",
        f"count_if(NOT ({is_valid_signed})) AS unusable",
    )
    coordinates_df = load_events(spark, data_dir).select(
        "country", *_parse_coordinate_columns()
    )
    return coordinates_df.groupBy("country").agg(*map(F.expr, count_exprs))


def trim_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces, tabs and line breaks from ``event_type``."""
    trimmed_col = text.strip_whitespace("event_type").alias("event_type")
    return load_events(spark, data_dir).select("row_id", trimmed_col)


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim ``event_type``, standardize its case, and flag modified rows as ``changed``."""
    return (
        load_events(spark, data_dir)
        .withColumn("cleaned", cleaned_event_type())
        .selectExpr("row_id", "cleaned", "NOT (cleaned <=> event_type) AS changed")
        .withColumnRenamed("cleaned", "event_type")
    )


def normalize_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the five key columns using the manually maintained ``label_rules`` table."""
    keys_df = load_events(spark, data_dir).selectExpr("row_id", *EFFECT_KEYS)
    return cleaning.apply_replacement_rules(
        keys_df, read_table(spark, data_dir, "label_rules"), EFFECT_KEYS
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new ``label_rules`` for normalized labels that differ only in case or whitespace."""
    return find_spelling_variants(normalize_by_rules(spark, data_dir), EFFECT_KEYS)


def date_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose date is malformed, not a valid calendar date, or outside their ``year``.

    The first two kinds are still modelled, but are excluded from jobs that order events by date.
    """
    raw_date = F.col("event_date")
    parsed_date = parsing.parse_day(raw_date)
    problem = (
        F.when(
            text.null_unless_match(raw_date, parsing.DAY_MONTH_YEAR_PATTERN).isNull(),
            "malformed",
        )
        .when(parsed_date.isNull(), "no_such_day")
        .when(F.year(parsed_date) != F.col("year"), "other_year")
    )
    return (
        load_events(spark, data_dir)
        .select("row_id", "event_date", "year", problem.alias("problem"))
        .filter("event_date IS NOT NULL AND problem IS NOT NULL")
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``row_id`` and the ten model columns from all events, without cleaning."""
    return load_events(spark, data_dir).selectExpr("row_id", *MODEL_COLUMNS)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop events with a null in any of the ten model columns, without filtering outliers."""
    return cleaning.drop_incomplete(select_columns(spark, data_dir), MODEL_COLUMNS)


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a non-null fatality count below 40, including incomplete events."""
    return cleaning.drop_outliers(
        select_columns(spark, data_dir), TARGET, OUTLIER_LIMIT
    )


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling dataset: complete, non-outlier events with a cleaned event type."""
    return load_frame(spark, data_dir)


def rejected_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected events to a quarantine table and return their rejection reasons."""
    reason_cols = {
        "reason": rejection_reason(),
        "missing_columns": cleaning.null_column_names(MODEL_COLUMNS),
    }
    rejected_df = (
        load_events(spark, data_dir)
        .withColumns(reason_cols)
        .filter("reason IS NOT NULL")
    )
    store = Store(spark, output_dir)
    store.save({"quarantine": rejected_df})
    return store.read("quarantine").selectExpr("row_id", *reason_cols, TARGET)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and deaths per event type after each cleaning step to show selection bias."""
    step_filters = {
        "raw": "true",
        "complete": "NOT (reason <=> 'incomplete')",
        "kept": "reason IS NULL",
    }
    agg_exprs = [
        *(
            f"count_if({condition}) AS n_{step}"
            for step, condition in step_filters.items()
        ),
        *(
            f"coalesce(sum({TARGET}) FILTER (WHERE {condition}), 0) AS deaths_{step}"
            for step, condition in step_filters.items()
        ),
    ]
    return (
        load_events(spark, data_dir)
        .withColumns({"event_type": cleaned_event_type(), "reason": rejection_reason()})
        .groupBy("event_type")
        .agg(*map(F.expr, agg_exprs))
    )


def _parse_coordinate_columns() -> list[Column]:
    patterns = {"": UNSIGNED_COORDINATE_PATTERN, "signed_": SIGNED_COORDINATE_PATTERN}
    return [
        parse_coordinate(F.col(name), pattern).alias(prefix + name)
        for prefix, pattern in patterns.items()
        for name in COORDINATE_COLUMNS
    ]
