"""Jobs that create and validate train/test splits of the model frame."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.analysis import SEED, TEST_SHARE
from tallyfit.events import EFFECT_KEYS, TARGET
from tallyfit.operators import splitting, strata
from tallyfit.plans.inputs import load_frame, load_split


def quantile_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strata bounded by the distinct fatality quartiles, with their event counts."""
    return strata.quantile_strata(load_frame(spark, data_dir), TARGET)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample exactly 10% of each stratum, rounded up."""
    df = load_frame(spark, data_dir).selectExpr("row_id", TARGET)
    split_df = splitting.stratified_split(
        df, TARGET, "row_id", TEST_SHARE, {"drawn": SEED}
    )
    return split_df.filter("drawn").selectExpr("row_id", "stratum", TARGET)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model frame with ``is_test`` set for the events listed in ``holdout_rows``."""
    return load_split(spark, data_dir)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the train and test distributions of fatalities, country, event type and year."""
    keys = [TARGET, "country", "event_type", "year"]
    return splitting.train_test_shares(load_split(spark, data_dir), keys)


def unseen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key values that occur only in the test set, for which no effect can be learned."""
    counts = splitting.train_test_counts(load_split(spark, data_dir), EFFECT_KEYS)
    return counts.filter("n_train = 0").drop("n_train")
