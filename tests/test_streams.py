"""Tests that streaming results match batch results regardless of micro-batching or failures."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyfit.plans import serving, streams, streams_sql
from tallyfit.sources.folders import Folder
from tallyfit.sources.store import Store
from tallyfit.streaming.deliveries import ingest_csv_folder
from tests import made_up
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def model_dir(spark, scenario_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    serving.fit_and_save_model(spark, scenario_dir("odd_tables"), path)
    return path


def run_with_batch_failure(job, monkeypatch, after_publishing: bool) -> None:
    """Fail a micro-batch after its data is written but before Spark commits it."""
    original_publish = Folder.publish_text

    def failing_publish(*args) -> None:
        if after_publishing:
            original_publish(*args)
        raise ConnectionError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_text", failing_publish)
        job()


@pytest.mark.parametrize(
    ("name", "table", "needs_model"),
    [
        ("stream_csv_ingest", "event_files", False),
        ("stream_clean_reports", "event_feed", False),
        ("stream_country_effects", "event_feed", False),
        ("stream_score_reports", "event_feed", True),
        ("stream_weekly_rmse", "event_feed", True),
    ],
)
def test_records_are_processed_exactly_once_across_restarts(
    spark, scenario_dir, model_dir, tmp_path, monkeypatch, name, table, needs_model
):
    options = {"model_dir": model_dir} if needs_model else {}
    job = partial(
        getattr(streams, name), spark, str(tmp_path), str(tmp_path / "out"), **options
    )
    rows = made_up.odd_tables()[table]

    def write_input_file(part: int) -> None:
        made_up.write_table(
            table, rows[part::3], tmp_path / f"{table}.parquet/{part}.parquet"
        )

    write_input_file(0)
    run_with_batch_failure(job, monkeypatch, after_publishing=True)
    write_input_file(1)
    run_with_batch_failure(job, monkeypatch, after_publishing=False)
    write_input_file(2)
    job()

    _, expected = run_sql(
        getattr(streams_sql, f"{name.upper()}_SQL"), scenario_dir("odd_tables")
    )
    assert_same_rows(job().collect(), expected)


def test_resume_fails_when_checkpoint_is_missing(spark, scenario_dir, tmp_path):
    Store(spark, str(tmp_path)).save({}, last_batch=3)
    with pytest.raises(FileNotFoundError, match="start over"):
        streams.stream_clean_reports(spark, scenario_dir("odd_tables"), str(tmp_path))


def test_ingests_new_csv_files_from_landing_directory(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = ingest_csv_folder(spark, str(landing_dir))
    assert stream.catch_up(str(tmp_path / "out")).read("frame").isEmpty()

    header = "ACTOR1,ACTOR2,ADMIN1,ADMIN2,COUNTRY,EVENT_DATE,EVENT_TYPE,LOCATION,YEAR,FATALITIES\n"
    records = "".join(
        f"p,x,r,d,A,today,Riots,a1,2001,{fatalities}\n"
        for fatalities in (3, 4, 40, "NA")
    )
    (landing_dir / "first [1].csv").write_text(header + records)
    (landing_dir / "second.csv").write_text(header)
    store = stream.catch_up(str(tmp_path / "out"))

    assert sorted(row.fatalities for row in store.read("frame").collect()) == [3, 4]
    file_stats = store.read("accounts").drop("file_path").collect()
    assert_same_rows(file_stats, [(4, 1, 1, 2, 7), (0, 0, 0, 0, 0)])
