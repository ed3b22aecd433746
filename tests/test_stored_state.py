"""Tests that stateful jobs give the same results regardless of failures, reruns or batching."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyfit import analysis
from tallyfit.events import MODEL_COLUMNS, LOCATION_AND_ACTOR_KEYS, TARGET
from tallyfit.history import EventHistory
from tallyfit.models.running import IncrementalEffects
from tallyfit.operators.results import append_scores, log_run
from tallyfit.operators.revisions import checkpoint_and_match_stored
from tallyfit.plans import comparisons_sql, serving, serving_sql
from tallyfit.plans.inputs import load_events, load_frame, load_model_records
from tallyfit.sources import store as stores
from tallyfit.sources import workspace
from tallyfit.sources.folders import Folder
from tallyfit.sources.store import Store
from tallyfit.sources.tables import read_table, create_small_df
from tallyfit.sources.workspace import RollingSpool, release_spool, shared_folder, spool
from tests import made_up
from tests.support import assert_same_rows, run_sql


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_transaction_preserves_committed_state(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.save({"numbers": spark.range(3)}, author="first")
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.replace("numbers", spark.range(9))
        txn.notes["author"] = 1 / 0

    reopened = Store(spark, str(tmp_path))
    assert (ids(reopened.read("numbers")), reopened.notes) == (
        [0, 1, 2],
        {"author": "first"},
    )
    assert len(reopened.unused_folders()) == 1


def test_save_replaces_table_without_deleting_files(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("left here by the folder's owner")
    store = Store(spark, str(tmp_path))
    store.save({"numbers": spark.range(3)})
    files_before = set(tmp_path.rglob("*"))
    store.save({"numbers": spark.range(5, 7)})
    assert ids(store.read("numbers")) == [5, 6]
    assert files_before <= set(tmp_path.rglob("*"))


def test_appends_enforce_schema_and_can_be_compacted(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for start in (0, 2):
        with store.change() as txn:
            txn.append("numbers", spark.range(start, start + 2))
    with pytest.raises(ValueError, match="cannot append"), store.change() as txn:
        txn.append("numbers", spark.range(1).toDF("other"))

    store.compact("numbers")

    assert (ids(store.read("numbers")), len(store.unused_folders())) == (
        [0, 1, 2, 3],
        2,
    )


def test_rejects_write_from_stale_snapshot(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    first_writer.save({}, author="first")
    with pytest.raises(FileExistsError):
        stale_writer.save({}, author="second")


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_analysis_resumes_after_early_stops_and_crash(
    spark, scenario_dir, tmp_path, monkeypatch
):
    data_dir = scenario_dir("odd_tables")

    def run_analysis(
        read_records=lambda: pytest.fail("the files were read again"), **options
    ) -> Store:
        store = Store(spark, str(tmp_path))
        analysis.run_resumable(store, read_records, **options)
        return store

    def failing_publish(*_):
        raise ConnectionError

    run_analysis(lambda: load_model_records(spark, data_dir), stop_after="split")
    run_analysis(stop_after="plain_models")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "publish_text", failing_publish)
        run_analysis()
    run_analysis()
    files_before = set(Path(tmp_path).rglob("*"))
    scores_df = analysis.read_leaderboard(run_analysis())

    assert set(Path(tmp_path).rglob("*")) == files_before
    _, expected = run_sql(comparisons_sql.MODEL_LEADERBOARD_SQL, data_dir)
    assert_same_rows(
        scores_df.collect(), [(*row, 2 if row[0] <= 6 else 3) for row in expected]
    )


def test_merge_handles_partial_out_of_order_and_replayed_batches(
    spark, scenario_dir, tmp_path
):
    data_dir = scenario_dir("odd_tables")
    feed_df = read_table(spark, data_dir, "event_feed")
    store = Store(spark, str(tmp_path))
    history = EventHistory(store)
    history.start(load_events(spark, data_dir))

    history.merge(feed_df.filter("report_id % 2 = 0"))
    history.compact()
    history.merge(feed_df.filter("reported_at >= TIMESTAMP '2022-01-12'"))
    history.merge(feed_df)
    n_revisions = store.read("revisions").count()
    version = store.version
    history.merge(feed_df)

    assert (store.read("revisions").count(), store.version) == (n_revisions, version)
    _, expected = run_sql(serving_sql.UPSERT_EVENT_REVISIONS_SQL, data_dir)
    assert_same_rows(history.read().collect(), expected)


def test_incremental_effects_match_full_refit(spark, scenario_dir, tmp_path):
    data_dir = scenario_dir("odd_tables")
    model_df = load_frame(spark, data_dir)
    for year_filter in ("<= 2019", "= 2020", "= 2021", "= 2021", "= 2020"):
        effects = IncrementalEffects(
            Store(spark, str(tmp_path)), LOCATION_AND_ACTOR_KEYS, TARGET
        )
        effects.add(model_df.filter(f"year {year_filter}"), sources=[year_filter])
    with pytest.raises(ValueError, match="added before"):
        effects.add(model_df, sources=["= 2021", "new"])

    _, expected = run_sql(serving_sql.REFRESH_EFFECT_TABLES_SQL, data_dir)
    assert_same_rows(effects.effects(analysis.PENALTY).collect(), expected)


def test_refresh_counts_all_new_rows_without_rereading_old_files(spark, tmp_path):
    tables = made_up.odd_tables()
    complete_rows = [
        r for r in tables["conflict_events"] if None not in map(r.get, MODEL_COLUMNS)
    ]
    latest_rows = [
        row for row in complete_rows if row[TARGET] < 40 and row["year"] == 2021
    ]
    earlier_rows = [
        row for row in complete_rows if row[TARGET] < 40 and row["year"] < 2021
    ]
    batches = {
        "a mistyped future year": [*earlier_rows[1:], earlier_rows[0] | {"year": 2201}],
        "half a year": latest_rows[::2],
        "its other half": latest_rows[1::2],
        "a late row": earlier_rows[:1],
    }
    written_rows = []
    for name, batch in batches.items():
        path = tmp_path / "in" / "conflict_events.parquet" / f"{name}.parquet"
        made_up.write_table("conflict_events", batch, path)
        written_rows += batch
        snapshot_dir = made_up.write_tables(
            tables | {"conflict_events": written_rows}, tmp_path / name
        )
        _, expected = run_sql(serving_sql.REFRESH_EFFECT_TABLES_SQL, snapshot_dir)
        for _ in range(2):
            effects_df = serving.refresh_effect_tables(
                spark, f"{tmp_path}/in", f"{tmp_path}/out"
            )
            rows = effects_df.collect()
            assert_same_rows(
                *([(*row[:3], row[4]) for row in result] for result in (rows, expected))
            )
            assert sum(row.n_new for row in rows) == 4 * (
                len(batch) if batch != written_rows else 1
            )
            # Corrupt the file, preserving its size and mtime, so that any reread fails.
            original_stat = path.stat()
            path.write_bytes(bytes(original_stat.st_size))
            os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_refresh_fully_recomputes_when_history_is_rewritten(
    spark, scenario_dir, tmp_path
):
    initial_rows = made_up.odd_tables()["conflict_events"][::2]
    made_up.write_table(
        "conflict_events", initial_rows, tmp_path / "conflict_events.parquet"
    )
    serving.refresh_effect_tables(spark, str(tmp_path), f"{tmp_path}/out")
    effects_df = serving.refresh_effect_tables(
        spark, scenario_dir("odd_tables"), f"{tmp_path}/out"
    )
    _, expected = run_sql(
        serving_sql.REFRESH_EFFECT_TABLES_SQL, scenario_dir("odd_tables")
    )
    assert_same_rows(effects_df.collect(), expected)


def test_rows_scanned_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    scanned_row_counts = []
    for n_stored in (400_000, 4_000_000):
        store = Store(spark, f"{tmp_path}/{n_stored}")
        with store.change() as txn:
            txn.append(
                "seen", spark.range(n_stored).repartition(4, "id"), sorted_by="id"
            )
        batch_df = spark.range(n_stored - 500, n_stored + 500).union(
            spark.range(7, 300_000, 200_000)
        )
        _, matched_df = checkpoint_and_match_stored(batch_df, store.read("seen"), "id")
        assert len(matched_df.collect()) == 502
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
    assert max(scanned_row_counts) <= 60_000


def test_auto_compaction_limits_parts_without_rewriting_initial_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_PARTS", 3)
    store = Store(spark, str(tmp_path))
    for start, end in [(0, 100), *((n, n + 1) for n in range(100, 108))]:
        with store.change() as txn:
            appended_df = txn.append("numbers", spark.range(start, end), sorted_by="id")
        if start == 0:
            initial_files = set(appended_df.inputFiles())
        files = store.read("numbers").inputFiles()
        assert (
            initial_files <= set(files)
            and len({Path(file).parent for file in files}) <= 3
        )
    assert ids(store.read("numbers")) == list(range(108))


def test_appends_match_columns_by_name(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for schema in ("a INT, b INT", "b INT, a INT"):
        with store.change() as txn:
            txn.append("pairs", create_small_df(spark, [(1, 2)], schema))
    assert_same_rows(store.read("pairs").collect(), [(1, 2), (2, 1)])


def test_append_scores_matches_columns_by_name_and_keeps_duplicates(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    append_scores(
        store, create_small_df(spark, [("mean", 5.0)], "method STRING, rmse DOUBLE")
    )
    rows = [(5.0, None, "mean"), (4.5, 16, "shrunk")]
    results_df = append_scores(
        store, create_small_df(spark, rows, "rmse DOUBLE, lam INT, method STRING")
    )
    assert_same_rows(
        results_df.collect(), [("mean", 5.0, None)] * 2 + [("shrunk", 4.5, 16)]
    )


def test_log_run_continues_numbering_and_preserves_existing_files(spark, tmp_path):
    def log_rows(rows, schema):
        return log_run(
            Store(spark, str(tmp_path)), create_small_df(spark, rows, schema), "step"
        )

    first_df = log_rows(
        [(9, "b", None), (3, "a", 5.0)], "step INT, method STRING, rmse DOUBLE"
    )
    with pytest.raises(ValueError, match="cannot append"):
        log_rows([(1, "high")], "step INT, rmse STRING")
    second_df = log_rows([(16.0, "a", 1)], "lam DOUBLE, METHOD STRING, step INT")
    expected = [
        (1, 1, "a", 5.0, None),
        (2, 1, "b", None, None),
        (3, 2, "a", None, 16.0),
    ]
    assert_same_rows(second_df.collect(), expected)
    assert set(first_df.inputFiles()) < set(second_df.inputFiles())


def test_only_superseded_spools_are_released(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    rolling_spool = RollingSpool()
    first_df = rolling_spool.spool(source_df).rows
    second_df = rolling_spool.spool(first_df.filter("id > 0")).rows
    release_spool(source_df, second_df.filter("true"))
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in first_df.inputFiles()
    )
    assert (ids(source_df), ids(second_df)) == ([0, 1, 2], [1, 2])


def test_metrics_fall_back_to_stored_rows_on_timeout(spark, monkeypatch):
    monkeypatch.setattr(workspace, "METRICS_PATIENCE_SECONDS", 0)
    assert spool(spark.range(5), total="sum(id)").metrics == {"total": 10}
