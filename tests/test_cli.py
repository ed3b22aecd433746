"""End-to-end CLI tests, from argument parsing to stored results."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from tallyfit.cli import main
from tallyfit.plans.catalog import discover_jobs
from tallyfit.sources.store import Store
from tests import made_up


@pytest.fixture
def csv_path(tmp_path) -> str:
    """Write a CSV of 500 synthetic events without IDs, including 100 outliers."""
    header = "ACTOR1,ACTOR2,ADMIN1,ADMIN2,COUNTRY,EVENT_DATE,EVENT_TYPE,LOCATION,YEAR,FATALITIES\n"
    records = (
        f"p{i % 7},x{i % 5},r,d,{'AB'[i % 2]},day {i},Riots,a{i % 11},2001,{i % 50}\n"
        for i in range(500)
    )
    (tmp_path / "events.csv").write_text(header + "".join(records))
    return str(tmp_path / "events.csv")


def test_import_creates_job_input_tables(spark, csv_path, tmp_path):
    data_dir = str(tmp_path / "tables")
    main(["import", csv_path, data_dir])

    assert discover_jobs()["table_shape"](spark, data_dir).collect() == [(360, 10)]
    assert (
        discover_jobs()["select_columns"](spark, data_dir)
        .select("row_id")
        .distinct()
        .count()
        == 500
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(["import", csv_path, data_dir])


def test_analyze_writes_full_report_for_csv_without_ids(
    spark, csv_path, tmp_path, capsys
):
    main(["analyze", csv_path, str(tmp_path / "report")])

    assert "model_reg_actor2" in capsys.readouterr().out
    store = Store(spark, str(tmp_path / "report"))

    def sum_counts(table: str, *group_cols: str) -> dict:
        return {
            row[:-1]: row[-1]
            for row in store.read(table).groupBy(*group_cols).sum("n").collect()
        }

    assert sum_counts("country_ranking") == {(): 360}
    assert sum_counts("fatality_histograms", "series") == {
        ("before",): 500,
        ("after",): 400,
    }
    assert sum_counts("effect_histograms", "family") == {
        ("plain",): 2,
        ("regularized",): 2,
    }
    assert sum_counts("mean_histograms", "key_name", "bins") == {
        ("location", 10): 11,
        ("location", 30): 11,
        ("actor1", 30): 7,
        ("actor2", 30): 5,
    }
    assert store.read("tuning_curve").filter("rmse > 0").count() == 81


@pytest.mark.parametrize(
    ("n_records", "suffix"), [(1000, ""), (100_000, ""), (1000, ".gz")]
)
def test_preserves_record_count_across_sizes_and_compression(
    spark, tmp_path, n_records, suffix
):
    content = made_up.make_csv_with_stray_quote(n_records).encode()
    path = tmp_path / f"e.csv{suffix}"
    path.write_bytes(gzip.compress(content) if suffix else content)
    main(["import", str(path), str(tmp_path / "tables")])
    main(["analyze", str(path), str(tmp_path / "report")])

    assert (
        discover_jobs()["select_columns"](spark, str(tmp_path / "tables")).count()
        == n_records
    )
    bins = Store(spark, str(tmp_path / "report")).read("fatality_histograms").collect()
    assert sum(row.n for row in bins if row.series == "before") == n_records


def test_import_keeps_extra_columns_and_logs_invalid_integers(spark, tmp_path, caplog):
    (tmp_path / "e.csv").write_text(
        "FATALITIES,YEAR,ROW_ID,DESK\n3.7,2001,r1,north\nNA,2002,r2,\n"
    )
    main(
        [
            "import",
            str(tmp_path / "e.csv"),
            str(tmp_path),
            "--keep-others",
            "--single-line",
        ]
    )

    events_df = spark.read.parquet(str(tmp_path / "conflict_events.parquet")).orderBy(
        "row_id"
    )
    rows = events_df.select("fatalities", "year", "given_row_id", "desk").collect()
    assert rows == [(None, 2001, "r1", "north"), (None, 2002, "r2", None)]
    assert "'fatalities': 1" in caplog.text and "'year': 0" in caplog.text


def test_run_saves_result_and_quarantines_full_rows(spark, scenario_dir, tmp_path):
    output_args = [
        "--output-dir",
        str(tmp_path / "kept"),
        "--save",
        str(tmp_path / "result"),
    ]
    main(["run", "rejected_events", scenario_dir("odd_tables"), *output_args])

    quarantine_df = Store(spark, str(tmp_path / "kept")).read("quarantine")
    assert {"notes", "latitude", "reason"} <= set(quarantine_df.columns)
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == quarantine_df.count()
        > 0
    )


def test_run_rejects_unsupported_directory_option():
    with pytest.raises(SystemExit, match="takes no --model-dir"):
        main(["run", "model_frame", "tables", "--model-dir", "model"])


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


def test_compare_scores_keys_of_arbitrary_table(spark, scenario_dir, capsys):
    table_path = f"{scenario_dir('odd_tables')}/pending_events.parquet"
    main(
        [
            "compare",
            table_path,
            "--target",
            "year",
            "--keys",
            "admin1",
            "--id-column",
            "pending_id",
        ]
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert "|1|mu|" in output and "|2|admin1|" in output
