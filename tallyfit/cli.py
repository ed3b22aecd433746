"""The command line: analyze or import CSV files, compare keys of any table, run or list jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallyfit.analysis import PENALTY, SEED, TEST_SHARE, select_complete_records
from tallyfit.events import MODEL_COLUMNS
from tallyfit.ingest import import_history
from tallyfit.models.predictability import compare_keys
from tallyfit.plans.catalog import discover_jobs
from tallyfit.report import write_report
from tallyfit.session import build_session
from tallyfit.sources.csv_folders import read_csv_folder
from tallyfit.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyfit").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfit", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument("csv_path", help="a CSV file, or a folder of them")
    csv_parser.add_argument(
        "--single-line",
        dest="multi_line",
        action="store_false",
        help="no field holds a line break, so many tasks may share a large file",
    )

    analyze_parser = subparsers.add_parser(
        "analyze", parents=[csv_parser], help="run the whole analysis on CSV"
    )
    analyze_parser.add_argument("output_dir", help="where to store the report's tables")
    analyze_parser.add_argument(
        "--id-column", help="draw test rows by this column, not by their content"
    )
    analyze_parser.add_argument(
        "--seed", type=int, default=SEED, help="the seed of that draw"
    )
    analyze_parser.set_defaults(command=_analyze)

    import_parser = subparsers.add_parser(
        "import", parents=[csv_parser], help="make input tables from CSV"
    )
    import_parser.add_argument(
        "data_dir", help="where to write conflict_events and holdout_rows"
    )
    import_parser.add_argument(
        "--seed", type=int, default=SEED, help="the seed of the holdout's draw"
    )
    import_parser.add_argument(
        "--keep-others", action="store_true", help="keep unknown columns as text"
    )
    import_parser.set_defaults(command=_import)

    compare_parser = subparsers.add_parser(
        "compare", help="score key effects on any Parquet table"
    )
    compare_parser.add_argument("table", help="a Parquet file or folder")
    compare_parser.add_argument(
        "--target", required=True, help="the numeric column to predict"
    )
    compare_parser.add_argument(
        "--keys", required=True, nargs="+", help="the columns that get effects"
    )
    compare_parser.add_argument(
        "--id-column", required=True, help="draw test rows by this column"
    )
    compare_parser.add_argument(
        "--seed", type=int, default=SEED, help="the seed of that draw"
    )
    compare_parser.add_argument(
        "--penalty", type=float, default=PENALTY, help="how much effects shrink"
    )
    compare_parser.set_defaults(command=_compare)

    run_parser = subparsers.add_parser("run", help="run one job on a folder of tables")
    run_parser.add_argument(
        "job", choices=list(discover_jobs()), metavar="job", help="see 'tallyfit list'"
    )
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--output-dir", help="where the job keeps its tables, model or stream state"
    )
    run_parser.add_argument(
        "--model-dir", help="a stored model, for the jobs that score with one"
    )
    run_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="how many rows to print otherwise"
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)
    return parser


def _analyze(options: argparse.Namespace) -> None:
    spark = build_session()
    id_columns = [options.id_column] if options.id_column else []
    columns = [*id_columns, *MODEL_COLUMNS]
    records = read_csv_folder(
        spark, options.csv_path, columns, multi_line=options.multi_line
    )
    store = Store(spark, options.output_dir)
    write_report(
        select_complete_records(records, options.id_column), store, options.seed
    )
    store.read("leaderboard").orderBy("step").show(truncate=False)


def _import(options: argparse.Namespace) -> None:
    csv_options = {"multi_line": options.multi_line, "keep_others": options.keep_others}
    import_history(
        build_session(), options.csv_path, options.data_dir, options.seed, **csv_options
    )


def _compare(options: argparse.Namespace) -> None:
    df = build_session().read.parquet(options.table)
    settings = {
        "penalty": options.penalty,
        "test_share": TEST_SHARE,
        "seed": options.seed,
    }
    scores_df = compare_keys(
        df, options.target, options.keys, options.id_column, **settings
    )
    scores_df.show(len(options.keys) + 1, truncate=False)


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    dir_kwargs = {
        name: path
        for name in ("output_dir", "model_dir")
        if (path := vars(options)[name])
    }
    for name in dir_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no --{name.replace('_', '-')}")
    result_df = job(build_session(), options.data_dir, **dir_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=40)


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:27}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
