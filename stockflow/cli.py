"""The command line: `python -m stockflow COMMAND`, or `stockflow/__main__.py` under spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.clock import arrived_on
from stockflow.jobs.dimension import mend_history, rebuild_history
from stockflow.jobs.lists import export_products, export_warehouses
from stockflow.jobs.quality import report_exit_status
from stockflow.layers import Layers, build_and_validate
from stockflow.operators.dimension import seed_versions
from stockflow.operators.feed import count_by
from stockflow.operators.messages import to_messages
from stockflow.operators.overview import summarize_tables
from stockflow.plans.monitors import MONITORS, get_stored_monitor
from stockflow.plans.registry import discover_queries, build_time_kwargs
from stockflow.scratch import materialize
from stockflow.session import build_session
from stockflow.sources.archive import DailyArchive
from stockflow.sources.csv_files import (
    read_product_file,
    read_sheets,
    read_warehouse_file,
)
from stockflow.sources.tables import KeyedTable
from stockflow.sources.topics import topic_from_settings
from stockflow.streaming.progress import progress_log
from stockflow.streaming.runner import await_all

_MAX_DISPLAY_ROWS = 50


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Carry the waiting messages through all layers, check them, and exit with status 1 if a check fails."""
    layers = Layers(spark, args.root)
    topic = topic_from_settings(spark, "source")
    report, outcome = build_and_validate(
        layers, topic, _load_seed_versions(spark, args)
    )
    _show_checks(report)
    return outcome


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry the waiting messages through all layers without the checks, which read the whole history."""
    Layers(spark, args.root).catch_up(
        topic_from_settings(spark, "source"), _load_seed_versions(spark, args)
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep all layers following the topic until a stream fails or the job is stopped."""
    layers = Layers(spark, args.root)
    topic = topic_from_settings(spark, "source")
    with layers.follow(
        topic, _load_seed_versions(spark, args), timedelta(seconds=args.every)
    ) as streams:
        streams.wait_for_any()


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring one monitor up to date with the layers, or keep it following them."""
    chosen = get_stored_monitor(spark, args.root, args.name)
    if args.every is None:
        _write_or_show(chosen.refresh(), args)
    else:
        await_all(chosen.start(timedelta(seconds=args.every)))


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the size of every table and mart, and the earlier builds that can be cleared away."""
    layers = _open_existing_layers(spark, args)
    summarize_tables(layers.read()).show(truncate=False)
    for folder in layers.superseded_builds():
        print(f"superseded: {folder}")


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run all data-quality checks, and exit with status 1 if any fails."""
    report = _open_existing_layers(spark, args).check()
    _show_checks(report)
    return report_exit_status(report)


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Derive the later layers from the raw table again, as after a change of the rules."""
    _open_existing_layers(spark, args).rebuild(_load_seed_versions(spark, args))


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover quarantined events whose missing ids the dimensions know, and carry them on."""
    layers = _open_existing_layers(spark, args)
    outcomes = layers.repair(read_warehouse_file(spark, args.warehouses))
    layers.catch_up()
    count_by(outcomes, "outcome").show(truncate=False)


def reprice(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the price history from the product file and every clean update, in event time."""
    layers = _open_existing_layers(spark, args)
    rebuild_history(
        layers.dim_product, layers.clean.read(), read_product_file(spark, args.products)
    )


def mend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Close the gaps and overlaps of a damaged price history, leaving each product one current row."""
    layers = _open_existing_layers(spark, args)
    set_aside = KeyedTable(spark, layers.path("dim_product_set_aside"), ["product_id"])
    mend_history(layers.dim_product, set_aside)
    print(f"rows set aside in {set_aside.path}:")
    count_by(set_aside.read(), "reason").show(truncate=False)


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the raw table, or one day of it, into an archive with one folder per arrival day."""
    bronze = _open_existing_layers(spark, args).bronze
    day = args.day
    rows = (
        bronze.read([str(day - timedelta(days=day.weekday()))]).where(arrived_on(day))
        if day
        else bronze.read()
    )
    DailyArchive(spark, args.archive).store(rows)


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the archive, or one day of it, to the destination topic."""
    events = DailyArchive(spark, args.archive).read([args.day] if args.day else None)
    if events.isEmpty():
        raise FileNotFoundError(
            f"{args.archive} holds nothing for {args.day or 'any day'}"
        )
    topic_from_settings(spark, "destination").publish(to_messages(events))


def lists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Derive the product and warehouse files from the CSV sheets of an invoice workbook."""
    lines = materialize(read_sheets(spark, args.workbook))
    export_products(lines, f"{args.output}/products", args.product_count)
    export_warehouses(lines, f"{args.output}/warehouses", args.warehouse_count)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the stored layers or on a folder of input tables."""
    chosen = discover_queries()[args.name]
    _write_or_show(
        chosen(
            spark,
            args.data_dir,
            **(build_time_kwargs(chosen, args.at) if args.at else {}),
        ),
        args,
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the stored tables and marts, under their names in the catalog."""
    _open_existing_layers(spark, args).publish()
    _write_or_show(spark.sql(args.statement), args)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their arguments."""
    parser = argparse.ArgumentParser(
        prog="stockflow", description="Stock and price events on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, epilog: str | None = None, **positional: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name, meaning in positional.items():
            subparser.add_argument(name, help=meaning)
        return subparser

    root = "the folder of the stored layers"
    days = "the folder of the archive"
    always = add(follow, root=root)
    for subparser in (
        always,
        *(add(command, root=root) for command in (run, load, rebuild)),
    ):
        subparser.add_argument(
            "--products", help="the product file that starts a new dimension"
        )
    always.add_argument(
        "--every", type=float, default=5.0, help="seconds between looks for new rows"
    )

    monitors = add(monitor, _format_help_section("monitors", MONITORS), root=root)
    monitors.add_argument(
        "name", choices=MONITORS, metavar="name", help="one of the monitors below"
    )
    monitors.add_argument(
        "--every",
        type=float,
        help="never stop, and look for new rows after this many seconds",
    )

    for command in (status, check, mend):
        add(command, root=root)
    add(reprice, root=root, products="the product file")
    add(repair, root=root, warehouses="the warehouse file")
    for subparser in (add(archive, root=root, archive=days), add(replay, archive=days)):
        subparser.add_argument(
            "--day", type=date.fromisoformat, help="only this UTC arrival day"
        )

    exports = add(
        lists,
        workbook="the folder of the sheets",
        output="the folder for the two files",
    )
    exports.add_argument("--product-count", type=int, default=300)
    exports.add_argument("--warehouse-count", type=int, default=8)

    queries = add(query, _format_help_section("queries", discover_queries()))
    queries.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    queries.add_argument("data_dir", help=f"{root} or of the input tables")
    queries.add_argument(
        "--at",
        type=_instant,
        help="the time of a price list, a forecast's cut or a drill's pause",
    )
    for subparser in (
        monitors,
        queries,
        add(sql, root=root, statement="a query such as 'FROM gold.stock_levels'"),
    ):
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockflow").setLevel(logging.INFO)
    spark = build_session(settings=dict(args.conf))
    with progress_log(spark):
        return args.command(spark, args) or 0


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _instant(text: str) -> datetime:
    given = datetime.fromisoformat(text)
    return (
        given.astimezone(timezone.utc)
        if given.tzinfo
        else given.replace(tzinfo=timezone.utc)
    )


def _format_help_section(heading: str, functions: Mapping[str, Callable]) -> str:
    lines = (
        f"  {name}: {inspect.getdoc(function).splitlines()[0]}"
        for name, function in functions.items()
    )
    return "\n".join([f"{heading}:", *lines])


def _load_seed_versions(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    return (
        seed_versions(read_product_file(spark, args.products))
        if args.products
        else None
    )


def _open_existing_layers(spark: SparkSession, args: argparse.Namespace) -> Layers:
    """The layers under the root. A mistyped root must not pass for empty tables that are in order."""
    layers = Layers(spark, args.root)
    if not layers.bronze.exists():
        raise FileNotFoundError(f"there is no raw table under {args.root}")
    return layers


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _show_checks(report: DataFrame) -> None:
    report.orderBy("status", "table_name", "check_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
