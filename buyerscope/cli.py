"""Segment customers by recency, frequency and spend, and write the files that dashboards load."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from buyerscope.functions.times import as_datetime
from buyerscope.operators.cleaning import Formats
from buyerscope.operators.segmentation import preview_customers
from buyerscope.run import RunStopped, run_segmentation
from buyerscope.session import command_session
from buyerscope.settings import Settings
from buyerscope.sources.tables import CATALOG_FORMAT, FILE_FORMATS, TransactionSource

LOG = logging.getLogger(__name__)

EXIT_FAILED = 1
EXIT_STOPPED = 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI and return its exit code, starting a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    try:
        execute(args, spark)
    except RunStopped as exc:
        LOG.warning("%s Start the same command again to carry on.", exc)
        return EXIT_STOPPED
    except Exception:
        LOG.exception("The segmentation failed.")
        return EXIT_FAILED
    return 0


def console() -> int:
    """Run ``main`` as the console script, logging progress to stderr."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("buyerscope").setLevel(logging.INFO)
    return main()


def execute(args: argparse.Namespace, spark: SparkSession | None = None) -> None:
    """Validate the arguments, run the segmentation, and show the report and a customer preview."""
    settings = _build_settings(args)
    source = _build_source(args)
    with command_session(spark) as spark:
        result = run_segmentation(
            source.read(spark),
            args.output_dir,
            settings,
            strategies=spark.read.parquet(args.strategies) if args.strategies else None,
            headers=dict(args.header),
            input_version=source.version(spark) if args.resume else None,
            max_passes=args.max_passes,
        )
        result.strategy_report.orderBy("sort_order").drop("sort_order").show(
            truncate=False
        )
        preview_customers(result.customers).show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="buyerscope",
        description=__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )

    add = parser.add_argument_group("input").add_argument
    add("--input", required=True, help="file, folder or catalog table of orders")
    add(
        "--format",
        choices=[*FILE_FORMATS, CATALOG_FORMAT],
        default="parquet",
        help="kind of input",
    )
    add(
        "--customer-column",
        default=TransactionSource.customer,
        help="column of the customer id",
    )
    add(
        "--time-column", default=TransactionSource.time, help="column of the order time"
    )
    add(
        "--amount-column", default=TransactionSource.amount, help="column of the amount"
    )
    add(
        "--time-format",
        action="append",
        default=[],
        help="pattern for times that are not ISO",
    )
    add(
        "--decimal-comma", action="store_true", help="also accept amounts such as 12,50"
    )
    add("--multiline", action="store_true", help="CSV values may hold line breaks")
    add("--strategies", help="Parquet table with the strategy for each segment")

    add = parser.add_argument_group("segmentation").add_argument
    add(
        "--analysis-date",
        default=str(Settings.analysis_date),
        help="when recency is measured",
    )
    add(
        "--random-state",
        type=int,
        default=Settings.random_state,
        help="seed of all draws",
    )
    add("--min-k", type=int, default=Settings.min_k, help="fewest clusters to try")
    add("--max-k", type=int, default=Settings.max_k, help="most clusters to try")
    add(
        "--restarts",
        type=int,
        default=Settings.restarts,
        help="K-Means starts for each k",
    )
    add(
        "--log-features",
        action="store_true",
        help="cluster on logarithms of the features",
    )

    add = parser.add_argument_group("output").add_argument
    add(
        "--output-dir", default="output", help="folder for all outputs, made if missing"
    )
    add(
        "--header",
        type=_parse_header_mapping,
        action="append",
        default=[],
        help="COLUMN=HEADER in CSV exports",
    )
    add(
        "--resume",
        action="store_true",
        help="keep finished stages, and reuse them if they fit",
    )
    add(
        "--max-passes",
        type=int,
        help="with --resume: stop after so many K-Means passes",
    )
    return parser


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        analysis_date=as_datetime(args.analysis_date),
        random_state=args.random_state,
        min_k=args.min_k,
        max_k=args.max_k,
        restarts=args.restarts,
        log_features=args.log_features,
        formats=Formats(tuple(args.time_format), args.decimal_comma),
    )


def _build_source(args: argparse.Namespace) -> TransactionSource:
    columns = args.customer_column, args.time_column, args.amount_column
    return TransactionSource(args.input, args.format, *columns, args.multiline)


def _parse_header_mapping(option: str) -> tuple[str, str]:
    column, _, header = option.partition("=")
    if not column or not header:
        raise argparse.ArgumentTypeError("expected COLUMN=HEADER")
    return column, header
