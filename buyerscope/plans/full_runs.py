"""Jobs that run the segmentation pipeline end to end."""

from contextlib import suppress
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from buyerscope import cli
from buyerscope.operators.kmeans.starts import stored_starts
from buyerscope.plans.retailer import TILL_TABLE, WEB_SHOP_TABLE
from buyerscope.run import RunStopped, run_segmentation
from buyerscope.sources import exports
from buyerscope.sources.scratch import new_output_path
from buyerscope.sources.tables import TransactionSource, read_table, table_path

COMMAND_MAX_K = 7
PASSES_IN_FIRST_SLOT = 3


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Segment customers from raw till transactions and write all exports and reports."""
    result = run_segmentation(
        read_table(spark, data_dir, TILL_TABLE),
        output_dir or new_output_path(spark, "output"),
        strategies=read_table(spark, data_dir, "segment_strategies"),
    )
    return result.customers


def segmentation_command(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Run the CLI on web shop orders and read back the dashboard CSV."""
    run_dir = output_dir or new_output_path(spark, "output")
    arguments = [
        f"--input={table_path(data_dir, WEB_SHOP_TABLE)}",
        f"--strategies={table_path(data_dir, 'segment_strategies')}",
        f"--output-dir={run_dir}",
        f"--max-k={COMMAND_MAX_K}",
    ]
    cli.execute(cli.build_parser().parse_args(arguments), spark)
    return _read_customers(spark, run_dir)


def segmentation_resume(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stop and resume a web shop segmentation run, then read back the dashboard CSV.

    The first run stops partway through the k sweep. The second resumes from the cleaned orders,
    features and sweep state checkpointed in the output directory.
    """
    run_dir = output_dir or new_output_path(spark, "output")
    source = TransactionSource(table_path(data_dir, WEB_SHOP_TABLE))
    initial_centroids = stored_starts(read_table(spark, data_dir, "start_centres"))

    def run_pipeline(max_passes: int | None) -> None:
        orders = source.read(spark)
        version = source.version(spark)
        run_segmentation(
            orders,
            run_dir,
            starts=initial_centroids,
            input_version=version,
            max_passes=max_passes,
        )

    with suppress(RunStopped):
        run_pipeline(PASSES_IN_FIRST_SLOT)
    run_pipeline(None)
    return _read_customers(spark, run_dir)


def _read_customers(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_csv(
        spark, join(folder, exports.CUSTOMERS_CSV), exports.customer_schema()
    )
