"""End-to-end segmentation pipeline: raw transactions to labelled customers, exports and reports.

The pipeline cleans the transactions, builds features, sweeps K-Means over a range of cluster
counts, labels the clusters at the elbow and writes the outputs. Each stage is checkpointed on
completion, so a run with a versioned input can be stopped and resumed.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count
from posixpath import join
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from buyerscope.operators import cleaning, reports
from buyerscope.operators.bounded import collect_small
from buyerscope.operators.features import Store, build_features
from buyerscope.operators.kmeans.elbow import Elbow
from buyerscope.operators.kmeans.fitting import sweep_size, sweep_starts, usable_starts
from buyerscope.operators.kmeans.lloyd import Points, Run, run_lloyd
from buyerscope.operators.model import SegmentModel
from buyerscope.operators.projection import chart_points
from buyerscope.operators.scaling import Scaler, fit_scaler
from buyerscope.operators.segmentation import segment_customers
from buyerscope.settings import DEFAULT_SETTINGS, Settings
from buyerscope.sources import exports
from buyerscope.sources.files import Journal, publish, unique_name
from buyerscope.sources.scratch import ROW_ID, new_scratch_path

LOG = logging.getLogger(__name__)

# Names within an output folder, in addition to the CSV exports.
ELBOW_TABLE = "elbow_curve.parquet"
PROJECTION_TABLE = "customer_projection.parquet"
MODEL_FOLDER = "model"
STATUS_FOLDER = "status"
STAGES_FOLDER = "stages"

PASSES_PER_CHECKPOINT = 5


class RunStopped(RuntimeError):
    """Raised when a run reaches ``max_passes``. The next run resumes from the saved checkpoint."""


@dataclass(frozen=True)
class SegmentationResult:
    """Results of a segmentation run."""

    customers: DataFrame
    strategy_report: DataFrame
    elbow: Elbow
    scaler: Scaler
    cleaning_counts: dict[str, int]


def run_segmentation(
    raw_df: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    strategies: DataFrame | None = None,
    headers: Mapping[str, str] | None = None,
    starts: Sequence[Run] | None = None,
    input_version: str | None = None,
    max_passes: int | None = None,
) -> SegmentationResult:
    """Segment the customers of a transaction table and write all outputs to a folder.

    Args:
        raw_df: Rows with ``customer_id``, ``order_ts`` and ``amount``, as strings or typed values.
        output_dir: Created if missing. Existing outputs are replaced once all stages complete.
        settings: Analysis date, range of cluster counts and other run options.
        strategies: A table of ``segment`` and ``strategy``, the actions for the strategy report.
        headers: Column header overrides for the CSV exports.
        starts: Initial runs to use instead of k-means++ initialization for the configured k range.
        input_version: A string that changes whenever ``raw_df`` does. If set, stages are
            checkpointed in the output folder and reused by runs with the same version and options.
        max_passes: Raise ``RunStopped`` after this many K-Means passes, to fit a time budget.
    """
    cleaning.require_columns(raw_df)
    if max_passes is not None and input_version is None:
        raise ValueError(
            "A run can only be stopped and resumed if its input has a version."
        )
    spark = raw_df.sparkSession
    strategy_texts = {} if strategies is None else _collect_strategy_texts(strategies)
    start_records = None if starts is None else [run.to_record() for run in starts]
    run_id = _digest(
        input_version or unique_name("input"), asdict(settings), start_records
    )
    persistent_dir = join(output_dir, STAGES_FOLDER, run_id)
    stages = _StageStore(
        spark, persistent_dir if input_version else new_scratch_path(spark, "stages")
    )

    cleaned = stages.once(
        "cleaning", lambda: _run_cleaning_stage(raw_df, settings, stages)
    )
    transactions = stages.read(cleaned["table"])
    counts = cleaned["counts"]
    build_fn = partial(build_features, transactions, settings.analysis_date)
    features = stages.table("features", build_fn)
    scaler = Scaler.from_record(
        stages.once(
            "scaler", lambda: asdict(fit_scaler(features, settings.log_features))
        )
    )
    size = sweep_size(settings.min_k, settings.max_k, settings.restarts)
    with Points.of_customers(features, scaler).packed(size) as points:
        elbow = _run_elbow_sweep(points, starts, settings, stages, max_passes)
    LOG.info(
        "The elbow of %d customers lies at k=%d.", scaler.customers, elbow.chosen.k
    )
    centres = elbow.chosen.centres
    customers = stages.table(
        "customers",
        lambda store: store(
            segment_customers(features, centres, scaler, settings.rules)
        ),
    )

    report = reports.strategy_report(
        customers, reports.strategy_table(spark, strategy_texts)
    )
    result = SegmentationResult(customers, report, elbow, scaler, counts)
    headers = dict(headers or {})
    _write_outputs(
        result,
        transactions,
        output_dir,
        headers,
        _digest(run_id, strategy_texts, headers),
    )
    return result


def is_finished(spark: SparkSession, output_dir: str) -> bool:
    """Return whether all outputs in a folder are complete and come from the same run."""
    status = Journal(spark, join(output_dir, STATUS_FOLDER)).latest()
    return status is not None and not status["missing"]


class _StageStore:
    """Checkpoint store for a run's completed stages: small JSON values and Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._journal = Journal(spark, join(folder, "journal"))
        self._results = self._journal.latest() or {}
        self._written: dict[str, DataFrame] = {}

    def once(self, name: str, compute_fn: Callable[[], Any]) -> Any:
        if name in self._results:
            LOG.info("Reusing the stage '%s'.", name)
        else:
            self.save(name, compute_fn())
        return self._results[name]

    def table(self, name: str, build_fn: Callable[[Store], DataFrame]) -> DataFrame:
        """Return the table written by ``build_fn``. The stage commits only after it returns."""
        attempt_name = unique_name(name)

        def build_table() -> str:
            build_fn(partial(self.write, attempt_name))
            return attempt_name

        return self.read(self.once(name, build_table))

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        path = join(self._folder, table_name)
        df.write.parquet(path)
        self._written[table_name] = self._spark.read.schema(df.schema).parquet(path)
        return self._written[table_name]

    def read(self, table_name: str) -> DataFrame:
        if table_name in self._written:
            return self._written[table_name]
        return self._spark.read.parquet(join(self._folder, table_name))

    def save(self, name: str, result: Any) -> None:
        self._results[name] = result
        self._journal.append(self._results)


def _digest(*parts: Any) -> str:
    return hashlib.sha256(json.dumps(parts, default=str).encode()).hexdigest()[:24]


def _collect_strategy_texts(strategies: DataFrame) -> dict[str, str]:
    cleaning.require_columns(strategies, ["segment", "strategy"])
    actions = strategies.select("segment", "strategy").dropna()
    return dict(sorted(collect_small(actions, "strategies")))


def _run_cleaning_stage(
    raw_df: DataFrame, settings: Settings, stages: _StageStore
) -> dict:
    """Write the valid rows and collect cleaning metrics in the run's only scan of the input."""
    observation = Observation()
    table_name = unique_name("transactions")
    validated_df = cleaning.screen_transactions(raw_df, settings.formats)
    valid_df = cleaning.select_valid_rows(
        validated_df.observe(observation, *cleaning.cleaning_counts())
    )
    # The sorted export uses the row IDs as a tiebreaker.
    stages.write(table_name, valid_df.withColumn(ROW_ID, monotonically_increasing_id()))
    counts = observation.get
    cleaning.require_rows(counts.get("input_rows"), counts.get("kept_rows"))
    LOG.log(
        logging.WARNING if counts["missing_cells"] else logging.INFO,
        "Kept %(kept_rows)d of %(input_rows)d rows: %(incomplete_rows)d had %(missing_cells)d "
        "missing cells, and %(non_positive_rows)d had no positive amount.",
        counts,
    )
    return {"table": table_name, "counts": counts}


def _run_elbow_sweep(
    points: Points,
    starts: Sequence[Run] | None,
    settings: Settings,
    stages: _StageStore,
    max_passes: int | None,
) -> Elbow:
    def initialize_runs() -> list[dict]:
        if starts is not None:
            return [run.to_record() for run in usable_starts(points, starts)]
        options = (
            settings.min_k,
            settings.max_k,
            settings.restarts,
            settings.random_state,
        )
        return [run.to_record() for run in sweep_starts(points, *options)]

    pass_counter = count(1)

    def on_pass_end(runs: list[Run]) -> None:
        pass_no = next(pass_counter)
        all_finished = all(run.finished for run in runs)
        limit_reached = (
            not all_finished and max_passes is not None and pass_no >= max_passes
        )
        if all_finished or limit_reached or pass_no % PASSES_PER_CHECKPOINT == 0:
            stages.save("sweep", [run.to_record() for run in runs])
        if limit_reached:
            raise RunStopped(f"Stopped after {pass_no} passes of the sweep.")

    runs = map(Run.from_record, stages.once("sweep", initialize_runs))
    return Elbow.of(run_lloyd(points, runs, settings.convergence, on_pass_end))


def _write_outputs(
    result: SegmentationResult,
    transactions: DataFrame,
    folder: str,
    headers: dict[str, str],
    run_id: str,
) -> None:
    """Write this run's pending outputs, updating the status journal as each one completes."""
    customers = result.customers
    spark = transactions.sparkSession

    def write_table(df: DataFrame, name: str) -> str:
        return publish(spark, folder, name, df.write.parquet)

    def save_model() -> str:
        model = SegmentModel.of(customers, result.scaler, result.elbow.chosen.centres)
        model.save(spark, join(folder, MODEL_FOLDER))
        return join(folder, MODEL_FOLDER)

    summary = reports.segment_summary(customers)
    report = result.strategy_report
    writers = {
        "transactions": lambda: exports.export_transactions(
            transactions, folder, headers
        ),
        "customers": lambda: exports.export_customers(customers, folder, headers),
        "summary": lambda: exports.export_summary(summary, folder, headers),
        "strategy report": lambda: exports.export_strategies(report, folder, headers),
        "elbow curve": lambda: write_table(
            result.elbow.table(spark).coalesce(1), ELBOW_TABLE
        ),
        "projection": lambda: write_table(chart_points(customers), PROJECTION_TABLE),
        "model": save_model,
    }
    journal = Journal(spark, join(folder, STATUS_FOLDER))
    status = journal.latest()
    if not status or status["run"] != run_id:
        status = {
            "run": run_id,
            "cleaning": result.cleaning_counts,
            "missing": list(writers),
        }
        journal.append(status)

    # Most outputs are too small to saturate the cluster, so write them concurrently.
    with ThreadPoolExecutor(len(writers)) as pool:
        future_to_name = {
            pool.submit(inheritable_thread_target(spark)(writers[name])): name
            for name in status["missing"]
        }
        for future in as_completed(future_to_name):
            if future.exception() is None:
                LOG.info("Wrote the %s to %s.", future_to_name[future], future.result())
                status["missing"].remove(future_to_name[future])
                journal.append(status)
    for future in future_to_name:
        future.result()
