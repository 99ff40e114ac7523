"""End-to-end workflow driven by one settings file: backtest, training, error report and forecast.

Stages exchange data through the output directory, and each writes a completion marker there after
saving its results. A restart skips completed stages and reruns any that were interrupted.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from panelcast.models.fitting import load_if_readable
from panelcast.plans import forecasting, reports, training
from panelcast.run import Run
from panelcast.settings import SettingsSource
from panelcast.sources import files
from panelcast.sources.tables import CSV_OPTIONS, create_single_partition_df
from panelcast.threads import map_concurrently

# Settings sections that the stored results depend on.
_RUN_IDENTITY_SECTIONS = ("data", "features", "model", "blend", "forecast", "cv")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A workflow stage, with callables to run it and to count its stored output.

    ``work`` takes the run, a function that returns the training table, and a label for log records.
    """

    work: Callable[[Run, Callable[[], DataFrame], str], object]
    count_stored: Callable[[Run], int]


def _count_csv_rows(run: Run, path: str) -> int:
    return run.spark.read.options(**CSV_OPTIONS).csv(run.output(path)).count()


def _count_saved_members(run: Run) -> int:
    paths = [
        training.get_model_path(run, member) for member in run.settings.blend.members
    ]
    models = map_concurrently(
        run.spark, lambda path: load_if_readable(run.spark, path), paths
    )
    return sum(model is not None for model in models)


STAGES = {
    "backtest": Stage(
        lambda run, get_table, label: training.backtest_and_log(
            run, get_table(), label
        ),
        lambda run: _count_csv_rows(run, "fold_log"),
    ),
    "train": Stage(
        lambda run, get_table, label: training.train_and_log(
            run, get_table(), run.settings.blend.members, label
        ),
        _count_saved_members,
    ),
    "report": Stage(
        lambda run, get_table, label: reports.error_report(run),
        lambda run: run.spark.read.parquet(run.output("report/scored_holdout")).count(),
    ),
    "forecast": Stage(
        lambda run, get_table, label: forecasting.forecast(run),
        lambda run: _count_csv_rows(run, "forecast"),
    ),
}


def configured_run(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsSource = None,
    stages: Sequence[str] = tuple(STAGES),
) -> DataFrame:
    """Run the selected stages (backtest, train, report, forecast), skipping completed ones.

    Returns one row per stage: whether it was ``reused``, the size of its stored output, and the
    number of records it has added to the experiment log.
    """
    run = Run(spark, data_dir, settings)
    token = _get_or_create_run_token(run)
    executed_stages = _run_stages(run, stages)
    log_df = run.log.read()
    labels = col("stage") if "stage" in log_df.columns else lit(None)
    log_counts = log_df.agg(
        *[count_if(labels == f"{token}-{s}").alias(s) for s in STAGES]
    ).first()
    rows = [
        {
            "stage_nbr": number,
            "stage": name,
            "reused": name not in executed_stages,
            "n_stored": stage.count_stored(run),
            "n_logged": log_counts[name],
        }
        for number, (name, stage) in enumerate(STAGES.items(), start=1)
        if name in stages
    ]
    return create_single_partition_df(
        spark,
        rows,
        "stage_nbr int, stage string, reused boolean, n_stored bigint, n_logged bigint",
    )


def configured_run_with_restart(
    spark: SparkSession, data_dir: str, settings: SettingsSource = None
) -> DataFrame:
    """Simulate failure recovery by stopping the workflow after training and restarting it.

    The restart recovers state only from the output directory. Returns its ``configured_run`` result.
    """
    first_run = Run(spark, data_dir, settings)
    _run_stages(first_run, ["backtest", "train"])
    return configured_run(
        spark, data_dir, replace(first_run.settings, output_dir=first_run.output_dir)
    )


def _run_stages(run: Run, stages: Sequence[str]) -> list[str]:
    """Run the requested stages that are still pending, in order, and return their names."""
    if unknown := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown)}; choose from {', '.join(STAGES)}"
        )
    token = _get_or_create_run_token(run)
    markers = {
        name: run.output(f"workflow/{name}.json") for name in STAGES if name in stages
    }
    pending = [
        name for name, marker in markers.items() if not files.exists(run.spark, marker)
    ]
    with ExitStack() as stack:
        get_table = cache(lambda: stack.enter_context(training.training_table(run)))
        for name in pending:
            _log.info("starting the %s stage in %s", name, run.output_dir)
            STAGES[name].work(run, get_table, f"{token}-{name}")
            files.publish_json(run.spark, markers[name], {"run": token})
    return pending


def _get_or_create_run_token(run: Run) -> str:
    """What identifies the run across starts. Refuses a folder begun with other settings."""
    path = run.output("workflow/run.json")
    identity = {
        section: asdict(getattr(run.settings, section))
        for section in _RUN_IDENTITY_SECTIONS
    }
    identity = json.loads(json.dumps(identity | {"data_dir": run.data_dir}))
    if not files.exists(run.spark, path):
        files.publish_json(
            run.spark, path, {"token": uuid4().hex, "settings": identity}
        )
    manifest = files.read_json(run.spark, path)
    if manifest["settings"] != identity:
        raise ValueError(
            f"{run.output_dir} holds a run with other settings; use a new folder"
        )
    return manifest["token"]
