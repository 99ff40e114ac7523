"""Command-line entry point: ``python -m panelcast JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from panelcast.catalog import Job, jobs
from panelcast.plans.workflow import STAGES
from panelcast.run import Run
from panelcast.session import build_session
from panelcast.settings import load_settings
from panelcast.sources import files
from panelcast.sources.tables import write_table

# Job-specific CLI options.
_JOB_OPTIONS = {
    "stages": {
        "nargs": "+",
        "choices": STAGES,
        "help": "configured_run: only these stages",
    },
    "study_name": {"help": "tune_hyperparameters: the study to run or resume"},
    "storage": {"help": "tune_hyperparameters: the folder of studies"},
    "n_trials": {"type": int, "help": "tune_hyperparameters: the size of the study"},
    "from_log": {
        "action": "store_true",
        "help": "experiment_leaderboard: rank the output's log",
    },
    "tuner": {"type": int, "help": "shared_adaptive_tuning: run only this tuner"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show the first rows of its result, and print the output directory."""
    catalog = jobs()
    parser = _build_parser(catalog)
    args = parser.parse_args(argv)
    job = catalog[args.job]
    options = {
        name: value for name, value in vars(args).items() if name in _JOB_OPTIONS
    }
    for name in set(options) - set(inspect.signature(job).parameters):
        parser.error(f"{args.job} doesn't take --{name.replace('_', '-')}")
    settings = load_settings(args.settings)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    spark = build_session()
    output_dir = args.output or Run(spark, args.data, settings).output_dir
    settings = replace(
        settings, output_dir=output_dir, strict=settings.strict or args.strict
    )
    result = job(spark, args.data, settings, **options)
    if args.save:
        result = write_table(
            result, files.resolve_path(output_dir, f"results/{args.job}")
        )
    result.show(args.rows, truncate=40)
    print(f"Output folder: {output_dir}")


def _build_parser(catalog: Mapping[str, Job]) -> argparse.ArgumentParser:
    job_help = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in catalog.items()
    ]
    parser = argparse.ArgumentParser(
        prog="panelcast",
        description="Forecast and analyse a panel of daily time series.",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=catalog, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--settings", help="YAML or JSON settings file; default: full presets"
    )
    parser.add_argument(
        "--output", help="output folder; default: a new one on shared storage"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on bad data; don't just report"
    )
    parser.add_argument(
        "--save", action="store_true", help="store the result as results/JOB"
    )
    parser.add_argument("--rows", type=int, default=20, help="result rows to show")
    for name, kwargs in _JOB_OPTIONS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **kwargs
        )
    return parser


if __name__ == "__main__":
    main()
