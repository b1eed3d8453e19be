"""Command-line interface: ``kelpline JOB --data DIR [--output DIR] [--save DIR] ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from kelpline.operators.expectations import has_failed
from kelpline.plans import (
    community,
    fauna,
    kelp,
    loading,
    marts,
    models,
    quality,
    repairs,
    runs,
    sites,
    species,
    updates,
)
from kelpline.session import get_session
from kelpline.streaming import ingest, monitors, surveys
from kelpline.streaming.live_table import AVAILABLE_NOW, Pace

_BATCH_MODULES = (
    runs,
    marts,
    models,
    loading,
    updates,
    quality,
    repairs,
    community,
    species,
    kelp,
    fauna,
    sites,
)
_STREAM_MODULES = (ingest, surveys, monitors)

# Register every public function in these modules whose first parameters are (spark, data_dir) as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _BATCH_MODULES + _STREAM_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

_TEST_JOBS = (runs.run_data_tests, runs.check_biodiversity_mart)

# Maps job parameters to CLI options. Defaults come from the job's signature.
_OPTIONS = {
    "output_dir": (
        "--output",
        {"required": True, "metavar": "DIR", "help": "folder for the stored tables"},
    ),
    "year": ("--year", {"type": int, "help": "survey year to report"}),
    "species": ("--species", {"help": "canopy kelp to report"}),
    "redo_years": (
        "--redo-years",
        {
            "type": int,
            "nargs": "+",
            "metavar": "YEAR",
            "help": "stored years to replace",
        },
    ),
    "years_per_step": (
        "--years-per-step",
        {"type": int, "metavar": "N", "help": "years to publish at a time"},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kelpline", description="Kelp-forest transect analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        job_params = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="folder of the raw tables"
        )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="new folder for the result as Parquet; else it is shown",
        )
        for param_name, (flag, kwargs) in _OPTIONS.items():
            if param_name in job_params:
                subparser.add_argument(
                    flag,
                    dest=param_name,
                    default=job_params[param_name].default,
                    **kwargs
                )
        if "pace" in job_params:
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                default=AVAILABLE_NOW.files_per_batch,
                metavar="N",
            )
            subparser.add_argument(
                "--poll",
                metavar="INTERVAL",
                help="keep running, looking e.g. every '1 minute'",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit status 1 if it is a test job and an error-severity test failed."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    data_dir = options.pop("data")
    save_dir = options.pop("save")
    if "poll" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("poll"))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")

    result = job(get_session(), data_dir, **options)
    if job in _TEST_JOBS:
        result = result.cache()
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show(40, truncate=40)
    return int(job in _TEST_JOBS and has_failed(result))
