"""Run one job: ``python -m rimecast JOB DATA_DIR``, or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from rimecast.jobs import JOBS
from rimecast.session import build_session
from rimecast.settings import Settings

# Job parameters exposed as command-line options.
_OPTIONS = {
    "output_dir": {"metavar": "DIR", "help": "folder of the tables that the job keeps"},
    "target_date": {
        "metavar": "YYYY-MM-DD",
        "type": date.fromisoformat,
        "help": "handle only the runs for this date",
    },
    "model_dir": {
        "metavar": "DIR",
        "help": "predict for all sites with the model that a training job saved here",
    },
    "site_models_dir": {
        "metavar": "DIR",
        "help": "prefer each site's own model, which per_site_models wrote here",
    },
    "folders_dir": {
        "metavar": "DIR",
        "required": True,
        "help": "folder with a folder of history files for each site",
    },
    "model_path": {"metavar": "FILE", "help": "tokenizer model to use"},
    "settings": {
        "metavar": "FILE",
        "type": Settings.from_toml,
        "help": "TOML file of settings",
    },
}


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    """Build a CLI parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="rimecast", description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result",
            metavar="DIR",
            help="new folder to write the result to, instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter],
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result")
    result_df = jobs[job_name](build_session(f"rimecast {job_name}"), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
