"""Run the batch and streaming jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from clipyard.plans.ad_hoc import prepare_sql
from clipyard.plans.index import Job, batch_jobs
from clipyard.session import build_session
from clipyard.streaming.index import STREAMING_JOBS


def _parse_value(text: str, annotation: Any) -> Any:
    if get_origin(annotation) is UnionType:
        return _parse_value(text, get_args(annotation)[0])
    if get_origin(annotation) is Sequence:
        return [_parse_value(item, get_args(annotation)[0]) for item in text.split(",")]
    if annotation is datetime:
        return datetime.fromisoformat(text)
    if annotation is bool:
        if text not in ("true", "false"):
            raise ValueError(f"expected true or false, not {text!r}")
        return text == "true"
    return annotation(text)


def _option_names(job: Job) -> list[str]:
    return [
        name
        for name in inspect.signature(job).parameters
        if name not in ("spark", "data_dir")
    ]


def parse_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments using the job's type hints."""
    valid_names = _option_names(job)
    type_hints = get_type_hints(job)
    options = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in valid_names:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it takes {valid_names}"
            )
        options[name] = _parse_value(text, type_hints[name])
    return options


def _list_jobs(arguments: argparse.Namespace) -> None:
    commands = {
        " ".join(["run", name, *(f"[{option}=]" for option in _option_names(job))]): job
        for name, job in arguments.jobs.items()
    }
    commands.update(
        {f"stream {name}": job.start for name, job in STREAMING_JOBS.items()}
    )
    summaries = {
        command: inspect.getdoc(job).splitlines()[0]
        for command, job in commands.items()
    }
    print(
        "\n".join(f"{command}\n    {summary}" for command, summary in summaries.items())
    )


def _show_or_save(result_df: DataFrame, path: str | None) -> None:
    if path:
        result_df.write.parquet(path)
    else:
        result_df.show()


def _run_batch_job(arguments: argparse.Namespace) -> None:
    job = arguments.jobs[arguments.job]
    try:
        options = parse_options(job, arguments.options)
    except ValueError as error:
        raise SystemExit(f"clipyard: {error}") from error
    spark = build_session(arguments.job, arguments.master)
    _show_or_save(job(spark, arguments.data, **options), arguments.save)


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = build_session(master=arguments.master)
    prepare_sql(spark, arguments.data)
    _show_or_save(spark.sql(arguments.query), arguments.save)


def _run_streaming_job(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.job, arguments.master)
    job = STREAMING_JOBS[arguments.job]
    query = job.watch(
        spark, arguments.inbox, arguments.data, arguments.out, arguments.every
    )
    query.awaitTermination()


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="folder of the raw <table>.parquet tables"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    batch = argparse.ArgumentParser(add_help=False, parents=[common])
    batch.add_argument(
        "--save", help="new folder for the result; without it, a few rows are shown"
    )

    parser = argparse.ArgumentParser(prog="clipyard", description=__doc__)
    parser.set_defaults(jobs=jobs)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    run = commands.add_parser("run", parents=[batch], help="run a batch job")
    run.add_argument("job", choices=jobs, metavar="JOB")
    run.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="options of the job"
    )
    run.set_defaults(action=_run_batch_job)

    sql = commands.add_parser(
        "sql", parents=[batch], help="run a Spark SQL query on the tables"
    )
    sql.add_argument("query")
    sql.set_defaults(action=_run_sql)

    stream = commands.add_parser("stream", parents=[common], help="run a streaming job")
    stream.add_argument("job", choices=STREAMING_JOBS, metavar="JOB")
    stream.add_argument(
        "--inbox", required=True, help="folder in whose <table>/ files arrive"
    )
    stream.add_argument(
        "--out", required=True, help="folder for the output and the checkpoint"
    )
    stream.add_argument(
        "--every", help='trigger interval, such as "1 minute"; default: run once'
    )
    stream.set_defaults(action=_run_streaming_job)
    return parser


def main(argv: Sequence[str] | None = None, more_jobs: Sequence[Job] = ()) -> None:
    """Run the CLI. Downstream packages can register additional batch jobs via ``more_jobs``."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clipyard").setLevel(logging.INFO)
    arguments = _build_parser(
        batch_jobs() | {job.__name__: job for job in more_jobs}
    ).parse_args(argv)
    arguments.action(arguments)
