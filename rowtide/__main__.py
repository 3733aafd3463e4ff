"""Command-line interface for running a streaming job or a built-in plan over stored tables."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rowtide.errors import ConfigurationError, RegistryError
from rowtide.jobs import JOBS, OPTIONS, job_output, start_job
from rowtide.jobs.options import json_object
from rowtide.plans.index import discover_plans, parse_plan_arguments, get_plan_options
from rowtide.session import build_session


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _list_plans_and_jobs(args: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"job {name}: {_get_doc_summary(job)}")
    for name, description in OPTIONS.items():
        print(f"job option {name}: {description}")
    for name, plan in discover_plans().items():
        print(
            f"plan {name}({', '.join(get_plan_options(plan))}): {_get_doc_summary(plan)}"
        )


def _run_job(args: argparse.Namespace) -> None:
    app_name = json_object(args.options).get("app_name", f"rowtide {args.name}")
    job = start_job(build_session(app_name), args.name, args.options).wait()
    if not job.queries:
        job.output().show(truncate=False)


def _read_job(args: argparse.Namespace) -> None:
    _write_or_show(
        job_output(build_session(f"rowtide {args.name}"), args.name, args.options), args
    )


def _run_plan(args: argparse.Namespace) -> None:
    plan = discover_plans()[args.name]
    plan_kwargs = parse_plan_arguments(plan, json_object(args.options))
    _write_or_show(
        plan(build_session(f"rowtide {args.name}"), args.data_dir, **plan_kwargs), args
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_plans_and_jobs, "show the jobs and plans")
    job = add_command("job", _run_job, "run a streaming job until it ends or fails")
    read = add_command("read", _read_job, "read the table that a job has written")
    plan = add_command("plan", _run_plan, "run a plan over a folder of Parquet tables")
    for cmd in (job, read):
        cmd.add_argument(
            "name", help="see the list command, or package.module.name of your own"
        )
    plan.add_argument(
        "name", choices=discover_plans(), metavar="name", help="see the list command"
    )
    for cmd in (job, read, plan):
        cmd.add_argument("--options", default="{}", help="its options as a JSON object")
    for cmd in (read, plan):
        cmd.add_argument(
            "--output", help="a new folder for the result (default: print some rows)"
        )
    plan.add_argument(
        "--data-dir", required=True, help="the folder with <table>.parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    try:
        args.run(args)
    except (ConfigurationError, RegistryError) as error:
        parser.exit(2, f"rowtide: {error}\n")


if __name__ == "__main__":
    main()
