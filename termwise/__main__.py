"""Run one job from the command line.

    python -m termwise JOB TABLE_FOLDER [OUTPUT_FOLDER] [--rule NAME=VALUE ...]

Without an output folder the job's row count is printed; with one, the result
replaces the table there (see ``sources.tables.save_table``).
``--rule target_term=202240`` runs a report for another term; any text, number or
date of ``config.Rules`` can be set so. ``python -m termwise --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from termwise import jobs
from termwise.config import DEFAULT, Rules
from termwise.sources.tables import save_table


def job_names() -> list[str]:
    """Public functions of ``termwise.jobs`` taking (spark, root), some also rules, and returning a DataFrame."""

    def is_job(fn) -> bool:
        sig = inspect.signature(fn)
        return list(sig.parameters) in (["spark", "root"], ["spark", "root", "rules"]) and sig.return_annotation in ("DataFrame", DataFrame)

    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith(("_", "build_")) and is_job(fn)
    )


def parse_rules(settings: list[str]) -> Rules:
    """The default rules with some replaced, each given as NAME=VALUE."""
    read = {str: str, int: int, bool: lambda text: {"true": True, "false": False}[text.lower()], dt.datetime: dt.datetime.fromisoformat}
    changed = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        kind = type(getattr(DEFAULT, name, None))
        if kind not in read:
            raise ValueError(f"no rule {name!r} that can be set from text")
        try:
            changed[name] = read[kind](text)
        except (KeyError, ValueError):
            raise ValueError(f"{text!r} is no value for the rule {name}") from None
    return dataclasses.replace(DEFAULT, **changed)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m termwise", description="Run one enrollment analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--rule", action="append", default=[], metavar="NAME=VALUE", help="set a business rule, such as target_term=202040")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.tables:
        parser.error("give a job name from --list and a table folder")
    job, options = getattr(jobs, args.job), {}
    if args.rule:
        if "rules" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no rules")
        try:
            options["rules"] = parse_rules(args.rule)
        except ValueError as error:
            parser.error(str(error))
    spark = SparkSession.builder.appName(f"termwise-{args.job}").getOrCreate()
    df = job(spark, args.tables, **options)
    if args.output:
        save_table(df, args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        print(df.count())


if __name__ == "__main__":
    main()
