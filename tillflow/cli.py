"""Run a deployment, maintain its tables, or run a single job over an extract."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from tillflow.dashboard.service import DOCUMENT_NAMES
from tillflow.feeds.halting import HaltingLoader
from tillflow.feeds.replay import replay
from tillflow.functions.clock import to_utc
from tillflow.maintenance.upkeep import backfill_fields
from tillflow.plans.deployment import Deployment
from tillflow.plans.settings import FEEDS_BY_NAME, Settings
from tillflow.schemas import FEEDS
from tillflow.session import build_session
from tillflow.sinks.parquet import write_parquet

_JOB_PACKAGES = "plans feeds dashboard streaming maintenance monitoring sales stock baskets models".split()
_ARGUMENT_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    if "settings" in arguments:
        settings = Settings.from_toml(arguments.settings)
        arguments.command(Deployment(build_session(), settings), arguments)
    else:
        arguments.command(arguments)


def jobs() -> dict[str, Callable]:
    """Return the available jobs by name. Each takes a Spark session and an extract folder."""
    modules = (import_module(f"tillflow.{package}.jobs") for package in _JOB_PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _set_up(deployment: Deployment, _: Namespace) -> None:
    """Create any missing tables without starting the feeds."""
    print(*deployment.set_up(), sep="\n")


def _load(deployment: Deployment, arguments: Namespace) -> None:
    """Load the backlog of one or both feeds, then exit."""
    deployment.set_up()
    deployment.catch_up([FEEDS_BY_NAME[arguments.feed]] if arguments.feed else FEEDS)


def _run_once(deployment: Deployment, arguments: Namespace) -> None:
    """Publish and load all new data, write a dashboard snapshot, then exit."""
    deployment.run_once(arguments.as_of).orderBy("panel", "row_no").show(100)


def _run(deployment: Deployment, _: Namespace) -> None:
    """Publish, load and refresh the dashboard until interrupted or until a stream fails."""
    deployment.run()


def _show(deployment: Deployment, arguments: Namespace) -> None:
    """Print one of the dashboard's JSON documents."""
    deployment.store.register()
    print(
        deployment.dashboard.document(arguments.document, arguments.as_of)
        .head()
        .document
    )


def _replay(deployment: Deployment, arguments: Namespace) -> None:
    """Reprocess a feed's quarantined messages using the current rules."""
    deployment.set_up()
    outcomes = replay(
        deployment.store, FEEDS_BY_NAME[arguments.feed], deployment.settings.rules
    )
    outcomes.groupBy("first_reason", "outcome").count().show()


def _compact(deployment: Deployment, arguments: Namespace) -> None:
    """Compact the small files of a feed's table in place, without pausing ingestion."""
    print("compacted:", *deployment.compact(FEEDS_BY_NAME[arguments.feed]))


def _repair(deployment: Deployment, arguments: Namespace) -> None:
    """Deduplicate one monthly partition of a feed's table."""
    deployment.repair(FEEDS_BY_NAME[arguments.feed], arguments.month)


def _archive(deployment: Deployment, arguments: Namespace) -> None:
    """Archive the monthly partitions of a feed's table that are past their retention period."""
    for month, row_count in deployment.archive(
        FEEDS_BY_NAME[arguments.feed], arguments.as_of
    ).items():
        print(f"{month}: {row_count} rows")


def _backfill(deployment: Deployment, arguments: Namespace) -> None:
    """Backfill added fields in existing rows from the messages still retained in the topic."""
    feed = FEEDS_BY_NAME[arguments.feed]
    settings = deployment.settings
    if not settings.rules.added or "message_id" not in settings.traced_by:
        raise SystemExit("a backfill needs [rules.added], and message_id in traced_by")
    messages = deployment.topics[feed].read(deployment.spark)
    backfill_fields(deployment.store.tables[feed], messages, settings.rules.added)


def _halts(deployment: Deployment, arguments: Namespace) -> None:
    """Show the status of a feed's shards and the messages blocking them."""
    loader = deployment.loaders[FEEDS_BY_NAME[arguments.feed]]
    if not isinstance(loader, HaltingLoader):
        raise SystemExit('shards halt only under on_malformed = "halt"')
    loader.shards().orderBy("shard_id").show(1000)
    loader.halting_messages().orderBy("shard_id").show(1000, truncate=200)


def _list_jobs(_: Namespace) -> None:
    """List the jobs that run over an extract."""
    for name, job in jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: Namespace) -> None:
    """Run one job over an extract and either write its result or show the first rows."""
    job = jobs()[arguments.name]
    job_kwargs = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    result = job(build_session(), arguments.extract, **job_kwargs)
    if arguments.result:
        write_parquet(result, arguments.result)
    else:
        result.show(truncate=60)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and the extract folder."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_parsers(parser: ArgumentParser) -> None:
    """Add a subparser per job. Date/time options are required, except ``as_of`` (default: now)."""
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, job in jobs().items():
        subparser = subparsers.add_parser(name, description=inspect.getdoc(job))
        subparser.add_argument(
            "extract", help="the folder of an extract, or the root of a deployment"
        )
        subparser.add_argument(
            "--result", help="a new folder for the returned rows, as Parquet"
        )
        for parameter in _get_job_parameters(job):
            option_kwargs = {"type": _ARGUMENT_PARSERS.get(parameter.annotation, str)}
            if parameter.name == "as_of":
                option_kwargs |= {
                    "default": to_utc(None),
                    "help": "the present (UTC); default: now",
                }
            elif isinstance(parameter.default, date) or parameter.name == "month":
                option_kwargs |= {"required": True}
            else:
                option_kwargs |= {"default": parameter.default}
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **option_kwargs
            )


def _build_parser() -> ArgumentParser:
    options = {
        "settings": {"help": "the deployment's TOML file"},
        "feed": {"choices": FEEDS_BY_NAME},
        "--feed": {"choices": FEEDS_BY_NAME},
        "document": {"choices": DOCUMENT_NAMES},
        "month": {"type": int, "help": "yyyyMM"},
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "the present (UTC); default: now",
        },
    }
    commands = {
        "set-up": (_set_up, "settings"),
        "load": (_load, "settings", "--feed"),
        "run": (_run, "settings"),
        "run-once": (_run_once, "settings", "--as-of"),
        "show": (_show, "settings", "document", "--as-of"),
        "replay": (_replay, "settings", "feed"),
        "compact": (_compact, "settings", "feed"),
        "repair": (_repair, "settings", "feed", "month"),
        "archive": (_archive, "settings", "feed", "--as-of"),
        "backfill": (_backfill, "settings", "feed"),
        "halts": (_halts, "settings", "feed"),
        "jobs": (_list_jobs,),
        "job": (_run_job,),
    }
    parser = ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, *option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **options[option])
    _add_job_parsers(subparsers.choices["job"])
    return parser
