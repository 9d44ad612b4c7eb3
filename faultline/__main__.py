"""Run one job over a folder of tables and store its result.

    spark-submit --py-files faultline.zip -m faultline JOB TABLES_DIR OUTPUT [--format parquet]
        [--source kafka --source-option kafka.bootstrap.servers=HOST:PORT --source-option subscribe=TOPIC]
        [--out-dir DIR] [--start TIME] [--end TIME]

``JOB`` is a job name from :mod:`faultline.plans` (``python -m faultline --list`` prints them).
Jobs over the message topic read it from ``--source`` when that is given; every reader option but the data source's name
is a ``--source-option``. ``--out-dir`` is the folder of the tables that a job keeps, and times are in ISO form.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import UTC, datetime

from faultline.plans import feeds, generation, signals, streams, topics
from faultline.session import build_session
from faultline.sources.topics import Transport

_MODULES = (signals, feeds, topics, generation, streams)


def jobs() -> dict:
    """Every public job: functions of (spark, tables_dir) defined in the plan modules."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def _utc(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _option(text: str) -> tuple[str, str]:
    name, sign, value = text.partition("=")
    if not sign:
        raise argparse.ArgumentTypeError(f"{text} isn't NAME=VALUE")
    return name, value


def job_settings(args: argparse.Namespace) -> dict:
    """The optional parameters of a job that the command line sets."""
    source = Transport(args.source, args.source_path, dict(args.source_option)) if args.source else None
    given = {"source": source, "out_dir": args.out_dir, "start": args.start, "end": args.end}
    return {name: value for name, value in given.items() if value is not None}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="faultline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--source", help="data source of the topic: kafka or a file format")
    parser.add_argument("--source-path", help="folder of a topic kept as files")
    parser.add_argument("--source-option", type=_option, action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out-dir")
    parser.add_argument("--start", type=_utc)
    parser.add_argument("--end", type=_utc)
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.tables_dir or not args.output:
        parser.error("give a known JOB, TABLES_DIR and OUTPUT")
    settings = job_settings(args)
    parameters = inspect.signature(registry[args.job]).parameters
    unknown = sorted(set(settings) - set(parameters))
    needed = sorted(n for n, p in list(parameters.items())[2:] if p.default is p.empty and n not in settings)
    if unknown or needed:
        parser.error(f"{args.job} doesn't take {', '.join(unknown)}" if unknown else f"{args.job} needs {', '.join(needed)}")
    spark = build_session(app_name=f"faultline-{args.job}")
    registry[args.job](spark, args.tables_dir, **settings).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
