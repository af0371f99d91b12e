"""Run one job: ``python -m wardscore train_and_predict DATA_DIR --output-dir OUT``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from types import ModuleType

from wardscore.clinical.mortality import Settings
from wardscore.plans import (
    audits,
    baselines,
    categories,
    evaluation,
    feature_steps,
    features,
    incremental,
    ingestion,
    kernels,
    readings,
    scoring,
    screening,
    sites,
    training,
)
from wardscore.session import build_session
from wardscore.streaming import feed, files

JOB_MODULES = (
    scoring,
    training,
    evaluation,
    sites,
    ingestion,
    features,
    readings,
    categories,
    audits,
    screening,
    baselines,
    kernels,
    incremental,
    feed,
    files,
    feature_steps,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return jobs by name. A job is a public function whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each additional parameter and training setting."""
    parser = argparse.ArgumentParser(
        prog="wardscore", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder with the input tables or CSV files"
        )
        subparser.add_argument(
            "--result",
            help="new folder for the result as Parquet; without it, rows are printed",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            default = parameter.default
            options = (
                asdict(default)
                if isinstance(default, Settings)
                else {parameter.name: default}
            )
            for option, value in options.items():
                subparser.add_argument(
                    "--" + option.replace("_", "-"),
                    default=value,
                    **_option_kwargs(value),
                )
    return parser


def _option_kwargs(default) -> dict:
    if default is False:
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "+"}
    return {"type": str if default is None else type(default)}


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = vars(build_parser(modules).parse_args(argv))
    job = args.pop("job")
    result_path = args.pop("result")
    if "settings" in inspect.signature(job).parameters:
        args["settings"] = Settings(
            **{field.name: args.pop(field.name) for field in fields(Settings)}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardscore").setLevel(logging.INFO)

    result = job(build_session(f"wardscore {job.__name__}"), **args)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()


if __name__ == "__main__":
    main()
