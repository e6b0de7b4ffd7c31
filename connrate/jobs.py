"""Discovery of batch and streaming jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from connrate import plans, streaming

type Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public job functions whose only positional parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module.name)).items():
                if (
                    _is_job(member)
                    and member.__module__ == module.name
                    and name[0] != "_"
                ):
                    jobs[name] = member
    return jobs


def get_option_names(job: Job) -> list[str]:
    """Return the names of a job's keyword-only parameters."""
    return inspect.getfullargspec(job).kwonlyargs


def _is_job(member: object) -> bool:
    arg_names = (
        inspect.getfullargspec(member).args if inspect.isfunction(member) else None
    )
    return arg_names == ["spark", "data_dir"]
