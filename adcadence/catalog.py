"""Registry of jobs by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from adcadence.plans.activity import jobs as activity
from adcadence.plans.ads import jobs as ads
from adcadence.plans.feeds import jobs as feeds
from adcadence.plans.models import jobs as models
from adcadence.plans.quality import jobs as quality
from adcadence.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(feeds, ads, quality, activity, models, streaming)
