"""All ready-made jobs by name. Each takes a session and a folder of tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyworks.analytics import jobs as analytics
from tallyworks.audit import jobs as audit
from tallyworks.ingest import jobs as ingest
from tallyworks.kpis import jobs as kpis
from tallyworks.plans import jobs as plans
from tallyworks.quality import jobs as quality
from tallyworks.reports import jobs as reports
from tallyworks.settlement import jobs as settlement

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (reports, kpis, ingest, quality, settlement, audit, analytics, plans)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
