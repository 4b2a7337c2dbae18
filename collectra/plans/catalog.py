"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from collectra.plans import (
    commission_jobs,
    diagnostic_jobs,
    ledger_jobs,
    operation_jobs,
    ownership_jobs,
    payroll_jobs,
    review_jobs,
    stream_jobs,
)

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    out: dict[str, Job] = {}
    for module in (ownership_jobs, ledger_jobs, commission_jobs, diagnostic_jobs, stream_jobs, review_jobs,
                   operation_jobs, payroll_jobs):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and _is_job(fn):
                out[name] = fn
    return out


def _is_job(fn) -> bool:
    code = getattr(fn, "__code__", None)
    required = code.co_argcount - len(fn.__defaults__ or ()) if code else 0
    return required == 2 and code.co_varnames[:2] == ("spark", "root")
