"""Registry of the batch jobs by name, for the command-line runner."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quill.plans.catalog import importance, products
from quill.plans.credit import credit, monitoring
from quill.plans.models import credit_decisions, credit_models, credit_validation, rating_models, review_models
from quill.plans.reviews import examples, fair_ratings, highlights, overlap, recommend, reviews
from quill.plans.text import titles

MODULES = [products, importance, reviews, examples, overlap, recommend, highlights, fair_ratings, credit, monitoring,
           credit_models, credit_validation, credit_decisions, rating_models, review_models, titles]


def batch_jobs() -> dict[str, Callable]:
    """Public functions of the job modules that take ``(spark, root, ...)`` and return a
    DataFrame."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation in ("DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def accepts_output(fn: Callable) -> bool:
    return "output" in inspect.signature(fn).parameters
