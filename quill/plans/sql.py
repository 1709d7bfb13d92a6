"""Reference SQL kept beside the jobs.

Several jobs ship a ``<job name>.sql`` file next to their module: the same result stated
as plain SQL over the input tables (DuckDB dialect), used to test the Spark plans.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ["quill.plans.catalog", "quill.plans.reviews", "quill.plans.credit",
            "quill.plans.models", "quill.plans.text", "quill.streaming"]


def reference_sql(name: str) -> str | None:
    for pkg in PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    out = {}
    for pkg in PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    return out
