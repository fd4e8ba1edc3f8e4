"""Reference SQL (DuckDB dialect) for the jobs, over the input tables
registered as views under their own names.

Each ``.sql`` file states what one job returns; the shared readers
(``accepted_orders``, ``accepted_verdicts``) are prepended as CTEs.  They are
used as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

SHARED = ("accepted_orders", "accepted_verdicts")


def text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def query(name: str) -> str:
    """The full SQL of one job, with the shared reader CTEs it uses."""
    body = text(name)
    ctes = [f"{s} AS (\n{text(s)}\n)" for s in SHARED if s in body and name != s]
    if not ctes:
        return body
    head = body.lstrip()
    if head.upper().startswith("WITH RECURSIVE"):
        return "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + head[len("WITH RECURSIVE") :]
    if head.upper().startswith("WITH"):
        return "WITH " + ",\n".join(ctes) + ",\n" + head[4:]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and p.name[:-4] not in SHARED
    )
