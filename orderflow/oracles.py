"""Reference SQL of the jobs that have one, keyed by job name."""

from orderflow import sql


def all_oracles() -> dict[str, str]:
    return {name: sql.query(name) for name in sql.names()}
