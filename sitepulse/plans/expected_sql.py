"""Expected-result SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, over the tables registered as views
under their own names, exactly what the job of the same name returns with
its default parameters.  The test suite runs them on DuckDB and compares.
Jobs that need lenient JSON parsing or invalid-UTF-8 decoding have no file.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str | None:
    """The expected-result SQL of job ``name``, or None."""
    path = resources.files("sitepulse.plans").joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    lines = [ln for ln in path.read_text(encoding="utf-8").splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def expected_sql_names() -> list[str]:
    folder = resources.files("sitepulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
