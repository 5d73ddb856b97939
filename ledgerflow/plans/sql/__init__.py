"""Reference SQL (DuckDB dialect) stating what some reports return.

Each `<name>.sql` file is a SELECT over the detail tables registered as views
under their own names; files that need the current rows and the quarter's
marts are appended to `current_inputs.sql`, which defines them as CTEs. The
test suite runs them on DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources



def reference_sql(name: str) -> str:
    """The full reference statement for report `name`."""
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    prefix = resources.files(__package__).joinpath("current_inputs.sql").read_text(encoding="utf-8")
    return prefix + "\n" + body


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "current_inputs.sql"
    )
