"""SQL statements of what the queries return, for checking the Spark plans.

Each ``<query>.sql`` file beside this module states one query's result in
portable SQL over the source tables registered as views under their own
names; tests run it in DuckDB and compare with the Spark result.  Run
dates follow the job defaults (the latest month in the data).
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
