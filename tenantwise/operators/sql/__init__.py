"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

``warehouse.sql`` defines the cleaned tables, the sales fact and the ledger
as common table expressions over the raw tables, written independently of
the Spark code.  Each other ``<query>.sql`` file continues that WITH clause:
it starts either with ``SELECT`` or with ``, name AS (...)`` for more CTEs.
Tests run these over the raw Parquet files and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "warehouse.sql"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def oracle_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name != PRELUDE)


def oracle(name: str) -> str:
    body = _read(f"{name}.sql").strip().rstrip(";")
    return _read(PRELUDE).rstrip().rstrip(";") + "\n" + body + "\n"


def load_oracles() -> dict[str, str]:
    return {name: oracle(name) for name in oracle_names()}
