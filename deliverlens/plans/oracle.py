"""Reference SQL for the reports, one DuckDB statement per ``<report>.sql`` file.

The statements state what each report returns over the input tables
registered as views under their own names (``delivery_orders``,
``user_actions`` and so on).  They are written independently of the
Spark plans and serve as cross-checks: ratios are rounded in exact
integer arithmetic because DuckDB divides decimals in floating point.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_statements() -> dict[str, str]:
    """Report name to DuckDB SQL, for every report that has a statement."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


def register_views(con, folder: str) -> None:
    """Register each input Parquet table under ``folder`` as a DuckDB view."""
    from deliverlens.sources.schemas import SCHEMAS
    from deliverlens.sources.tables import table_path

    for name in SCHEMAS:
        path = table_path(folder, name)
        source = f"{path}/*.parquet" if Path(path).is_dir() else path
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
