"""SQL specifications (DuckDB dialect) stating what some named jobs return.

Each ``*.sql`` file beside a module is the body of one query over the
conformed tables ``c_lines``, ``c_orders``, ``c_suppliers``, ``c_ledger`` and
``c_status`` and the shared decision views (final profile ``f_*``, legacy
profile ``g_*``), which ``sources/conformed_tables.sql`` and
``operators/decisions.sql`` define from the raw tables.
Tests run these in DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _shared_views() -> str:
    """Conformed tables, then the decision views several queries share."""
    return "\n".join(
        [
            (_ROOT / "sources" / "conformed_tables.sql").read_text().strip(),
            (_ROOT / "operators" / "decisions.sql").read_text().strip(),
        ]
    )


def sql_specs() -> dict[str, str]:
    """Query name -> full DuckDB SQL over the raw tables."""
    prefix = _shared_views()
    out = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        if path.name in ("conformed_tables.sql", "decisions.sql"):
            continue
        body = path.read_text().strip().rstrip(";")
        out[path.stem] = f"{prefix}\n{body}"
    return out
