"""Each exact result stated a second time, in plain SQL, as documentation and as a check.

The statements lie in the `sql` folder beside the code they describe. They are written for DuckDB,
read the input tables by name, and favour being obvious over being fast. A first line such as
`-- uses: kept_rows` names other statements that one builds on.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_sql_definitions() -> set[str]:
    """The names of all statements. One named like a job states that job's result."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def build_sql(name: str) -> str:
    """The statement of that name, made self-contained."""
    parts = ",\n".join(
        f"{part} AS (\n{_read_sql(part)})"
        for part in [*_resolve_dependencies(name), name]
    )
    return f"WITH {parts}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """All statements that one builds on, each after those it needs itself."""
    declared = re.match(r"-- uses: (.+)", _read_sql(name))
    direct = declared[1].split(", ") if declared else []
    return list(
        dict.fromkeys(
            part for used in direct for part in [*_resolve_dependencies(used), used]
        )
    )
