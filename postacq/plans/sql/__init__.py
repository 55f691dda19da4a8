"""Reference SQL for the analysis, written independently of the DataFrame
code and used by the tests as a second opinion.

Each ``<name>.sql`` file is one SELECT over the raw tables (registered as
views under their own names) and over other results named on its first
line as ``-- uses: a, b``.  ``reference_sql`` inlines those results as CTEs,
dependencies first, so the returned text runs standalone in DuckDB.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def _load(name: str) -> tuple[list[str], str]:
    text = (HERE / f"{name}.sql").read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return uses, "\n".join(body).strip()


def _order(name: str, seen: dict[str, None]) -> None:
    uses, _ = _load(name)
    for dep in uses:
        if dep not in seen:
            _order(dep, seen)
    seen.setdefault(name, None)


def reference_sql(name: str) -> str:
    """Standalone SQL text for ``name`` with its dependencies inlined."""
    seen: dict[str, None] = {}
    _order(name, seen)
    deps = [d for d in seen if d != name]
    _, body = _load(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_load(d)[1]}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
