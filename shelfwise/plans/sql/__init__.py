"""Reference SQL for DuckDB that states what each exact job returns.

Each ``<name>.sql`` is a plain SELECT over the source tables (and, where a
first line ``-- uses: a, b`` says so, over other named results).  Tests run
the SQL in DuckDB over the same Parquet files and compare it with the
Spark job.  The SQL is a specification for testing, not the execution path.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def statement(name: str) -> str:
    """The SELECT for ``name`` with the results it uses inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses((HERE / f"{n}.sql").read_text()):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = (HERE / f"{name}.sql").read_text().strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{(HERE / f'{d}.sql').read_text().strip().rstrip(';')}\n)" for d in order)
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    rest = "\n".join(lines).lstrip()
    if rest[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"
