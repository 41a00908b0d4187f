"""Reference SQL of the models, for testing the Spark plans against DuckDB.

Each ``<model>.sql`` file beside this module is a single SELECT over the raw
tables (registered as views under their source names) and over other models
by name.  Its first line may declare those models: ``-- needs: a, b``.
:func:`reference_sql` inlines the needed models as common table expressions,
so the result is one self-contained statement.

Three shorthands keep the money arithmetic exact in DuckDB, which divides
decimals as doubles and narrows decimal products:

* ``MULC(a, r)``: ``a * r`` rounded half away from zero to cents, NULL for a
  NULL or zero rate;
* ``DIVC(a, r)``: ``a / r`` likewise, computed in integer cents and
  millionths;
* ``RUN_TS``: the build's run timestamp, midnight UTC of the current day.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent

_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$")
_ARG = r"([\w.]+)"
_MULC = re.compile(rf"MULC\({_ARG},\s*{_ARG}\)")
_DIVC = re.compile(rf"DIVC\({_ARG},\s*{_ARG}\)")

RUN_TS_SQL = "CAST(date_trunc('day', now() AT TIME ZONE 'UTC') AS TIMESTAMP)"


def _mulc(m: re.Match) -> str:
    a, r = m.group(1), m.group(2)
    return f"(CASE WHEN {r} <> 0 THEN CAST(round(CAST({a} AS DECIMAL(38,2)) * {r}, 2) AS DECIMAL(18,2)) END)"


def _divc(m: re.Match) -> str:
    a, r = m.group(1), m.group(2)
    c = f"CAST(CAST({a} AS DECIMAL(38,2)) * 100 AS HUGEINT)"
    u = f"CAST(CAST({r} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    cents = f"sign({c}) * sign({u}) * ((2 * abs({c}) * 1000000 + abs({u})) // (2 * abs({u})))"
    return f"(CASE WHEN {r} <> 0 THEN CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END)"


def _expand(body: str) -> str:
    body = _MULC.sub(_mulc, body)
    body = _DIVC.sub(_divc, body)
    return body.replace("RUN_TS", RUN_TS_SQL)


@cache
def _read(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = text.strip().splitlines()
    needs: tuple[str, ...] = ()
    if lines and (m := _NEEDS.match(lines[0])):
        needs = tuple(n.strip() for n in m.group(1).split(",") if n.strip())
        lines = lines[1:]
    body = "\n".join(lines).strip().rstrip(";")
    return needs, _expand(body)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One DuckDB statement computing model ``name`` from the raw tables."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(path + (n,))}")
        for dep in _read(n)[0]:
            visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{_read(n)[1]}\n)" for n in order[:-1]]
    body = _read(name)[1]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f",\n__result AS (\n{body}\n)\nSELECT * FROM __result"
