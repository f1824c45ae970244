"""Reference SQL (DuckDB dialect) of the queries that SQL can state, used as
independent checks of the Spark jobs. A file may start with ``-- view: name``
lines naming other files it reads as views."""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def views_of(name: str) -> list[str]:
    return [line.split(":", 1)[1].strip() for line in _text(name).splitlines() if line.startswith("-- view: ")]


def body(name: str) -> str:
    return "\n".join(line for line in _text(name).splitlines() if not line.startswith("-- view: ")).strip()


def standalone(name: str) -> str:
    """The query with the views it reads inlined as common table expressions."""
    views = views_of(name)
    if not views:
        return body(name)
    ctes = ",\n".join(f"{v} AS (\n{body(v)}\n)" for v in views)
    return f"WITH {ctes},\n_result AS (\n{body(name)}\n)\nSELECT * FROM _result"
