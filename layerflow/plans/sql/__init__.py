"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named after the job it describes; ``-- @include name.sql``
pulls in a shared WITH clause.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    out = []
    for line in text.splitlines():
        if line.startswith("-- @include "):
            out.append(load(line.split()[-1][: -len(".sql")]))
        else:
            out.append(line)
    return "\n".join(out)


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )
