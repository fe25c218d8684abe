"""Reference SQL for the deterministic jobs, written for DuckDB over the raw tables.

Each ``<job>.sql`` states what the job of that name returns, over views named after the raw
tables (movies, reviews, credits, people, training_reviews). Files that use the shared
definitions start with ``-- uses:`` and the names of the shared files they need.
"""

from __future__ import annotations

from importlib import resources

USES_MARK = "-- uses:"
PRELUDES = ("warehouse_prelude", "text_prelude")


def names() -> list[str]:
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files
                  if f.name.endswith(".sql") and f.name[:-4] not in PRELUDES)


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """The full SQL text of one job, with the shared definitions it uses inlined as CTEs."""
    lines = _read(name).splitlines()
    uses = [l for l in lines if l.startswith(USES_MARK)]
    body = "\n".join(l for l in lines if not l.startswith("--")).strip()
    if not uses:
        return body
    ctes = []
    for prelude in uses[0][len(USES_MARK):].split():
        text = "\n".join(l for l in _read(prelude).splitlines() if not l.startswith("--")).strip()
        ctes.append(text)
    prelude = ",\n".join(ctes)
    if body.upper().startswith(("SELECT", "PIVOT")):
        return f"WITH {prelude}\n{body}"
    return f"WITH {prelude},\n{body}"
