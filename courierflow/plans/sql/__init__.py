"""SQL statements of what the jobs return, one file per job."""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The statement ``name``; ``{other}`` in it stands for the statement ``other``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda found: load(found[1]), text)


def all_statements() -> dict[str, str]:
    return {name: load(name) for name in available()}
