"""Reference SQL for jobs whose result plain SQL can state, for checking them.

Each ``<job>.sql`` file beside this module is DuckDB SQL over the corpus tables
registered as views under their table names. Text rules are written out in
full: the whitespace class, the URL pattern and the token pattern match the
library's.
"""

from __future__ import annotations

from importlib import resources

WS = r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, with the whitespace class filled in."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8").replace("{WS}", WS)
    return dict(sorted(out.items()))
