"""Reference SQL that states what each exactly-defined job returns, for DuckDB.

The statements run over views named after the input tables (``order_lines``,
``categories``, ``inventory_requests``, ...). They live in ``sql/`` beside the
jobs; shared CTEs are written once and pulled in with ``@@include name@@``, and
``@@features src name@@`` adds the feature CTE ``name`` over the CTE ``src``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"@@include ([a-z_]+)@@")
_FEATURES = re.compile(r"@@features ([a-z_]+) ([a-z_]+)@@")


def _read(name: str) -> str:
    text = resources.files("replenish.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def _expand(text: str) -> str:
    for _ in range(5):
        text = _INCLUDE.sub(lambda m: _read(m.group(1)), text)
        text = _FEATURES.sub(
            lambda m: _read("features_ctes").replace("@@src@@", m.group(1)).replace("@@name@@", m.group(2)),
            text,
        )
    return text


def reference_sql(name: str) -> str:
    """The complete statement of ``sql/<name>.sql`` with its shared CTEs expanded."""
    return _expand(_read(name))
