"""JSON serialization for checks, so they can be defined in a config file and run without code.

Each check is a JSON object with a ``kind`` and the fields of that class in ``checks``, for example
``{"kind": "Unique", "name": "one_per_day", "table": "sale", "columns": ["shop", "day"]}``.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from tablemend.operators.checks import (
    Check,
    Condition,
    ForeignKey,
    Parent,
    Summary,
    Unique,
)

_KINDS = {cls.__name__: cls for cls in (Unique, ForeignKey, Condition, Summary)}


def check_to_json(check: Check) -> str:
    """Serialize a check to JSON. Checks with a ``rows`` callable cannot be serialized."""
    if getattr(check, "rows", None):
        raise ValueError(f"the check {check.name} is defined in code")
    settings = {name: value for name, value in asdict(check).items() if value}
    return json.dumps({"kind": type(check).__name__, **settings})


def checks_from_json(text: str) -> list[Check]:
    """Deserialize checks from a JSON array of check settings."""
    return [_build(**settings) for settings in json.loads(text)]


def get_required_tables(checks: list[Check]) -> list[str]:
    """Return the sorted names of all tables referenced by the checks."""
    table_names = {
        getattr(check, attr, None)
        for check in checks
        for attr in ("table", "parent", "child")
    }
    table_names |= {
        parent.table for check in checks for parent in getattr(check, "parents", ())
    }
    return sorted(table_names - {None})


def _build(kind: str, **settings) -> Check:
    if kind not in _KINDS:
        raise ValueError(
            f"unknown kind of check {kind!r}; expected one of {', '.join(_KINDS)}"
        )
    if "parents" in settings:
        settings["parents"] = [Parent(**parent) for parent in settings["parents"]]
    return _KINDS[kind](**settings)
