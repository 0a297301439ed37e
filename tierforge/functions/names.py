"""Helpers for user-entered table and column names in control and mapping tables."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize(name: str) -> str:
    """Lowercase a name and strip leading and trailing spaces."""
    return name.strip(" ").lower()


def normalized(name: Column | str) -> Column:
    """Column expression equivalent of ``normalize``."""
    return F.lower(F.trim(name))


def sanitize_name(name: str) -> str:
    """Return ``name`` if it is a safe directory name, otherwise a slug with a hash suffix to avoid collisions."""
    if re.fullmatch(r"[a-z0-9][a-z0-9_]{0,127}", name):
        return name
    return "_".join(
        [
            *re.findall("[a-z0-9]+", name[:64]),
            hashlib.sha256(name.encode()).hexdigest()[:12],
        ]
    )


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def unused_name(existing_names: Iterable[str], name: str) -> str:
    """Append underscores to a lowercase ``name`` until it collides with no existing name, ignoring case."""
    existing_names = {existing.lower() for existing in existing_names}
    while name in existing_names:
        name += "_"
    return name


def index_by_normalized_name(names: Iterable[str]) -> dict[str, str]:
    return {normalize(name): name for name in names}


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
