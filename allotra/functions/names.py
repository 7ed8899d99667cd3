"""Helpers for normalizing, quoting and renaming user-supplied column names."""

import re
import unicodedata
from collections.abc import Iterable, Sequence


def slug(header: str) -> str:
    """Normalize a header to lowercase ASCII words joined by underscores."""
    decomposed = unicodedata.normalize("NFKD", header)
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return "_".join(re.findall("[a-z0-9]+", unaccented.lower()))


def quoted(name: str) -> str:
    """Quote a name as an SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_comparable_sql(name: str, kind: str) -> str:
    """Return SQL for comparing a column. Types containing maps are not orderable, so use JSON."""
    return f"to_json({quoted(name)})" if "map<" in kind else quoted(name)


def rename_reserved_columns(names: Sequence[str], reserved: Iterable[str]) -> list[str]:
    """Return ``names`` with each reserved name prefixed with ``orig_`` until it is unique.

    Matching is case-insensitive, like Spark's column resolution.
    """
    reserved = {name.lower() for name in reserved}
    used_names = reserved | {name.lower() for name in names}
    output_names = []
    for name in names:
        if name.lower() in reserved:
            while name.lower() in used_names:
                name = f"orig_{name}"
            used_names.add(name.lower())
        output_names.append(name)
    return output_names
