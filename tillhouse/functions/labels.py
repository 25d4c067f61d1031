"""Label rows with the conditions they satisfy."""

from collections.abc import Iterable, Mapping


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated names of the true conditions in order, or '' if there are none."""
    names = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in conditions.items()
    )
    return f"concat_ws(',', {names})"


def differing_fields(left: str, right: str, fields: Iterable[str]) -> str:
    """Return the comma-separated fields that differ between two structs (null-safe comparison)."""
    return concat_matching_names(
        {field: f"NOT {left}.{field} <=> {right}.{field}" for field in fields}
    )


def null_count(columns: Iterable[str]) -> str:
    """Count how many of the columns are null in each row."""
    return "({})".format(" + ".join(f"int({column} IS NULL)" for column in columns))
