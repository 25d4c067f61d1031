"""Jobs that write data: loads, maintenance, database import and export, and publishing.

Each job is idempotent: it commits parent tables first and skips rows that are already stored, so
rerunning it, even after an interruption at any point, never loses or duplicates a row.
"""

from collections.abc import Callable

# Called with the name of each load step as soon as that step is committed.
StepListener = Callable[[str], None]


def noop_listener(step: str) -> None:
    """Ignore step notifications."""
