"""Generate column names from category values."""

import re

MAX_SLUG_LENGTH = 48


def slugify(category: str) -> str:
    """Turn a category into a snake_case name: ``Other/Unknown`` gives ``other_unknown``."""
    words = re.findall(
        r"[a-z0-9]+", category.lower().replace("<", " lt ").replace(">", " gt ")
    )
    return "_".join(words)[:MAX_SLUG_LENGTH].rstrip("_") or "blank"


def numbered_slug(category: str, number: int) -> str:
    """Slugify a discovered category. The numeric suffix stops ``Heart Rate`` and ``heart rate`` from colliding."""
    return f"{slugify(category)}_{number}"
