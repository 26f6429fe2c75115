"""Column names of flat listing records.

Landing records are keyed by dotted JSON paths; the raw listing table names
each path in lower-case snake case.
"""

from __future__ import annotations

import re

# Path prefixes and whole names with a fixed short form.
PREFIXES = [
    ("result.pageContext.propertyData.", "prop_"),
    ("result.pageContext.", "page_"),
    ("staticQueryHashes.", "static_query_hash_"),
]
RENAMED = {
    "result.pageContext.propertyData._id": "prop_key",
}

_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_name(path: str) -> str:
    """``result.pageContext.propertyData.extras.extrasField.pBERRating`` ->
    ``prop_extras_extras_field_p_ber_rating``."""
    if path in RENAMED:
        return RENAMED[path]
    head = ""
    for prefix, short in PREFIXES:
        if path.startswith(prefix):
            head, path = short, path[len(prefix):]
            break
    body = _CAMEL.sub("_", path).lower()
    return head + re.sub(r"[.\-]", "_", body)
