"""Person lists stored as the text of a list, e.g. ``['Ann Lee', "Pat O'Neil"]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted element: single quotes, or double quotes when the name holds
# an apostrophe.
QUOTED_ELEMENT = r"""'[^']*'|"[^"]*\""""


def parse_name_list(text: Column) -> Column:
    """The names of a stored list text, quotes stripped, order and repeats kept.

    Null stays null; empty text and ``[]`` give an empty list.
    """
    quoted = F.regexp_extract_all(text, F.lit(QUOTED_ELEMENT), 0)
    return F.transform(quoted, lambda q: q.substr(F.lit(2), F.length(q) - 2))


def distinct_names(text: Column) -> Column:
    """Each name of a stored list once, for counting articles rather than mentions."""
    return F.array_distinct(parse_name_list(text))
