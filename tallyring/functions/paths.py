"""Column expressions over slash-separated tree paths.

A valid path is ``/`` followed by non-empty segments joined by ``/`` with no
trailing ``/``; any character other than ``/`` may appear in a segment. The root
``/`` is implicit: it is every top-level path's parent but is not a valid path
to create, set or delete.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT = "/"
VALID_PATH = "\\A(/[^/]+)+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_path(p: Column | str) -> Column:
    """True for a valid non-root path; false for NULL and every malformed path."""
    return F.coalesce(_col(p).rlike(VALID_PATH), F.lit(False))


def path_problem(p: Column | str) -> Column:
    """Why a path is invalid (NULL when it is valid): the first of ``null``,
    ``empty``, ``relative``, ``root``, ``trailing_slash``, ``empty_segment``."""
    p = _col(p)
    return (
        F.when(p.isNull(), "null")
        .when(p == "", "empty")
        .when(~p.startswith("/"), "relative")
        .when(p == "/", "root")
        .when(p.endswith("/"), "trailing_slash")
        .when(p.contains("//"), "empty_segment")
    )


def parent_path(p: Column | str) -> Column:
    """The path without its last segment; ``/`` for top-level paths."""
    head = F.regexp_extract(_col(p), "(?s)\\A(.*)/[^/]*\\z", 1)
    return F.when(_col(p).isNull(), None).when(head == "", F.lit(ROOT)).otherwise(head)


def last_segment(p: Column | str) -> Column:
    """The name of a node: its path's last segment."""
    return F.substring_index(_col(p), "/", -1)


def depth(p: Column | str) -> Column:
    """Number of segments (``/`` has 0)."""
    p = _col(p)
    return F.when(p == ROOT, F.lit(0)).otherwise(F.size(F.split(p, "/", -1)) - 1).cast("int")


def proper_ancestors(p: Column | str, include_root: bool = False) -> Column:
    """Array of a valid path's ancestors, shortest first, excluding the path itself.

    ``/a/b/c`` gives ``['/a', '/a/b']`` (plus ``/`` first when ``include_root``).
    """
    segs = F.split(_col(p), "/", -1)
    n = F.size(segs)
    prefixes = F.transform(
        F.sequence(F.lit(2), F.greatest(n - 1, F.lit(2))),
        lambda i: F.array_join(F.slice(segs, 1, i), "/"),
    )
    prefixes = F.when(n > 2, prefixes).otherwise(F.array().cast("array<string>"))
    if include_root:
        prefixes = F.concat(F.array(F.lit(ROOT)), prefixes)
    return prefixes


def self_and_ancestors(p: Column | str) -> Column:
    """Array of the path and its proper ancestors (root excluded)."""
    return F.concat(proper_ancestors(p), F.array(_col(p)))
