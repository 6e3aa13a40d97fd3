"""Materialised tree paths such as ``/1/12/3/``.

A path is a list of levels; each level is one or more integers separated by
dots (``/1.1/`` sits between ``/1/`` and ``/2/``).  Paths are compared level by
level as integers, so ``/01/`` equals ``/1/`` and ``/2/`` sorts before
``/10/``.  The canonical text of a path (what joins compare) is rebuilt from
the integers; the root is ``/`` and has no parent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def levels(path: Column) -> Column:
    """``'/1/12/'`` -> ``['1', '12']``; ``'/'`` -> ``[]``; NULL stays NULL."""
    return F.filter(F.split(F.trim(path), "/"), lambda s: s != F.lit(""))


def _canonical_level(level: Column) -> Column:
    return F.array_join(
        F.transform(F.split(level, r"\."), lambda x: x.try_cast("int").cast("string")), ".")


def canonical_levels(path: Column) -> Column:
    return F.transform(levels(path), _canonical_level)


def _text_of(lv: Column) -> Column:
    return F.when(F.size(lv) == 0, F.lit("/")).otherwise(
        F.concat(F.lit("/"), F.array_join(lv, "/"), F.lit("/")))


def path_key(path: Column) -> Column:
    """Canonical text of a path (``'/01/2/'`` -> ``'/1/2/'``)."""
    return _text_of(canonical_levels(path))


def parent_key(path: Column) -> Column:
    """Canonical text of the parent; NULL for the root and for NULL."""
    lv = canonical_levels(path)
    return F.when(F.size(lv) > 0, _text_of(F.slice(lv, 1, F.size(lv) - 1)))


def depth(path: Column) -> Column:
    return F.size(levels(path))


def ancestor_keys(path: Column) -> Column:
    """Canonical texts of the path and all its ancestors, root first."""
    lv = canonical_levels(path)
    return F.transform(F.sequence(F.lit(0), F.size(lv)),
                       lambda i: _text_of(F.slice(lv, 1, i)))


def sort_key(path: Column) -> Column:
    """Depth-first order key: ``array<array<int>>`` compared level by level."""
    return F.transform(levels(path),
                       lambda lv: F.transform(F.split(lv, r"\."), lambda x: x.try_cast("int")))
