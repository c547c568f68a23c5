"""Output name -> (spark, tables_dir) function, for the queries with reference SQL."""

from setpiece.plans import (
    corner_reports, corner_steps, corners, frames, matches, passing, possessions, quality, restatement, shots,
)

MODULES = [corner_steps, corners, matches, possessions, shots, passing, frames, quality, corner_reports, restatement]


def query(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise KeyError(name)
