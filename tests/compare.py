"""Where the test tables are, and order-insensitive comparison of result rows with float tolerance."""

import datetime as dt
import math
import os
from decimal import Decimal

DATA_DIR = os.environ["TEST_DATA_DIR"]


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _same(a, b, rel=1e-6, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(left_rows, right_rows, columns):
    left = sorted((tuple(_norm(x) for x in r) for r in left_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in right_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert _same(x, y), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"
