"""Order-insensitive comparison of result rows, with a tolerance for floating point."""

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("", None)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return ("d", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple((k, str(x)) for k, x in (_norm(v) for v in row))


def close(a, b, rel=1e-6, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, rel=1e-6):
    """Both are lists of tuples; compared as multisets."""
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} expected"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(close(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"
