"""Checks for approximate quantiles: each value must occur in its group and sit within the
allowed rank distance of the exact rank ceil(q * n)."""

import bisect
import math
from collections import defaultdict


def check_quantiles(result_rows, value_rows, key_len, quantiles, tolerance=0.01):
    """``result_rows``: (key..., n, q1, q2, ...); ``value_rows``: (key..., value)."""
    groups = defaultdict(list)
    for row in value_rows:
        groups[tuple(row[:key_len])]
        if row[-1] is not None:
            groups[tuple(row[:key_len])].append(row[-1])
    assert len(result_rows) == len(groups)
    for row in result_rows:
        key = tuple(row[:key_len])
        values = sorted(groups[key])
        n = len(values)
        assert row[key_len] == n
        if n == 0:
            assert all(v is None for v in row[key_len + 1:])
            continue
        for q, got in zip(quantiles, row[key_len + 1:]):
            target = max(1, math.ceil(q * n))
            lo = bisect.bisect_left(values, got) + 1
            hi = bisect.bisect_right(values, got)
            assert hi >= lo, f"{got} is not a value of group {key}"
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= tolerance * n, (key, q, got, target, lo, hi)
