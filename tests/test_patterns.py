"""Frequent category patterns against counting every combination."""

import itertools
import math
import random
from collections import Counter

import pytest

from breachlens.operators.analytics import frequent_patterns
from breachlens.schemas import CATEGORY_FIELDS


def test_patterns_equal_plain_counts(spark):
    draw = random.Random(6)
    rows = [tuple(f"{field}{min(draw.randrange(9), draw.randrange(9))}" for field in range(6)) for _ in range(300)]
    rows += [("rare", *rows[0][1:])] * 2 + [("just enough", "x", "x", "x", "x", "x")] * 31 + [rows[0]] * 2767
    assert len(rows) == 3100
    counts = Counter()
    for row, times in Counter(rows).items():
        for size in range(1, 7):
            for fields in itertools.combinations(range(6), size):
                counts[tuple(row[f] if f in fields else None for f in range(6))] += times
    wanted = {pattern: count for pattern, count in counts.items() if 100 * count >= len(rows)}
    found = frequent_patterns(spark.createDataFrame(rows, CATEGORY_FIELDS)).collect()
    assert {tuple(row)[:6]: row["incident_count"] for row in found} == wanted and len(found) == len(wanted)
    for row in found:
        alone = math.prod(counts[tuple(v if f == own else None for f in range(6))] / len(rows)
                          for own, v in enumerate(tuple(row)[:6]) if v is not None)
        assert row["share"] == row["incident_count"] / len(rows)
        assert row["lift"] == pytest.approx(row["share"] / alone)


def test_no_incidents_have_no_patterns(spark):
    assert frequent_patterns(spark.createDataFrame([], ", ".join(f"{f} string" for f in CATEGORY_FIELDS))).isEmpty()
