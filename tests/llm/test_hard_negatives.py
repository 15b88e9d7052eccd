"""Hard negatives against a search through all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from shelfwatch.llm.hard_negatives import hard_negatives, strassen

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


def test_strassen_equals_the_plain_product():
    draw = np.random.default_rng(1)
    for rows, inner, columns in ((1, 1, 1), (70, 65, 129), (130, 200, 67), (0, 3, 4)):
        a, b = draw.integers(-(2**20), 2**20, (rows, inner)), draw.integers(-(2**20), 2**20, (inner, columns))
        assert (strassen(a, b) == a @ b).all()
    huge = draw.integers(-(2**40), 2**40, (140, 140))
    assert (strassen(huge, huge) == huge @ huge).all()


def _searched(rows):
    usable = {}
    for vec_id, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, l) for i, (l, other) in usable.items())
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            inside = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found |= {(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(inside[:3], 1)}
    return found


def test_equals_a_search_through_all_pairs(spark):
    draw = random.Random(2)
    # Few distinct values, so that many scores are equal.
    rows = [(i, [draw.choice([0.0, 0.25, 0.5, 0.7, -0.1]) for _ in range(6)], draw.choice([0, 0, 0, 1, 2]), "x") for i in range(300)]
    rows += [(300, None, 1, None), (305, [0.5, None], 1, None), (310, [float("nan")] * 6, 1, None),
             (315, [0.5] * 6, None, None), (320, [float("inf")] * 6, 0, None), (325, [0.5, 0.5], 0, None), (330, [], 0, None)]
    found = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, block=64)
    columns = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    counted = found.count()
    found = [tuple(row[c] for c in columns) for row in found.collect()]
    assert counted == len(found)
    assert len(found) == len(set(found)) and set(found) == _searched(rows)


def test_repeated_rows_and_empty_table(spark):
    rows = [(i, [1 - i / 10, i / 10], i % 2, "x") for i in range(8)]
    once = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).collect()
    twice = hard_negatives(spark.createDataFrame(rows * 2, VECTORS), F.col("vec_id") == 0).collect()
    assert once and sorted(once) == sorted(twice)
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0).collect() == []
