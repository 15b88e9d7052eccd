import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import exact_copies, jobs, near_copies
from shelfwatch.llm.components import connected_components
from shelfwatch.llm.exact_copies import DigestIndex


def words(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(count)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_groups_match_a_plain_computation(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    groups = {}
    for row in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect():
        text = row.text or ""
        digest = hashlib.sha256(re.sub("[ \t-\r]", "", text).encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text), row.doc_id))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], d) for d, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r)[1:] for r in jobs.exact_duplicates(spark, path).collect()} == expected


def test_exact_copies_of_odd_rows(make_docs):
    docs = make_docs([(1, None), (2, " \n"), (3, "a b"), (3, "a b"), (None, "ab"), (5, "x" * 100_000)])
    docs = docs.withColumn("digest", F.lit("clash")).withColumn("row", F.lit(1))
    rows = exact_copies.exact_copies(docs).collect()
    assert sorted((r.keep_id, r.group_size, r.kept) for r in rows) == [
        (2, 2, False), (2, 2, True), (3, 3, False), (3, 3, False), (3, 3, True), (5, 1, True)
    ]
    assert exact_copies.exact_copies(make_docs([])).count() == 0


def test_index_grows_finds_and_deletes():
    index = DigestIndex(buckets=2)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for number, digest in enumerate(digests):
        assert index.get(digest) is None
        index.put(digest, (number,))
    assert index.buckets > 512
    for digest in digests[::2]:
        index.delete(digest)
    assert [index.get(d) for d in digests] == [None if i % 2 == 0 else (i,) for i in range(3000)]


def test_retired_digests_leave_the_index(make_docs):
    first = exact_copies.text_digests(make_docs([(1, "one"), (2, "two"), (3, "two")]))
    live = exact_copies.digest_groups(first)
    gone = first.where("doc_id = 1").select("digest")
    later = exact_copies.text_digests(make_docs([(7, "two"), (8, "new")]))
    groups = exact_copies.digest_groups(later, live, gone).collect()
    assert sorted((g.keep_id, g.copies) for g in groups) == [(2, 3), (8, 1)]


def test_components_match_union_find(spark):
    draw = random.Random(3)
    links = [(draw.randrange(120), draw.randrange(120)) for _ in range(70)] + [(i, i + 1) for i in range(200, 230)]
    group = {n: {n} for link in links for n in link}
    for a, b in links:
        if group[a] is not group[b]:
            merged = group[a] | group[b]
            for n in merged:
                group[n] = merged
    expected = {n: min(g) for n, g in group.items() if len(g) > 1}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def test_alignment_equals_longest_common_subsequence():
    draw = random.Random(5)
    for _ in range(50):
        one, two = (draw.sample(range(14), draw.randint(4, 12)) for _ in range(2))
        length = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
        for i, j in itertools.product(range(len(one)), range(len(two))):
            length[i + 1][j + 1] = length[i][j] + 1 if one[i] == two[j] else max(length[i][j + 1], length[i + 1][j])
        common = length[-1][-1]
        found = near_copies.aligned_similarity(np.array(one), np.array(two), least=0.0)
        assert found == common / (len(one) + len(two) - common)


def test_near_copies_are_grouped_and_reordered_text_is_not(make_docs):
    base = words(1, 300)
    edited = [*base[:100], "changed", *base[101:250], *base[251:]]
    turned = [*base[150:], *base[:150]]
    rows = [(10, " ".join(base)), (4, "  ".join(edited)), (5, "\n".join(base)), (6, " ".join(turned))]
    rows += [(i, " ".join(words(i, 200))) for i in range(20, 40)]
    rows += [(50, None), (51, " "), (52, "too short"), (53, "too  short"), (54, "too long"), (52, "too short")]
    found = near_copies.near_copies(make_docs(rows).withColumn("component", F.lit(1))).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if r.group_id == 4} == {4, 5, 10}
    assert {r.group_id for r in found if r.doc_id in range(20, 40)} == set(range(20, 40))
    assert sorted((r.group_id, r.kept) for r in found if r.doc_id >= 50) == [
        (50, False), (50, True), (52, False), (52, False), (52, True), (54, True)
    ]
    assert next(r.group_id for r in found if r.doc_id == 6) == 6


def test_groups_of_edited_copies_match_a_comparison_of_all_pairs(make_docs):
    # Invented texts: copies of one text that is not among them, with up to nine changed words each.
    base, draw, rows = words(5, 300), random.Random(5), []
    for copy in range(20):
        edited = list(base)
        for at in draw.sample(range(300), draw.randint(1, 9)):
            edited[at] = f"new{draw.randrange(10**6)}"
        rows.append((copy, " ".join(edited)))
    shingles = [np.array([hash(tuple(t.split()[i : i + 5])) for i in range(296)]) for _, t in rows]
    group = list(range(20))
    for a, b in itertools.combinations(range(20), 2):
        if near_copies.aligned_similarity(shingles[a], shingles[b]) >= 0.8:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = near_copies.near_copies(make_docs(rows)).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group))


def test_many_edited_copies_are_all_found_with_few_comparisons(make_docs, monkeypatch):
    # Invented texts: 8 originals, each with 150 copies of one to six changed words.
    draw, rows = random.Random(7), []
    for original in range(8):
        base = words(original, 300)
        rows.append((original * 1000, " ".join(base)))
        for copy in range(1, 151):
            edited = list(base)
            for at in draw.sample(range(300), draw.randint(1, 6)):
                edited[at] = f"new{draw.randrange(10**9)}"
            rows.append((original * 1000 + copy, " ".join(edited)))
    shingles = {i: {hash(tuple(t.split()[k : k + 5])) for k in range(296)} for i, t in rows}
    group = {i: i for i in shingles}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    # Changed words only: no shingle moves, so common shingles are always in order.
    for a, b in itertools.combinations(shingles, 2):
        if a // 1000 == b // 1000 and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    compared, verify = [], near_copies._verified
    monkeypatch.setattr(near_copies, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    found = near_copies.near_copies(make_docs(rows)).collect()
    assert {r.doc_id: r.group_id for r in found} == {i: root(i) for i in shingles}
    assert sum(compared) < 30 * len(rows)


def test_a_heavily_edited_copy_is_not_compared_with_every_lighter_one(make_docs, monkeypatch):
    # Invented texts: an original, copies that lack a few of its words, and copies edited too much to belong to it.
    base, draw = words(9, 300), random.Random(9)
    rows = [(0, " ".join(base))]
    for copy in range(1, 121):
        gone = set(draw.sample(range(300), 3))
        rows.append((copy, " ".join(word for at, word in enumerate(base) if at not in gone)))
    for copy in range(200, 240):
        edited = list(base)
        for at in range(draw.randrange(20), 300, 37):
            edited[at] = f"new{draw.randrange(10**9)}"
        rows.append((copy, " ".join(edited)))
    shingles = {i: np.array([hash(tuple(t.split()[k : k + 5])) for k in range(len(t.split()) - 4)]) for i, t in rows}
    group = {i: i for i in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if group[a] != group[b] and near_copies.aligned_similarity(shingles[a], shingles[b]) >= 0.8:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    compared, possible = [], near_copies._still_possible
    monkeypatch.setattr(near_copies, "_still_possible", lambda *of: compared.append(possible(*of)) or compared[-1])
    found = near_copies.near_copies(make_docs(rows)).collect()
    assert {r.doc_id: r.group_id for r in found} == group
    assert len(set(group.values())) > 10
    assert compared[0].count() < len(rows)


def test_no_documents_have_no_near_copies(make_docs):
    assert near_copies.near_copies(make_docs([])).count() == 0
