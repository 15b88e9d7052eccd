"""Repeated lines against a plain search of all earlier windows."""

import random
import time

import numpy as np
import pytest

from shelfwatch.llm import line_runs


def plainly_deleted(docs, window, long_line):
    """Line numbers of each document in a window that occurred before, without lines of the first copy."""
    seen, gone = {}, {}
    for doc_id, text in sorted(docs):
        lines = [line for line in (text or "").split("\n") if line.split()]
        gone[doc_id] = set()
        for i in range(len(lines)):
            spans = [window] if i + window <= len(lines) else []
            for span in spans + [1] * (len(lines[i].split()) >= long_line):
                first = seen.setdefault(tuple(lines[i : i + span]), (doc_id, i))
                begin = max(i, first[1] + span) if first[0] == doc_id else i
                if first != (doc_id, i):
                    gone[doc_id].update(range(begin, i + span))
    return gone


@pytest.mark.parametrize("window", [1, 2, 4])
def test_deleted_lines_match_a_plain_search(make_docs, window):
    draw = random.Random(window)
    lines = ["a", "b", "c", "d d", "e", "", " ", "long " * 6, "long line " * 4]
    docs = [(i, "\n".join(draw.choices(lines, k=draw.randrange(40)))) for i in range(60)]
    docs += [(100, None), (101, "\n\n")]
    expected = plainly_deleted(docs, window, long_line=6)
    found = {r.doc_id: r for r in line_runs.drop_repeated_lines(make_docs(docs).repartition(5), window, long_line=6).collect()}
    for doc_id, text in docs:
        left, number = [], -1
        for line in (text or "").split("\n"):
            number += bool(line.split())
            if not line.split() or number not in expected[doc_id]:
                left.append(line)
        assert found[doc_id].text == (None if text is None else "\n".join(left))
        assert found[doc_id].n_deleted == len(expected[doc_id])


def test_only_window_minima_are_fingerprints():
    hashes = np.random.default_rng(3).integers(0, 2**60, 4000).astype(np.uint64)
    for window in (2, 8):
        minima = line_runs.window_minima(hashes, window)
        assert all(hashes[m] == hashes[i : i + window].min() for i, m in enumerate(minima))
        assert len(np.unique(minima)) < 1.2 * 2 / (window + 1) * len(hashes)


def test_blank_lines_stay_and_long_lines_go(make_docs):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"one\n\n{passage}"), (2, f"para one\n\npara two\n{passage}\n\nend"), (None, "para one\npara two\n"), (2, "other\ntext")]
    found = {(r.doc_id, r.text) for r in line_runs.drop_repeated_lines(make_docs(rows)).collect()}
    assert found == {(1, rows[0][1]), (2, "para one\n\npara two\n\nend"), (None, ""), (2, "other\ntext")}


def test_a_text_of_very_many_lines_takes_seconds(make_docs):
    block = "\n".join(f"line {i}" for i in range(1000))
    docs = make_docs([(1, "\n".join([block] * 100)), (2, "\n".join([block] * 100))])
    began = time.monotonic()
    found = {r.doc_id: (r.text, r.n_deleted) for r in line_runs.drop_repeated_lines(docs).collect()}
    assert found == {1: (block, 99_000), 2: ("", 100_000)}
    assert time.monotonic() - began < 60
