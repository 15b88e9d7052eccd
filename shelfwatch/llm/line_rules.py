"""Clean documents line by line, then reject those that lose too much.

Each line is judged on its own: navigation bars, lines full of symbols or in
capitals, stuttering, long lines without any punctuation and known boilerplate
fail.  A document stays if enough of its words are left, and if it is neither
too short nor too repetitive as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwatch.llm.textarrays import Texts, mix, shingle_hashes, text_slices

#: Phrases of website boilerplate as patterns, in lower case.
BOILERPLATE = (
    "(accept|allow|reject) (all )?cookies",
    "(this|our) (site|website) uses cookies",
    "(cookie|privacy) (notice|policy|settings|statement)",
    "terms (and conditions|of service|of use)",
    "all rights reserved",
    "licensed under",
    "powered by wordpress",
    "(enable|requires) javascript",
    "(sign up|subscribe) (for|to) our newsletter",
    "(follow|like) us on",
    "share (on|this on) (facebook|linkedin|twitter)",
    "(click|tap) here",
    "skip to (main )?content",
    "back to top",
    "(log|sign) in (or|to) (comment|continue|register|sign up)",
    "leave a (comment|reply)",
    "add to (basket|cart|wishlist)",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "tous droits réservés",
    "politique de confidentialité",
    "todos los derechos reservados",
    "política de (cookies|privacidad)",
)
#: A boilerplate phrase fails lines of at most this many words.
BOILERPLATE_WORDS = 25
#: Shares of a line's words from which it fails.
SEPARATOR_SHARE, SYMBOL_SHARE, CAPITALS_SHARE, STUTTER_SHARE = 0.2, 0.3, 0.7, 0.3
#: Lines of fewer words are not judged by capitals; longer ones than the second need punctuation.
CAPITALS_WORDS, PUNCTUATION_WORDS = 4, 40
#: A document is rejected when more of its words are lost.
MOST_LOST = 0.25
#: Limits for a whole document: fewest words, and largest share of words in repeated 3-word windows.
FEWEST_WORDS, MOST_REPEATED = 50, 0.5

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_SEPARATORS = np.isin(np.arange(256), np.frombuffer(b"|>/-*", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LOWER = (np.arange(256) >= 97) & (np.arange(256) <= 122)
_MARKS = np.isin(np.arange(256), np.frombuffer(b".!?;:,", np.uint8))
# Looked for ahead of each place, so that a match may overlap another one.
_PHRASES = re.compile(f"(?=({'|'.join(BOILERPLATE)}))".encode())


def _within(members: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many true values lie in each span."""
    total = np.concatenate([[0], np.cumsum(members, dtype=np.int64)])
    return total[ends] - total[starts]


def _repeated_words(words: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Words of each text that lie in a 3-word window found twice or more in it."""
    windows, of = shingle_hashes(words, owner, count, 3)
    _, inverse, times = np.unique(mix(windows + mix(of.astype(np.uint64), seed=3)), return_inverse=True, return_counts=True)
    first_word, first_window = np.searchsorted(owner, of), np.searchsorted(of, of)
    at = (first_word + np.arange(len(of)) - first_window)[times[inverse] > 1]
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + 3, -1)
    return np.bincount(owner, weights=np.cumsum(change[:-1]) > 0, minlength=count).astype(np.int64)


def judge_lines(texts: Texts, words: tuple, lines: tuple) -> np.ndarray:
    """Whether each line passes; a line without words does."""
    starts, ends, _ = words
    line_starts, line_ends, _ = lines
    data = texts.data
    line = np.searchsorted(line_starts, starts, side="right") - 1
    total = np.bincount(line, minlength=len(line_starts))

    def share(of_words: np.ndarray) -> np.ndarray:
        return np.bincount(line, weights=of_words, minlength=len(line_starts)) / np.maximum(total, 1)

    hashes = texts.hashes(starts, ends)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1]))[: len(hashes)]
    capitals = (_within(_UPPER[data], starts, ends) > 0) & (_within(_LOWER[data], starts, ends) == 0)
    separators = _within(_SEPARATORS[data], starts, ends) == ends - starts
    fails = share(separators) >= SEPARATOR_SHARE
    fails |= share(_within(_SYMBOLS[data], starts, ends) > 0) >= SYMBOL_SHARE
    fails |= (share(capitals) >= CAPITALS_SHARE) & (total >= CAPITALS_WORDS)
    fails |= share(again) >= STUTTER_SHARE
    fails |= (total >= PUNCTUATION_WORDS) & (_within(_MARKS[data], line_starts, line_ends) == 0)
    lower = np.where(_UPPER[data], data + 32, data).astype(np.uint8).tobytes()
    found = np.array([m.span(1) for m in _PHRASES.finditer(lower)], dtype=np.int64).reshape(-1, 2)
    # The texts lie end to end: a phrase counts only if it ends within its line.
    of = np.searchsorted(line_starts, found[:, 0], side="right") - 1
    phrase = np.zeros(len(line_starts), dtype=bool)
    phrase[of[found[:, 1] <= line_ends[of]]] = True
    fails |= phrase & (total <= BOILERPLATE_WORDS)
    return ~(fails & (total > 0))


def clean_lines(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """One row per document with its counts, the verdict and the cleaned text.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, kept_words`` and, unless ``with_text`` is
    false, ``clean_text``.  Words are runs without spaces, tabs or line breaks.
    ``n_dup_lines`` counts lines with a word that equal an earlier line.  A
    null text counts as empty and, like every text under the least number of
    words, fails.  Rows are judged alone, so repeated rows get equal verdicts,
    an empty table gives an empty result and other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = Texts(batch.column("text"))
            words, lines = texts.words(), texts.lines()
            starts, ends, owner = words
            count = texts.count
            n_words = np.bincount(owner, minlength=count)
            word_chars = np.bincount(owner, weights=_within((texts.data & 0xC0) != 0x80, starts, ends), minlength=count)
            n_symbols = _within(_SYMBOLS[texts.data], texts.offsets[:-1], texts.offsets[1:])
            line = np.searchsorted(lines[0], starts, side="right") - 1
            in_line = np.bincount(line, minlength=len(lines[0]))
            filled = in_line > 0
            of = lines[2][filled]
            keys = mix(texts.hashes(lines[0][filled], lines[1][filled]) + mix(of.astype(np.uint64), seed=3))
            _, first = np.unique(keys, return_index=True)
            n_dup_lines = np.bincount(of, minlength=count) - np.bincount(of[first], minlength=count)
            n_repeat_words = _repeated_words(texts.hashes(starts, ends), owner, count)
            base_failed = (n_words < FEWEST_WORDS) | (n_repeat_words > MOST_REPEATED * n_words)
            passed = judge_lines(texts, words, lines)
            kept_words = np.bincount(owner, weights=passed[line], minlength=count).astype(np.int64)
            kept = ~base_failed & (n_words - kept_words <= MOST_LOST * n_words)
            columns = [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words]
            arrays = [batch.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in columns)]
            arrays += [pa.array(base_failed), pa.array(kept), pa.array(kept_words)]
            names = ["doc_id", *counts, "base_failed", "kept", "kept_words"]
            if with_text:
                raw = texts.data.tobytes()
                parts: list[list[bytes]] = [[] for _ in range(count)]
                for a, b, of_text in zip(lines[0][passed].tolist(), lines[1][passed].tolist(), lines[2][passed].tolist()):
                    parts[of_text].append(raw[a:b])
                arrays.append(pa.array([b"\n".join(p).decode("utf-8") for p in parts], pa.string()))
                names.append("clean_text")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    schema = f"doc_id {kind}, " + ", ".join(f"{name} long" for name in counts)
    schema += ", base_failed boolean, kept boolean, kept_words long" + ", clean_text string" * with_text
    return docs.select("doc_id", "text").mapInArrow(clean, schema)
