"""Token ids of whole texts from a public BPE tokenizer file.

The tokenizer cuts a text into runs of letters, single digits and runs of other
characters before it merges, and drops white space.  The same runs occur again
and again, so each process keeps the ids of those it has seen and a slice of
texts is put together from them with array operations.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

from shelfwatch.llm.textarrays import Texts

#: Runs whose ids a process keeps.
_KEPT_RUNS = 400_000

_LETTER, _DIGIT, _OTHER = 1, 2, 3
_CLASS = np.full(256, _OTHER, dtype=np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[ord("0") : ord("9") + 1] = _DIGIT
for _first, _last in ((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _CLASS[_first : _last + 1] = _LETTER


def _lowered(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text bytes in lower case, and which bytes need the tokenizer's own rules.

    Those are apostrophes, which start contractions, ``<``, which starts special
    tokens, and all that isn't ASCII or a letter of the Latin-1 block.
    """
    lower = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint8)
    odd = (data == ord("'")) | (data == ord("<"))
    high = data >= 0x80
    if high.any():
        second = np.zeros(len(data), dtype=bool)
        second[1:] = data[:-1] == 0xC3
        second &= high & (data != 0x97) & (data != 0xB7)
        lower[second & (data <= 0x9E)] += 0x20
        lead = np.zeros(len(data), dtype=bool)
        lead[:-1] = second[1:]
        odd |= high & ~second & ~lead
    return lower, odd


class TextTokenizer:
    """Ids of texts as the tokenizer file gives them without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        from tokenizers.models import BPE

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merger = Tokenizer(BPE(model["vocab"], merges, end_of_word_suffix=model["end_of_word_suffix"]))
        bytewise = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = "".join(chr(c) for c in (*range(0x61, 0x7B), *range(0xDF, 0x100)) if c != 0xF7)
        shown = bytewise.pre_tokenize_str(letters)[0][0]
        self.bytewise = str.maketrans(dict(zip(letters.encode().decode("latin-1"), shown)))
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[int, int] = {}
        self.starts = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _keep(self, keys: list[int], sizes: np.ndarray, ids: np.ndarray) -> None:
        self.rows.update(zip(keys, range(len(self.sizes), len(self.sizes) + len(keys))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self, keys: list[int], runs: list[bytes], plain: list[bool]) -> None:
        """Find the ids of new runs; plain ones are lower-case letters only."""
        letters = [i for i, p in enumerate(plain) if p]
        if letters:
            shown = [runs[i].decode("latin-1").translate(self.bytewise) for i in letters]
            found = self.merger.encode(shown, is_pretokenized=True, add_special_tokens=False)
            sizes = np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(letters))
            self._keep([keys[i] for i in letters], sizes, np.array(found.ids, dtype=np.uint32))
        others = [i for i, p in enumerate(plain) if not p]
        if others:
            texts = [runs[i].decode("utf-8") for i in others]
            found = [e.ids for e in self.whole.encode_batch(texts, add_special_tokens=False)]
            sizes = np.array([len(ids) for ids in found], dtype=np.int64)
            self._keep([keys[i] for i in others], sizes, np.array(sum(found, []), dtype=np.uint32))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts in a row, and the number of ids of each text."""
        original = Texts(column)
        lower, odd = _lowered(original.data)
        texts = original.with_data(lower)
        starts, ends, owner = texts.words()
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(texts.count, dtype=np.int64)
        oddities = np.concatenate([[0], np.cumsum(odd)])
        whole = oddities[ends] > oddities[starts]
        kind = _CLASS[lower]
        border = np.ones(len(kind) + 1, dtype=bool)
        border[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        depth = np.zeros(len(kind) + 1, dtype=np.int8)
        depth[starts[whole] + 1] += 1
        depth[ends[whole]] -= 1
        border &= np.cumsum(depth, dtype=np.int8) == 0
        border[starts] = border[ends] = True
        places = np.flatnonzero(border)
        places, upto = places[:-1], places[1:]
        inside = kind[places] > 0
        places, upto = places[inside], upto[inside]
        word = np.searchsorted(starts, places, side="right") - 1
        owner, whole = owner[word], whole[word]
        keys = texts.hashes(places, upto)
        if whole.any():
            keys[whole] = ~original.hashes(places[whole], upto[whole])
        keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        listed = keys.tolist()
        if len(self.rows) + len(listed) > _KEPT_RUNS:
            self._forget()
        missing = [i for i, key in enumerate(listed) if key not in self.rows]
        if missing:
            at = first[missing]
            raw, low = original.data.tobytes(), lower.tobytes()
            runs = [
                (raw if w else low)[a:b]
                for a, b, w in zip(places[at].tolist(), upto[at].tolist(), whole[at].tolist())
            ]
            plain = (~whole[at] & (kind[places[at]] == _LETTER)).tolist()
            self._learn([listed[i] for i in missing], runs, plain)
        rows = np.array([self.rows[key] for key in listed], dtype=np.int64)[inverse]
        sizes = self.sizes[rows]
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(self.starts[rows] - before, sizes)]
        return ids, np.bincount(owner, weights=sizes, minlength=texts.count).astype(np.int64)

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its token is punctuation that closes a sentence."""
        ends = np.zeros(self.whole.get_vocab_size(), dtype=bool)
        for token, number in self.whole.get_vocab().items():
            mark = token.removesuffix("</w>")
            ends[number] = mark != token and mark.endswith((".", "!", "?")) and mark.isascii() and not mark.isalnum()
        return ends
