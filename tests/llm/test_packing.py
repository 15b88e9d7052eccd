import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwatch.llm import jobs, packing
from shelfwatch.llm.tokens import TextTokenizer

ODD_TEXTS = [
    "",
    "  \n ",
    "Don't STOP it's O'Reilly's <|endoftext|> a<|endoftext|>b <|ENDOFTEXT|>",
    "İstanbul ΟΔΟΣ é x y 12ab 3.14 ###a a### À×É÷ß ​ 你好 🙂 a\x1cb é",
    "x" * 5000,
    "word. " * 3000,
]


def check_pieces(rows, texts, tokenizer_dir, most=packing.SEQUENCE_TOKENS):
    """Every id in exactly one piece, sequences gapless and within the limit; returns the padding share."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    assert set(by_doc) == set(texts)
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.SEPARATOR]
        at = 0
        for piece in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            part = np.array(ids[at : at + piece.length], dtype="<u4")
            assert piece.length > 0 and zlib.crc32(part.tobytes()) == piece.ids_crc32
            at += piece.length
        assert at == len(ids)
    padding = total = 0
    for pieces in by_sequence.values():
        at = 0
        for piece in sorted(pieces, key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= most
        total += at
        padding += 0 if at & (at - 1) == 0 else most - at
    return padding / total


def test_tokenizer_equals_whole_text_encoding(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    ids, sizes = TextTokenizer(path).encode(pa.array(ODD_TEXTS))
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(ODD_TEXTS, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_odd_documents_are_packed_whole(make_docs, tokenizer_dir):
    texts = dict(enumerate([None, *ODD_TEXTS]))
    docs = make_docs(list(texts.items())).withColumn("length", F.lit("clash")).withColumn("offset", F.lit(None))
    rows = packing.pack_documents(docs.coalesce(1), packing.default_tokenizer(tokenizer_dir)).collect()
    check_pieces(rows, texts, tokenizer_dir)


def test_no_documents_give_no_pieces(make_docs, tokenizer_dir):
    assert packing.pack_documents(make_docs([]), packing.default_tokenizer(tokenizer_dir)).count() == 0


def test_sample_table_packs_with_little_padding(spark, sf001, tokenizer_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {row.doc_id: row.text for row in docs.select("doc_id", "text").collect()}
    assert check_pieces(jobs.packed_sequences(spark, sf001).collect(), texts, tokenizer_dir) < 0.02


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 5)), min_size=1, max_size=9))
def test_cuts_are_optimal(steps):
    most = 8
    places = list(itertools.accumulate(gap for gap, _ in steps))
    costs = [cost for _, cost in steps]

    def cost(ends):
        lengths = np.diff([0, *ends])
        return sum(most - n for n in lengths) + sum(costs[places.index(e)] for e in ends), max(lengths)

    options = [(*some, places[-1]) for r in range(len(places)) for some in itertools.combinations(places[:-1], r)]
    least = min(total for total, longest in map(cost, options) if longest <= most)
    assert cost(packing.best_cuts(places, costs, most))[0] == least
