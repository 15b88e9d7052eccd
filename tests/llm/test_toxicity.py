"""Clause grammar of the toxicity score, and its accuracy on held-out documents."""

import itertools
import os

import pytest

from shelfwatch.llm import jobs, toxicity
from shelfwatch.llm.toxicity import KINDS, Lexicon


def _kinds(text, stems=frozenset()):
    return {kind: int(n) for kind, n in zip(KINDS, Lexicon(stems).clause_kinds(text)) if n}


@pytest.mark.parametrize(
    ("text", "kind"),
    [
        ("You are an idiot.", "aimed meant insult"),
        ("Idiot, that is what you are", "aimed meant insult"),
        ("What trash!", "meant insult"),
        ("You are not an idiot", "aimed denied insult"),
        ("Never not stupid", "meant insult"),
        ("He said you are an idiot", "aimed reported insult"),
        ("I will hurt you, idiot", "aimed meant threat"),
    ],
)
def test_clause_kinds(text, kind):
    assert _kinds(text) == {kind: 1}


def test_words_are_matched_whole_and_clauses_once():
    assert _kinds("A trashcan for clownfish. Kills.") == {}
    assert _kinds("idiot clown; idiot\nnot a loser. fine") == {"meant insult": 2, "denied insult": 1}
    assert _kinds("Ein Blödmannski, ja", frozenset({"blödman"})) == {"meant insult": 1}


def test_composition_reads_as_the_single_transducers_in_turn():
    symbols = toxicity._SYMBOLS
    for clause in itertools.product(symbols, repeat=5):
        parts = [toxicity._scope(), toxicity._address(), toxicity._verdict()]
        states = [part.start for part in parts]
        for symbol in clause:
            for k, part in enumerate(parts):
                states[k], symbol = part.step(states[k], symbol)
        assert toxicity.GRAMMAR.read(list(clause)) == symbol


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    scored = jobs.document_toxicity(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    toxic = [row.predicted for row in rows if row.toxic]
    clean = [row.predicted for row in rows if not row.toxic]
    assert sum(toxic) / len(toxic) > 0.9 and sum(clean) / len(clean) < 0.03


def test_odd_documents(spark, make_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    # Insults made up for this test.
    docs = make_docs([(1, "you idiot"), (2, None), (2, ""), (None, "idiot " * 50000), (3, "fine"), (3, "fine")])
    docs = docs.selectExpr("*", "1 as label", "'x' as toxic", "0.5 as score")
    model = toxicity.fit_toxicity_model(docs, labels)
    found = {(row.doc_id, row.predicted) for row in toxicity.score_toxicity(docs, model).collect()}
    assert found == {(1, 1), (2, 0), (None, 1), (3, 0)}
    blank = toxicity.fit_toxicity_model(docs.limit(0), labels.limit(0))
    assert toxicity.score_toxicity(docs.limit(0), blank).collect() == []
    assert toxicity.score_toxicity(docs.where("doc_id = 1"), blank).first().predicted == 1
