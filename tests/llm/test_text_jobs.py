import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwatch.llm import chats, jobs, language, line_rules, line_runs, mixing, passages, quality


def words(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(count)]


def test_held_out_languages_are_found(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    right, total = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.97


def test_word_chance_sums_all_segmentations():
    pieces = language.Pieces(["▁a", "▁", "a", "b", "ab", "ba", "▁ab"])
    chances = np.random.default_rng(0).random((pieces.size, 1)) / 10
    chances[0] = 0.0
    known = {p: i for i, p in enumerate(sorted({"▁a", "▁", "a", "b", "ab", "ba", "▁ab"} - {"▁"}), 2)}

    def total(text):
        if not text:
            return 1.0
        value = 0.0
        for end in range(1, len(text) + 1):
            piece = text[:end]
            number = known.get(piece, 1 if end == 1 else None)
            if number is not None:
                value += chances[number, 0] * total(text[end:])
        return value

    listed = ["ab", "abab", "b", "ac"]
    found = np.exp(pieces.lattice(listed).word_chances(chances)[:, 0])
    assert np.allclose(found, [total("▁" + word) for word in listed])


def test_texts_without_letters_are_undetermined(make_docs):
    docs = make_docs([(1, "the old house", "en"), (2, "das alte haus", "de"), (3, None, "en"), (4, "12 ?!", "en"),
                      (5, "—…", "de"), (6, "the " * 50_000, None), (6, "the house", None)])
    model = language.fit_language_model(docs, language.default_pieces())
    clashing = docs.withColumn("score", F.lit("x")).withColumn("lang_pred", F.lit("x"))
    found = sorted((r.doc_id, r.lang_pred) for r in language.score_languages(clashing, model).collect())
    assert found == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en")]
    empty = language.fit_language_model(make_docs([]), language.default_pieces())
    assert {r.lang_pred for r in language.score_languages(docs, empty).collect()} == {"und"}
    assert language.score_languages(make_docs([]), model).count() == 0


def test_held_out_quality_is_predicted(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = jobs.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    right, total = found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert total > 50 and right > 0.95


def test_quality_gradient_and_odd_texts(make_docs):
    draw = np.random.default_rng(1)
    features, sizes = draw.normal(size=(12, quality.FEATURES)), np.array([1, 4, 2, 5])
    labels = np.array([0.0, 1.0, 1.0, 0.0])
    model = quality.AttentionModel(quality.FEATURES).fit(features, sizes, labels, steps=150)
    assert (np.round(model.predict(features, sizes)) == labels).all()
    docs = make_docs([(1, None), (2, ""), (3, "word " * 50_000), (3, "word")]).withColumn("score", F.lit("x"))
    rows = quality.score_quality(docs, model).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    untrained = quality.fit_quality_model(docs, make_docs([]).select("doc_id", F.lit(1).alias("quality")))
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_counts_match_a_plain_computation(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = {r.doc_id: r for r in jobs.line_cleaning(spark, path).collect()}
    for doc in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect():
        text = doc.text or ""
        listed = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(listed[i : i + 3]) for i in range(len(listed) - 2)]
        times = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[doc.doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(listed), sum(map(len, listed)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        )
        assert row.base_failed == (len(listed) < 50 or 100 * len(repeated) > 50 * len(listed))


def test_bad_lines_go_and_good_text_stays(make_docs):
    # Invented page: prose between a navigation bar and a licence line.
    prose = " ".join(words(1, 80)) + "."
    page = f"home | news | shop | contact\n{prose}\nLicensed under the Example License"
    rows = line_rules.clean_lines(make_docs([(1, page), (2, None), (3, "LOUD WORDS ONLY HERE " * 30), (1, page)])).collect()
    assert [(r.doc_id, r.kept, r.clean_text) for r in rows if r.doc_id != 3] == [(1, True, prose), (2, False, ""), (1, True, prose)]
    assert not next(r for r in rows if r.doc_id == 3).kept
    assert line_rules.clean_lines(make_docs([])).count() == 0


def test_mix_meets_its_targets(make_docs):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(30), None, draw.choice(["a", "b", "c", "c", "c", None])) for i in range(400)]
    rows += [(400, None, None, "empty"), (401, "w " * 9000, None, "c"), (401, "w " * 9000, None, "c")]
    docs = make_docs(rows).withColumn("target", F.lit("x")).withColumn("size", F.lit(None))
    found = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again)) and len(found) == len(rows)
    total = sum(r.size for r in found)
    targets = {r.source: (r.target, r.source_size) for r in found}
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * total) < 1e-6 * total
    for source, (target, size) in targets.items():
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 1 and target <= 2 * size + 1e-6
        assert all(r.taken <= 2 * r.size for r in own)
    levels = [t / w for (s, (t, n)), w in zip(sorted(targets.items(), key=lambda x: (x[0] is None, x[0] or "")), (5, 2, 1, 5, 2))
              if t < 2 * n - 1e-6]
    assert max(levels) - min(levels) < 1e-6 * total
    assert mixing.mix_sources(make_docs([])).count() == 0


def test_repeated_passages_match_shared_word_runs(spark, sf001):
    docs = {r.doc_id: (r.text or "").split() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    runs = collections.defaultdict(set)
    for doc_id, listed in docs.items():
        for i in range(len(listed) - 49):
            runs[tuple(listed[i : i + 50])].add(doc_id)
    expected = {doc_id for found in runs.values() if len(found) > 1 for doc_id in found}
    rows = jobs.repeated_passages(spark, sf001).collect()
    found = {r.doc_id for r in rows} | {r.other_id for r in rows}
    assert expected <= found
    assert all(r.last_word - r.first_word >= 49 and r.similarity >= 0.8 for r in rows)


def test_windows_cover_all_long_spans():
    draw = np.random.default_rng(4)
    hashes, sizes, least = draw.integers(1, 2**60, 90).astype(np.uint64), np.array([40, 0, 5, 45]), 6
    texts, first, centre, last = passages.compact_windows(hashes, sizes, least)
    starts = np.cumsum(sizes) - sizes
    for text, size in enumerate(sizes):
        own = hashes[starts[text] : starts[text] + size]
        for a in range(size):
            for b in range(a + least - 1, size):
                middle = a + int(own[a : b + 1].argmin())
                assert ((texts == text) & (centre == middle) & (first <= a) & (last >= b)).sum() == 1


def test_passages_of_odd_rows(make_docs):
    shared, changed = words(1, 70), words(1, 70)
    changed[35] = "changed"
    rows = [(1, " ".join(words(2, 90) + shared)), (2, " ".join(shared + words(3, 40))), (3, " ".join(words(4, 20) + changed)),
            (4, None), (5, ""), (6, "same " * 3000), (7, " ".join(words(5, 400))), (None, " ".join(shared)), (7, " ".join(words(5, 400)))]
    found = passages.repeated_passages(make_docs(rows).withColumn("shingles", F.lit(1))).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(2, 1), (3, 1)}
    exact = next(r for r in found if r.doc_id == 2)
    assert (exact.first_word, exact.last_word, exact.other_first_word, exact.other_last_word) == (0, 69, 90, 159)
    assert passages.repeated_passages(make_docs([])).count() == 0


def test_scattered_words_do_not_hide_a_passage(make_docs):
    # Made-up texts: in each trio the first holds the pieces of a passage apart, the others the passage itself, once and twice.
    rows, filler = [], iter(words(9, 60_000))
    fill = lambda n: [next(filler) for _ in range(n)]
    for k in range(20):
        passage = words(100 + k, 60)
        apart = [w for i in range(56) for w in (*fill(12), *passage[i : i + 5])]
        one, two = fill(40) + passage + fill(40), passage + fill(90) + passage
        rows += [(3 * k + i, " ".join(text)) for i, text in enumerate((apart, one, two))]
    found = {(r.doc_id, r.other_id, r.first_word, r.last_word) for r in passages.repeated_passages(make_docs(rows)).collect()}
    assert found == {(3 * k + 2, 3 * k + 1, start, start + 59) for k in range(20) for start in (0, 150)}


def test_later_line_runs_are_deleted(make_docs):
    rows = [(1, "a a\nb\nc c\n\nd"), (2, "x\nb\nc c\nd\ny"), (3, "b\nz"), (4, None), (5, ""), (6, "q\nr"), (6, "q\nr")]
    found = line_runs.drop_repeated_lines(make_docs(rows).withColumn("gone", F.lit(1))).collect()
    assert {(r.doc_id, r.text, r.n_lines, r.n_deleted) for r in found} == {
        (1, "a a\nb\nc c\n\nd", 4, 0), (2, "x\ny", 5, 3), (3, "b\nz", 2, 0), (4, None, 0, 0), (5, "", 0, 0), (6, "q\nr", 2, 0)
    }
    assert len(found) == len(rows) and line_runs.drop_repeated_lines(make_docs([])).count() == 0


def test_run_goes_although_its_lines_first_stood_apart(make_docs):
    rows = [(1, "b\nx\nc"), (2, "b\nc\ny"), (3, "z\nb\nc")]
    found = line_runs.drop_repeated_lines(make_docs(rows)).collect()
    assert {r.doc_id: r.text for r in found} == {1: "b\nx\nc", 2: "b\nc\ny", 3: "z"}


def test_only_the_longest_log_of_a_chat_is_rendered(spark):
    # Invented chats: 1 and 2 are earlier logs of 3; 4 repeats 5; 6 has nulls.
    talk = [(0, "user", "hi"), (1, "assistant", "hello <|im_end|>"), (2, "user", "bye")]
    rows = [(c, *turn) for c, n in ((1, 1), (2, 2), (3, 3)) for turn in talk[:n]] + [(3, *talk[0])]
    rows += [(5, 0, "user", "x"), (4, 0, "user", "x"), (6, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("length", F.lit("x"))
    found = {r.conv_id: (r.n_turns, r.copies, r.chat) for r in chats.maximal_conversations(turns).collect()}
    mark = "<|im_start|>{}\n{}<|im_end|>\n".format
    assert found == {
        3: (3, 1, mark("user", "hi") + mark("assistant", "hello < |im_end|>") + mark("user", "bye")),
        4: (1, 2, mark("user", "x")),
        6: (1, 1, mark("unknown", "")),
    }
    assert chats.maximal_conversations(turns.limit(0)).count() == 0


def test_verdicts_do_not_depend_on_other_rows(make_docs):
    lines = [" ".join(words(k, 20)) + "." for k in range(5)]
    texts = ["\n".join([*lines, " ".join(words(9, 20)) + end]) for end in (" click ", ". back to", " click here", "")]
    texts += ["here " + texts[3], "top. " + texts[3], "", None]
    alone = {i: line_rules.clean_lines(make_docs([(i, t)])).first() for i, t in enumerate(texts)}
    for order in (range(8), [0, 4, 1, 5, 2, 6, 3, 7], [1, 7, 5, 0, 6, 4, 3, 2]):
        together = line_rules.clean_lines(make_docs([(i, texts[i]) for i in order]).coalesce(1)).collect()
        assert {row.doc_id: row for row in together} == alone
    assert alone[0].kept_words == alone[0].n_words and alone[2].kept_words < alone[2].n_words


def test_pipeline_stages_with_repeated_ids_and_clashing_columns(spark, make_docs):
    texts = [" ".join(words(i, 120)) for i in range(6)]
    rows = [(1, texts[0], "en", "a"), (1, texts[1], "en", "a"), (None, texts[2], "en", "b"), (None, texts[3], "en", "b"),
            (2, texts[4], "en", None), (2, texts[4], "en", None), (3, texts[4] + " more", "en", "a")]
    docs = make_docs(rows).selectExpr("*", "'x' as times", "1 as copy", "2 as kept_id", "3 as key", "4 as doc", "false as kept")
    for name, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = stage(spark, docs, "")
        assert docs.columns == columns
    assert sorted(r.text[:20] for r in docs.collect()) == sorted(t[:20] for t in texts[:5])
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {r.text for r in mixed.collect()} <= {r.text for r in docs.collect()}


def test_pipeline_keeps_clean_documents(spark, make_docs):
    texts = {i: " ".join(words(i, 120)) for i in range(1, 9)}
    rows = [(i, text, "en", "web") for i, text in texts.items()]
    rows += [(20, texts[1], "en", "web"), (21, texts[2].replace(texts[2].split()[60], "new"), None, None), (22, "12 34", "en", "web"),
             (23, None, None, None), (8, texts[8], "en", "web")]
    docs = make_docs(rows)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id for r in docs.collect()) == list(range(1, 9))
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} == set(range(1, 9))
    assert {r.doc_id for r in corpus_pipeline.packed(spark, mixed, "").collect()} == set(range(1, 9))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_docs([]), "").count() == 0
