"""Every operator against a plain version on small rows made up for the test,
odd ones included: nulls, empty texts, repeated rows and clashing columns."""

import collections
import hashlib
import itertools
import os
import pathlib
import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from vaxspark.llm import chat, licenses, line_dedup, main_text, neighbours, ngram_join, phrase_index, pieces, toxicity, warc
from vaxspark.llm.jobs import tokenizer_path
from vaxspark.llm.work import components, stored, work_folder

R = random.Random(5)
WORDS = ["".join(R.choices("abcdeiouéß", k=R.randint(2, 6))) for _ in range(400)]


def prose(n):
    return " ".join(R.choices(WORDS, k=n))


def corpus():
    """Texts with exact and near copies, a shared passage and odd rows."""
    base = [prose(R.randint(3, 90)) for _ in range(60)]
    passage = prose(25)
    rows = [*base, *base[:10], None, "", "  \n ", "One", "one ", prose(4000)]
    for text in base[10:30]:
        words = text.split()
        words[R.randrange(len(words))] = "changed"
        rows.append(" ".join(words))
    rows += [f"{prose(30)}\n{passage}\n{prose(9)}" for _ in range(12)]
    docs = [(k, t, f"extra{k}") for k, t in enumerate(rows)]
    return [*docs, docs[3], (None, "no id", "x")], passage


def docs_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, n_hit string").repartition(3)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_ngram_join_equals_all_pairs(spark, width, percent):
    rows, _ = corpus()
    sets = []
    for _, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    want = collections.Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    got = ngram_join.similar_documents(docs_of(spark, rows), width, percent).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_signature_tree_loses_no_pair():
    sets = [set(R.sample(range(300), R.randint(20, 60))) for _ in range(60)]
    sets += [set(list(s)[:-2]) for s in sets]
    bits = np.zeros((len(sets), 512), bool)
    for row, s in zip(bits, sets, strict=True):
        row[list(s)] = True
    tree = ngram_join.SignatureTree(np.array([len(s) for s in sets]), np.packbits(bits, axis=1).view(np.uint64), np.arange(len(sets)))
    got = {frozenset(p) for i, j in tree.pairs(80) for p in zip(i.tolist(), j.tolist(), strict=True)}
    want = {frozenset((a, b)) for a, b in itertools.combinations(range(len(sets)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert want and want <= got


def test_signature_tree_gathers_few_bitmaps_at_once():
    # Texts of about 5000 shingles that are alike, so no pair can be left out early.
    bits = np.tile(np.random.default_rng(1).random(16_384) < 0.3, (400, 1))
    tree = ngram_join.SignatureTree(bits.sum(axis=1), np.packbits(bits, axis=1).view(np.uint64), np.arange(400))
    tracemalloc.start()
    try:
        found = sum(len(i) for i, _ in tree.pairs(80))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 400 * 399 // 2
    assert peak < 64 << 20


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files():
        return {p for folder in folders for p in pathlib.Path(folder).rglob("shuffle_*.data")}

    before = files()
    table = stored(spark.range(1000).repartition(3, "id"), "numbers")
    for _ in range(50):
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 1000


def test_components(spark):
    edges = [(k, k + 1) for k in range(20)] + [(50, 40), (40, 30), (7, 7)]
    labels = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({labels[k] for k in range(21)}) == 1 and labels[50] == labels[30] != labels[0]


def test_line_dedup(spark):
    rows, _ = corpus()
    key = lambda line: line.encode().strip(b" \t\n\x0b\x0c\r").lower().decode()
    held = collections.defaultdict(set)
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 40:
                held[key(line)].add(doc)
    want = collections.Counter()
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(held[key(x)]) < 5 or max(held[key(x)]) == doc]
        want[doc, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    got = line_dedup.drop_repeated_lines(docs_of(spark, rows)).collect()
    assert collections.Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got) == want
    assert sum(r.n_dropped for r in got) == 11


def test_benchmark_leaks(spark):
    rows, passage = corpus()
    items = [(1, passage), (1, passage), (2, "One"), (3, None), (4, ""), (5, prose(12)), (None, passage)]
    found = phrase_index.find_leaks(docs_of(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sum(r["items"] == [1] and r.n_hit == 25 for r in found) == 12
    assert sorted(r.doc_id for r in found if r["items"] == [2]) == [73, 74]
    assert sum(r.n_hit > 0 for r in found) == 14 and len(found) == len(rows)


def test_benchmark_leaks_in_repetitive_texts(spark):
    # Repetitive texts and items made up for the test.
    long = " ".join(["ja"] * 100_000)
    docs = spark.createDataFrame([(1, long), (2, f"{long} nein"), (3, "nein ja"), (4, " ".join(["ja"] * 11))], "doc_id long, text string")
    items = [(1, " ".join(["ja"] * 40)), (2, "ja nein"), (3, "nein ja doch")]
    found = phrase_index.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {1: (100_000, 100_000, [1]), 2: (100_001, 100_001, [1, 2]), 3: (2, 0, []), 4: (11, 11, [1])}


def test_toxicity_finds_insults_it_was_not_shown_with(spark):
    # "blarg" and "zonk" stand for insults.
    texts = [prose(40) + (f" blarg {prose(5)} zonk {prose(9)}" if k % 4 == 0 else "") for k in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(0, 300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400)) and got[900] < 0.5 and got[901] < 0.5
    nothing = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert {r.toxicity for r in toxicity.score_toxicity(docs, nothing).collect()} == {0.0}


def test_toxicity_weighs_rare_and_ordinary_words(spark):
    # Made-up texts: "vile" has four contexts in toxic texts, "calm" many in ordinary ones.
    rows = [(k, f"w{k % 17} vile w{k % 5}" if k < 4 else f"w{k % 17} w{k % 5} grim{k % 9} w{k % 7}" if k % 2 else f"w{k % 17} calm w{k % 5} w{k % 7}") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 4 or doc_id % 2 = 1) as toxic"))
    rare, plain, new = model.evidence(pa.array(["vile", "calm", "neverseen"]))
    assert rare > new > plain
    assert model.evidence(pa.array(["vile calm calm calm"]))[0] < model.evidence(pa.array(["vile"]))[0]


def test_toxicity_with_few_short_labels_keeps_the_corpus(spark):
    # "blarg" stands for an insult.
    texts = [f"blarg {prose(2)}" if k < 3 else prose(40) for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 100").selectExpr("doc_id", "int(doc_id < 3) as toxic"))
    assert toxicity.score_toxicity(docs, model).where("doc_id >= 3 and toxicity >= 0.5").count() < 20
    model.cut = np.inf
    model.fit_cut(np.zeros(5), np.array([0, 1, 0, 0, 1]))
    assert model.scores(np.zeros(2)).tolist() == [0, 0]


def test_pieces_equal_the_library(spark):
    texts = [None, "", " ", "a  b", "  x ", "\t\n\n", "▁a", "é́😀\x00z", "日本語😀😀", "x" * 300, *(prose(60) for _ in range(20)),
             *("".join(R.choices("abcdetherison \n,.éß日本ꙮ", k=40)) for _ in range(300))]
    model = pieces.PieceModel(tokenizer_path())
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path())
    docs = spark.createDataFrame(list(enumerate(texts)), "tokens long, text string").withColumnRenamed("tokens", "k")
    for r in pieces.decode_tokens(pieces.encode_texts(docs, model), model).collect():
        assert (r.tokens or []) == library.encode(r.text or "") and r.decoded == (r.text or "").replace("▁", " ")


def test_pieces_encode_a_known_word_once(monkeypatch):
    model, known = pieces.PieceModel(tokenizer_path()), pieces.KnownWords()
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path())
    encode_words, encoded = model.encode_words, []
    monkeypatch.setattr(model, "encode_words", lambda data, starts, lengths: encoded.append(len(lengths)) or encode_words(data, starts, lengths))

    def tokens(texts):
        assert model.encode(pa.array([f" {t}" for t in texts]), known).to_pylist() == library.encode(texts)

    tokens(["one two three", "two three"])
    tokens(["three one", "two two"])
    assert encoded == [3]
    tokens(["three four"])
    assert encoded == [3, 1]
    # What a task remembers is bounded; forgotten words are encoded again.
    monkeypatch.setattr(pieces, "KNOWN_TOKENS", 3)
    tokens(["one two"])
    assert encoded == [3, 1, 2] and len(known.hashes) == 2


def test_archive_round_trip(spark):
    long = "".join(R.choices("abc é\n", k=5000)) + "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc"
    rows = [(1, "u", long), (2, "u v\r\n", long), (3, None, long[:600]), (4, "", long[:600]), (5, "u", None), (None, "u", "x"), (6, "u", ""), (6, "u", "")]
    path = work_folder(spark, "test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, segment_bytes=700)
    records = warc.read_archive(spark, path)
    got = warc.reassemble(records).collect()
    read = sorted(((r.page_id or 0, r.kind, r.refers_to, r.payload.decode()) for r in got if r.kind == "response"))
    assert read == sorted((i or 0, "response", None, h or "") for i, _, h in rows if i != 1)
    assert [(r.page_id, r.refers_to, r.digest) for r in got if r.kind == "revisit"] == [(1, 2, "sha1:" + hashlib.sha1(long.encode()).hexdigest())]
    broken = warc.reassemble(records.where("segment is null or segment <> 3")).where("page_id = 2").first()
    assert broken.payload is None
    assert warc.unchunked(b"3;x=1\r\nabc\r\n0\r\n\r\n") == b"abc" and warc.unchunked(b"9\r\nabc") is None


def test_neighbours_recall(spark):
    random_ = np.random.default_rng(3)
    vectors = [(k, v.tolist()) for k, v in enumerate(random_.standard_normal((1500, 16)))]
    vectors += [(2000 + k, vectors[0][1]) for k in range(40)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [None] + [1.0] * 15), (3003, [float("nan")] * 16), (3004, [1.0]), (3005, [])]
    table = spark.createDataFrame(vectors + odd, "id long, vector array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(table, table.where("id % 50 = 0"), 10, leaf_size=64, share=0.25).orderBy("query", "rank").collect():
        got[r["query"]].append(r.id)
    ids, matrix = np.array([k for k, _ in vectors]), np.array([v for _, v in vectors])
    hits = 0
    for k in got:
        order = sorted((-s, i) for s, i in zip((matrix @ matrix[ids == k][0]).round(9), ids, strict=True) if i != k)
        hits += len({i for _, i in order[:10]} & set(got[k]))
    assert set(got) == {int(k) for k in ids if k % 50 == 0} and hits >= 0.9 * 10 * len(got)
    assert got[0] == list(range(2000, 2010))


@pytest.mark.parametrize("size", [1000, 2000, 4000, 8000])
def test_neighbours_recall_with_standard_parameters(spark, size):
    matrix = np.random.default_rng(size).standard_normal((size, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(matrix.tolist())), "id long, vector array<double>")
    got = neighbours.nearest(table, table.where(f"id % {size // 50} = 0")).collect()
    best = {q: set(np.argsort(-(matrix @ matrix[q]))[1:21].tolist()) for q in range(0, size, size // 50)}
    assert sum(r.id in best[r["query"]] for r in got) >= 0.9 * 20 * len(best)


def test_a_leaf_reports_only_vectors_that_can_be_among_the_nearest():
    members = pa.table({"entry": range(100), "vector": [[float(x), 1.0] for x in range(100)]})
    queries = pa.table({"entry": [500, 501, 502], "vector": [[1.0, 0.0], [1.0, 0.0], [-1.0, 0.0]], "least": [97.0, 200.0, float("-inf")]})
    found = neighbours._rank(4)(queries, members)
    assert found.to_pydict() == {"query": [500] * 3 + [502] * 4, "entry": [99, 98, 97, 0, 1, 2, 3], "score": [99.0, 98.0, 97.0, 0.0, -1.0, -2.0, -3.0]}


def test_license_notices(spark):
    for_all = [(k, f"{prose(k)} {text} {prose(30)}", name) for k, (name, text) in enumerate((n, x) for n, texts in licenses.NOTICES.items() for x in texts)]
    rows = [*for_all, (90, None, ""), (91, "", ""), (92, "MIT License", ""), for_all[0]]
    got = sorted((r.doc_id, r.license) for r in licenses.scan_licenses(docs_of(spark, rows), licenses.notices(spark)).collect())
    assert got == [(k, name) for k, _, name in for_all]


def test_license_variants(spark):
    # Notices made up for the test, after the usual wording; the last ones are
    # of licenses without templates.
    program = "you can redistribute it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    want = {
        "Licensed under the MIT License": "MIT", "// SPDX-License-Identifier: MIT": "MIT", "Licensed under the Apache License 2.0": "Apache-2.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal": "MIT",
        program.format("", 3): "GPL-3.0", "Creative Commons Attribution-ShareAlike 4.0 International": "CC-BY-SA-4.0",
        program.format("", 2): None, program.format("Lesser ", 3): None, "GNU Lesser General Public License, version 3": None, "CC BY-NC-SA 4.0": None,
        "SPDX-License-Identifier: BSD-2-Clause": None,
    }
    rows = [(k, f"{prose(k)} {text} {prose(20)}", "") for k, text in enumerate(want)]
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(docs_of(spark, rows), licenses.notices(spark)).collect()}
    assert got == {(k, name) for k, name in enumerate(want.values()) if name}


def test_reply_tree_paths(spark):
    # Two trees made up for the test; message 9 answers one that doesn't exist.
    rows = [(1, 1, None, 1, 0.0, "user", "q"), (1, 2, 1, 2, 5.0, "assistant", "a </s> <|end|> [INST] <||"), (1, 3, 1, 3, 1.0, "assistant", None),
            (1, 4, 2, 4, 2.0, None, "x"), (1, 5, 4, 5, 2.0, "assistant", "[|/INST]"), (2, 9, 77, 1, 1.0, "user", "")]
    table = spark.createDataFrame(rows, "tree long, message long, parent long, position int, score double, role string, text string")
    texts = {r[1]: (r[5] or "", r[6] or "") for r in rows}
    got = {r.leaf: r for r in chat.read_conversations(chat.format_replies(table)).collect()}
    paths = {5: [1, 2, 4, 5], 3: [1, 3], 9: [9]}
    assert {k: [tuple(t) for t in r.turns] for k, r in got.items()} == {k: [texts[m] for m in p] for k, p in paths.items()}
    assert got[5].learned == texts[2][1] + texts[5][1]
    assert {r.leaf for r in chat.format_replies(table, branches=1).collect()} == {5, 9}


def test_main_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><header><h1>A &amp; B</h1></header><p>First <b>para</b>\n graph<br>goes on.<p>To.</p><script>"</p>"</script><div id="comments"><p>Nice one</p></div></article>
      <aside>More</aside><form><p>Mail</p></form><footer>&copy; us</footer>"""
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<p <<< & <a")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(table, main_text.train_block_tree(spark)).collect()}
    assert got[1] == "A & B\nFirst para graph goes on.\nTo." and got[2] == got[3] == ""


@pytest.mark.parametrize("holder", ["article", "div"])
@pytest.mark.parametrize("words", [(60, 45), (40, 12), (8, 30), (90, 9)])
def test_main_text_keeps_the_paragraph_before_links(spark, holder, words):
    paragraphs = [prose(n) for n in words]
    inside = "".join(f"<p>{p}</p>" for p in paragraphs)
    links = "<ul><li><a href=a>Imprint</a></li><li><a href=b>Our other pages</a></li></ul>"
    pages = [(k, f"<{holder}>{inside}</{holder}>{after}") for k, after in enumerate([f"<footer>{links}</footer>", links])]
    got = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, html string"), main_text.train_block_tree(spark)).collect()
    assert [r.text for r in got] == ["\n".join(paragraphs)] * 2


@pytest.mark.parametrize("opening", [
    'div class="content with-sidebar"', 'div class="layout has-sidebar"', 'article class="post comments-open"', 'article class="post category-notices"',
    'main class="share-buttons-enabled"', 'div id="sidebarRight"', 'div class="content"',
])
def test_main_text_keeps_articles_with_telling_names(spark, opening):
    # Made-up page: only the menu, the related links and the comments go.
    paragraphs = [prose(n) for n in (50, 9, 45)]
    page = (
        f"<div class='main-menu'><p>Start page</p></div><{opening}><h1>Title</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}"
        f"<div class='related-posts'><p>{prose(6)}</p></div><section id=comments><div class=comment><p>{prose(30)}</p></div></section></{opening.split()[0]}>"
        "<div class='site-footer'><p>All rights reserved</p></div>"
    )
    got = main_text.extract_main_text(spark.createDataFrame([(1, page)], "page_id long, html string"), main_text.train_block_tree(spark)).first()
    assert got.text == "\n".join(["Title", *paragraphs])


def test_empty_tables(spark):
    docs = docs_of(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    results = [ngram_join.similar_documents(docs), line_dedup.drop_repeated_lines(docs), phrase_index.find_leaks(docs, items), licenses.scan_licenses(docs, licenses.notices(spark)),
               toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), neighbours.nearest(vectors, vectors)]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_clean_documents(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf0001)
        assert name == "tokens" or kept.columns == docs.columns
        docs = kept
    assert docs.count() > 150 and docs.where(F.size("tokens") <= 0).count() == 0
