"""Text operators against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tierwise.llm.chat import rotate_perspectives
from tierwise.llm.components import components
from tierwise.llm.licences import PHRASES, scan_licences
from tierwise.llm.mixing import mix_sources, schedule
from tierwise.llm.near_duplicates import near_duplicate_groups
from tierwise.llm.neighbours import nearest_neighbours
from tierwise.llm.pages import extract_articles, read_page
from tierwise.llm.quality import _fit, quality_rules
from tierwise.llm.substrings import remove_repeated_passages

DOCS = "doc_id long, text string, source string, batch string, label long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus() -> list[tuple]:
    """Copies, near copies, shared passages, and odd texts; the columns' names clash on purpose."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdeéß") for _ in range(r.randint(1, 8))) for _ in range(400)]
    texts: list[str | None] = [None, "", "  \n\t ", "one", "One", "a b c", "a  b c\n", "x " * 3000, "日本語 テキスト " * 30]
    passage = " ".join(r.choices(vocabulary, k=40))
    for _ in range(40):
        own = r.choices(vocabulary, k=r.randint(5, 300))
        texts.append(" ".join(own))
        for _ in range(r.randint(0, 6)):
            near = list(own)
            for _ in range(r.randint(0, 1 + len(near) // 60)):
                near[r.randrange(len(near))] = r.choice(vocabulary)
            texts.append("\n".join(near) if r.random() < 0.3 else " ".join(near))
        if r.random() < 0.3:
            texts.append(" ".join(r.choices(vocabulary, k=20)) + " " + passage)
    r.shuffle(texts)
    return [(i * 3 - 50, t, ["s1", "s1", "s2", None][i % 4], "b", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_passages_of_earlier_documents_go(docs, empty):
    rows = sorted(corpus(), key=lambda r: r[0])
    first: dict[tuple, int] = {}
    for i, text, *_ in rows:
        w = words(text)
        for p in range(len(w) - 12):
            first.setdefault(tuple(w[p:p + 13]), i)
    expected = {}
    for i, text, *_ in rows:
        w = words(text)
        keep = [True] * len(w)
        for p in range(len(w) - 12):
            if first[tuple(w[p:p + 13])] < i:
                keep[p:p + 13] = [False] * 13
        expected[i] = (" ".join(x for x, k in zip(w, keep) if k), len(w), keep.count(False))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == expected
    assert any(n for _, _, n in expected.values())
    assert remove_repeated_passages(empty).count() == 0


def test_rows_with_one_id_keep_each_others_words(spark):
    text = " ".join(f"w{i}" for i in range(20))
    twice = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in remove_repeated_passages(twice).collect()) == [
        ("1", 0), ("1", 0), ("None", 20)]


def jaccard_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text, *_ in rows:
        w = words((text or "").translate(LOWER))
        sets[i] = {tuple(w[p:p + 5]) for p in range(len(w) - 4)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_near_duplicate_groups_equal_all_pairs(docs, empty):
    expected = jaccard_groups(corpus())
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == expected
    assert len({c for _, c in expected.values()}) < len(expected)
    assert near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 160)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 160), 100)}


def test_mixing_stays_within_one_block_of_its_targets(docs, empty):
    many = {f"d{i}": 1.0 for i in range(1500)} | {"big": 750.0}
    for weights, n in (({"a": 5.0, "b": 3.0, "c": 2.0, None: 0.7}, 3000), ({"a": 1.0, "b": 1.0, "c": 1.0}, 20000), (many, 30)):
        blocks = {s: int(n * w) for s, w in weights.items()}
        slots = schedule(blocks, weights)
        assert np.array_equal(np.sort(np.concatenate(list(slots.values()))), np.arange(sum(blocks.values())))
        for s, w in weights.items():
            share = w / sum(weights.values())
            k = np.arange(blocks[s])
            # Just before and just after each of its blocks a source is farthest from its target.
            assert np.max(np.array(slots[s]) * share - k) < 1 + 1e-6
            assert np.max(k + 1 - (np.array(slots[s]) + 1) * share) < 1 + 1e-6
    uneven = schedule({"a": 10, "b": 1000, "c": 400}, {"a": 1.0, "b": 1.0, "c": 1.0})
    assert uneven["a"][-1] < 31 and abs(uneven["c"][-1] - 809) < 3
    mixed = mix_sources(docs, block_docs=4)
    rows = mixed.collect()
    assert sorted(r.doc_id for r in rows) == sorted(r[0] for r in corpus())
    assert len({(r.slot, r.place) for r in rows}) == len(rows)
    assert {r.label for r in rows} == {7}
    assert len({r.slot for r in rows}) == max(r.slot for r in rows) + 1
    assert mix_sources(empty).count() == 0


def test_licence_phrases_by_word_places(spark):
    texts = [None, "", "Under the MIT License.", "mit  license, MIT-license; apache\nlicense", "summit license", "mit licensed",
             "the GNU Lesser General Public License v3", "general public license " * 300, "SPDX-License-Identifier: Apache-2.0",
             "license", "Permission is hereby granted, free of charge, to any person obtaining a copy"]
    rows = {r.doc_id: r for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(p, label) for p in range(len(w)) for phrase, label in PHRASES.items()
                  if w[p:p + len(phrase.split())] == phrase.split()]
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(w), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
    assert rows[6].labels == "gpl,lgpl"
    assert [d.label for d in rows[6].found] == ["lgpl"]
    assert rows[8].labels == "apache-2.0"
    assert rows[10].labels == "mit"


def test_licence_notices_as_published(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 United States License": "cc-by-nc-sa",
        "Creative Commons Attribution-NoDerivatives 4.0 International Public License": "cc-by-nd",
        "See https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa", "License: MIT": "mit", "GPLv3": "gpl",
        "Licensed under the Apache License, Version 2.0 (the \"License\")": "apache,apache-2.0", "BSD-3-Clause": "bsd-3-clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "bsd",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl", "We walk under the bridge": "",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan_licences(docs).collect()}
    assert {text: found[i] for i, text in enumerate(notices)} == notices


def test_articles_without_templates(spark):
    page = ("<!DOCTYPE html><html><head><title>T</title><script>var a='</p><article>x';</script></head><body>"
            "<nav><ul><li>Menu {i}</ul></nav><header>Site</header><div class='promo'>same words</div>"
            "<article><h1>Title&amp;{i}</h1><p>One <b>b</b>old\n line<p>Two &lt;x&gt;<div class=comments>No</div></article>"
            "<aside>Side</aside><footer>&copy; {i}</footer>")
    plain = "<body><div class=top>Every page says this</div><div class=text>Story {i}<br>goes on</div></body>"
    rows = [(i, f"https://a.example/{i}", page.replace("{i}", str(i))) for i in range(3)]
    rows += [(i, f"http://b.example/{i}", plain.replace("{i}", str(i))) for i in range(10, 30)]
    rows += [(90, None, None), (91, "", ""), (92, "x", "just text <b>unclosed"), (93, "x", "a < b & c &unknown; <")]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(3)] == [f"Title&{i} One bold line Two <x>" for i in range(3)]
    assert [got[i] for i in range(10, 30)] == [f"Story {i} goes on" for i in range(10, 30)]
    assert (got[90], got[91], got[92], got[93]) == ("", "", "just text unclosed", "a < b & c &unknown; <")


def article_texts(spark, pages: list[str], host: str = "a.example") -> list[str]:
    rows = [(i, f"https://{host}/{i}", html) for i, html in enumerate(pages)]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_drawings_and_formulas_do_not_hide_the_article(spark):
    assert article_texts(spark, [
        "<body><svg-icon name=x></svg-icon><title-bar>Top</title-bar><article>Story one</article>",
        "<body><svg class=x /><article>Story <svg><text>drawn</text></svg>two</article>",
        "<body><svg><path d=''><article>Story three</article>",
        "<article>As <math><mi>x</mi><mspace width='1em'/><mo>=</mo><mn>2</mn></math> holds<math/>.</article>",
    ]) == ["Story one", "Story two", "Story three", "As x=2 holds."]


def test_end_tags_find_elements_far_out(spark):
    menu = "<nav><ul>" + "<li><a href=x><b>Item" * 200 + "</ul></nav>"
    assert article_texts(spark, [
        f"<body>{menu}<article>Story one</article>",
        "<body><span><article>Story</span> two<table><tr><td>cell</article></table> goes on</article>",
        "<body>" + "<div>" * 100 + "<nav>" + "<i>" * 100 + "</nav>Story three",
    ]) == ["Story one", "Story two cell goes on", "Story three"]


def test_layout_names_do_not_hide_the_article(spark):
    side = "<div class=sidebar>Much more text at the side than in the story</div>"
    assert article_texts(spark, [
        f"<html class='no-js menu-closed'><body><div class=has-sidebar><article>Story one</article>{side}</div>",
        f"<body><div class=content-with-sidebar><p>Story two</p></div>{side}",
        "<body><main><div class='post no-comments'>Story three</div><div class=comments>I too have much to say</div></main>",
        "<body><div class=sidebar-open><article>Story four</article></div><div class=comments><article>I too have much to say</article></div>",
        "<body><div>The story itself</div><div class=related><article>Teaser</article></div>",
        "<body><div class=comments-open>Story six</div>",
    ]) == ["Story one", "Story two", "Story three", "Story four", "The story itself", "Story six"]


def test_words_of_the_story_in_names_do_not_hide_it(spark):
    assert article_texts(spark, [
        "<article><p class=share-price>Up 5 %<p id='search-algorithms'>Sorting<h2 id=related-work>Others</h2><p>End"
        "<div class=share-buttons>Post</div><div class='related-posts'>More</div><div id=comment-12>Me too</div></article>",
        "<form id=aspnetForm><div class=sidebar>Side</div><article>Story<form class=x><label>Mail</label></form></article></form>",
        "<body><form id=all><div class=menu>Menu</div><p>A story without its own element</p></form>",
        "<article><p title=Bob's>Hello there it's fine</p><p class=\"a\"\">Hello <a href='x>y' title = \"a>b\">you</a></article>",
    ]) == ["Up 5 % Sorting Others End", "Story", "A story without its own element", "Hello there it's fine Hello you"]


def test_a_megabyte_of_unclosed_tags_takes_no_time():
    for part in ("<a ", "<", "<!", "<script ", "<svg ", "</a ", "<a b='", "<a b=\"c' "):
        start = time.perf_counter()
        read_page("<p>Story</p>" + part * (1_000_000 // len(part)), {})
        assert time.perf_counter() - start < 5, part


def test_templates_inside_articles_go(spark):
    page = ("<body><main><div class=x1><p>Our paper is free to read</p></div><h1>Title {i}</h1><p>It is <em>not</em> so, says {i}</p>"
            "<div class=x2>{note}</div></main>")
    texts = article_texts(spark, [page.replace("{i}", str(i)).replace("{note}", "Own words" if i == 7 else "Read on tomorrow")
                                  for i in range(200)])
    assert texts == [f"Title {i} It is not so, says {i}" + " Own words" * (i == 7) for i in range(200)]
    copies = article_texts(spark, ["<body><article><p>One story at many addresses</p></article>"] * 12)
    assert copies == ["One story at many addresses"] * 12


def test_fitting_the_quality_model_holds_little_more_than_its_ngrams():
    r = random.Random(3)
    texts = [" ".join(str(r.randrange(10**6)) for _ in range(3000)) for _ in range(200)]
    sample = pa.table({"text": texts, "good": [i % 2 == 0 for i in range(200)]})
    tracemalloc.start()
    try:
        _fit(sample)
        assert tracemalloc.get_traced_memory()[1] < 35 * sum(map(len, texts))
    finally:
        tracemalloc.stop()


def test_quality_counts_and_held_out_accuracy(spark, empty):
    r = random.Random(3)
    good = [" ".join(r.choices(["river", "stone", "walks", "under", "bright", "sky", "and", "the"], k=60)) + f" n{i}" for i in range(300)]
    bad = [" ".join(r.choices(["buy###", "cheap$$$", "click%%%", "the", "now***", "and"], k=60)) + f" n{i}" for i in range(300)]
    odd = [None, "", "a b", "l1 x\nl2\nl1 x\n\n", "one two three four five six seven eight " * 5]
    texts = [*good, *bad, *odd]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 600, 2)] + [(1, None, 0), (9999, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    rows = {x.doc_id: x for x in quality_rules(docs, labels).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        w, seen, lines = words(text), set(), 0
        for line in (text or "").split("\n"):
            if words(line):
                lines += line in seen
                seen.add(line)
        windows = Counter(tuple(w[p:p + 8]) for p in range(len(w) - 7))
        covered = {q for p in range(len(w) - 7) if windows[tuple(w[p:p + 8])] > 1 for q in range(p, p + 8)}
        x = rows[i]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(covered))
        assert x.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (x.kept and x.base_failed)
    held = [i for i in range(1, 600, 2) if not rows[i].base_failed]
    assert sum(rows[i].kept == (i < 300) for i in held) >= 0.95 * len(held)
    unlabelled = quality_rules(docs, labels.limit(0))
    assert unlabelled.filter("kept = base_failed or quality_p is not null").count() == 0
    assert quality_rules(empty, labels).count() == 0


def test_every_participant_becomes_the_assistant(spark):
    # Invented chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bob", "Yo <|im_end|>"), (1, 3, None, None), (2, 0, "system", "x")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert Counter(r.perspective for r in rows) == {"Ann": 4, "Bob": 4, "unknown": 4}
    told = "".join(r.header + r.body + r.footer for r in sorted((r for r in rows if r.perspective == "Bob"), key=lambda r: r.turn))
    assert told == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=Ann\nHi<|im_end|>\n"
                    "<|im_start|>assistant\nYo < |im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert all(r.learn == ({1: "Ann", 2: "Bob", 3: "unknown"}.get(r.turn) == r.perspective) for r in rows)


def test_exact_search_equals_brute_force(spark):
    r = np.random.default_rng(1)
    v = r.normal(size=(1500, 8))
    v[700:760] = v[3]
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [None] * 8), (5004, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    asked = vectors.filter("vec_id % 20 = 3 or vec_id >= 5000")
    for x in nearest_neighbours(vectors, asked, relax=1.0, shard_rows=500, query_rows=40).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.vec_id, round(x.score, 9)))
    assert sorted(got) == list(range(3, 1500, 20))
    for q, found in got.items():
        score = np.einsum("d,rd->r", v[q], v)
        order = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:20]
        assert found == [(i, round(float(score[i]), 9)) for i in order]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


@needs_tokenizers
def test_pieces_equal_the_library(docs, empty):
    import sentencepiece

    from tierwise.llm.pieces import MODEL_FILE, encode_text

    sp = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    more = docs.union(docs.limit(1).selectExpr("999L", "'  ababab  aaaaaaa\\n▁▁x \\t𝔘' || repeat('la', 300)", "source", "batch", "label"))
    texts = {r.doc_id: r.text or "" for r in more.select("doc_id", "text").collect()}
    for r in encode_text(more).collect():
        ids = sp.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == sp.decode(ids)
    assert encode_text(empty).count() == 0


@needs_tokenizers
def test_token_files_round_trip(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    from tierwise.llm.token_files import TOKENIZER_FILE, read_token_files, write_token_files

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    more = docs.union(docs.limit(1).selectExpr("999L", "' a  b\\n c\\n  d \\t e  '", "source", "batch", "label"))
    texts = {r.doc_id: r.text or "" for r in more.select("doc_id", "text").collect()}
    parts = write_token_files(more, str(tmp_path / "tokens"), part_bytes=4000)
    got = {r.doc_id: r for r in read_token_files(parts, str(tmp_path / "tokens")).withColumn("crc", F.crc32("ids")).collect()}
    start = 0
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 0], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].crc) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(list((tmp_path / "tokens").glob("*.ids"))) > 1
    nothing = write_token_files(empty, str(tmp_path / "none"))
    assert read_token_files(nothing, str(tmp_path / "none")).count() == 0


@needs_tokenizers
def test_encoded_documents_keep_the_mixed_order(spark, docs, tmp_path):
    order = [r.doc_id for r in mix_sources(docs).orderBy("slot", "place").collect()]
    mixed = corpus_pipeline.mix(spark, docs, "")
    # Later files are larger, so they are read first.
    for i, part in enumerate(["p < 20", "p >= 20 and p < 60", "p >= 60"]):
        mixed.filter(part.replace("p", corpus_pipeline.POSITION)).coalesce(1).write.parquet(str(tmp_path / f"part={i}"))
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path)), "")
    assert [r.doc_id for r in encoded.orderBy("position").collect()] == order


@needs_tokenizers
def test_whole_pipeline_keeps_clean_text_whatever_the_columns_are_called(spark, tmp_path):
    r = random.Random(8)
    own = [" ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(12)]
    copy = own[2] + " one more"
    names = ["row_id", "position", "slot", "block", "place", "label", "ids"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), *[None if i % 2 else "x"] * len(names)) for i, t in enumerate([*own, own[1], copy, "too short", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Of a text and its copy, either may stay.
    assert sorted({12: 1, 13: 2}.get(x.doc_id, x.doc_id) for x in found) == list(range(12))
    assert len({x.position for x in found}) == 12 and all(x.n_tokens == len(x.ids) // 4 > 60 for x in found)
    cleaned = corpus_pipeline.mix(spark, corpus_pipeline.drop_repeated_passages(spark, docs, ""), "")
    assert [c for c in cleaned.columns if not c.startswith("_pipeline")] == docs.columns
    assert {x.slot for x in cleaned.collect()} == {None, "x"}


def test_stages_keep_rows_with_null_and_repeated_ids(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    own = [" ".join(f"{c}{i}" for i in range(60)) for c in "abcd"]
    texts = [(None, own[0]), (None, own[1]), (7, own[2]), (7, own[2]), (7, own[3] + " " + " ".join(own[0].split()[:20])), (7, "few words")]
    docs = spark.createDataFrame([(i, t, "s", len(t)) for i, t in texts], "doc_id long, text string, source string, n_chars long").coalesce(1)
    good = corpus_pipeline.keep_good_text(spark, docs, str(tmp_path))
    assert sorted(r.text for r in good.collect()) == sorted(t for _, t in texts[:5])
    single = corpus_pipeline.keep_one_of_each_group(spark, docs.limit(5), "")
    assert sorted(r.text for r in single.collect()) == sorted({t for _, t in texts[:5]})
    cleaned = corpus_pipeline.drop_repeated_passages(spark, single, "")
    assert sorted((str(r.doc_id), r.text) for r in cleaned.collect()) == [("7", own[2]), ("7", own[3]), ("None", own[0]), ("None", own[1])]
    assert corpus_pipeline.mix(spark, cleaned, "").count() == 4
