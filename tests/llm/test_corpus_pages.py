"""Packing, neighbours, pages, URLs, licences and revisits on small rows made up for these tests."""

import os
import random
import time
import zlib
from datetime import datetime

import numpy as np
from tokenizers import Tokenizer

from fxloom.llm import url_filter
from fxloom.llm.html_text import page_texts, visible_text
from fxloom.llm.licences import licence_notices
from fxloom.llm.nearest import nearest
from fxloom.llm.packing import WordIds, pack, word_vocabulary
from fxloom.llm.revisits import canonical_url, resolve_revisits
from fxloom.llm.url_filter import judge_urls


def test_packing_is_an_exact_cut_of_the_tokens(spark):
    texts = [None, "", "It's DON'T; (well-known)... x9,y! 'tis", "Élan vital, naïve — “quoted”.\tçà", "word " * 5000, "áb 中文，字 12345"]
    vocabulary = word_vocabulary(os.environ["TOKENIZER_DIR"])
    rows = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p.length for p in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in pieces)
    for sequence in {r.sequence_id for r in rows}:
        held = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 2048


def test_nearest_with_ties_and_unusable_vectors(spark):
    rows = [(0, [0.0, 1.0]), (1, [0.0, 2.0]), (2, [0.0, 2.0]), (3, [3.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(table, table.where("vec_id in (0, 5)"), k=3).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 3.0)]


def test_nearest_equals_brute_force_over_many_blocks_and_tiles(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 6)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (500, vectors[8].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    expected = []
    for i in range(0, 400, 4):
        order = sorted((float(np.sqrt(((np.array(v) - vectors[i]) ** 2).sum())), j) for j, v in rows if j != i)[:5]
        expected += [(i, rank, j, d) for rank, (d, j) in enumerate(order, 1)]
    for broadcast_bytes in (1 << 20, 0):
        got = nearest(table, table.where("vec_id % 4 = 0 and vec_id < 400"), k=5, query_block=7, tile=16, broadcast_bytes=broadcast_bytes).orderBy("query_id", "rank").collect()
        assert [tuple(r) for r in got] == expected


def test_nearest_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(none, none).count() == 0


def test_word_ids_equal_the_tokenizer_on_random_texts():
    vocabulary = word_vocabulary(os.environ["TOKENIZER_DIR"])
    tokenizer, words = Tokenizer.from_file(vocabulary), WordIds(vocabulary)
    pieces = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "İ", "ß", "Ǆ", "é", "e\u0301", "=\u0338", "'s", "'", ".", "...", "|>", "<|", " ", "\n", "\xa0", "Word", "x", "9", "²", "中", "ไ", "\u0e31", "😀", "-"]
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 9)))
        assert words.encode(text.encode()) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_page_layout(spark):
    page = "<title>t</title><script>if (a<b) '</p>'</script><h1>A &amp; B</h1><p>one<p>two<br>three<ul><li>x<li>y</ul><div hidden>no</div><table><tr><th>key<th>n<tr><td>long key<td>1</table>"
    assert visible_text(page) == "A & B\n\none\n\ntwo\nthree\n\n- x\n- y\n\nkey       n\nlong key  1"
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "plain"), (4, "<p"), (5, "<div>" * 3000 + "deep")], "page_id long, html string")
    assert [r.text for r in page_texts(odd).orderBy("page_id").collect()] == ["", "", "plain", "<p", "deep"]


def test_a_head_without_end_tag_ends_at_the_first_content():
    head = "<html><head>\n<meta charset=utf-8><title>t</title> <style>p {}</style>\n"
    assert visible_text(head + "<p>text<p>more") == "text\n\nmore"
    assert visible_text(head + "plain <b>words</b>") == "plain words"
    assert visible_text(head + "<noscript><p>no</p></noscript><template><p>no</p></template><br>yes") == "yes"
    assert visible_text(head + "</head><body><p>text") == "text"


def test_cells_columns_and_visibility():
    assert visible_text("<td>lone") == "lone"
    assert visible_text("<table><tr><td colspan=2>a<td>b<tr><td>1<td>2<td>3</table>") == "a     b\n1  2  3"
    assert visible_text("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>") == "yes"
    assert visible_text("<div style='display:none'>no <b style='visibility: visible'>no</b></div>") == ""


def test_broken_markup_keeps_its_text_and_takes_linear_time():
    assert visible_text("if x < y and y <z then") == "if x < y and y <z then"
    assert visible_text("<p title='open>one<p>two") == "one\n\ntwo"
    started = time.monotonic()
    for piece in ("<a ", '<a " ', "<! ", "<b>x", "<p>x</b>"):
        assert visible_text(piece * 50_000)
    assert time.monotonic() - started < 30  # these took hours when each tag was searched to the end of the page


def test_no_pages(spark):
    assert page_texts(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_url_rules_and_model(spark):
    urls = ["HTTP://WWW.Example.com/en/x?q", "http://example.com/en/", "http://a.b.com/", "http://notexample.com/en/", None, "no url", "http://x.com"]
    urls += [f"http://good{i}.org/page/{i}" for i in range(40)] + [f"http://casino{i}.org/win/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = pages.where("page_id >= 7").selectExpr("url", "int(url like '%good%') as accepted")
    got = judge_urls(pages, labelled, [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got[:4]] == [("www.example.com", "/en/x", "www.example.com/en/", "allow"), ("example.com", "/en/", "example.com/en/", "block"), ("a.b.com", "/", "com/", "allow"), ("notexample.com", "/en/", "com/", "allow")]
    assert [(r.host, r.path, r.rule) for r in got[4:7]] == [("", "", None), ("", "", None), ("x.com", "", None)]
    assert [r.verdict for r in got[7:]] == ["allow"] * 40 + ["block"] * 40


def test_few_rejected_urls_among_many_still_teach_the_model(spark):
    good = spark.range(30_000).selectExpr("concat('http://good', id, '.org/page/', id % 97) as url", "1 as accepted")
    bad = spark.createDataFrame([(f"http://casino{i}.net/win/", 0) for i in range(4)], "url string, accepted int")
    pages = spark.createDataFrame([(1, "http://casino77.net/win/"), (2, "http://good77.org/page/5")], "page_id long, url string")
    for rejected in (bad, bad.limit(1)):
        got = judge_urls(pages, good.unionByName(rejected), []).orderBy("page_id").collect()
        assert [r.verdict for r in got] == ["block", "allow"]


def test_every_labelled_url_counts_for_the_limit(spark, monkeypatch):
    judged, scores = [], url_filter._scores
    monkeypatch.setattr(url_filter, "_scores", lambda urls, tables: (judged.append(urls), scores(urls, tables))[1])
    labelled = spark.range(12_000).selectExpr("if(id % 3 = 0, concat('http://casino', id, '.net/win'), concat('http://good', id, '.org/page')) as url", "int(id % 3 != 0) as accepted")
    pages = spark.createDataFrame([(1, "http://casino.net/win"), (2, "http://good.org/page")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, labelled, []).orderBy("page_id").collect()] == ["block", "allow"]
    assert sum(urls.select("url").distinct().count() for urls in judged[:-1]) == 12_000


def test_licence_notices(spark):
    texts = ["Some words.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "A licence to kill", None, "", "plain text about rivers and stones"]
    got = licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in got] == [(0, 1, "MIT"), (1, 0, "Apache-2.0"), (2, 0, "unknown")]


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour=0: datetime(2026, 1, day, hour)
    head = lambda tag, size="0": [("ETag", tag), ("Content-Length", size)]
    rows = [
        ("a", "response", "http://www.X.org/p/#top", at(2), 200, head("1", "10")),
        ("b", "response", "https://x.org/p", at(4), 200, head("2", "20")),
        ("c", "revisit", "http://x.org/p/", at(3), 304, head('W/1')),
        ("d", "revisit", "http://x.org/p", at(9), 304, [*head("2"), ("Expires", "soon")]),
        ("e", "revisit", "http://x.org/p", at(4, 5), 304, head("1")),
        ("f", "revisit", "http://x.org/p", at(1), 304, head("1")),
        ("g", "revisit", None, None, 304, None),
    ]
    table = spark.createDataFrame(rows, "record_id string, kind string, url string, captured_at timestamp, status int, headers array<struct<name: string, value: string>>")
    got = {r.record_id: r for r in resolve_revisits(table).collect()}
    assert {k: (r.response_id, r.outcome) for k, r in got.items()} == {
        "c": ("a", "resolved"), "d": ("b", "resolved"), "e": (None, "validators differ"), "f": (None, "no earlier response"), "g": (None, "no earlier response"),
    }
    assert dict(got["d"].headers) == {"ETag": "2", "Content-Length": "20", "Expires": "soon"}
    assert table.select(canonical_url(table.url)).distinct().count() == 2


def test_licence_notices_in_long_and_odd_texts(spark):
    words = " ".join(f"word{i % 997}" for i in range(60_000))
    texts = [words + "\nLicensed under CC BY 4.0.\n" + words, "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC 4.0.", "the driver held a licence and drove on", "\n\n"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, family string")
    got = {(r.doc_id, r.paragraph, r.family) for r in licence_notices(rows).collect()}
    assert got == {(0, 1, "CC-BY-4.0"), (1, 0, "CC-BY-NC-4.0"), (2, 0, "CC-BY-NC-4.0"), (3, 0, "unknown")}


def test_related_licences_are_told_apart(spark):
    gnu = "This work is licensed under the GNU {}General Public License, version {}."
    cc = "This work is licensed under a Creative Commons {} International License."
    notices = {
        gnu.format("", 3): "GPL-3.0", gnu.format("", 2): "GPL-2.0", gnu.format("", 1): "unknown",
        gnu.format("Lesser ", 3): "LGPL-3.0", gnu.format("Lesser ", "2.1"): "LGPL-2.1", gnu.format("Affero ", 3): "AGPL-3.0",
        cc.format("Attribution 4.0"): "CC-BY-4.0", cc.format("Attribution-ShareAlike 4.0"): "CC-BY-SA-4.0",
        cc.format("Attribution-NonCommercial 4.0"): "CC-BY-NC-4.0", cc.format("Attribution-NoDerivatives 4.0"): "unknown",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Licensed under the Apache License, Version 1.1.": "unknown",
    }
    got = licence_notices(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert dict(zip(notices, (r.family for r in got))) == notices


def test_licence_notices_of_an_empty_table(spark):
    assert licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_wrapped_notices_and_other_spellings(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""
    found = {mit: "MIT", gpl.format("", 3): "GPL-3.0", gpl.format("Lesser ", 3): "LGPL-3.0", bsd: "BSD", apache: "Apache-2.0", "Distributed under the MIT licence.": "MIT"}
    found["A title\n\n" + apache + "\nMore text about rivers."] = "Apache-2.0"
    got = licence_notices(spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.family) for r in got] == list(enumerate(found.values()))
