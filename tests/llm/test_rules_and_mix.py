"""Quality rules and votes, licences, page text, personal data and the source mix."""

from __future__ import annotations

import random
import re
import textwrap
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starledger.llm import html_text, license_rules, quality_rules, quality_vote, sanitise, source_mix
from tests.llm.texts import documents, empty, sentence


def counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[k: k + 8]) for k in range(len(words) - 7))
    repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k: k + 8])] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_base_rules(spark):
    docs = documents(spark).unionByName(spark.createDataFrame(
        [(900, "a b c d e f g h " * 3 + "x\n#1 | x\n#1 | x", None, None, *"irsc"), (900, "a & b", "en", "a", *"irsc")],
        documents(spark).schema))
    texts = sorted((r.doc_id, counts(r.text)) for r in docs.collect())
    got = quality_rules.judged_documents(docs).collect()
    assert sorted((r.doc_id, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in got) == texts
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality_rules.judged_documents(empty(spark)).count() == 0


def test_thresholds_reject_what_is_odd_for_its_source(spark):
    rng = random.Random(4)
    rows = [(k, sentence(rng, 80), "en", "a") for k in range(60)] + [(99, sentence(rng, 80).replace(" ", "### "), "en", "a")]
    # A language and source that write like that all the time set their own limits.
    rows += [(100 + k, sentence(rng, 80).replace(" ", "### "), "de", "b") for k in range(60)]
    got = quality_rules.judged_documents(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"))
    assert {r.doc_id for r in got.where("not kept").collect()} == {99}


def test_votes_tell_shouting_from_prose(spark):
    rng = random.Random(6)
    rows = [(k, sentence(rng, 60).upper() + "!!" if k % 4 == 0 else sentence(rng, 60) + ".") for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(200)] + [(None, 1), (5, None)], "doc_id int, quality int")
    votes = quality_vote.fit_votes(docs, labels)
    scores = {r.doc_id: r.score for r in quality_vote.quality_scores(docs, votes).collect()}
    assert all((scores[k] >= quality_vote.THRESHOLD) == (k % 4 > 0) for k in range(200, 400))
    assert 0 <= scores[900] == scores[901] <= 1
    assert quality_vote.fit_votes(docs, labels.limit(0)) is None
    assert {r.score for r in quality_vote.quality_scores(docs, None).collect()} == {0.5}
    assert quality_vote.quality_scores(documents(spark), votes, columns=["doc_id", "text"]).columns == ["doc_id", "text", "score"]


def test_leading_directions_are_those_of_the_full_decomposition():
    rng = np.random.default_rng(2)
    shares = (rng.random((150, 90)) * (rng.random((150, 90)) < 0.3)).astype(np.float32)
    shares[:, 7] = 0
    weight = rng.random(90) + 0.1
    for rows, rank in ((shares, 20), (np.repeat(shares[:6], 5, axis=0), 6), (shares * 0, 0)):
        got = quality_vote.leading_directions(rows, weight, 20)
        full = np.linalg.svd(rows * weight)[2][:rank].T
        assert got.shape == (90, rank)
        assert np.allclose(np.abs(got.T @ full), np.eye(rank), atol=1e-8)


def test_votes_are_fitted_with_little_more_memory_than_the_sample_takes():
    rng = np.random.default_rng(3)
    kinds = rng.random((40, quality_vote.TERMS), np.float32)
    shares = kinds[rng.integers(0, 40, 2 * quality_vote.SAMPLE_ROWS)]
    shares *= rng.random((len(shares), 1), np.float32)
    tracemalloc.start()
    try:
        quality_vote.NeighbourVote(shares, rng.integers(0, 2, len(shares)))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 3 * shares.nbytes


def test_licences_by_sentence_rules(spark):
    grant = license_rules.SENTENCES["mitgrant"][0].replace("obtaining a copy ", "obtaining a copy\n * ")
    rows = [(1, f"/* Copyright (c) 2020 Some One\n * {grant}\n *\n * {license_rules.SENTENCES['mitnotice'][0]}\n */"),
            (2, None), (3, ""), (4, "All rights reserved.\nText. Licensed under the Apache License, Version 2.0. More."),
            (5, "He was licensed to drive."), (5, "Released under the MIT License.\nReleased under the MIT License.")]
    got = license_rules.recognised_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.licenses, r.sentences) for r in got) == [
        (1, "MIT", "mitgrant,mitnotice"), (2, "", ""), (3, "", ""), (4, "Apache-2.0,all-rights-reserved", "allrights,apache2"),
        (5, "", ""), (5, "MIT", "mit,mit")]
    assert all(re.search(license_rules.CUE, text.lower()) for texts in license_rules.SENTENCES.values() for text in texts)


# Licence notices as they stand in files, wrapped and in comments.
NOTICES = {
    "Apache-2.0": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.""",
    "GPL-3.0-or-later": """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */""",
    "GPL-2.0-only": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "CC0-1.0": """To the extent possible under law, Some One has waived all copyright
and related or neighboring rights to This Work.""",
}
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"] + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
NOTICES["GPL-2.0-or-later"] = NOTICES["GPL-3.0-or-later"].replace("software:", "software;").replace(
    "Foundation, either version 3", "Foundation; either version 2")
NOTICES["AGPL-3.0-or-later"] = NOTICES["GPL-3.0-or-later"].replace("GNU General", "GNU Affero General")
NOTICES["LGPL-3.0-or-later"] = NOTICES["LGPL-2.1-or-later"].replace("2.1", "3")
NOTICES["LGPL-2.0-or-later"] = NOTICES["LGPL-2.1-or-later"].replace("2.1", "2").replace("Lesser", "Library")


def licences(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.licenses for r in sorted(license_rules.recognised_licenses(docs).collect())]


def test_every_licence_rule_finds_its_wrapped_notice(spark):
    assert licences(spark, [f"Some file\n\n{notice}\n\nMore text." for notice in NOTICES.values()]) == list(NOTICES)
    # Every rule, on its sentences wrapped after few words.
    cases = [(name, "\n".join(textwrap.fill(license_rules.SENTENCES[x][0].replace("*", "Some One"), 40) for x in ids))
             for name, ids in license_rules.RULES]
    assert licences(spark, [text for _, text in cases]) == [name for name, _ in cases]


def test_licences_on_one_line_and_wrapped_in_one_text(spark):
    assert licences(spark, [f"Notes\nThis work is licensed under CC BY 4.0.\n{NOTICES['MIT']}"]) == ["CC-BY-4.0,MIT"]


def test_page_text_keeps_the_article_alone(spark):
    article = ("<article class=post><header><h1>A title</h1></header><p>One &amp; two <a href=x>linked</a>\n words<br>on."
               "<p>Short.</p><div class='share'>Share me</div><section id=comments><p>First!</p></section></article>")
    page = (f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            f"<header>Site</header><div class=\"cookie-notice\">We use cookies</div>{article}<form>Name</form><footer>(c)</footer>")
    plain = ("<body><ul class=menu><li><a href=/>Home</a></ul><h2>Head</h2><p>This is the text of a page that is long enough to be "
             "seen as text by all of the rules.</p><p>Short.</p><p>And this is more of the text of the page, with many of the "
             "words that it is made of.</p><p><a href=x>Next</a></p><div><a href=y>Imprint</a></div>")
    pages = spark.createDataFrame([(1, page, "old"), (2, plain, "old"), (3, None, None), (4, "", ""), (5, "<p", "")],
                                  "page_id int, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.page_texts(pages).collect()}
    assert got[1][0] == "A title\nOne & two linked words on.\nShort."
    assert got[2][0].split("\n")[0] == "Head" and "Short." in got[2][0] and "Home" not in got[2][0] and "Imprint" not in got[2][0]
    assert got[3] == got[4] == got[5] == ("", 0)


def test_page_text_in_languages_without_stop_words():
    texts = ["Вчера в городе открылась новая библиотека, и первые читатели пришли туда ещё до рассвета, чтобы занять места.",
             "Wczoraj otwarto nową bibliotekę miejską, gdzie pierwsi czytelnicy czekali już przed świtem, żeby zająć miejsca.",
             "昨天，城里的新图书馆正式开放，第一批读者天还没亮就来到门口排队，希望能够找到一个靠窗的座位安静地读书。"]
    for text in texts:
        page = f"<body><ul class=menu><li><a href=/>Home</a></ul><p>{text}</p><p>{text}</p><div><a href=y>Imprint</a></div>"
        assert html_text.main_text(page) == f"{text}\n{text}"


def test_article_inside_a_wrapper_with_a_telling_name():
    text = "This is the text of an article that is long enough to be seen as running text by the rules."
    more = "<div class=related><article><p>Another article that this page only wants to point its readers to, at length.</p></article></div>"
    for name in ("layout has-sidebar", "sidebar layout"):
        page = f"<body><div class='{name}'><article><p>{text}</p><p>Short.</p><div class=share>Share</div>{more}</article></div>"
        assert html_text.main_text(page) == f"{text}\nShort."
    assert html_text.main_text(f"<body><article><p>{text}</p></article>{more}") == text
    assert html_text.main_text(f"<body><div class='has-sidebar'><p>{text}</p></div>") == text
    assert html_text.main_text(f"<body><nav><article><p>{text}</p></article></nav>") == ""


def spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and sanitise.passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= len(re.findall("[0-9]", m[0])) <= 15]
    return sorted(found)


def test_short_blocks_go_with_their_surroundings():
    long = "It was the first of the long days on which the sun stood over the hills and the river. " * 2
    menu = "<ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul>"
    links = "<ul><li><a href=c>The first source</a></li><li><a href=d>The second source</a></li></ul>"
    page = f"<body><div>{menu}</div><%s><h2>Hills</h2><p>{long}</p><p>Yes.</p>{links}<p>The end.</p></%s><div>All rights reserved</div></body>"
    text = ["Hills", long.strip(), "Yes.", "The first source", "The second source", "The end."]
    assert html_text.main_text(page % ("article", "article")).split("\n") == text
    assert html_text.main_text(page % ("div", "div")).split("\n") == [t for t in text if "source" not in t]
    deep = "<div>" * 20_000 + f"<p>{long}</p><p>So.</p><p>{long}</p><p>A last short line of the page itself</p>"
    assert html_text.main_text(deep).split("\n") == [long.strip(), "So.", long.strip()]


def test_fixed_patterns_match_their_expressions():
    rng = random.Random(8)
    pieces = ["a", "b.", "@", "@x.y", ".", "1", "12", "4.5", " ", "-", "+1", "255", "300.", "_", "é", "(", "00", "4111 1111 1111 1111"]
    assert sanitise.passes_luhn("4111111111111111") and not sanitise.passes_luhn("4111111111111112")
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 24)))
        assert sanitise.base_spans(text) == spans(text)


def test_terms_that_give_an_entity_away(spark):
    # Made-up mentions of one address: the rare name always stands next to it, the common words stand everywhere.
    rng = random.Random(9)
    rows = [(k, f"{sentence(rng, 9)} Quorvane of {sentence(rng, 1)} zed.q@mail.org {sentence(rng, 9)}") for k in range(5)]
    rows += [(50 + k, f"all of it {sentence(rng, 5)}") for k in range(30)]
    # Copies of one text prove nothing.
    rows += [(100 + k, "the copied Vellamo text has yan@mail.org in it") for k in range(5)] + [(200, None), (201, "")]
    got = {r.doc_id: r for r in sanitise.personal_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    text = dict(rows)
    named = {text[k][s.start: s.end] for k, r in got.items() for s in r.spans if s.kind >= len(sanitise.KINDS)}
    assert named == {"Quorvane"}
    assert "Quorvane" not in sanitise.sanitised(text[0], got[0].spans) and "<email>" in sanitise.sanitised(text[0], got[0].spans)
    assert got[200].spans == got[201].spans == [] and sanitise.sanitised(None, []) is None


def test_copies_do_not_hide_a_disclosing_term(spark):
    # Made-up mentions of one address. One text has many copies, and so has one in which a common word stands alone.
    rng = random.Random(11)
    texts = [f"{sentence(rng, 14)} Quorvane {sentence(rng, 1)} zed.q@mail.org {sentence(rng, 14)}" for _ in range(10)]
    texts += texts[:1] * 20 + [f"{sentence(rng, 14)} Quorvane {sentence(rng, 14)}"] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = Counter(texts[r.doc_id][s.start: s.end] for r in sanitise.personal_spans(docs).collect() for s in r.spans
                    if s.kind == len(sanitise.KINDS) + sanitise.ADDED_KINDS.index("remove"))
    assert found["Quorvane"] == len(texts)


def test_secrets_are_found_by_the_information_they_carry(spark):
    # Made-up keys, and long strings that are none.
    keys = ["9f3ab06d41c7e28854af90b3d6127ce0aa51f0c4", "Zk3vQ8xT1mB7cW5yN2hR", "sk-a81Kd93Lq0Zx72Vb64Mn"]
    plain = ["Donaudampfschifffahrtsgesellschaftskapitaen", "2024-01-05-notes-about-a-very-long-walk", "12345678901234567890123",
             "a/path/of/2019/many/folders/and/one/file", "9f3ab06d41c7", "=" * 50]
    texts = [f'token = "{k}" and the rest' for k in keys] + [f"see {w} here" for w in plain] + [None, "", f"{keys[0]}@mail.org", "é " * 9000 + keys[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in sanitise.personal_spans(docs).collect()}
    found = {k: [texts[k][s.start: s.end] for s in r.spans if s.kind == sanitise.KIND_NUMBER["secret"]] for k, r in rows.items()}
    assert found == {k: [keys[k]] if k < 3 else [keys[1]] if k == len(texts) - 1 else [] for k in range(len(texts))}
    assert sanitise.sanitised(texts[0], rows[0].spans) == 'token = "<secret>" and the rest'


def test_thresholds_with_columns_named_like_theirs(spark):
    docs = documents(spark).withColumns({"low_word_length": F.lit(1), "high_symbols_per_word": F.lit("x"), "kept": F.lit(None)})
    got = quality_rules.judged_documents(docs)
    assert got.where("low_word_length = 1 AND high_symbols_per_word = 'x'").select("doc_id", "kept").exceptAll(
        quality_rules.judged_documents(documents(spark)).select("doc_id", "kept")).count() == 0
    assert got.count() == docs.count()


def test_mix_takes_what_is_drawn_for_repeated_and_missing_ids(spark):
    rng = random.Random(12)
    rows = [(rng.choice([None, rng.randint(0, 40)]), sentence(rng, rng.randint(1, 30)), rng.choice("abc")) for _ in range(400)]
    rows += rows[:30] * 2 + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    drawn = source_mix.draw_documents(docs)
    assert drawn.count() == len(rows)
    want = drawn.groupBy("source").agg(F.sum(F.col("size") * F.size("draws")).alias("words"), F.sum(F.size("draws")).alias("rows"))
    mixed = source_mix.mixed_documents(docs)
    got = mixed.groupBy("source").agg(F.sum(source_mix.word_count(F.col("text"))).alias("words"), F.count("*").alias("rows"))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.where("rows > 0").collect()}
    assert mixed.columns == docs.columns


def test_mix_meets_its_targets(spark):
    rng = random.Random(10)
    rows = [(k, sentence(rng, rng.randint(1, 60)), rng.choice(["a", "b", "b", "b", "c", None])) for k in range(900)]
    docs = spark.createDataFrame([*rows, (1000, None, "a"), (1001, "", "d")], "doc_id int, text string, source string")
    drawn = source_mix.draw_documents(docs)
    got = drawn.withColumn("taken", F.col("size") * F.size("draws")).toPandas()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    names, total = ["a", "b", "c", "d", None], 1.5 * sum(sizes.values())
    weight, target = dict(zip(names, [5, 2, 1, 5, 2], strict=True)), {}
    open_sources = set(names)
    while open_sources:
        level = (total - sum(target.values())) / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * level > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if full else weight[s] * level for s in full or open_sources}
        open_sources -= full or open_sources
    for source in names:
        part = got[got.source.isna() if source is None else got.source == source]
        assert abs(part.target.iloc[0] - target[source]) < 1e-6 * total
        # Whole documents only: the rest is smaller than most of them.
        assert abs(part.taken.sum() - target[source]) <= 10
    assert (got.taken <= 2 * got["size"]).all()
    shards = got.draws.explode().dropna().value_counts()
    assert len(shards) == 16
    again = source_mix.draw_documents(docs.repartition(7)).toPandas()
    assert sorted(map(str, zip(got.doc_id, got.draws, strict=True))) == sorted(map(str, zip(again.doc_id, again.draws, strict=True)))
    assert source_mix.mixed_documents(docs).count() == got.draws.map(len).sum()
    assert source_mix.draw_documents(empty(spark)).count() == 0
