"""Quality rules, decontamination, licenses, page text and the classifier on made-up rows."""

from __future__ import annotations

import math
import os
import random
import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.llm.decontamination import contamination
from vitrine.llm.license_scan import scan_licenses
from vitrine.llm.main_text import extract_main_text, main_text
from vitrine.llm.quality_classifier import score_quality
from vitrine.llm.quality_rules import allowed_rejections, quality_verdicts

ODD_TEXTS = [None, "", " \n\t ", "a", "#$ % &", "a b c d e a b c d e", "one two three four five six seven " * 4, "x\ny\nx\n\nx", "É é É é 你好"]


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def test_statistics_match_brute_force(spark, corpus):
    rows = list(enumerate([*ODD_TEXTS, "a b c d e f a b c d e f g " * 3]))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r for r in quality_verdicts(corpus(rows), labels).collect()}
    for i, text in rows:
        words, r = words_of(text), found[i]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert r["kept"] == (not r["base_failed"])


def test_allowed_rejections_is_the_exact_binomial_bound(spark):
    rate, error = 0.02, 0.01
    tail = lambda n, k: sum(math.comb(n, j) * rate**j * (1 - rate) ** (n - j) for j in range(k + 1))
    sizes = spark.createDataFrame([(float(n),) for n in (10, 228, 229, 1000, 5000)], "n double")
    for n, k in sizes.select("n", allowed_rejections(F.col("n"), rate, F.lit(math.log(error)))).collect():
        assert (k < 0 or tail(int(n), k) <= error) and tail(int(n), k + 1) > error


def test_cutoffs_reject_noise_and_keep_good_documents(spark, corpus):
    plain = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    good = [(i, plain(i)) for i in range(3000)]
    noisy = [(i, plain(i).replace(" ", " ** ")) for i in range(3000, 3100)]
    labels = spark.createDataFrame([(i, 1) for i, _ in good[:2500]] + [(3000, 0)], "doc_id long, quality int")
    found = quality_verdicts(corpus(good + noisy), labels)
    assert found.where("kept").count() == 3000
    assert found.where("not kept and failed_measures = array('symbols')").count() == 100


def test_few_labels_give_a_cutoff_and_too_few_are_reported(spark):
    plain = lambda i, end="": " ".join(f"w{i}x{k}{end}" for k in range(30))
    sizes = {"en": 217, "de": 217, "fr": 217, "es": 217, "it": 140, "pt": 1}
    good = [(lang, plain(i)) for lang, n in sizes.items() for i in range(n)]
    # One good Spanish document in ten has as many symbols as words, so the cutoff must spare such texts.
    good = [(lang, plain(i, " #") if lang == "es" and i % 10 == 0 else text) for i, (lang, text) in enumerate(good)]
    noisy = [(lang, plain(i, " #")) for i, lang in enumerate([*sizes, None])]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(good + noisy)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(len(good))], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality_verdicts(docs, labels).collect()}
    assert all(found[i]["kept"] for i in range(len(good)))
    judged = {lang: found[len(good) + i] for i, lang in enumerate([*sizes, None])}
    assert {lang for lang, r in judged.items() if not r["kept"]} == {"en", "de", "fr"}
    assert {lang for lang, r in judged.items() if r["cutoff"] is None} == {"it", "pt", None}


def test_quality_rules_without_documents(spark, corpus):
    assert quality_verdicts(corpus([]), spark.createDataFrame([(1, 1)], "doc_id long, quality int")).collect() == []


def brute_hits(text, items, span=13):
    lower = lambda x: words_of(re.sub("[A-Z]", lambda m: m[0].lower(), x or ""), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, hit, found = lower(text), set(), set()
    for item, passage in items:
        own = lower(passage)
        n = min(span, len(own))
        passages = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k : k + n]) in passages:
                hit.update(range(k, k + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_contamination_matches_brute_force(spark, corpus):
    long = " ".join(f"b{i}" for i in range(30))
    items = [(1, long), (2, "Short item, here"), (10, "lone"), (3, None), (4, "--"), (5, "s s s s s s s s s s s s s s s")]
    texts = [long, "x " * 300 + long, " ".join(long.split()[:12]), " ".join(long.split()[5:18]), "a short ITEM here now", "lone", "s " * 40, *ODD_TEXTS]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination(corpus(list(enumerate(texts))), benchmark).collect()}
    for i, text in enumerate(texts):
        r, want = found[i], brute_hits(text, items)
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == want
        assert r["contaminated"] == (want[1] > 0 and 20 * want[1] >= want[0])
    assert contamination(corpus([(1, long)]), benchmark.limit(0)).first()["n_hit"] == 0
    assert contamination(corpus([(None, long), (None, long)]), benchmark).where("contaminated").count() == 2


def test_items_that_share_a_stem_and_repeated_texts_match_brute_force(spark, corpus):
    rng = random.Random(3)
    stem = "which of the following statements about the text above is"
    some = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(n))
    items = [(i, f"{stem} {some(rng.randint(1, 9))}") for i in range(40)]
    texts = [f"{some(5)} {stem} {some(9)}" for _ in range(20)]
    texts += [f"{some(rng.randint(0, 9))} {rng.choice(items)[1]} {rng.choice(items)[1]}" for _ in range(20)]
    texts += ["a " * 3000 + items[0][1] + " b" * 3000]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in contamination(corpus(list(enumerate(texts))), benchmark).collect()}
    assert found == {i: brute_hits(text, items) for i, text in enumerate(texts)}


def test_items_without_an_id_are_hit_but_not_named(spark, corpus):
    passage = " ".join(f"word{i}" for i in range(13))
    items = spark.createDataFrame([(None, passage), ("b", "short item"), (None, None)], "item_id string, text string")
    found = {r["doc_id"]: (r["n_hit"], r["item_ids"], r["contaminated"]) for r in contamination(corpus([(1, f"x {passage} y"), (2, "a short item"), (3, passage[:-1])]), items).collect()}
    assert found == {1: (13, [], True), 2: (2, ["b"], True), 3: (0, [], False)}


def test_licenses(corpus):
    texts = {
        1: "Code. Released under the MIT License. The MIT license",
        2: "x Permission is hereby granted, free of charge, to any other person obtaining a copy of this software "
        "and associated documentation files (the Software), to deal in the Software without restriction",
        3: "Licensed under CC BY-NC 4.0.",
        4: "a license for the general public",
        5: None,
    }
    found = {r["doc_id"]: r for r in scan_licenses(corpus(list(texts.items()))).collect()}
    assert [(p["label"], p["place"]) for p in found[1]["phrases"]] == [("mit", 4), ("mit", 7)]
    assert found[2]["base_labels"] == [] and found[2]["labels"] == ["mit"] and 0.1 < found[2]["score"] < 1
    assert found[3]["labels"] == ["cc-by-nc"]
    assert found[4]["labels"] == found[5]["labels"] == [] and found[5]["n_words"] == 0
    assert scan_licenses(corpus([])).collect() == []


def test_statements_that_are_repeated_at_once_are_found(corpus):
    rows = [(n, "All rights reserved. " * n) for n in (1, 2, 3, 50)] + [(100, "reserved all rights")]
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(corpus(rows)).collect()}
    assert found == {n: ["all-rights-reserved"] for n in (1, 2, 3, 50)} | {100: []}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="top ad">Buy this now, it is cheap, really cheap.</div>
<div id="cookie-notice">We use cookies, as every page does.</div>
<article><h1>A title</h1><p>First   paragraph, with <b>bold</b> text &amp; more of it.<br>Next line.<p>Second paragraph, quite
long as well, with &eacute; and a <a href="/x">link</a>.</p></article><section class="comments"><p>Nice article, thank you, friend.</p></section>
<form><p>Your name, please, here.</p></form><footer>&copy; 2024, all of us.</footer></body></html>"""


def test_main_text_of_a_page(spark):
    want = "A title\n\nFirst paragraph, with bold text & more of it. Next line.\n\nSecond paragraph, quite long as well, with é and a link."
    assert main_text(PAGE) == want
    rows = [(1, "u", PAGE), (1, "u", PAGE), (None, None, None), (2, "v", ""), (3, "w", "<p>cut of"), (4, "x", "<nav>only")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in found] == [want, want, "", "", "cut of", ""]


def test_names_of_layouts_exclude_no_article():
    article = "<p>A paragraph, long enough to count, of the article itself.</p>" * 3
    comments = '<div class="comments">' + "<p>Nice article, thank you, friend.</p>" * 8 + "</div>"
    want = "\n\n".join(["A paragraph, long enough to count, of the article itself."] * 3)
    assert main_text(f'<body class="has-sidebar">{article}</body>') == want
    assert main_text(f'<body><article class="post comments-open">{article}{comments}</article></body>') == want
    assert main_text(f'<body><div class="with-sidebar"><div>{article}</div>{comments}</div></body>') == want


def test_ids_made_from_headings_exclude_nothing():
    """Made-up pages in five layouts, with captions and sections named like menus; real menus are left out."""
    long = "<p>" + "Words, and more words, of a paragraph, that go on. " * 5 + "</p>"
    paragraph = long[3:-4].strip()
    caption = "<figure><img src=x><figcaption>A bridge, 1900.</figcaption></figure>"
    body = f'<h2 id="search">Search</h2>{long}{caption}<section id="navigation"><h2>Navigation</h2>{long}</section>{long}'
    want = "\n\n".join(["Search", paragraph, "A bridge, 1900.", "Navigation", paragraph, paragraph])
    side = '<div id="sidebar"><p>Other things, to read.</p></div><div class="menu"><ul><li><a href="/a">Home</a></li></ul></div>'
    for layout in (
        "<article>{}</article>",
        "<main><div>{}</div></main>",
        '<div class="document"><div role="main">{}</div></div>',
        '<div id="content">{}</div>',
        "<table><tr><td>{}</td></tr></table>",
    ):
        assert main_text(f"<body>{side}{layout.format(body)}<footer>Imprint</footer></body>") == want, layout
    sections = f'<div role="main"><div id="login"><h2>Login</h2>{long}</div><div id="comments"><p>Nice one, friend.</p></div></div>'
    assert main_text(f"<body>{side}{sections}</body>") == f"Login\n\n{paragraph}"


def test_an_article_keeps_its_short_and_linked_blocks():
    long = "Words, and more words, of a paragraph, that go on, and on. " * 5
    items = [f"entry {i}" for i in range(5)]
    article = f'<h1><a href="/x">Title</a></h1>{f"<p>{long}</p>" * 5}<ul>{"".join(f"<li>{i}</li>" for i in items)}</ul><table><tr><td>7</td><td><a href="/y">8</a></td></tr></table>'
    want = "\n\n".join(["Title", *[long.strip()] * 5, *items, "7", "8"])
    menu = '<div><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">About</a></li></ul></div>'
    assert main_text(f"<body>{menu}<article>{article}</article>{menu}</body>") == want
    assert main_text(f"<body>{menu}<div>{article}</div>{menu}</body>") == want
    assert main_text(f'<p>Said by <a href="/z">{"&eacute;" * 9}</a> in the town.</p>') == f"Said by {'é' * 9} in the town."


def test_classifier_on_held_out_labels(spark):
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    judged = score_quality(docs, labels).where("held_out").join(labels, "doc_id")
    right = judged.where((F.col("score") >= 0.7) == (F.col("quality") == 1)).count()
    assert right >= 0.95 * judged.count() > 0


def test_classifier_without_labels(spark, corpus):
    found = score_quality(corpus(list(enumerate(ODD_TEXTS))), spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert len(found) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in found)
