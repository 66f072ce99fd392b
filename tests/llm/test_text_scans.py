"""Licence, secret and page scans against plain versions. All texts and credentials are made up."""

import re

import numpy as np
import pyarrow as pa
import pytest

from cartlens.llm import html_text, licenses, secrets
from cartlens.llm.wordhash import NON_ALNUM, SPACES, word_pieces

DOCS = "doc_id long, text string, label string"
ODD = [(1, None, "x"), (2, "", "x"), (3, "a", None), (3, "a", None), (None, "é" * 50_000 + " b", "x")]


def test_words_match_regular_expressions():
    texts = ["One two,three", "", None, "é1 É-2", " \x0b a\x1cb ", "x" * 3_000_000]
    for separators, pattern in ((NON_ALNUM, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (SPACES, r"[^\x20\x09-\x0D]+")):
        hashes = {}
        for at, to, words in word_pieces(pa.array(texts), separators):
            for i in range(at, to):
                a, b = words.first[i - at : i - at + 2]
                text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[i] or "")
                found = re.findall(pattern, text)
                assert len(found) == b - a
                for word, value in zip(found, words.hashes()[a:b]):
                    assert hashes.setdefault(word, value) == value
        assert len(set(hashes.values())) == len(hashes)


def test_phrases_and_spans():
    automaton = licenses.LicenceAutomaton(licenses.PHRASES, licenses.TEMPLATES)
    random = np.random.default_rng(1)
    vocabulary = b"all rights reserved cc by general public license the x".split()
    phrases = [p.encode().split() for p in licenses.PHRASES]
    for _ in range(500):
        words = [vocabulary[i] for i in random.integers(0, len(vocabulary), random.integers(0, 25))]
        places, _ = automaton.runs(words)
        want = [(i, n) for n, p in enumerate(phrases) for i in range(len(words)) if words[i : i + len(p)] == p]
        assert sorted(places) == sorted(want)
    words = licenses.split_words(b"Here: licensed under the Apache License, Version 2.0, friends")
    assert automaton.spans(automaton.runs(words)[1]) == [("apache-2.0", 1, 9, 1.0)]


def test_secrets_match_regular_expressions():
    scanner = secrets.SecretScanner()
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

    def plain(text):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])

    random = np.random.default_rng(2)
    parts = ["password", "Secret", "TOKEN", "api_key", "=", ":", " ", '"', "abc", "deadbeef" * 3, "AKIA", "ABCDEFGH12", "é", "\n"]
    for _ in range(3000):
        text = "".join(parts[i] for i in random.integers(0, len(parts), random.integers(0, 18)))
        assert [s for s in scanner.scan(text.encode()) if s[1] < 3] == plain(text)


def test_main_text():
    page = (
        "<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class='cookie-notice'>Accept.</div>"
        "<article><h1>Head &amp; tail</h1><p>First   long, long paragraph; with marks.<p>Short<script>var a='</p>'</script>"
        "<div class=comments><p>First!</div></article><footer>&copy;</footer>"
    )
    assert html_text.main_text(page) == "Head & tail\nFirst long, long paragraph; with marks.\nShort"
    assert [html_text.main_text(x) for x in (None, "", "<nav>only</nav>", "a < b")] == ["", "", "", "a < b"]


@pytest.mark.parametrize("holder", ["form id=aspnetForm", "div class='content with-sidebar'", "div class=has-nav", "div class='post has-comments'"])
@pytest.mark.parametrize("kind", ["article", "div"])
def test_wrappers_of_whole_pages_keep_their_article(holder, kind):
    prose = [f"Paragraph {i} tells of the harbour, its boats, and the people who work there all year." for i in range(4)]
    page = (
        f"<body><{holder}><div class=menu><a href=x>Home</a></div><{kind}>{''.join(f'<p>{p}</p>' for p in prose)}</{kind}>"
        f"<div class=comments>{f'<p>{prose[0]}</p>' * 9}</div></{holder.split()[0]}><div class=footer>Imprint</div></body>"
    )
    assert html_text.main_text(page) == "\n".join(prose)


PROSE = "A paragraph tells of the harbour, its boats, and the people who work there all year."


@pytest.mark.parametrize("inner", [
    f"<p data-x=it's>{PROSE}</p>", f"<p class=\"a\"\">{PROSE}</p>", f"<!-->{'<p>'}{PROSE}</p>", f"<!-- > -->{'<p>'}{PROSE}<!--->",
    f"<section class=related-work><p>{PROSE}</p></section>", f"<p title = 'a > b'>{PROSE}</p>", f"<p a='b>{PROSE}</p>",
])
def test_stray_quotes_comments_and_names_lose_no_text(inner):
    page = f"<body><nav><a href=x>Menu</a></nav><article><h1>Head</h1>{inner}<div class=comments><p>{PROSE}</div></article></body>"
    assert html_text.main_text(page) == f"Head\n{PROSE}"


def test_deeply_nested_pages_take_seconds():
    import time

    start = time.process_time()
    assert html_text.main_text(f"<div><p>{PROSE}" * 50_000).count("\n") == 49_999
    assert html_text.main_text("<div>" * 50_000 + f"<p>{PROSE}</section>" + "</div>" * 50_000) == PROSE
    assert time.process_time() - start < 20


@pytest.mark.parametrize("scan", [licenses.scan_licences, secrets.scan_secrets])
def test_scans_take_odd_rows(spark, scan):
    assert scan(spark.createDataFrame(ODD, DOCS)).count() == len(ODD)
    assert scan(spark.createDataFrame([], DOCS)).count() == 0
