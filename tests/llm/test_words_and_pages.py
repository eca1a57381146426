"""Spelling variants, periodic runs and main texts, against brute-force versions on rows made up for these tests."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybook.llm.main_text import main_text
from tallybook.llm.periodic_runs import run_digests, without_repeats
from tallybook.llm.spelling import spelling_variants, words_of

DOCS = "doc_id long, text string, word string, runs string"


# Spelling variants


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(counts):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best
    out = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None)
    return out


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(4)
    stems = ["".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(60)]
    # Chains of ever more frequent words, runs of one letter, ties, and words of 300 letters.
    words = stems + [s[:i] + s[i + 1 :] for s in stems for i in (0, 3)] + ["aaaaa", "aaaaaa", "aaaaaaa", "b" * 300, "b" * 299 + "a"]
    counts = collections.Counter({w: rng.choice([1, 2, 3, 3, 6, 13, 30]) for w in words})
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)] * 4
    got = spelling_variants(spark.createDataFrame(rows, "word string").repartition(3))
    want = _variants({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert any(form and root != form for form, root, *_ in want.values())


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ x2y_Ö!", "own", ""), (2, None, "", ""), (None, "", "", "")], DOCS)
    assert [tuple(r) for r in words_of(docs).collect()] == [(1, w) for w in ("Été", "ÉtÉ", "x", "y", "Ö")]


def test_no_words_have_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


# Periodic runs


def _runs(words):
    """Every period from the shortest: longest stretches that no shorter period has."""
    out, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if length >= max(6, 4 * q) and not any(s <= start and start + length <= s + m for s, m, _ in out):
                out.append((start, length, q))
            i += i == start or i + q < n
    return sorted(out, key=lambda r: (r[0], r[2]))


def _looping_text(rng):
    words = []
    while len(words) < 150:
        words += [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 9))] * rng.choice([1, 1, 2, 4, 5, 12])
    return words


@pytest.mark.parametrize("tile", [8, 32, 1 << 16])
def test_runs_match_brute_force(spark, tile):
    rng = random.Random(tile)
    texts = {i: _looping_text(rng) for i in range(150)} | {200: ["a"] * 400, 201: [str(i) for i in range(300)]}
    rows = [(i, " \n\t"[i % 3].join(w), "own", "own") for i, w in texts.items()]
    rows += [(300, None, "", ""), (301, "", "", ""), (None, "a " * 7, "", ""), (5, "b " * 8, "", ""), (5, "b " * 8, "", "")]
    got = collections.defaultdict(list)
    for r in without_repeats(spark.createDataFrame(rows, DOCS).repartition(3), tile).collect():
        got[r.doc_id].append(([tuple(x) for x in r.runs], r.collapsed))
    for i, words in texts.items():
        runs = _runs(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert (runs, " ".join(w for k, w in enumerate(words) if k not in gone)) in got[i]
    assert got[300] == got[301] == [([], "")]
    assert got[None] == [([(0, 7, 1)], "a")]
    assert sorted(got[5]).count(([(0, 8, 1)], "b")) == 2 and len(got[5]) == 3


def test_digests_name_the_strongest_run(spark):
    rows = [(1, "x y x y x y x y z z z z z z", "", ""), (2, "a b", "", "")]
    got = {r.doc_id: r for r in run_digests(without_repeats(spark.createDataFrame(rows, DOCS))).collect()}
    assert tuple(got[1])[:6] == (1, 2, 8, 6, 1, 6000)
    assert tuple(got[2])[:6] == (2, 0, None, None, None, None)
    assert without_repeats(spark.createDataFrame([], DOCS)).count() == 0


# Main texts of pages

PAGES = {
    1: (
        "<html><head><title>No</title><style>p{}</style></head><body class='has-sidebar'><header><p>Site</p><nav><a>Home</a></nav></header>"
        "<article><header><h1>A&nbsp;title &amp; more</h1></header><p>First <b>bold\n</b> part<br>goes on.<p>Yes.<script>var x = '</p>';</script>"
        "<!-- <p>hidden</p> --><div class='ad'>Buy this now.</div><p>Last &lt;one&gt;</p><section id='comments'><article><p>"
        + "I think so. " * 30
        + "</p></article></section></article><footer>The end.</footer></body></html>",
        "A title & more\n\nFirst bold part goes on.\n\nYes.\n\nLast <one>",
    ),
    2: (
        "<div id=cookie-banner><p>We use cookies to make this site better for everyone who visits it.</p><button>Fine</button></div>"
        "<ul class=menu><li><a href=/>Start</a><li><a href=/x>More of it</a></ul><div class=entry-content><p>" + "word " * 40 + "</p><p>Short.</p></div>"
        "<form><p>Subscribe to the letter</p><textarea>mine</textarea></form>",
        " ".join(["word"] * 40) + "\n\nShort.",
    ),
    3: ("<nav><a>only</a> <a>links</a></nav>", ""),
    4: ("<article><p>Cut off in the &am", "Cut off in the &am"),
    5: ("<article><p>Cut off in a tag</p><p class='x", "Cut off in a tag"),
    6: (None, ""),
    7: ("", ""),
}


def test_main_texts(spark):
    rows = [(i, f"http://x/{i}", html, "own", 1) for i, (html, _) in PAGES.items()] + [(None, None, PAGES[4][0], None, 1)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, blocks int")
    got = main_text(pages).collect()
    assert {r.page_id: r.text for r in got if r.page_id} == {i: text for i, (_, text) in PAGES.items()}
    assert [r.text for r in got if r.page_id is None] == [PAGES[4][1]] * 2
    assert all(r.n_chars == len(r.text) for r in got)
    assert main_text(pages.where(F.lit(False))).count() == 0


def test_prose_is_told_from_links_without_any_markup(spark):
    rng = np.random.default_rng(5)
    right = blocks = 0
    rows, wanted = [], {}
    for i in range(40):
        prose = [" ".join([f"p{i}"] * int(n)) for n in rng.integers(15, 90, 4)]
        links = [f"<p><a>l{i}</a> <a>m{i}</a></p>"] * int(rng.integers(2, 7))
        rows.append((i, "u", "".join([*links, *[f"<p>{p}</p>" for p in prose], *links])))
        wanted[i] = prose
    for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        found = r.text.split("\n\n")
        right += len(set(found) & set(wanted[r.page_id]))
        blocks += len(set(found) | set(wanted[r.page_id]))
    assert right / blocks > 0.95
