"""Corpus operators against plain brute-force versions, on small tables made up for these tests.

Every table has nulls, empty texts, repeated rows, ties and a column whose name
an operator also uses.
"""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybook.llm import (
    line_runs,
    mixing,
    near_copies,
    near_vectors,
    packing,
    passages,
    repeated_passages,
    replies,
    url_rules,
)
from tallybook.llm.components import components
from tallybook.llm.frames import saved
from tallybook.llm.groups import groups

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string"
SPACE = re.compile("[^\x20\x09-\x0d]+")


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéü", k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    shared = prose(1, 60)
    base = prose(2, 200).split(" ")
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (20, 90, 150)]
    out = {1: None, 2: "", 3: "one", 4: "a b\n\n a b", 5: " ".join(base), 6: " ".join(base).upper().replace("É", "é").replace("Ü", "ü")}
    out |= dict(enumerate(near, 10)) | {20 + i: f"{prose(30 + i, 70)}\n  {shared.upper() if i == 2 else shared}\t\n{prose(60 + i, 9)}" for i in range(6)}
    return out | {40: prose(5, 9000), 41: "x" * 1500, 42: "\n" * 5, 43: prose(6, 3) * 40}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (None, 3)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 1 for i in range(1, 41)} | {100 + i: 100 for i in range(20)}
    assert len(found) == 60


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_lines_of_five_documents_go(docs, texts, empty):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = collections.defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    rows = {r.doc_id: r for r in line_runs.without_shared_lines(docs).collect()}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (rows[i].text, rows[i].n_lines, rows[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    # Five documents share the line; the sixth has it with capital accented letters, which differ.
    assert sum(r.n_dropped for r in rows.values()) == 4
    assert line_runs.without_shared_lines(empty).count() == 0


def test_near_copies_match_all_pairs(docs, texts, empty):
    sets = {}
    for i, t in texts.items():
        words = SPACE.findall(lower(t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = min(group[i], group[j])
    rows = near_copies.near_copies(docs.union(docs.where("doc_id = 5"))).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(rows) == len(texts) + 1
    assert near_copies.without_near_copies(empty).columns == empty.columns


def test_repeated_bytes_match_a_scan(docs, texts, empty):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = collections.Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    rows = {r.doc_id: r for r in repeated_passages.without_repeated_passages(docs).collect()}
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            gone[k : k + 400] |= seen[b[k : k + 400]] > 1
        spans = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(b), gone.sum(), spans)
        assert bytes(rows[i].kept) == np.frombuffer(b, np.uint8)[~gone].tobytes()
    assert repeated_passages.without_repeated_passages(empty).count() == 0


def test_sampled_positions_cover_every_distance():
    between = {(a - b) % repeated_passages.PERIOD for a in repeated_passages.SAMPLED for b in repeated_passages.SAMPLED}
    assert between == set(range(repeated_passages.PERIOD))
    assert repeated_passages.PERIOD + repeated_passages.COVER <= repeated_passages.LENGTH + 1


@pytest.mark.parametrize("most", [1, repeated_passages.BLOCKS_PER_TASK])
def test_periodic_texts_and_shifted_passages(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "BLOCKS_PER_TASK", most)
    line, passage = prose(301, 90)[:307], prose(302, 300)
    texts = ["y" * 400, "x" * 401, "ab" * 199 + "a", line * 2, line * 2 + line[:93]]
    texts += [prose(310 + i, 40)[: 17 * i] + passage[i : 900 - i] + prose(330 + i, 60) for i in range(12)]
    data = [t.encode() for t in texts]
    seen = collections.Counter(b[k : k + 400] for b in data for k in range(len(b) - 399))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeated_passages.without_repeated_passages(frame).collect():
        b = data[r.doc_id]
        gone = {j for k in range(len(b) - 399) if seen[b[k : k + 400]] > 1 for j in range(k, k + 400)}
        assert bytes(r.kept) == bytes(x for j, x in enumerate(b) if j not in gone), r.doc_id


def test_a_common_passage_is_spread_over_tasks(spark, monkeypatch):
    most = 10

    def small_groups(batches, by):
        for group in groups(batches, by):
            dealt = [len(s) // 4 for s in group["steps"].to_pylist() if s is not None]
            assert len(group) - len(dealt) <= most
            assert sum(dealt) <= 2 * most * repeated_passages.PERIOD
            yield group

    monkeypatch.setattr(repeated_passages, "BLOCKS_PER_TASK", most)
    monkeypatch.setattr(repeated_passages, "groups", small_groups)
    shared = prose(7, 150).encode()[:500].decode("utf-8", "ignore")
    texts = [f"{prose(100 + i, 100)}#{shared}#{prose(200 + i, 100)}" for i in range(60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [t.encode() for t in texts]
    seen = collections.Counter(b[k : k + 400] for b in data for k in range(len(b) - 399))
    for r in repeated_passages.without_repeated_passages(frame).collect():
        b = data[r.doc_id]
        gone = {j for k in range(len(b) - 399) if seen[b[k : k + 400]] > 1 for j in range(k, k + 400)}
        assert len(gone) >= 499
        assert bytes(r.kept) == bytes(x for j, x in enumerate(b) if j not in gone)


def test_copies_are_compared_at_one_position_a_period(spark):
    text = prose(8, 2000)
    frame = spark.createDataFrame([(1, text), (2, text), (3, prose(9, 2000))], "doc_id long, text string")
    rows = repeated_passages.repeated_covers(frame).collect()
    starts = sorted((r.doc_id, k) for r in rows for k in range(r.low, r.high + 1))
    assert starts == [(i, k) for i in (1, 2) for k in range(len(text.encode()) - 399)]


def test_shuffle_files_go_between_the_steps(spark, monkeypatch):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, during = spark.conf.get(setting), []

    def noted(df, name):
        during.append(spark.conf.get(setting))
        return saved(df, name)

    monkeypatch.setattr(repeated_passages, "saved", noted)
    frame = spark.createDataFrame([(1, prose(8, 200)), (2, prose(8, 200))], "doc_id long, text string")
    assert {r.n_removed for r in repeated_passages.without_repeated_passages(frame).collect()} == {len(prose(8, 200).encode())}
    assert set(during) == {"true"}
    assert spark.conf.get(setting) == before


def test_packed_sequences_hold_every_token(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts that name the vocabulary's special tokens, also inside words.
    special = {900 + i: f"say {t.content} or x{t.content}y, {t.content}." for i, t in tokenizer.get_added_tokens_decoder().items()}
    texts = texts | special
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(list(special.items()), "doc_id long, text string"))
    whole = {r.sequence_id: bytes(r.ids) for r in packing.packed_sequences(docs, path).collect()}
    places = packing.pack(packing.token_pieces(docs, path)).collect()
    for i, t in texts.items():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        own = sorted((p for p in places if p.doc_id == i), key=lambda p: p.piece)
        assert [p.ids_crc32 for p in own] == [zlib.crc32(ids[k : k + 8192]) for k in range(0, len(ids), 8192)]
    assert sum(map(len, whole.values())) == 4 * sum(p.length for p in places)
    assert max(map(len, whole.values())) <= 8192
    assert len(whole) <= -(-sum(p.length for p in places) // 2048) + 1
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_each_line_is_in_one_run(spark):
    runs = line_runs.LineRuns(fanout=2)
    deliveries = [[(1, b"a"), (2, b"a"), (2, b"b")], [(3, b"a"), (3, b"c")], [(4, b"a"), (4, b"d")], [(5, b"a"), (5, b"b"), (6, b"b")]]
    for rows in deliveries:
        runs.add(spark.createDataFrame(rows, "doc_id long, line binary"))
    lines = [bytes(r.line) for level in runs.levels.values() for run in level for r in run.collect()]
    assert sorted(lines) == [b"a", b"b", b"c", b"d"]
    assert {bytes(r.line): r.last_doc for r in runs.shared(3).collect()} == {b"a": 5, b"b": 6}


def test_shortages_go_to_siblings_first(spark, docs, empty):
    leaves = [("long", "en", "a", 100, 1), ("long", "en", "b", 1000, 1), ("short", "en", "a", 2000, 1)]
    frame = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long, rows long")
    found = {(r.domain, r.source): r.budget for r in mixing.leaf_budgets(frame, {}, 1000 / 3100, 1).collect()}
    # Each domain gets 500; source a can use only 100 of its 250, and b takes the rest.
    assert found == pytest.approx({("long", "a"): 100, ("long", "b"): 400, ("short", "a"): 500})
    mixed = mixing.mixture(docs, budget_share=1.0, max_epochs=1).collect()
    assert {r.copies for r in mixed if r.tokens} == {1} and len(mixed) == docs.count()
    assert mixing.mixture(empty).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + 0.15 * rng.normal(size=16)).tolist() for i in range(200)]
    vectors += [vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    x = np.zeros((len(vectors), 16))
    for i in range(201):
        x[i] = np.array(vectors[i]) / np.linalg.norm(vectors[i])
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in near_vectors.near_vectors(frame).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == linked.sum(1).tolist()
    for i, j in zip(*np.nonzero(linked)):
        assert found[i].component_id == found[j].component_id <= i
    assert near_vectors.near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("window", [2500, 500])
def test_links_in_a_dense_cloud_are_found(spark, monkeypatch, window):
    monkeypatch.setattr(near_vectors, "WINDOW", window)
    monkeypatch.setattr(near_vectors, "MISSED", 1e-6)
    monkeypatch.setattr(near_vectors, "BLOCK", 1500)
    rng = np.random.default_rng(3)
    # All vectors lie around one direction at a cosine of about 0.7; each of the first 300 has a partner near 0.92.
    x = 1.5 + rng.normal(size=(4000, 64))
    x = np.concatenate([x, x[:300] + 0.73 * rng.normal(size=(300, 64))])
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    assert linked.sum() > 300
    frame = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors.near_vectors(frame).collect()}
    assert [found[i].n_links for i in range(len(x))] == linked.sum(1).tolist()
    assert all(found[i].component_id == found[j].component_id for i, j in zip(*np.nonzero(linked)))


def test_passes_grow_with_the_table():
    together = 1 - np.arccos(0.9) / np.pi
    assert near_vectors.passes_needed(0) == 1
    for bits in (1, 5, 12, 25):
        assert (1 - together**bits) ** near_vectors.passes_needed(bits) <= near_vectors.MISSED


def test_urls(spark):
    urls = ["http://A.example.org/es/1", "https://x.org/a", "https://x.com/de/", "ftp://x.com/fr?u=://y", "no scheme", None, "http://bad.net/spam/3"]
    spam = [f"http://bad.net/spam/{i}" for i in range(40)] + [f"http://good.net/news/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls + spam)), "page_id long, url string")
    labels = spark.createDataFrame([(i, i < 47) for i in range(7, 87)], "page_id long, bad boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged_urls(pages, labels).collect()}
    assert [found[i] for i in range(7)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("x.org", "/a", "org/", "allow"), ("x.com", "/de/", "com/de/", "block"),
        ("x.com", "/fr", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("bad.net", "/spam/3", None, "block"),
    ]
    assert found[86][3] == "allow"


def test_replies_find_their_parents(spark):
    # Made-up messages; 4 answers 2 and quotes nested text of 1.
    rows = [(1, "Hello all,\nis it open?"), (2, "> hello ALL,\n> is it  open?\nYes."), (3, None), (4, ">> Hello all,\n>> is it open?\n> Yes.\n\nThanks"), (5, "> never written\nOdd")]
    found = {r.message_id: r for r in replies.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r.thread_id, r.depth, r.parent_id) for i, r in found.items()} == {1: (1, 0, None), 2: (1, 1, 1), 3: (3, 0, None), 4: (1, 2, 2), 5: (5, 0, None)}
    assert found[4].text == "Thanks"


def test_equal_texts_stay_in_their_own_threads(spark):
    # Made-up messages: two conversations open alike, and 6 to 8 repeat the words of 2 to 4 elsewhere.
    rows = [
        (1, "Hi"), (2, "> Hi\nYes"), (3, "Bye"), (4, "> Bye\nYes"), (5, ">> Hi\n> Yes\n\nFine"),
        (6, "Hi"), (7, "> Hi\nNo"), (8, ">> Bye\n> Yes\n\nFine"), (9, "> Yes\nTrimmed"), (10, ">> Hi\n> No\n"), (11, ">> No\nStill here"),
    ]
    for one_slice in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", one_slice)
        found = replies.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
        assert {r.message_id: r.parent_id for r in found} == {1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: None, 7: 6, 8: 4, 9: 4, 10: 7, 11: 10}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_classifier_on_held_out_texts(spark, docs, empty):
    good = [(i, prose(i, 120), 1) for i in range(200)]
    bad = [(i, prose(i, 120).replace(" ", "%%% "), 0) for i in range(200, 400)]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string, quality int").repartition(4)
    model = passages.fit(frame.drop("quality"), frame.drop("text"))
    scored = passages.scores(frame.where(passages.held_out()), model).collect()
    assert len(scored) > 100 and np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.97
    assert passages.scores(docs, model, "n_lines").count() == docs.count()
    assert passages.good_documents(docs, empty.select("doc_id", F.lit(1).alias("quality"))).columns == docs.columns
