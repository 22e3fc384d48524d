"""Corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from ridegrid.llm import (language_model, leaks, near_copies, pieces, quality, repeats, token_counts,
                          toxicity, url_rules)

random.seed(5)
VOCABULARY = [a + b for a in "ba ke li mo nu ra se ti".split() for b in "do fa ge hi ju".split()] + ["Élan", "über"]
BASE = [" ".join(random.choices(VOCABULARY, k=120)) for _ in range(12)]
# Nulls, empty, blank and very long texts, exact copies, near-copies and a passage held by several texts.
TEXTS = [None, "", " \n\t", "one", "one", "One two three", *BASE, *BASE[:4],
         *(b.replace(b.split()[60], "changed", 1) for b in BASE[4:8]),
         *(f"{BASE[n]} {' '.join(BASE[9].split()[20:85])} tail {n}" for n in (10, 11)),
         " ".join(random.choices(VOCABULARY, k=30_000)), "word " * 5000]
ITEMS = [(1, " ".join(BASE[2].split()[30:50]).upper()), (2, "one"), (3, None), (None, BASE[3]), (1, "unseen words"), (10, BASE[2])]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, one row repeated, with columns named as the operators' own."""
    rows = [(n, t, "x", 1) for n, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[7:8], "doc_id long, text string, name string, mark int")


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_near_copies(docs):
    sets = []
    for t in TEXTS:
        w = lower(t).split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(TEXTS)))
    for _ in label:
        for a in range(len(label)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = by_id(near_copies.near_copies(docs))
    assert {n: (got[n].n_shingles, got[n].component_id, got[n].kept) for n in got} == {
        n: (len(sets[n]), label[n], label[n] == n) for n in range(len(TEXTS))}


def test_links_within_a_node_equal_brute_force():
    """Noisy copies of one text, some of them similar enough, in components partly known."""
    rng = np.random.default_rng(4)
    base = np.arange(1, 101, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(100) < rng.random() / 5, rng.integers(200, 400, 100), base).astype(np.uint64))
            for _ in range(60)]
    component = [0 if n % 3 == 0 else n for n in range(60)]
    node = pd.DataFrame({"doc_id": range(60), "component": component, "full": [s.tobytes() for s in sets]})
    expected = {(a, b) for a in range(60) for b in range(a + 1, 60) if component[a] != component[b]
                and 100 * len(set(sets[a]) & set(sets[b])) >= 80 * len(set(sets[a]) | set(sets[b]))}
    got = {(min(i, j), max(i, j)) for i, partners in near_copies.similar_rows(node, 80) for j in partners}
    assert 0 < len(expected) < 1000 and got == expected

    def groups(links):
        label = dict(zip(range(60), component))
        for a, b in links:
            low, high = sorted((label[a], label[b]))
            label = {n: low if at == high else at for n, at in label.items()}
        return label

    links = list(near_copies.links_within(node, 80).itertuples(index=False, name=None))
    assert groups(links) == groups(expected) and len(links) < len(set(component))


def test_near_copies_whatever_way_nodes_are_compared(spark, monkeypatch):
    """Many noisy copies of one text give the same groups pair by pair, inside tasks and after branching."""
    words, rows = BASE[0].split(), []
    for n in range(60):
        text = words.copy()
        for at in random.Random(n).sample(range(len(text)), n % 5):
            text[at] = f"new{n}"
        rows.append((n, " ".join(text)))
    noisy, found = spark.createDataFrame(rows, "doc_id long, text string"), []
    for pairs, shingles in ((10_000, 0), (0, 1 << 20), (1, 3000)):
        monkeypatch.setattr(near_copies, "NODE_PAIRS", pairs)
        monkeypatch.setattr(near_copies, "NODE_SHINGLES", shingles)
        found.append({r.doc_id: r.component_id for r in near_copies.near_copies(noisy).collect()})
    assert found[0] == found[1] == found[2] and len(set(found[0].values())) < 60


def test_similar_documents_stay_together_whatever_their_tokens(spark):
    """A pair that agrees in few sketch tokens still shares a child of most nodes, at any depth."""
    rng, similarity = np.random.default_rng(6), 80 / 100

    def pair():
        words = [f"w{n}" for n in rng.integers(1 << 40, size=100)]
        return " ".join(words[:90]), " ".join(words[10:])

    def agreeing(texts):
        left, right = (np.frombuffer(near_copies.minwise_tokens(near_copies.shingle_set(t, 1)), "<u4") for t in texts)
        return (left == right).mean()

    texts = min((pair() for _ in range(500)), key=agreeing)
    assert agreeing(texts) < similarity - 0.1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    nodes = docs.select("doc_id").crossJoin(spark.range(3000).toDF("node"))
    held = Counter(r.node for r in near_copies._children(nodes, docs, 1).collect())
    together = sum(n == 2 for n in held.values())
    assert abs(together / (sum(held.values()) / 2) - similarity) < 0.03
    meets = 1.0
    for _ in range(100):
        meets = 1 - (1 - similarity * meets) * (1 - similarity * meets / 2)
    assert (1 - similarity ** near_copies.FIRST_LEVELS * meets) ** near_copies.TREES < 5e-5


def test_one_row_beside_a_huge_group_meets_each_of_its_rows_once(spark):
    """Testing all pairs of these 300,000 rows would not end."""
    rows = spark.range(300_000).selectExpr("1L as node", "id as doc_id", "if(id = 7, 7L, 0L) as component", "0L as largest")
    assert near_copies._open_pairs(rows).count() == 299_999


def test_benchmark_leaks(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    got = by_id(leaks.benchmark_leaks(docs, items))
    for n, t in enumerate(TEXTS):
        words, hit, found = split(t), set(), set()
        for item, passage in ITEMS:
            p = split(passage)
            size = min(10, len(p))
            windows = {tuple(p[k:k + size]) for k in range(len(p) - size + 1)} if p and item else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        assert tuple(got[n]) == (n, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))


def test_leaks_leave_with_or_without_ids(spark):
    items = spark.createDataFrame([(1, BASE[2])], "item_id long, text string")
    rows = [(None, BASE[2]), (None, BASE[3]), (5, f"x {BASE[2]}"), (5, BASE[4]), (6, None)]
    got = leaks.without_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(None, BASE[3]), (5, BASE[4]), (6, None)], key=str)


def test_a_very_long_document_equal_to_an_item(spark):
    """Searching a list of all hits for each window would take minutes here."""
    text = " ".join(random.choices(VOCABULARY[:40], k=200_000))
    docs, items = (spark.createDataFrame([(1, text)], f"{name} long, text string") for name in ("doc_id", "item_id"))
    row = leaks.benchmark_leaks(docs, items).first()
    assert (row.n_words, row.n_hit, row.n_items) == (200_000, 200_000, 1)


def test_token_files_on_object_stores_have_arrow_names():
    assert [token_counts.arrow_uri(p) for p in ("s3a://b/s3a://x", "s3n://b/x", "file:/b/x")] == ["s3://b/s3a://x", "s3://b/x", "file:/b/x"]


def test_repeated_passages(docs):
    first, got = {}, by_id(repeats.first_occurrences(docs))
    for n, t in enumerate(TEXTS):
        words, gone = (t or "").split(), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), n) < n:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert tuple(got[n]) == (n, len(words), len(gone), sha(kept))


def test_automaton_finds_all_runs_of_a_text():
    """Random texts of few words, every run compared."""
    for _ in range(500):
        kinds, width = random.choice([2, 3, 6]), random.randint(1, 5)
        held, read = ([b"%d" % random.randrange(kinds) for _ in range(random.randrange(40))] for _ in range(2))
        runs = {tuple(held[k:k + width]) for k in range(len(held) - width + 1)}
        expected = {at for k in range(len(read) - width + 1) if tuple(read[k:k + width]) in runs for at in range(k, k + width)}
        spans = repeats.SuffixAutomaton(held).spans(read, width)
        assert {at for start, end in spans for at in range(start, end)} == expected


def test_pieces_equal_the_library(docs):
    model = pieces.read_model()
    encoder = pieces.PieceEncoder(model)
    letters = list("  abtheoinéß梦\n▁.!\t😀") + ["the ", "   ", "\0"]
    for text in [*TEXTS[:20], *("".join(random.choices(letters, k=random.randint(0, 60))) for _ in range(3000))]:
        assert encoder.encode(text) == encoder.library.encode(text or "", add_eos=True)
    for n, row in by_id(pieces.encode_pieces(docs, model)).items():
        ids = encoder.library.encode(TEXTS[n] or "", add_eos=True)
        assert tuple(row) == (n, len(ids), sha(" ".join(map(str, ids))), sha(encoder.library.decode(ids)))


def test_new_words_are_searched_together_and_few_are_remembered(monkeypatch):
    encoder, searched = pieces.PieceEncoder(pieces.read_model()), []
    monkeypatch.setattr(encoder, "search", lambda words, search=encoder.search: searched.append(len(words)) or search(words))
    texts = [" ".join("".join(random.choices("aeinrst", k=12)) for _ in range(600)) for _ in range(200)]
    assert [ids.tolist() for ids in encoder.encode_all(texts)] == encoder.library.encode(texts, add_eos=True)
    assert len(searched) == 1 and searched[0] > 110_000 and len(encoder.words) == 100_000


def test_pipeline_returns_token_ids(spark, docs):
    library = pieces.PieceEncoder(pieces.read_model()).library
    got = by_id(corpus_pipeline.encode(spark, docs, ""))
    assert {n: (r.n_tokens, r.ids) for n, r in got.items()} == {
        n: (len(ids), ids) for n, ids in enumerate(library.encode(t or "", add_eos=True) for t in TEXTS)}


def test_url_rules(spark):
    urls = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
            "http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://example.net/enx": ("example.net", "/enx", "net/", "block"),
            "http://net": ("net", "", None, "allow"), "http://planet/": ("planet", "/", None, "allow"),
            "http://b.org/ad?s=/": ("b.org", "/ad", "org/a", "block")}
    rules = spark.createDataFrame([*url_rules.RULES, ("block", "org", "/a"), (None, "org", "/")],
                                  "verdict string, host string, path string")
    pages = spark.createDataFrame([(n, u) for n, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_token_counts_over_blocks(spark, scratch_dir):
    ids = np.array([5, 6, 2, 2, 7, 7, 7, 7, 7, 7, 2, 9], "<u2")
    ids.tofile(f"{scratch_dir}/a.bin")
    open(f"{scratch_dir}/empty.bin", "w").close()
    rows = token_counts.token_counts(spark, scratch_dir, end_id=2, block_tokens=3).orderBy("ordinal").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 2, True), (1, 3, 0, True), (2, 4, 6, True), (3, 11, 1, False)]


def test_sequence_likelihood_sums_over_all_paths():
    rng = np.random.default_rng(0)
    model = language_model.StateModel.of(rng.random(8 + 64 + 5 * 8) * 9, 5)
    texts = [np.array(t) for t in ([0, 3, 1], [4], [2, 2])]
    for text, got in zip(texts, language_model.log10_likelihood(texts, model)):
        total = model.start * model.emit[text[0]]
        for t in text[1:]:
            total = np.array([sum(total[i] * model.move[i, j] for i in range(8)) * model.emit[t, j] for j in range(8)])
        assert np.isclose(np.log10(total.sum()), got)
    counts = language_model.expected_counts(texts, model)
    assert np.isclose(counts[-41:-1].sum(), 6)
    assert np.isclose(counts[-1], language_model.log10_likelihood(texts, model).sum())


def test_runs_of_a_long_text_count_each_token_and_move_once():
    """Counts over runs equal those of the whole text but for what its states forget at the cuts."""
    rng = np.random.default_rng(1)
    model = language_model.StateModel.of(rng.random(8 + 64 + 5 * 8) * 9, 5)
    text = rng.integers(5, size=3 * language_model.RUN).astype("<u2")
    runs, whole = language_model._gathered([text.tobytes()], model), language_model.expected_counts([text], model)
    assert np.isclose(runs[8:72].sum(), len(text) - 1) and np.isclose(runs[72:-1].sum(), len(text)) and np.isclose(runs[:8].sum(), 1)
    assert np.allclose(runs, whole, rtol=0.02, atol=0.5)


def test_counts_and_base_scores_equal_brute_force(docs):
    """One row is repeated, so its words are counted twice in training."""
    training, rows = Counter(), [*enumerate(TEXTS), (7, TEXTS[7])]
    for n, t in rows:
        if zlib.crc32(str(n).encode()) % 7 != 2:
            training.update([*lower(t).split(), None])
    total, types = sum(training.values()), len(training)
    for n, r in by_id(language_model.score_texts(docs)).items():
        words = [*lower(TEXTS[n]).split(), None]
        base = sum(np.log10((training[w] + 1) / (total + types + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            zlib.crc32(str(n).encode()) % 7 == 2, len(words), sum(training[w] > 0 for w in words), total)
        assert np.isclose(r.base_score, base) and np.isfinite(r.score)


def test_training_ends_when_the_likelihood_stops_rising(spark):
    """Texts made up from eight kinds of words that follow each other in a fixed order."""
    rng = np.random.default_rng(2)
    texts = [((np.arange(100) + rng.integers(8)) % 8 * 5 + rng.integers(5, size=100)).astype("<u2") for _ in range(200)]
    rows = spark.createDataFrame([(n, t.tobytes()) for n, t in enumerate(texts)], "doc_id long, classes binary")
    model = language_model._fit(rows, 40)
    more = language_model.StateModel.of(language_model.expected_counts(texts, model)[:-1], 40)
    reached, further = (language_model.log10_likelihood(texts, m).sum() for m in (model, more))
    assert further - reached < 2e-4 * abs(reached)


def test_models_on_held_out_documents(spark, small_dir, mid_dir):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    good = by_id(quality.document_quality(spark, mid_dir))
    judged = [(good[n].predicted, r.quality) for n, r in labels.items() if good[n].held_out]
    assert np.mean([a == b for a, b in judged]) > 0.9
    toxic = by_id(toxicity.document_toxicity(spark, mid_dir))
    assert np.mean([toxic[n].toxic == bool(r.toxic) for n, r in labels.items()]) > 0.93
    scores = [r for r in language_model.document_scores(spark, mid_dir).collect() if r.held_out]
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores)


def test_toxicity_training_rows_take_little_memory(spark):
    # 300 texts of 1,000 words, made up for the test; "grumpf" stands for an insult.
    docs = spark.range(300).selectExpr("id as doc_id", """concat_ws(' ', if(id % 4 = 0, 'grumpf', 'hello'),
        transform(sequence(1, 1000), i -> concat(pmod(xxhash64(id, i), 3000), 'th')))""").toDF("doc_id", "text")
    labels = spark.range(300).selectExpr("id as doc_id", "int(id % 4 = 0) as toxic")
    tracemalloc.start()
    try:
        model = toxicity.train_toxicity(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.weights[b"grumpf"] > 0 > model.weights[b"hello"]
    assert peak < 20_000_000
