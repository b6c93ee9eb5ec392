"""Operators on texts against plain computations. All texts are made up for the tests."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronlens.llm import fingerprints, line_dedup, mixing, repeats, secret_scan, shingle_join, toxicity
from patronlens.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice(["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath"]) + str(draw.randrange(90))
                    for _ in range(words))


def edited(text, changes, seed=0):
    words, draw = text.split(" "), random.Random(seed)
    for i in draw.sample(range(len(words)), changes):
        words[i] = f"new{i}"
    return " ".join(words)


ODD = [None, "", " \t\n ", "one", "one", "ONE two", "\x01 odd \x02 marks é　ß", prose(1, 4000), prose(1, 4000)]


def shingles(text, width):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}


def test_components_name_their_smallest_node(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 105), (105, 102), (7, 7)]
    got = dict(components(spark.createDataFrame(chain, "a bigint, b bigint")).collect())
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 102: 100, 105: 100}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (5, 0.8)])
def test_shingle_join_equals_all_pairs(spark, documents, width, threshold):
    base = [prose(s, n) for s, n in ((2, 9), (3, 40), (4, 300))]
    texts = ODD + base + [edited(b, c, s) for b in base for s, c in enumerate((1, 1, 2, 3, 6)) if c < 9] + [b.upper() for b in base]
    sets = [shingles(t, width) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= threshold * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = shingle_join.near_documents(documents(*texts), width, threshold).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), root(i)) for i, s in enumerate(sets)]


def test_every_similar_pair_shares_a_tile():
    draw, bands = np.random.default_rng(0), shingle_join.Bands(0.85)
    for size in [6, 7, 9, 13, 20, 45, 120, 700]:
        for _ in range(20):
            a = draw.integers(0, 1 << 64, size, np.uint64)
            change = int(size * 0.15 / 1.85 + 1e-9)  # replaced shingles that keep the pair at the threshold
            b = np.concatenate([a[change:], draw.integers(0, 1 << 64, change, np.uint64)])
            a, b = np.unique(a), np.unique(b)
            if not np.array_equal(a, b):
                assert np.intersect1d(shingle_join.tile_keys(a, bands), shingle_join.tile_keys(b, bands)).size


def test_repeated_passages_go_and_the_rest_stays(spark, documents):
    passage = prose(5, 50)
    texts = ODD[:7] + [prose(6, 30) + " " + passage, passage + "\n" + prose(7, 20), prose(8, 34), prose(8, 34), prose(9, 90),
                       passage[:200] + " " + passage]
    windows = Counter(tuple(w[i:i + 35]) for w in (WORD.findall(t or "") for t in texts) for i in range(len(w) - 34))
    want = []
    for n, text in enumerate(texts):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 34):
            if windows[tuple(words[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        want.append((n, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted(map(tuple, repeats.without_repeats(documents(*texts)).collect())) == want


def test_near_lines_keep_their_first(spark, documents):
    line, other = "The quick brown fox jumps over the lazy dog", "Pack my box with five dozen liquor jugs, please"
    docs = documents((3, f"{line}\nshort\n{other}"), (1, line), (2, f"x{line[:-1]}\nshort"), (4, None), (5, ""), (6, line[5:]))
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: (line, 0), 2: ("short", 1), 3: (other, 2), 4: (None, 0), 5: ("", 0), 6: (line[5:], 0)}


def test_short_lines_keep_their_first(spark, documents):
    notice = "All rights reserved."
    docs = documents(f"{notice}\nYes\n\n \f\n7", f"No\n{notice}\n\n \f\n Yes\t", f"all rights reserved\n8\nYes\n{notice[:9]}", f"{notice[:10]}\n7")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: (f"{notice}\nYes\n\n \f\n7", 0), 1: ("No\n\n \f", 2), 2: (f"8\n{notice[:9]}", 2), 3: (notice[:10], 1)}


def test_fingerprints(spark, documents):
    texts = [prose(10, 400), edited(prose(10, 400), 10), prose(11, 400), "", None, "two words"]
    rows = fingerprints.fingerprints(documents(*texts)).orderBy("doc_id").collect()
    sketches = [r.sketch for r in rows]
    assert sketches[3] == sketches[4] == [] and len(sketches[5]) == 1
    pair = lambda i, j: spark.createDataFrame([(sketches[i], sketches[j])], "a array<bigint>, b array<bigint>")
    near = lambda i, j: pair(i, j).select(fingerprints.resemblance(F.col("a"), F.col("b"))).first()[0]
    a, b = shingles(texts[0], 5), shingles(texts[1], 5)
    assert near(0, 1) == pytest.approx(len(a & b) / len(a | b), abs=0.15)
    assert near(0, 2) == 0 and near(0, 0) == near(3, 4) == 1
    text = pair(0, 2).select(fingerprints.from_text(fingerprints.to_text(F.col("a")))).first()[0]
    assert text == sketches[0]
    assert pair(0, 2).select(fingerprints.shingle_count(F.col("a"))).first()[0] == pytest.approx(len(a), rel=0.3)


def test_next_document_goes_round(spark, documents):
    docs = documents(*[(i * 7, f"t{i}") for i in range(50)]).select("doc_id", "text")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(docs, ["text"]).collect()}
    assert got == {i * 7: f"t{(i - 1) % 50}" for i in range(50)}


def test_secret_spans(spark, documents):
    # Made-up credentials.
    secret, key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0", "AKIA" + "Q7" * 8
    texts = [f"é password = \"{secret}\" and {key}.", "token: abc", None, "", "\x01" + secret, "Passwd=hunter2 api-key: zzzzzz"]
    found = {r.doc_id: r for r in secret_scan.with_patterns(documents(*texts)).collect()}
    for n, text in enumerate(texts):
        for kind, pattern, group, least in secret_scan.PATTERNS:
            flags = re.ASCII | (re.I if pattern.startswith("(?i)") else 0)
            want = [m.span() for m in re.finditer(pattern.removeprefix("(?i)"), text or "", flags) if len(m.group(group)) >= least]
            assert [(s.start, s.end) for s in found[n][kind]] == want


def test_spans_of_texts_with_many_matches(spark, documents):
    """More matches than one block holds, a column named like a kind, and a table without rows."""
    draw = random.Random(8)
    runs = ["".join(draw.choices("0123456789abcdef", k=24 + n % 5)) for n in range(300)]  # made up
    text = " é ".join(f"{run} token={run[:n % 9]}" for n, run in enumerate(runs))
    docs = secret_scan.with_patterns(documents(text, runs[0] + "-tail").withColumn("hex", F.lit("own")))
    rows = secret_scan.scan(docs, secret_scan.train(docs)).orderBy("doc_id").collect()
    assert [(s.start, s.end) for s in rows[0].hex] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]
    assert [s.text for s in rows[1].hex] == [runs[0]] and rows[1].markov == []  # the tail belongs to a known span
    assert secret_scan.scan(docs.limit(0), secret_scan.train(docs.limit(0))).count() == 0


def test_character_models_find_other_random_strings(spark, documents):
    draw = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    values = ["".join(draw.choices(letters, k=32)) for _ in range(60)]  # made up
    names = ["customer_account_history", "international_settlement", "configuration_directory", "temporary_measurement"]
    docs = documents(*[f"secret={v} for the {draw.choice(names)}" for v in values[:50]], f"look: {values[50]}", "customer_account_history2 is a table")
    docs = secret_scan.with_patterns(docs)
    got = {r.doc_id: [(s.start, s.end) for s in r.markov] for r in secret_scan.scan(docs, secret_scan.train(docs)).collect()}
    assert got[50] == [(6, 38)] and got[51] == []


def test_character_models_judge_letters_and_dates(spark, documents):
    draw = random.Random(6)
    values = ["".join(draw.choices("0123456789abcdef", k=32)) for _ in range(50)]  # made up
    clean = [f"report-2023-10-{d}-final image_202304{d}_1530{d + 9} my-{d}-notes-on-2023-travel {'=' * 40} {'-' * 40}" for d in range(10, 30)]
    random_letters = "QwXzRtYpLkJhGfDsVbNmKqTz"  # made up
    docs = secret_scan.with_patterns(documents(*clean, f"look: {random_letters}", *[f"secret={v} for the customer_account_history" for v in values]))
    found = secret_scan.scan(docs, secret_scan.train(docs)).select("doc_id", F.explode("markov.text").alias("text")).collect()
    assert [tuple(r) for r in found] == [(20, random_letters)]


def test_next_document_in_few_ranges(spark, documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "SLICE_ROWS", 1)
    texts = [f"text {n}" for n in range(200)]
    docs = documents(*texts).withColumn("at", F.lit(1)).withColumn("guest", F.lit(2)).withColumn("next_text", F.lit("old"))
    rows = fingerprints.with_next(docs, ["text"]).collect()
    assert {r.doc_id: r.next_text for r in rows} == {n: texts[n - 1] for n in range(200)}
    assert len(rows) == 200 and {(r.at, r.guest) for r in rows} == {(1, 2)}
    assert fingerprints.with_next(docs.limit(0), ["text"]).count() == 0


def test_source_targets_and_samples(spark):
    rows = [(i, s, 1 + i % 9, 1.0) for i, s in enumerate(["a"] * 40 + ["b"] * 400 + ["c"] * 400 + [None] * 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, weight double").withColumn(
        "key", mixing.sampling_key(F.col("doc_id"), F.col("weight")))
    mixed = mixing.mix(docs, mixing.source_cuts(docs)).collect()
    total = sum(r.size for r in mixed)
    sources = {r.source: (r.source_size, r.target) for r in mixed}
    assert len(mixed) == len(rows) and sum(t for _, t in sources.values()) == pytest.approx(total)
    assert sources["a"][1] == 3 * sources["a"][0]  # weight 5 would ask for more
    for source, (size, target) in sources.items():
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - target) <= 5
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1


def test_toxicity_of_held_out_and_disguised_insults(spark, documents):
    draw = random.Random(3)
    insults = ["blockhead", "nitwit", "dimwit"]

    def text(seed, toxic):
        words = prose(seed, 60).split()
        for _ in range(4 * toxic):
            words[draw.randrange(60)] = draw.choice(insults)
        return " ".join(words)
    docs = documents(*[text(i, i % 2) for i in range(120)], "you n.i.t.w.i.t and b-lockhead, d i m w i t dimmwit", prose(900, 60), None, "")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id bigint, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert sum((got[i] >= 0.5) == i % 2 for i in range(80, 120)) >= 38
    assert got[120] > 0.5 > got[121] and 0 <= got[122] == got[123] < 0.5


def test_toxicity_training_takes_portions_of_text_and_words(monkeypatch):
    texts = [prose(i, 2000) + " nitwit" * (i % 2) for i in range(200)] + ["", " \n"]  # made up; 1.6 MB
    toxic = np.arange(202) % 2
    toxicity.span_hashes(np.zeros(1, np.uint64), np.array([0]), np.array([1]))  # tables that stay
    tracemalloc.start()
    machine = toxicity._word_machine(texts, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
    monkeypatch.setattr(toxicity, "TRAIN_BLOCK", 1 << 40)
    monkeypatch.setattr(toxicity, "TRAIN_WORDS", 1 << 40)
    whole = toxicity._word_machine(texts, toxic)
    assert np.allclose(machine.triple_weights, whole.triple_weights, atol=1e-6) and np.isclose(machine.intercept, whole.intercept)
    monkeypatch.setattr(toxicity, "TRAIN_BLOCK", 1)
    monkeypatch.setattr(toxicity, "TRAIN_WORDS", 100)
    least = toxicity._word_machine(texts, toxic)
    assert np.allclose(machine.triple_weights, least.triple_weights, atol=1e-6) and np.isclose(machine.intercept, least.intercept)


def test_triples_bridge_two_inserted_letters():
    data = np.frombuffer(b"nit nixxt nxxit", np.uint8)
    found = [set(), set(), set()]
    for word, code, _ in toxicity.triples(data, np.array([0, 4, 10]), np.array([3, 9, 15])):
        for w, c in zip(word, code):
            found[w].add(int(c))
    whole = 14 << 12 | 9 << 6 | 20  # n, i, t
    assert all(whole in codes for codes in found)


def test_empty_tables(spark, documents):
    none = documents("x").where("false")
    assert shingle_join.near_documents(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert fingerprints.with_next(none.select("doc_id", "text"), ["text"]).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score(none, toxicity.train(none, labels)).count() == 0
