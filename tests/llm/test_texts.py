"""Document operators against brute-force versions on small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from propsift.llm import contamination, licences, mixing, near_duplicates, repeats, tokens, toxicity
from propsift.llm.graph import components

DOCS = "doc_id long, text string, source string, taken string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, near copies, shared passages, odd rows."""
    rng = random.Random(3)
    base, passage = words(rng, 120), words(rng, 40)
    texts = [words(rng, rng.randint(0, 90)) for _ in range(30)]
    texts += [base, base, base.replace(base.split()[7], "other", 1), base + " one more", base.upper()]
    texts += [words(rng, 20) + " " + passage + " " + words(rng, 9), passage + "!", None, "", " \t\n", "one", "one", "x" * 49, "x" * 200]
    made = [(i, t, None if i % 9 == 0 else f"s{i % 4}", "clash") for i, t in enumerate(texts)]
    return [*made, made[3], made[31]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def compare_all_pairs(rows):
    """doc_id, set size and component of every row, from comparing all pairs."""

    def shingles(text):
        own = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(zip(own, own[1:], strict=False)) if len(own) > 1 else frozenset(own)

    sets = [shingles(r[1]) for r in rows]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    name, before = [r[0] for r in rows], None
    while name != before:
        before = list(name)
        for i, j in links:
            name[i] = name[j] = min(name[i], name[j])
    return sorted(zip([r[0] for r in rows], map(len, sets), name, strict=True))


def test_near_duplicates_equal_pairwise_comparison(docs, rows):
    found = near_duplicates.group_near_duplicates(docs, width=2).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == compare_all_pairs(rows)


def test_near_duplicates_in_a_group_of_uneven_copies(spark, monkeypatch):
    """Copies made up for the test: some too far from the original, but linked with each other."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 900)
    rng = random.Random(11)
    base = words(rng, 150).split()

    def changed(text, n):
        text = list(text)
        for at in rng.sample(range(len(text)), n):
            text[at] = f"new{rng.random()}"
        return text

    far = changed(base, 24)
    copies = [changed(base, rng.choice([1, 3, 6, 12, 20, 26])) for _ in range(60)] + [changed(far, rng.choice([1, 4, 9])) for _ in range(12)]
    rows = [(i, " ".join(t)) for i, t in enumerate(copies)]
    expected = compare_all_pairs(rows)
    assert len({c for _, _, c in expected}) > 2
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_difference_cover_takes_every_difference():
    gaps = {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER}
    assert gaps == set(range(repeats.PERIOD))


@pytest.mark.parametrize("pack_bytes", [300, 1 << 20])
def test_repeats_equal_brute_force(docs, rows, monkeypatch, pack_bytes):
    monkeypatch.setattr(repeats, "PACK_BYTES", pack_bytes)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 900)
    found = {}
    for r in repeats.remove_repeats(docs).collect():
        found.setdefault(r.doc_id, []).append((r.n_bytes, sum(s.b - s.a for s in r.spans), len(r.spans), bytes(r.kept)))
    first = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - 49):
            if first.setdefault(raw[k : k + 50], i) < i:
                gone[k : k + 50] = True
        runs = int((np.diff(gone[:-1].astype(int), prepend=0) == 1).sum())
        expected = (len(raw), int(gone.sum()), runs, bytes(np.frombuffer(raw, np.uint8)[~gone[:-1]]))
        assert all(f == expected for f in found[i])
    assert sum(map(len, found.values())) == len(rows)


@pytest.mark.parametrize("block_words", [10_000, 60])
def test_contamination_equals_brute_force(spark, docs, rows, block_words):
    items = [(1, rows[35][1][60:400]), (2, "One"), (10, rows[31][1]), (3, None), (4, ""), (10, rows[31][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    find = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, text in items:
        own = find(text)
        for k in range(max(0, len(own) - min(10, len(own)) + 1) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(str(i))
    expected = []
    for i, text, *_ in rows:
        own, hit, names = find(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= ids
        expected.append((i, len(own), len(hit), sorted(names)))
    found = contamination.find_contamination(docs, benchmark, block_words=block_words).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == sorted(expected)


def test_proximity_search_allows_shifted_words(spark):
    docs = spark.createDataFrame([(1, "red fox and the lazy dog"), (2, "dog red lazy fox")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red fox lazy dog")], "item_id long, text string")
    hits = {slack: {r.doc_id for r in contamination.find_contamination(docs, items, slack=slack).where("n_hit > 0").collect()} for slack in (0, 2)}
    assert hits == {0: set(), 2: {1}}


def test_equal_rows_in_several_partitions_all_stay(spark):
    item = " ".join("abcdefghijkl")
    copies = spark.createDataFrame([(1, item)] * 3, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame([("x", item), ("y", item[::-1])], "item_id string, text string")
    found = contamination.find_contamination(copies, items, block_words=5).collect()
    assert [(r.doc_id, r.n_hit, r["items"]) for r in found] == [(1, 12, ["x"])] * 3


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randint(1, 400)), rng.choice(["a", "a", "a", "b", None])) for i in range(400)]
    rows += [(900, "only three words", "c"), (901, None, "d"), (902, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert found.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert (found.taken <= 3 * found["size"]).all() and (found.taken >= 0).all()
    by_source = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert abs(by_source.target.sum() - found["size"].sum()) < 1e-6
    assert by_source.target["c"] == 9 and by_source.target["d"] == 0
    assert (abs(by_source.taken - by_source.target) <= 40).all()


def test_highest_quotients_equal_seat_by_seat_apportionment(spark):
    shares = [53.0, 24.0, 23.0, 5.0, 5.0, 0.0]
    seats = [0] * len(shares)
    for _ in range(17):
        seats[max(range(len(shares)), key=lambda i: (shares[i] / (2 * seats[i] + 1), -i))] += 1
    cells = spark.createDataFrame([(0, i, s, 17) for i, s in enumerate(shares)], "g int, i int, share double, seats long")
    found = mixing.apportion(cells, ["g"], [cells.i], "share", "seats", "out").collect()
    assert [r.out for r in sorted(found, key=lambda r: r.i)] == seats


def test_token_counts_equal_whole_text_encoding(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    rng = random.Random(2)
    texts = [None, "", " ", "a<|endoftext|> b", words(rng, 900), "z" * 1500, "  \n " * 300 + "end", words(rng, 50) + "é" * 700 + words(rng, 99)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, definition, chunk=300, overlap=20).collect()}
    whole = tokens.load_tokenizer(definition)
    assert found == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_licences_by_shared_bigrams(spark):
    texts = ["Intro.\nReleased under the MIT License.\nEnd", "released UNDER the mit   license", "the mit license", None, "", "All rights\nreserved."]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[f.licence for f in r.found] for r in sorted(found)] == [["MIT"], ["MIT"], [], [], [], ["proprietary"]]


def test_licence_notices_and_statements_inside_lines(spark):
    mit = licences.TEMPLATES["MIT"][2]
    texts = {
        "Some tool\n\nMIT License\n\nCopyright 2020 X": ["MIT"],
        "Copyright 2020 X\n\n" + mit.replace("copy of", "copy\nof") + "\n\nThe end": ["MIT"],
        "# " + licences.GNU_NOTICE.format("General Public License", 3).replace("the ", "the\n# "): ["GPL-3.0"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright": ["GPL-3.0"],
        "Copyright 2020 X. All rights reserved. See below.": ["proprietary"],
        "As of today this work is licensed under the GNU Affero General Public License, version 3, so share it.": ["AGPL-3.0"],
        "my code, " + licences.TEMPLATES["BSD-3-Clause"][1] + " more": ["BSD-3-Clause"],
        "my code, " + licences.BSD_CONDITIONS + " more": ["BSD-2-Clause"],
        "The program has rights and a license, granted under conditions.": [],
    }
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [list(dict.fromkeys(f.licence for f in r.found)) for r in sorted(found)] == list(texts.values())


def test_licence_scores_of_lines_equal_brute_force(spark):
    """Statements with words dropped, doubled and swapped at random."""
    rng = random.Random(12)
    known = licences.prepared(licences.TEMPLATES)
    lines = []
    for t in known * 3:
        changed = [w for w in t.words for _ in range(rng.choices((0, 1, 2), (5, 90, 5))[0])]
        lines.append(" ".join(changed))
    found = licences.find_licences(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    for row in found:
        words = lines[row.doc_id].split()
        own = {" ".join(p) for p in zip(words, words[1:])}
        scores = [(2 * len(own & set(t.bigrams)) / (len(own) + len(t.bigrams)), t.licence) for t in known]
        best = max((s for s, _ in scores), default=0)
        if best >= 0.8:
            assert (min(k for s, k in scores if s == best), pytest.approx(best)) in [tuple(f) for f in row.found]


def test_toxicity_chain_on_held_out_rows(spark):
    """Insults and texts are made up for the test."""
    rng = random.Random(8)
    rows = []
    for i in range(900):
        toxic, junk = i % 5 == 0, i % 3 == 0
        text = words(rng, 30) + (" total idiot " if toxic else " ") + ("%%% $$$ " if junk else "") + words(rng, 30)
        rows.append((i, text, int(junk), int(toxic)))
    rows += [(1000, None, 0, 0), (1001, "", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, junk int, toxic int")
    chain = toxicity.fit_chain(docs.select("doc_id", "text"), docs.where("doc_id < 600 or doc_id > 999").select("doc_id", "junk", "toxic"), ["junk", "toxic"])
    found = {r.doc_id: r.p_toxic >= 0.4 for r in chain.score(docs, "doc_id").collect()}
    assert np.mean([found[i] == bool(toxic) for i, _, _, toxic in rows[600:900]]) > 0.97
    assert not found[1000] and len(found) == len(rows)
    assert chain.probabilities(pa.array([], pa.string())).shape == (0, 2)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.group_near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert contamination.find_contamination(docs, items).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert licences.find_licences(docs).count() == 0


def test_folds_do_not_learn_from_rows_they_predict(spark, monkeypatch):
    """Labels without a pattern can't be foreseen, so the next model must not trust what is predicted for them."""
    monkeypatch.setattr(toxicity, "MOST_WORDS", 50)
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{rng.randrange(4000)}x" for _ in range(60)), a, a) for i in range(400) for a in [rng.randrange(2)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, guess int, same int")
    chain = toxicity.fit_chain(docs.select("doc_id", "text"), docs.select("doc_id", "guess", "same"), ["guess", "same"])
    assert chain.models[1].earlier[0] < 1


def test_toxicity_of_an_empty_corpus(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([(2, 1)], "doc_id long, toxic int")
    chain = toxicity.fit_chain(docs.limit(0), labels, ["toxic"])
    assert chain.score(docs.limit(0), "doc_id").collect() == []
    with pytest.raises(ValueError):
        toxicity.fit_chain(docs, labels, ["toxic"])
