"""Operators that compare documents with each other or with a model, against plain versions."""

import os
import re
from itertools import combinations

import numpy as np
import pytest

from tastemap.llm import components, decontamination, lattice_model, near_duplicates, token_files


def sets_of(texts, size):
    found = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        found[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    return found


def least_reachable(nodes, links):
    parent = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    return parent


def edited(text, places):
    words = text.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


@pytest.mark.parametrize("block, large", [(near_duplicates.BLOCK, near_duplicates.LARGE_BLOCK), (300, 900)])
def test_near_duplicates_equal_brute_force(documents, prose, monkeypatch, block, large):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "LARGE_BLOCK", large)
    base = prose(1, 100)
    texts = [None, "", "one", "One", "one two", base, base.upper(), *(edited(base, range(k, 100, 100 // (k % 6 + 1))) for k in range(2, 40)),
             *(prose(i, 40) for i in range(100, 120)), edited(prose(100, 40), [39]), base[: len(base) // 2]]
    sets = sets_of(texts, 4)
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = least_reachable(sets, links)
    found = near_duplicates.with_components(documents(texts), words=4).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), wanted[i]) for i, s in sets.items()}


def test_two_permutations_estimate_similarity():
    random = np.random.default_rng(4)
    shared, own = random.integers(0, 1 << 63, 3000, np.uint64), random.integers(0, 1 << 63, 2000, np.uint64)
    flat = np.concatenate([shared, own[:1000], shared, own[1000:]])
    first, second = near_duplicates.signatures(flat, np.array([0, 4000]), 2048)
    assert np.mean(first == second) == pytest.approx(3000 / 5000, abs=0.05)
    one = np.array([5 << 32], np.uint64)
    places = near_duplicates._permuted(np.array([5], np.uint32), near_duplicates.PLACING)
    ranked = [near_duplicates._permuted(places + np.uint32(k), near_duplicates.RANKING)[0] for k in range(4)]
    assert near_duplicates.signatures(one, np.array([0]), 4)[0].tolist() == ranked


def test_near_duplicates_of_nothing(documents):
    assert near_duplicates.with_components(documents([])).count() == 0
    row = near_duplicates.with_components(documents([(None, "a b", "s")])).first()
    assert row.component_id is None


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 300)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 400), 100)}


def test_benchmark_copies_are_found_when_edited(spark, documents, prose):
    items = spark.createDataFrame([(i, prose(1000 + i, 40, 5000)) for i in range(6)] + [(6, None), (7, "")], "item_id long, text string")
    at = lambda i, places: prose(i, 50, 5000) + " " + edited(prose(1000 + i, 40, 5000), places) + " " + prose(i + 50, 50, 5000)
    texts = [at(0, []), at(1, [5, 15, 25]).upper().replace(" ", ", "), at(2, range(0, 40, 8)), *(prose(i, 400, 5000) for i in range(200, 230)), None, ""]
    found = decontamination.find_copies(documents(texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}
    assert {r.doc_id: r.score for r in found}[0] == 1
    assert decontamination.find_copies(documents(texts), items.limit(0)).count() == 0


def test_short_items_and_long_excerpts_are_found(spark, documents, prose):
    long = prose(2000, 300, 9000)
    items = spark.createDataFrame([(0, long), (1, "zyx quibbleford"), (2, "no"), (3, "?!"), (None, "xylographic")], "item_id long, text string")
    excerpt = " ".join(long.split()[100:200])
    common = " ".join(f"{prose(i, 20)} no" for i in range(3000, 3400))
    texts = [f"{prose(1)} {excerpt} {prose(2)}", f"{prose(3)} Zyx Quibbleford. {prose(4)}", common, "No!", f"{prose(5)} quibbleford zyx", f"xylographic {prose(6)}", *(prose(i, 900) for i in range(3500, 3600))]
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_copies(documents([*texts, (0, texts[0], "again")]), items).collect()}
    assert found.keys() == {(0, 0), (1, 1), (3, 2)} and found[0, 0] == pytest.approx(1 / 3, abs=0.02)


def test_every_stretch_of_an_item_has_a_seed():
    words, chance = np.arange(1, 61, dtype=np.uint64), np.full(60, 0.05)
    chance[:20] = 1e-6
    seeds, places = decontamination.seeds_of(words, chance)
    assert set(range(18)) <= set(places.tolist()) and np.diff(places).max() < 2 * decontamination.STRETCH and places[-1] >= 56 - decontamination.STRETCH
    assert len(seeds) == len(places) < 30


def plain_alignment(a, b):
    h = np.zeros((len(a) + 1, len(b) + 1))
    for i in range(len(a)):
        for j in range(len(b)):
            h[i + 1, j + 1] = max(0, h[i, j] + (1 if a[i] == b[j] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
    return h.max() / len(a)


def test_alignment_equals_the_full_table():
    random = np.random.default_rng(5)
    for _ in range(50):
        a, b = random.integers(0, 4, 12), random.integers(0, 4, random.integers(0, 30))
        assert decontamination.alignment_score(a, b) == pytest.approx(plain_alignment(a, b))


def test_forward_recursion_sums_all_cuts():
    pieces = lattice_model.Pieces([b" ", b" a", b" ab", b"a", b"b", b"c", b"bc", b"abc"], np.arange(1.0, 9))
    logs = dict(zip(pieces.keys.tolist(), pieces.logs))
    one = lambda p: logs.get(int(lattice_model.range_hashes(np.frombuffer(p, np.uint8), np.array([0]), np.array([len(p)]))[0]), -np.inf)

    def cuts(rest):
        return float(np.exp(pieces.logs[-1])) if not rest else sum(np.exp(one(rest[:k])) * cuts(rest[k:]) for k in range(1, len(rest) + 1))

    counts = np.zeros(len(pieces.logs))
    for word in (b"abc", b"a", b"cab"):
        assert np.exp(pieces.scores([word], counts)[0]) == pytest.approx(cuts(b" " + word))
    assert counts[-1] == 3 and counts[:-1][pieces.first[:-1]].sum() == pytest.approx(3)


def test_likelihood_counts_and_repeated_rows(spark, documents, prose):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [prose(i, 30, 80) for i in range(40)] + [None, "", "Unseen wörd"]
    docs = documents(texts).union(documents(texts).where("doc_id = 3"))
    found = lattice_model.score_texts(docs, docs.doc_id % 7 != 3, ranks).collect()
    assert len(found) == len(texts) + 1
    words = {i: (t or "").lower().split() for i, t in enumerate(texts)}
    seen = [w for i, t in words.items() if i % 7 != 3 for w in [*t, None]]
    for r in found:
        own = [*words[r.id], None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in set(seen) for w in own), len(seen))
        assert r.base_score == pytest.approx(sum(np.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in own))
        assert r.score < 0


def test_token_files_round_trip(documents, prose, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [prose(1), None, "", "  a\n\n b  ", "x  y  z", "it's 12 3,4 é é<|endoftext|> b", "w" * 3000, "\n"]
    folder = f"{scratch}/tokens"
    index = token_files.write_token_files(documents(texts), folder, path, files=3)
    rows = {r.doc_id: r for r in token_files.read_token_files(index.orderBy("length"), folder).collect()}
    again = token_files.read_index(index.sparkSession, folder)  # as another session finds it
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, index.collect()), key=str)
    tokenizer, start = token_files.Tokenizer.from_file(path), 0
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (rows[i].ids, rows[i].start, rows[i].n_tokens) == (ids, start, len(ids))
        start += len(ids)


def test_a_damaged_record_is_noticed():
    record = bytearray(token_files.framed(np.array([1, 70_000], np.uint32)))
    assert token_files.unframed(bytes(record)).tolist() == [1, 70_000]
    record[14] ^= 1
    with pytest.raises(ValueError):
        token_files.unframed(bytes(record))
