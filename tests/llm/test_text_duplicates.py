"""Near duplicates and repeated passages against brute force on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from macropanel.llm import near_duplicates as ND
from macropanel.llm.near_duplicates import distinct_documents, near_duplicates
from macropanel.llm.repeats import remove_repeats

WORD = re.compile("[^\x20\x09-\x0d]+")


def corpus(seed: int) -> list:
    """Copies with edits, a passage in a third of the texts, runs of one word, odd spaces and very short texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)] + ["Ünï", "ÉTÉ", "x\xa0y"]
    fresh = lambda n: rng.choices(vocabulary, k=n)
    passage, hot = fresh(70), fresh(90)
    texts = []
    for i in range(260):
        words = fresh(rng.choice([3, 8, 60, 120, 300]))
        if i % 3 == 0:
            words[len(words) // 2:len(words) // 2] = passage
        if i % 4 == 1:
            words = list(hot)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        elif texts and i % 7 == 2:
            words = WORD.findall(rng.choice([t for t in texts if t]))
            for _ in range(rng.randrange(1 + len(words) // 30)):
                words.insert(rng.randrange(len(words)), "new")
        elif i % 9 == 3:
            words = passage + fresh(rng.randrange(25))
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts + [None, "", "  ", "a b", "A  b", "same " * 200, "SAME " * 300, texts[5], texts[5].upper()]


def test_components_equal_brute_force(documents):
    texts = corpus(1)
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = {i: [j for j in range(len(sets)) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])] for i in range(len(sets))}
    docs = documents(texts)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert len(got) == len(texts)
    for i in range(len(texts)):
        reached, todo = {i}, [i]
        while todo:
            new = [j for j in near[todo.pop()] if j not in reached]
            reached.update(new)
            todo += new
        assert (got[i].n_shingles, got[i].component_id) == (len(sets[i]), min(reached)), i
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in got if got[i].component_id == i}


def signatures_of(sets: list, frequent: np.ndarray) -> list:
    found, hashes = [set() for _ in sets], np.concatenate([np.sort(s) for s in sets])
    of, signature = ND.signatures(np.cumsum([0] + [len(s) for s in sets]), hashes, np.isin(hashes, frequent))
    for i, value in zip(of.tolist(), signature.tolist()):
        found[i].add(value)
    return found


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    fresh = lambda n: rng.integers(0, 1 << 64, n, np.uint64)
    pairs = []
    for size in [*range(4, 80), 127, 128, 159, 160, 300, 1030] * 6:  # as different as similar sets can be
        one = fresh(size)
        gone = int(rng.integers(0, size // 5 + 1))
        new = max(5 * (size - gone) // 4 - size, 0)
        pairs += [one, np.concatenate([rng.permutation(one)[gone:], fresh(new)])]
    found = signatures_of(pairs, np.concatenate(pairs[::8]))
    assert all(found[i] & found[i + 1] for i in range(0, len(found), 2))


def test_a_frequent_half_makes_few_candidates():
    rng = np.random.default_rng(4)
    passage = rng.integers(0, 1 << 64, 150, np.uint64)
    found = signatures_of([np.concatenate([passage, rng.integers(0, 1 << 64, 150, np.uint64)]) for _ in range(60)], passage)
    assert sum(bool(found[i] & found[j]) for i in range(60) for j in range(i)) < 60


def test_large_groups_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(ND, "LARGE", 3)
    test_components_equal_brute_force(documents)


def test_removed_words_equal_brute_force(documents):
    texts = corpus(2)
    words = [WORD.findall(t or "") for t in texts]
    first: dict = {}
    for i, own in enumerate(words):
        for at in range(len(own) - 49):
            first.setdefault(tuple(own[at:at + 50]), i)
    got = {r.doc_id: r for r in remove_repeats(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(words):
        gone = {at + k for at in range(len(own) - 49) if first[tuple(own[at:at + 50])] < i for k in range(50)}
        kept = " ".join(w for at, w in enumerate(own) if at not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(own), len(gone), kept), i


def test_empty_tables_and_repeated_ids(documents):
    docs = documents(["one two three four five six " * 20] * 3, ids=[1, 1, 2])
    assert near_duplicates(docs.limit(0)).count() == remove_repeats(docs.limit(0)).count() == 0
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()) == [(1, 1), (1, 1), (2, 1)]
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 0), (1, 0), (2, 120)]
