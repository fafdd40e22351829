"""Unigram scores against a plain count; the mixed model against held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from brute_force import CLASHING, SPACED, corpus, frame, lowered, prose

from arenalytics.llm import language_model
from arenalytics.llm.language_model import language_model_scores, learn_weights

END = object()


def fold(doc_id: int | None) -> int:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 10


def plain_scores(rows: list[tuple]) -> list[tuple]:
    texts = [(i, [*SPACED.findall(lowered(t)), END]) for i, t, *_ in rows]
    counts = Counter(w for i, words in texts if fold(i) for w in words)
    total = sum(counts.values())
    whole = math.log10(total + 0.1 * (len(counts) + 1))
    return [
        (i, fold(i) == 0, len(words), sum(counts[w] > 0 for w in words), total, sum(math.log10(counts[w] + 0.1) - whole for w in words))
        for i, words in texts
    ]


@pytest.mark.parametrize("limit", [8 << 20, 5000])
def test_base_scores_equal_plain_counts(spark, monkeypatch, limit):
    monkeypatch.setattr(language_model, "SLICE", limit)
    rows = corpus(extra=tuple(prose(random.Random(i), 300, 10**6) for i in range(30)))
    got = sorted(tuple(r)[:6] for r in language_model_scores(frame(spark, rows, CLASHING)).collect())
    for a, b in zip(got, sorted(plain_scores(rows)), strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5], rel=1e-9, abs=1e-9)


def test_model_predicts_held_out_texts_better_than_single_words(spark):
    """Made-up texts in which each word has a few likely followers, and some words are new."""
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        word, words = 0, []
        for _ in range(80):
            word = (word * 7 + rng.randrange(3)) % 200
            words.append(f"new{rng.randrange(10**6)}" if rng.random() < 0.05 else f"w{word}")
        rows.append((i, " ".join(words), None, None, None))
    held_out = [r for r in language_model_scores(frame(spark, rows)).collect() if r.held_out]
    assert len(held_out) > 100 and sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_order_of_rare_words_counts(spark):
    """Made-up texts of 3,000 words, each with one follower that depends on the two words before it."""
    rng = random.Random(5)
    phrases = [[f"w{rng.randrange(3000)}" for _ in range(12)] for _ in range(1500)]
    rows = [(i, " ".join(w for p in rng.sample(phrases, 8) for w in p), None, None, None) for i in range(1500)]
    own = [i for i in range(2000, 2400) if fold(i) == 0][:20]
    for i, phrase in zip(own, phrases, strict=False):
        rows.append((i, " ".join(phrase), None, None, None))
    shuffled = [i for i in range(3000, 3400) if fold(i) == 0][:20]
    rows += [(i, " ".join(reversed(p)), None, None, None) for i, p in zip(shuffled, phrases, strict=False)]
    got = {r.doc_id: r for r in language_model_scores(frame(spark, rows)).collect()}
    for a, b in zip(own, shuffled, strict=True):
        assert got[a].base_score == pytest.approx(got[b].base_score) and got[a].score > got[b].score + 10


def test_probabilities_of_followers_sum_to_one():
    """Over all words and the unseen one, after every pair of words of a small made-up table."""
    rng = np.random.default_rng(1)
    size = 12
    three = rng.poisson(0.3, (size, size, size)).astype(float)
    two, weights = three.sum(axis=0), rng.random((3, language_model.BUCKETS))
    weights[:, 0] = 0
    one = two.sum(axis=0)
    for a in range(size):
        for b in range(size):
            counts = [one, np.full(size, one.sum()), two[b], np.full(size, two[b].sum()), three[a, b], np.full(size, three[a, b].sum())]
            p = language_model.mixed(np.array([np.append(c, c[0] if i % 2 else 0) for i, c in enumerate(counts)]), weights, 1 / (size + 1))
            assert p.sum() == pytest.approx(1)


def test_weights_recover_a_mixture():
    estimates = np.array([[0.9, 0.1], [0.2, 0.8]])
    kept_out = 1e6 * (0.25 * estimates[0] + 0.75 * estimates[1])
    assert learn_weights(estimates, np.zeros(2, int), kept_out, 1)[:, 0] == pytest.approx([0.25, 0.75], abs=0.02)


def plain_model(rows: list[tuple]) -> dict[int, float]:
    """The model's score of every text from dictionaries of n-grams, learning weights token by token."""
    step = lambda n: round(math.log2(n + 1) * 2)
    unstep = lambda n: 2 ** (n / 2) - 1
    texts = {i: [END, *SPACED.findall(lowered(t)), END] for i, t, *_ in rows}

    def keys(words, at):
        """The token at a place and its context, per order; a text begins behind an end."""
        return [((words[max(0, at - n) : at + 1], at < n), (words[max(0, at - n) : at], at < n)) for n in range(3)]

    def counted(of):
        own, context = Counter(), Counter()
        for i in of:
            for at in range(1, len(texts[i])):
                for n, (a, b) in enumerate(keys(texts[i], at)):
                    own[n, str(a)] += 1
                    context[n, str(b)] += 1
        return lambda words, at: [(own[n, str(a)], context[n, str(b)]) for n, (a, b) in enumerate(keys(words, at))]

    def mixed(found, weights):
        p = even
        for (own, context), w in zip(found, weights, strict=False):
            trust = w(context)
            p = trust * own / max(context, 1) + (1 - trust) * p
        return p

    training = [i for i in texts if fold(i)]
    even = 1 / (len({w for i in training for w in texts[i]}) + 1)
    seen = counted([i for i in training if fold(i) > 1])
    events = [seen(texts[i], at) for i in training if fold(i) == 1 for at in range(1, len(texts[i]))]
    weights = []
    for order in range(3):
        groups = {}
        for found in events:
            own, context = map(step, found[order])
            share = unstep(own) / max(unstep(context), 1)
            groups.setdefault(context, []).append((share, 2 ** (-round(-math.log2(mixed(found, weights)) * 2) / 2)))
        learned = {}
        for context, pairs in groups.items():
            w = 0.5
            for _ in range(40):
                own = sum(w * a / (w * a + (1 - w) * b) for a, b in pairs)
                w = (own + 0.01) / (len(pairs) + 0.02)
            learned[context] = w
        if order == 0:
            weights.append(lambda _, w=next(iter(learned.values())): w)
        else:
            weights.append(lambda n, learned=learned: learned.get(step(n), 0.5) if n else 0)
    final = counted(training)
    return {i: sum(math.log10(mixed(final(t, at), weights)) for at in range(1, len(t))) for i, t in texts.items()}


def test_scores_equal_a_plain_model(spark):
    """Made-up texts of common and rare words, empty ones included."""
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randrange(40))), None, None, None) for i in range(300)]
    expected = plain_model(rows)
    got = {r.doc_id: r.score for r in language_model_scores(frame(spark, rows)).collect()}
    assert got == pytest.approx(expected, rel=1e-6)


def test_without_training_texts(spark):
    assert language_model_scores(frame(spark, [])).collect() == []
    rows = [(next(i for i in range(100) if fold(i) == 0), "one two", None, None, None)]
    (row,) = language_model_scores(frame(spark, rows)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score) and math.isfinite(row.base_score)
