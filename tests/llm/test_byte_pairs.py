"""Byte-level encoding and decoding against the tiktoken library."""

from __future__ import annotations

import base64
import os
import random
import time

import pytest
import tiktoken
from brute_force import CLASHING, corpus, digest, frame

from arenalytics.llm.byte_pairs import RankQueue, byte_pair_digests, decode_byte_pairs, encode_byte_pairs, encoder

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def noise(seed: int, n: int) -> tuple[str, ...]:
    """Made-up strings over few signs, where many merges compete."""
    rng = random.Random(seed)
    signs = ["a", "e", "th", "in", "'s", "'ll", " ", "  ", "\n", "\t", " ", "\x1c", "é", "1", "²", "-", "ß", "한", "\U00033479", "👩"]
    return tuple("".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(n))


def test_ids_equal_the_library(spark, vocabulary, library):
    rows = corpus(extra=(*noise(5, 400), "<|endoftext|>"))
    got = byte_pair_digests(frame(spark, rows, CLASHING), vocabulary).collect()
    expected = []
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), digest(b"".join(i.to_bytes(4, "little") for i in ids)), digest(text or "")))
    assert sorted(map(tuple, got)) == sorted(expected)


def test_every_character_is_split_as_in_the_library(vocabulary, library):
    mine = encoder(vocabulary)
    signs = [chr(c) for c in range(0x40000) if not 0xD800 <= c < 0xE000]  # no letters lie beyond
    for start in range(0, len(signs), 4096):
        text = "".join(f"a{c} 1{c}!{c}{c}b " for c in signs[start : start + 4096])
        assert list(memoryview(mine.encode(text)).cast("I")) == library.encode_ordinary(text), hex(ord(signs[start]))


def test_texts_survive_a_round_trip(spark, vocabulary):
    rows = [(i, t, None, None, None) for i, t in enumerate(["One two,  three\n", None, "", " lead", "日本 😀"])]
    back = decode_byte_pairs(encode_byte_pairs(frame(spark, rows), vocabulary), vocabulary).collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t, *_ in rows}
    assert byte_pair_digests(frame(spark, []), vocabulary).collect() == []


def test_one_very_long_word(vocabulary, library):
    rng = random.Random(3)
    word = "".join(rng.choices("etaoinshrdlu", k=200_000)) + "a" * 100_000
    took = []
    for part in (word[-150_000:], word):
        start = time.process_time()
        ids = encoder(vocabulary).merge(part.encode())
        took.append(time.process_time() - start)
        assert b"".join(encoder(vocabulary).tokens[i] for i in ids) == part.encode()
    assert took[1] < 5 * took[0]
    part = word[190_000:205_000]
    assert encoder(vocabulary).merge(part.encode()) == library.encode_ordinary(part)


def test_queue_returns_ranks_in_order():
    rng, queue, waiting = random.Random(4), RankQueue(300_000), []
    for _ in range(3000):
        if waiting and rng.random() < 0.5:
            waiting.sort()
            assert queue.pop() == waiting.pop(0)
        else:
            waiting.append((rng.choice([rng.randrange(300_000), 7]), rng.randrange(50)))
            queue.push(*waiting[-1])
    assert [queue.pop() for _ in sorted(waiting)] == sorted(waiting) and queue.pop() is None
