"""Quality measures against plain counts; learned cut-offs against exact binomial bounds."""

from __future__ import annotations

import random
from math import comb

import pytest
from brute_force import CLASHING, corpus, frame, prose, quality_counts
from pyspark.sql import functions as F

from arenalytics.llm.quality import COUNTS, binomial_tail, keep_good_documents, quality_verdicts, text_measures

LABELS = "doc_id bigint, quality int, toxic int"


def test_counts_equal_plain_counts(spark):
    block = prose(random.Random(2), 30)
    rows = corpus(extra=(f"{block}\n{block}\nnew {block}", "a b c d e f g h " * 3, "x\n x\nx\n\n\n"))
    got = text_measures(frame(spark, rows, CLASHING)).select("doc_id", *COUNTS).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], *quality_counts(r[1])) for r in rows)


@pytest.mark.parametrize(("n", "k", "p"), [(1000, 0, 0.01), (1000, 3, 0.01), (500, 2, 0.004), (40, 1, 0.2), (0, 0, 0.1)])
def test_binomial_tail(spark, n, k, p):
    column = binomial_tail(F.col("n"), F.col("k"), p)
    got = spark.createDataFrame([(n, k)], "n bigint, k bigint").select(column.alias("p")).first().p
    assert got == pytest.approx(1.0 if k > n * p else sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def labelled_corpus(n: int = 9000) -> tuple[list, list]:
    """Made-up clean and shouting texts, most of them labelled."""
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(n):
        bad = i % 10 == 0
        text = prose(rng, 40, 10**6)
        rows.append((i, "!! ".join(text.split(" ")) if bad else text, "en", "s", 0))
        if i % 7:
            labels.append((i, int(not bad), 0))
    return rows, labels


def test_held_out_good_documents_stay_and_bad_ones_go(spark):
    rows, labels = labelled_corpus()
    verdicts = quality_verdicts(frame(spark, rows), spark.createDataFrame(labels, LABELS)).collect()
    held_out = [r for r in verdicts if r.doc_id % 7 == 0]
    good = [r.kept for r in held_out if r.doc_id % 10]
    bad = [r.kept for r in held_out if r.doc_id % 10 == 0]
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.05 * len(bad)


def test_few_or_odd_labels_leave_the_base_rules(spark):
    rows = corpus()
    for labels in ([], [(0, None, None), (None, 1, 0), (3, 1, 0), (3, 1, 0), (5, 0, 0)]):
        got = quality_verdicts(frame(spark, rows, CLASHING), spark.createDataFrame(labels, LABELS)).collect()
        assert len(got) == len(rows) and all(r.kept != r.base_failed for r in got)
        failed = [n < 20 or 100 * again > 30 * n for n, *_, again in (quality_counts(r[1]) for r in rows)]
        assert sum(r.base_failed for r in got) == sum(failed)


def test_kept_documents_keep_their_columns(spark):
    rows = corpus()
    labels = spark.createDataFrame([], LABELS)
    kept = keep_good_documents(frame(spark, rows, CLASHING), labels)
    assert kept.columns == frame(spark, [], CLASHING).columns and 0 < kept.count() < len(rows)
    assert keep_good_documents(frame(spark, []), labels).collect() == []
