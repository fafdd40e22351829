"""Quality rules with risk-controlled cut-offs.

Each document is measured by a few text rules (symbols, exclamation marks,
repeated lines, repeated phrases), none of which depends on a text's length. How
strict each rule may be is learned from labelled documents, separately per stratum:
starting at the most lenient cut-off, stricter ones are certified as long as an exact
binomial test shows that they reject no more than a stated share of good documents.
A certified cut-off is used only if it catches more of the bad ones than that. The
error level is divided by the number of rules and strata tested (Bonferroni);
within one rule the cut-offs are tested in a fixed order and the first failure
ends the sequence, which needs no further correction. A stratum with too few
labels certifies no cut-off, and its documents are judged by the base rules only.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.llm.text import space_words, text_or_empty
from arenalytics.session import scratch_path

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Largest share of good documents that all learned rules together may reject in
# a stratum, and the probability that this is exceeded anywhere.
MAX_FALSE_REJECTION = 0.05
ERROR_LEVEL = 0.05

# Cut-offs to test per rule, from the most lenient to the strictest. A document
# is rejected by a rule when its value lies above the cut-off.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05),
    "marks_per_word": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1),
    "dup_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeat_share": (0.28, 0.24, 0.2, 0.16, 0.12, 0.08, 0.04),
}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _pair_up(df: DataFrame, distance: int) -> DataFrame:
    """Fingerprint ``hashes[i]`` together with ``hashes[i + distance]``, doubling the words each covers."""
    hashes, n = F.col("hashes"), F.size("hashes")
    pairs = F.zip_with(
        F.slice(hashes, 1, n - distance), F.slice(hashes, distance + 1, n), lambda a, b: F.xxhash64(a, b)
    )
    return df.withColumn("hashes", F.when(n > distance, pairs))


def _add_repeated_words(df: DataFrame) -> DataFrame:
    """Count the words inside windows whose fingerprint (in ``hashes``) occurs twice or more in the text.

    Fingerprints are sorted with their positions so that equal ones become
    neighbours; the places of those are merged from left to right.
    """
    again = F.size(F.array_distinct("hashes")) < F.size("hashes")
    df = df.withColumn("places", F.when(
        again, F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    )).drop("hashes")
    equal = F.zip_with(
        F.slice("places", 1, F.size("places") - 1), F.slice("places", 2, F.size("places")),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    df = df.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal))))).drop("places")
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, i: F.struct(
            (i + WINDOW).alias("end"), (acc["total"] + i + WINDOW - F.greatest(acc["end"], i)).alias("total")
        ),
        lambda acc: acc["total"],
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def text_measures(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Word, symbol, repeated-line and repeated-phrase counts of every whole text.

    Returns ``doc_id``, the ``carry`` columns, the ``COUNTS`` columns and the
    rule values named in ``CUTOFFS``. A NULL text counts as empty: all counts
    are zero. Words are what stands between ASCII white space.
    """
    text = text_or_empty(F.col("text"))
    split = documents.select(
        F.col("doc_id"), *carry, text.alias("text"), space_words(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    words = F.col("words")
    hashed = split.select(
        "doc_id", *carry,
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_marks"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    for distance in (1, 2, 4):  # one word, then two, four and eight
        hashed = _pair_up(hashed, distance)
    counted = _add_repeated_words(hashed)
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return counted.select(
        "doc_id", *carry, *COUNTS,
        (F.col("n_symbols") / per_word).alias("symbols_per_word"),
        (F.col("n_marks") / per_word).alias("marks_per_word"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / per_word).alias("repeat_share"),
    )


def base_failed() -> Column:
    """Too few words, or more than the allowed share of them in repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term in log space.

    Above the mean the tail is no evidence for a smaller rate and is given as 1.
    """
    odds, start = math.log(p / (1 - p)), n * math.log(1 - p)
    total = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1).cast("long"))),
        F.struct(start.alias("term"), F.exp(start).alias("total")),
        lambda acc, i: F.struct(
            (acc["term"] + F.log((n - i + 1) / i) + odds).alias("term"),
            (acc["total"] + F.exp(acc["term"] + F.log((n - i + 1) / i) + odds)).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    return F.when(k > n * p, F.lit(1.0)).when(k == 0, F.exp(start)).otherwise(total)


def learn_cutoffs(
    measured: DataFrame, labels: DataFrame, stratum: str = "lang",
    max_false_rejection: float = MAX_FALSE_REJECTION, error_level: float = ERROR_LEVEL,
) -> DataFrame:
    """The cut-off of every rule in every stratum.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); documents failing
    the base rules are left out, as no cut-off decides on them. A stricter
    cut-off replaces a more lenient one if it is certified and rejects further
    bad documents, more than ``max_false_rejection`` of them. Returns one row per
    stratum with a cut-off: ``stratum`` and a column per rule, NULL where none
    is used.
    """
    share = max_false_rejection / len(CUTOFFS)
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    held = measured.where(~base_failed()).join(known, "doc_id")
    good, bad = F.col("quality") == 1, F.col("quality") == 0
    counts = [
        F.count_if(of_kind & (F.col(rule) > cut)).alias(f"{rule}_{name}_{i}")
        for rule, cuts in CUTOFFS.items() for i, cut in enumerate(cuts) for name, of_kind in (("good", good), ("bad", bad))
    ]
    by_stratum = held.groupBy(F.coalesce(F.col(stratum), F.lit("")).alias("stratum")).agg(
        F.count_if(good).alias("n"), F.count_if(bad).alias("n_bad"), *counts
    )
    strata = max(1, held.select(stratum).distinct().count())
    level = F.lit(error_level) / (len(CUTOFFS) * strata)
    chosen = []
    for rule, cuts in CUTOFFS.items():
        steps = F.array(*[
            F.struct(
                F.lit(cut).alias("cut"), F.col(f"{rule}_bad_{i}").alias("caught"),
                (binomial_tail(F.col("n"), F.col(f"{rule}_good_{i}"), share) <= level).alias("ok"),
            )
            for i, cut in enumerate(cuts)
        ])

        def step(acc: Column, s: Column) -> Column:
            ok = acc["ok"] & s["ok"]
            better = ok & (s["caught"] - acc["caught"] > max_false_rejection * F.col("n_bad"))
            return F.struct(
                F.when(better, s["cut"]).otherwise(acc["cut"]).alias("cut"),
                F.when(better, s["caught"]).otherwise(acc["caught"]).alias("caught"), ok.alias("ok"),
            )

        none = F.struct(F.lit(None).cast("double").alias("cut"), F.lit(0).cast("long").alias("caught"), F.lit(True).alias("ok"))
        chosen.append(F.aggregate(steps, none, step, lambda acc: acc["cut"]).alias(rule))
    return by_stratum.select("stratum", *chosen).where(F.coalesce(*CUTOFFS).isNotNull())


def quality_verdicts(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Judge every document: base rules first, then the learned cut-offs of its stratum.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; NULL is ignored).
    Returns ``doc_id``, the counts, ``base_failed`` and ``kept``. One row comes
    back per input row, repeated rows included; a NULL text fails as too short;
    without labels only the base rules decide. Other columns of ``documents``
    are not read.

    The measures are written once to the shared scratch folder, so that texts
    are split once for both learning and judging.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "text-measures")
    text_measures(documents.select("doc_id", "text", F.col(stratum).alias("stratum_of")), ("stratum_of",)).write.parquet(path)
    measured = spark.read.parquet(path)
    cutoffs = learn_cutoffs(measured, labels, "stratum_of")
    # One row per stratum with a certified cut-off, and certifying one takes over a
    # thousand labelled documents: the table stays far below any broadcast limit.
    limits = F.broadcast(cutoffs.select("stratum", F.struct(*CUTOFFS).alias("limit")))
    joined = measured.join(limits, F.coalesce(F.col("stratum_of"), F.lit("")) == F.col("stratum"), "left")
    too_high = F.lit(False)
    for rule in CUTOFFS:
        too_high = too_high | F.coalesce(F.col(rule) > F.col(f"limit.{rule}"), F.lit(False))
    return joined.select(
        "doc_id", *COUNTS, base_failed().alias("base_failed"), (~base_failed() & ~too_high).alias("kept")
    )


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    Rows that share an id share the verdict: one failing row removes them all.
    """
    rejected = quality_verdicts(documents, labels).where(~F.col("kept")).select("doc_id").distinct()
    return documents.join(rejected, documents["doc_id"].eqNullSafe(rejected["doc_id"]), "left_anti")
