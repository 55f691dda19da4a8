"""Quality counts against regular expressions, and the score on held-out labels."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from postacq.llm import quality


def counts_by_patterns(text):
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(hit))


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("ab \n\t\r\x0b\x1c\x85 é€😀#*$%&|<>[]"), max_size=60), st.sampled_from([3, 1 << 20]))
def test_counts_equal_those_by_patterns(text, part):
    before, quality.PART = quality.PART, part  # short parts cut every text
    try:
        assert quality.counts(text.encode()) == counts_by_patterns(text)
        grams = [int(g) for found in quality.buckets(text.encode()) for g in found]
    finally:
        quality.PART = before
    assert grams == [int(g) for found in quality.buckets(text.encode()) for g in found]
    assert len(grams) == max(0, len(text.encode()) - 3)


def prose(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ren", "tu"], rng.integers(1, 5))) for _ in range(n))


def test_poor_documents_are_told_from_good_ones(spark):
    """Made-up prose and made-up junk, in equal parts labelled and held out."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(240):
        text = prose(rng, 80)
        rows.append((i, re.sub(" ", "### ", text) if i % 3 == 0 else text, "kept", 1.5))
    rows += [(900, None, None, None), (901, "", "x", 0.0), (902, "word " * 300_000, "x", 0.0), (903, "short text", "x", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(120)] + [(900, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit(docs, labels, F.col("quality") == 1)
    found = {r["doc_id"]: r for r in quality.judge(docs, model).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["kept"] == (i % 3 != 0) for i in range(240))
    assert [found[i]["base_failed"] for i in range(900, 904)] == [True] * 4
    assert (found[902]["n_words"], found[902]["n_repeat_words"], found[900]["score"]) == (300_000, 300_000, 0.0)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, prose(np.random.default_rng(2), 60)), (1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit(docs, labels, F.col("quality") == 1)
    assert sorted(r["kept"] for r in quality.judge(docs, model).collect()) == [False, True]
    assert quality.judge(docs.limit(0), quality.fit(docs.limit(0), labels, F.col("quality") == 1)).count() == 0
