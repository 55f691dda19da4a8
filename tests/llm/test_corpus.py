"""Corpus operators against brute force on small rows.  All texts, insults
and personal data below are made up for the tests."""

import hashlib
import io
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postacq.llm import (bpe, common, decontaminate, jobs, near_duplicates, neighbours, personal_data, repeats, token_files,
                         toxicity, warc)

ODD = [None, "", " \n", "a", "ab " * 400, "x" * 3000, "Ünïcode 😀 it's <|endoftext|> ΑΣ", "same text", "same text"]


def _documents(spark, texts):
    rows = [(i, t, "kept", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, id string")


def test_token_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), bpe.FragmentEncoder(jobs.word_tokenizer(), bpe.id_bytes)
    rng, signs = random.Random(1), "aA'sStTé́ \n\x1c\xa0.!1٣Σς<|>ßñ日😀qzj"
    texts = [t or "" for t in ODD] + [chr(c) + "a" + chr(c) for c in range(0x250)]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(90))) for _ in range(3000)]
    for text, forms in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(b"".join(forms), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    for part in (texts, [t for t in texts if "<|" not in t] + [None]):
        ids, ends = encoder.encode_column(pa.array(part, pa.string()))
        assert [i.tolist() for i in np.split(ids, ends)[:-1]] == [
            library.encode(t or "", add_special_tokens=False).ids for t in part]


def test_encoder_keeps_its_memory_small_and_recurring_words():
    encoder = bpe.FragmentEncoder(jobs.word_tokenizer(), bpe.id_bytes, cache_size=5)
    whole = bpe.FragmentEncoder(jobs.word_tokenizer(), bpe.id_bytes)
    for text in ("one two three", "one four five", "one six seven", "one" + " eight" * 3):
        kept = encoder.known.get("one")
        assert list(encoder.encode([text])) == list(whole.encode([text]))
        assert len(encoder.known) <= 5
        assert kept is None or encoder.known["one"] is kept


def test_packed_ids_are_read_one_by_one():
    ids = np.random.default_rng(1).integers(0, 2 ** np.random.default_rng(2).integers(1, 31, 3000)).astype(np.uint32)
    packed = token_files.PackedIds(token_files.pack(ids))
    assert [packed[i] for i in range(len(ids))] == ids.tolist() == packed.all().tolist()


def test_a_long_payload_comes_in_chunks():
    body = bytes(range(256)) * 40
    digest = warc.base64.b32encode(hashlib.sha1(body).digest()).decode()
    record = warc._head("response", -7, None, "http://a.example", digest, len(body), "2024-01-01T00:00:00Z") + body + b"\r\n\r\n"
    rows = list(warc.records(io.BytesIO(record * 2), chunk=1000))
    assert b"".join(r["data"] for r in rows[:11]) == body and [r["last"] for r in rows].count(True) == 2
    assert rows[10]["payload_digest"] == digest and rows[10]["page_id"] == -7


@pytest.mark.parametrize("length", [8, 20])
def test_repeated_windows(length):
    rng = random.Random(length)
    base = [rng.randrange(97, 100) for _ in range(300)]
    parts = [bytes(base[a:a + rng.randrange(length, 80)]) for a in [rng.randrange(200) for _ in range(40)]]
    data, offsets = repeats.text_buffers(pa.array(parts))
    sorter = repeats.SuffixSorter(data, offsets[:-1], offsets[1:])
    assert [parts[i] for i in sorter.verified_order()] == sorted(parts)


def _insult_model():
    rng = random.Random(3)
    clean = ["".join(rng.choice("aeioutnrs") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    texts = [" ".join(rng.sample(clean, 20) + (["blockhead"] if i % 3 == 0 else [])) for i in range(300)]
    return toxicity.train(texts, [int(i % 3 == 0) for i in range(300)])


def test_toxic_words_with_inserted_letters():
    model = _insult_model()
    value = model.probability(model.words(["blockhead", "blockkhead", "senator"]))
    assert value[0] > 0.5 and value[1] > 0.5 > value[2]
    assert toxicity.train([], []).words(["a"]).shape == (1,)


def test_operators_on_odd_rows(spark):
    docs = _documents(spark, ODD)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {**{i: i for i in range(9)}, 8: 7}
    kept = {r.doc_id: r for r in repeats.remove_repeats(docs, 50).collect()}
    assert kept[5].n_removed == 3000 and kept[4].kept == b"" and kept[0].n_bytes == 0 and kept[3].kept == b"a"
    items = spark.createDataFrame([("i", "SAME text"), (None, None)], "item_id string, text string")
    assert decontaminate.remove_contaminated(docs, items).columns == docs.columns
    assert {r.doc_id for r in decontaminate.remove_contaminated(docs, items).collect()} == set(range(7))


def test_personal_data(spark):
    texts = ["a@b.com_x@y.org", "1.2.3.4 and 256.1.1.1", "😀 +1 (980) 555-6268.", "4111 1111 1111 1111", "4111111111111112", None]
    rows = personal_data.redact(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["[EMAIL][EMAIL]", "[IP] and 256.1.1.1", "😀 [PHONE].", "[CARD]", "4111111111111112", None]
    assert {r.spans for r in rows} == {"kept"}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 6))
    points[100:140] = points[0]
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(300, None), (301, [0.0] * 6), (302, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, near in found.items():
        score = (points * points[q]).sum(axis=1)
        hits += len(set(near) & {i for i in np.lexsort((np.arange(300), -score)).tolist() if i != q}.intersection(
            [i for i in np.lexsort((np.arange(300), -score)).tolist() if i != q][:5]))
    assert len(found) == 6 and hits >= 0.9 * 30


def test_every_document_has_its_own_passages(spark, monkeypatch):
    docs = spark.createDataFrame([(None, "one two three"), (None, "four"), (1, "x one two three"), (1, "five six"), (2, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two three"), ("b", "five six")], "item_id string, text string")
    found = []
    for words in (decontaminate.BLOCK_WORDS, 5):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", words)
        rows = decontaminate.find_passages(docs, items).collect()
        found.append(sorted((r.doc_id or 0, r.n_words, [tuple(m) for m in r.matches]) for r in rows))
    assert found[0] == found[1] == [(0, 1, []), (0, 3, [("a", 0, 0, 3)]), (1, 2, [("b", 0, 0, 2)]),
                                    (1, 4, [("a", 0, 1, 3)]), (2, 0, [])]


def test_every_row_has_its_own_decision(spark):
    def left(stage, *texts):
        # "row" is a column like any other.
        docs = spark.createDataFrame([(i, t, "kept") for i, t in texts], "doc_id long, text string, row string")
        kept = stage(docs)
        assert kept.columns == docs.columns
        return sorted((r.doc_id or 0, r.text, r.row) for r in kept.collect())

    model, words = _insult_model(), "one two three four five six seven"
    items = spark.createDataFrame([("a", words)], "item_id string, text string")
    assert left(lambda d: toxicity.remove_toxic(d, model), (None, "senator blockhead"), (1, "blockhead"), (1, "senator")) == [
        (1, "senator", "kept")]
    assert left(lambda d: decontaminate.remove_contaminated(d, items), (None, words), (1, words), (1, "one")) == [(1, "one", "kept")]
    assert left(near_duplicates.keep_first, (None, words), (3, words), (2, words), (2, words), (3, "one"), (None, "two")) == [
        (0, "two", "kept"), (2, words, "kept"), (3, "one", "kept")]
    assert left(personal_data.redact, (None, "to a@b.com"), (1, "mail for x@y.org"), (1, "1.2.3.4")) == [
        (0, "to [EMAIL]", "kept"), (1, "[IP]", "kept"), (1, "mail for [EMAIL]", "kept")]


def test_common_personal_data_outside_the_patterns(spark):
    # All addresses and numbers are made up.
    rng, texts = random.Random(5), []
    for i in range(150):
        a, b = rng.randrange(200, 999), rng.randrange(1000, 9999)
        texts += [f"so ann{i} at site{i} dot org it is", f"we say {a}-555-{b} here", f"call {a}555{b} now", f"and {a}555{b} too",
                  f"see it at site{i}.org", f"order {a}{b}{b}", f"from 2024-01-{10 + i % 20} on", f"hash f{a}{b}{a}e"]
    texts += [f"to a{i}@b.com" for i in range(20)]
    clean = [r.text for r in personal_data.redact(_documents(spark, texts)).orderBy("doc_id").collect()]
    assert clean[0:1200:8] == ["so [EMAIL] it is"] * 150 and clean[1:1200:8] == ["we say [PHONE] here"] * 150
    assert clean[2:1200:8] == ["call [PHONE] now"] * 150 and clean[3:1200:8] == ["and [PHONE] too"] * 150
    assert all(clean[k:1200:8] == texts[k:1200:8] for k in (4, 6, 7))


def test_nearest_vectors_of_every_length(spark):
    rows = [(i, [1.0, float(i)]) for i in range(6)] + [(10 + i, [1.0, 1.0, float(i)]) for i in range(3)] + [(20, [1.0] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id").isin(1, 10, 11, 20), k=2).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(1, 1, 5), (1, 2, 4), (10, 1, 11), (10, 2, 12), (11, 1, 12), (11, 2, 10)]


@pytest.mark.parametrize("hashed", ["words", "blocks"])
def test_hashing_takes_little_memory_at_a_time(hashed):
    """A task keeps temporary arrays for a small part of its texts only."""
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(250))
    batch = pa.record_batch([pa.array([f"{i} {text}" for i in range(3000)])], ["text"])
    common.PrefixHash._powers.clear()
    tracemalloc.start()
    try:
        for part in common.pieces(iter([batch]), "text", *([repeats.SEGMENT] if hashed == "blocks" else [])):
            data, offsets = common.text_buffers(part.column("text"))
            if hashed == "blocks":
                repeats.blocks(data, offsets, 400)
            else:
                common.word_hashes(data, offsets, decontaminate.LETTERS)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        return (pa.record_batch([pa.array([b.nbytes])], ["size"]) for b in batches)

    common.prepare(spark)
    texts = spark.range(24, numPartitions=1).select(F.repeat(F.lit("a"), 1 << 19).alias("text"))
    found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 24 << 19 and max(found) < 6 << 20
    # A size that the session has set itself stays.
    before = spark.conf.get(common.BATCH_SETTING)
    spark.conf.set(common.BATCH_SETTING, "1m")
    common.prepare(spark)
    assert spark.conf.get(common.BATCH_SETTING) == "1m"
    spark.conf.set(common.BATCH_SETTING, before)
