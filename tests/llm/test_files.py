"""Archives and token files against plain Python.  All texts are made up for
the tests."""

import base64
import hashlib
import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postacq.llm import jobs, neighbours, token_files, warc

TEXTS = [None, "", "one", "one", "Ünï 😀", "x" * 3_000_000, "", "two words"]


def test_archives_are_read_back_whole(spark):
    pages = spark.createDataFrame([(i - 3, None if i % 2 else "http://a.example", t) for i, t in enumerate(TEXTS)],
                                  "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages)).collect()
    first = {}
    for i, text in enumerate(TEXTS):
        first.setdefault(text or "", i - 3)
    for i, text in enumerate(TEXTS):
        chunks = sorted((r for r in rows if r.page_id == i - 3), key=lambda r: r.chunk_no)
        body, origin = (text or "").encode(), first[text or ""]
        assert [r.last for r in chunks] == [False] * (len(chunks) - 1) + [True]
        assert chunks[-1].payload_bytes == len(body)
        assert chunks[-1].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        if origin == i - 3:
            assert chunks[0].record_type == "response" and b"".join(r.data for r in chunks) == body
        else:
            assert (chunks[0].record_type, chunks[0].refers_to, chunks[0].data) == ("revisit", origin, None)
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_token_files_are_read_back_whole(spark):
    docs = spark.createDataFrame([(7 * i % 8, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = [], 0
    for doc, text in sorted((7 * i % 8, t or "") for i, t in enumerate(TEXTS)):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [1], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    segments = token_files.write_token_files(docs, jobs.word_tokenizer(), end_id=1)
    assert sorted(map(tuple, token_files.read_token_files(segments).collect())) == expected
    nothing = token_files.write_token_files(docs.limit(0), jobs.word_tokenizer(), end_id=1)
    assert token_files.read_token_files(nothing).count() == 0


def test_copies_rank_by_id(spark):
    # Half of all vectors are equal; the tree has many leaves.
    rng = np.random.default_rng(2)
    points = rng.normal(size=(6000, 4))
    points[::2] = [9.0, 0.0, 0.0, 0.0]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 1000 == 0, k=4).orderBy("query_id", "rank").collect()
    near = {q: [r.vec_id for r in found if r.query_id == q] for q in range(0, 6000, 1000)}
    assert near == {q: [i for i in (0, 2, 4, 6, 8) if i != q][:4] for q in near}
