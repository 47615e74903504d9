"""Token counts against encoding each text by itself."""

from __future__ import annotations

import base64

from quarry.llm.token_counts import Vocabulary, document_token_counts


def test_counts(spark, tmp_path):
    # A made-up vocabulary: all single bytes and a few pairs.
    tokens = [*(bytes([b]) for b in range(256)), b"ab", b"cd", b"abcd", b" a"]
    path = tmp_path / "made-up.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    vocabulary = Vocabulary(str(path), r" ?\S+|\s+", 65535)
    rows = [(1, "abcd ab"), (2, None), (3, ""), (3, ""), (None, "é"), (4, "ab " * 50_000), (5, "\n")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, name string").repartition(3)
    encoding = vocabulary.encoding()
    want = sorted(((i, len(encoding.encode_ordinary(t or ""))) for i, t in rows), key=str)
    assert sorted(map(tuple, document_token_counts(docs, vocabulary).collect()), key=str) == want
    assert document_token_counts(docs.limit(0), vocabulary).count() == 0
