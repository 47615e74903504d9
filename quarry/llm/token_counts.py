"""Token counts of documents under a byte-pair vocabulary, by way of flat token files.

Each task writes its documents to one token file without an index, in the form
that training jobs read; the counts then come from a scan of the files for the
end-of-document identifier.  A null text counts as an empty one and has no tokens, repeated
rows are counted each, texts of any length are encoded whole, and an empty table gives
no rows.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import stored
from quarry.llm.token_files import document_lengths, file_system
from quarry.session import checkpoint_dir


class Vocabulary(NamedTuple):
    """A vocabulary file with a base64 token and its number on each line, which every executor can open."""

    path: str
    pattern: str  # splits a text before pairs are merged
    separator: int  # the end-of-document identifier; no token's number

    def encoding(self):
        import tiktoken

        with open(self.path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        return tiktoken.Encoding("documents", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})


def _written(batches: Iterator[pa.RecordBatch], folder: str, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Write a task's documents to one token file; give each document's file and place in it.

    A repeated attempt writes a file of its own, and only the rows of the attempt that counts name theirs.
    """
    encoding, name, place, out = None, f"{uuid.uuid4().hex}.bin", 0, None
    try:
        for batch in batches:
            if out is None:
                encoding = vocabulary.encoding()
                system, path = file_system(folder)
                out = system.open_output_stream(f"{path}/{name}")
            for text in batch.column(1):
                tokens = encoding.encode_ordinary(text.as_py() or "")
                out.write(np.array([*tokens, vocabulary.separator], dtype="<u2").tobytes())
            places = pa.array(np.arange(place, place + batch.num_rows))
            place += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name] * batch.num_rows), places], ["id", "name", "place"]
            )
    finally:
        if out is not None:
            out.close()


def document_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, tokens)`` for every document; the token files stay in the cluster's shared folder."""
    folder = f"{checkpoint_dir(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"
    system, path = file_system(folder)
    system.create_dir(path)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    written = stored(rows.mapInArrow(lambda batches: _written(batches, folder, vocabulary), "id long, name string, place long"))
    lengths = document_lengths(docs.sparkSession, folder, vocabulary.separator, dtype="<u2")
    counts = lengths.withColumn("name", F.element_at(F.split("file", "/"), -1))
    return written.join(counts, ["name", "place"]).select(F.col("id").alias(id_column), "tokens")
