"""Token counts of whole texts under a stored tokenizer.

Arrow batches are cut into runs of equal byte size and every text at white
space, where this tokenizer family never joins characters.  Each distinct piece
is encoded once and only its length is kept, so no ids leave the tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.words import raw_text, slices
from macropanel.sources.tables import read_table

REMEMBERED = 400_000
ENCODED_BYTES = 1 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR of the process that reads it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _by_bytes(pieces: list[str], most: int) -> Iterator[list[str]]:
    """Lists of pieces with about ``most`` characters each."""
    run, size = [], 0
    for piece in pieces:
        run.append(piece)
        size += len(piece)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def count_tokens(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None,
                 limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    The tokenizer must drop white space between its pieces, as word-level
    vocabularies do.  Null and empty texts have 0 bytes and tokens; repeated
    rows are each counted; null ids are kept; other columns are ignored.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_file(tokenizer_path(tokenizer, folder))
        encoder.no_truncation()
        encoder.no_padding()
        known: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch):
                pieces = pc.ascii_split_whitespace(part.column("text").cast(pa.large_string()).fill_null(""))
                coded = pieces.flatten().dictionary_encode()
                distinct = coded.dictionary.to_pylist()
                if len(known) > REMEMBERED:
                    known.clear()
                for run in _by_bytes([x for x in distinct if x not in known], ENCODED_BYTES):
                    known.update(zip(run, (len(e) for e in encoder.encode_batch_fast(run, add_special_tokens=False))))
                sizes = np.fromiter((known[x] for x in distinct), np.int64, len(distinct))
                total = np.concatenate(([0], np.cumsum(sizes[coded.indices.to_numpy()])))
                ends = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(raw_text(part.column("text"))[1])),
                     pa.array(total[ends[1:]] - total[ends[:-1]])], ["id", "n_bytes", "n_tokens"])

    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    counted = given.mapInArrow(lengths, f"id {given.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, to size training runs and to find texts beyond the context length."""
    return count_tokens(read_table(spark, root, "documents"))
