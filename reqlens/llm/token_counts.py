"""Token counts of texts, for budgeting a corpus without storing its tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reqlens.llm.common import text_batches
from reqlens.llm.encoding import piece_encoder, read_spec


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Number of tokens of a text column by a ``tokenizers`` JSON file, as a long column.

    No special tokens are added; special strings inside a text count as the library reads
    them by default. Texts are encoded in batches of equal size in bytes, cut at white
    space where no token can cross, and only lengths return from Python. A null or empty
    text has 0 tokens.
    """
    spec = read_spec(tokenizer_path)

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(spec)
        for texts in columns:
            lengths = [len(ids) // 4 for batch in text_batches(texts) for ids in encoder.encode(batch)]
            yield pa.array(lengths, pa.int64())

    return count(text)
