"""Token counts of whole texts, as the tokenizer's own library gives them.

Only lengths leave the Arrow functions. Texts are encoded in batches of about
equal bytes; a long text is cut first, at blanks where no token can span the
cut, so one huge document costs no more memory than many small ones.

Defined results: a missing or empty text has 0 tokens; strings that look like
special tokens are handled as the library does by default; an empty table
gives an empty result.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions.workers import ship_by_value
from parcelworks.llm.texts import byte_slices, read_table, text_of

TOKEN_LIMIT = 4096
CUT_CHARS = 20_000
# A single blank between two letters: every supported tokenizer starts a new token there.
SAFE_BLANK = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


def safe_parts(text: str, size: int, keep_blank: bool) -> list[str]:
    """``text`` in parts of ``size`` characters or a little more, whose tokens add up to the text's."""
    parts, start = [], 0
    while len(text) - start > size and (blank := SAFE_BLANK.search(text, start + size)):
        parts.append(text[start : blank.start()])
        start = blank.start() + (not keep_blank)
    return [*parts, text[start:]]


def _counter(name: str, content: bytes):
    """A function from texts to token counts, and whether a part keeps the blank it starts with."""
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(x) for x in tokenizer.encode_batch(texts, add_special_tokens=False)], True
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=content)
    # The library puts a blank before each part, in place of the one cut away.
    return lambda texts: [len(x) for x in library.encode(texts, num_threads=1)], False


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """UTF-8 bytes and tokens of each document under the tokenizer file, and whether it exceeds ``limit``."""
    content = Path(tokenizer).read_bytes()

    def run(batches):
        import numpy as np
        import pyarrow as pa

        count, keep_blank = _counter(tokenizer, content)
        for part in byte_slices(batches, "text"):
            pieces, owner = [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                own = safe_parts(text, CUT_CHARS, keep_blank)
                pieces += own
                owner += [row] * len(own)
            totals = np.bincount(owner, weights=count(pieces), minlength=part.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), pa.array(totals)], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", text_of(docs).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer)


ship_by_value(__name__)
