import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from parcelworks.llm.piece_transducer import MARK, PieceTransducer, decode_ids, encode_texts, model_bytes
from parcelworks.llm.texts import read_table
from parcelworks.llm.token_counts import count_tokens, safe_parts

BYTE_PAIRS = PieceTransducer(model_bytes())
LIBRARY = SentencePieceProcessor(model_proto=model_bytes())
TEXTS = ["", " ", "  a ", "a▁b", "x" * 3000, " " * 40, "aaaa aaaaa banana", "\n\n\t", "Ａ<s>1</s>", "été 12.5 鿃", "hello\nworld  again"]


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("abehinorst ethe.\n1é鿃▁"), max_size=60) | st.text(max_size=40))
def test_byte_pair_paths_equal_merging(text):
    ids = BYTE_PAIRS.encode(text)
    assert ids == LIBRARY.encode(text)
    assert BYTE_PAIRS.decode(ids) == text.replace(MARK, " ")


def test_unigram_paths_equal_the_library():
    spec = ModelProto.FromString(model_bytes())
    spec.trainer_spec.model_type = 1
    pick = random.Random(3)
    for piece in spec.pieces:
        piece.score = -pick.uniform(1, 15)
    model = spec.SerializeToString()
    ours, library = PieceTransducer(model), SentencePieceProcessor(model_proto=model)
    for text in TEXTS + ["the rain in the north was heavier than expected"]:
        assert ours.decode(ours.encode(text)) == text.replace(MARK, " ")
    for text in ("the rain in the north", "heavier than expected, and so on"):
        assert ours.encode(text) == library.encode(text)


def test_documents_round_trip(spark, data_root):
    docs = read_table(spark, str(data_root / "sf0.001"), "documents")
    encoded = encode_texts(docs, model_bytes())
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in encoded.collect():
        assert row.restored and row.ids == LIBRARY.encode(texts[row.doc_id]) and row.n_tokens == len(row.ids)
    assert {r.doc_id: r.text for r in decode_ids(encoded, model_bytes()).collect()} == texts


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([None, *TEXTS, *TEXTS])], "doc_id long, text string, ids int")
    assert all(r.restored for r in encode_texts(docs, model_bytes()).collect())
    assert encode_texts(docs.limit(0), model_bytes()).count() == 0


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_encoding_whole_texts(spark, data_root, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        whole = Tokenizer.from_file(path)
        count = lambda t: len(whole.encode(t, add_special_tokens=False))
    else:
        count = lambda t: len(LIBRARY.encode(t))
    texts = [None, *TEXTS, "It was a long day , and  more \n" * 3000, "ab" * 30_000, "<|endoftext|> a " * 2000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")
    for r in count_tokens(docs, path).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), count(text), count(text) > 4096)
    long_text = " ".join(r.text for r in read_table(spark, str(data_root / "sf0.001"), "documents").limit(40).collect())
    parts = safe_parts(long_text, 500, name.endswith(".json"))
    assert len(parts) > 50 and sum(map(count, parts)) == count(long_text)
    assert count_tokens(docs.limit(0), path).count() == 0
