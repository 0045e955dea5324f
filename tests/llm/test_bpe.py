"""Encoding and decoding equal the tokenizers library on real and on odd texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starload.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
VOCABULARY = bpe.Vocabulary(PATH)


def ids_of(text):
    packed = bpe.Encoder(VOCABULARY).encode([text])[0]
    return np.frombuffer(packed, dtype="<u4").tolist()


# Texts made up for the test.
ODD = ["", " ", "a", "Don't they'll I'M", "ÀÉÎ e\u0301 \u0130stanbul", "ΑΣ ΟΔΟΣ.", "x" * 3000, "<|startoftext|>hi<|endoftext|> <|END", "日本語テスト 12345", "\x00\x1c\x1d a\x85b\u200bc\u3000d", "🙂🙂👍🏽 ok!!??", "a\n\n\tb", "ababababab" * 40, "½ ² ٣٤", "ǅ ß ẞ ﬁ"]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_encode_as_the_library_does(text):
    assert ids_of(text) == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=60))
def test_any_text_encodes_as_the_library_does(text):
    assert ids_of(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_every_character_splits_words_as_the_library_does():
    text = " ".join(f"a{chr(c)}b" for c in range(0x3100) if c != 0x345)
    assert ids_of(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_documents_round_trip(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    encoded = bpe.encode(docs, PATH)
    rows = encoded.withColumn("back", bpe.decode(encoded["tokens"], PATH)).withColumn("n", bpe.token_count(encoded["tokens"])).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = LIBRARY.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.tokens), dtype="<u4").tolist() == ids
        assert r.n == len(ids) and r.back == LIBRARY.decode(ids, skip_special_tokens=False)
