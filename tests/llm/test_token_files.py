"""Token stores: exact round trips, and ids equal to the library's own."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from meterwise.llm.scratch import Scratch
from meterwise.llm.token_files import pack_blocks, read_token_files, unpack_blocks, write_token_files
from meterwise.llm.tokens import TextEncoder

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary files")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 50_000), max_size=700))
def test_blocks_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert (unpack_blocks(pack_blocks(ids), len(ids)) == ids).all()


def plain_encoder():
    plain = Tokenizer.from_file(VOCABULARY)
    return lambda text: plain.encode(text, add_special_tokens=False).ids


@needs_vocabulary
@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab'sS1,.é \n\t\xa0 \x00́中<|>", max_size=40), max_size=5))
def test_ids_are_those_of_the_library(texts):
    ids, plain = TextEncoder(VOCABULARY).encode(texts), plain_encoder()
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [plain(t) for t in texts]


@needs_vocabulary
def test_added_tokens_are_one_id():
    text = "a <|endoftext|> b"
    ids = [np.frombuffer(x, "<u4").tolist() for x in TextEncoder(VOCABULARY).encode([text, "a b", "x<|endoftext|>"])]
    assert ids == [plain_encoder()(t) for t in (text, "a b", "x<|endoftext|>")]
    assert len(ids[0]) == 4 and 50256 in ids[0]


@needs_vocabulary
def test_a_word_is_looked_up_once_however_often_it_recurs():
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    encoder, texts = TextEncoder(VOCABULARY), ["many words and many more words"] * 50
    encoder.known = Counted()
    for _ in range(2):
        encoder.known.lookups = 0
        ids = encoder.encode(texts)
        assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [plain_encoder()(texts[0])] * 50
        assert encoder.known.lookups <= 5  # "many" that begins a text and "many" after a space differ


@needs_vocabulary
def test_ids_are_right_when_no_more_words_can_be_remembered():
    encoder, plain = TextEncoder(VOCABULARY, remembered=3), plain_encoder()
    for text in ("one two", "two three four five", "five one six, two."):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain(text)
        assert len(encoder.known) <= 3


@needs_vocabulary
@pytest.mark.parametrize("settings", [{"add_prefix_space": True}, {"add_prefix_space": False, "use_regex": False}])
def test_other_ways_to_split_words(tmp_path, settings):
    plain = Tokenizer.from_file(VOCABULARY)
    plain.pre_tokenizer = pre_tokenizers.ByteLevel(**settings)
    plain.save(str(tmp_path / "other.json"))
    texts = ["A plain text, with words.", "words words"]
    ids = [np.frombuffer(x, "<u4").tolist() for x in TextEncoder(str(tmp_path / "other.json")).encode(texts)]
    assert ids == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@needs_vocabulary
def test_store_holds_every_document_in_order(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(None, "null id"), (-5, None), (-4, ""), (7, "again <|endoftext|>"), (7, "again")], docs.schema)
    docs = docs.union(odd).repartition(7)
    path = Scratch(spark, "token-store").root
    write_token_files(docs, path, VOCABULARY, 2)
    got = read_token_files(spark, path).orderBy("start").collect()
    assert len(got) == docs.count()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda x: (x is not None, x))
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got[:-1]]).tolist()
    plain = plain_encoder()
    expected = sorted((str(r.doc_id), plain(r.text or "") + [2]) for r in docs.collect())
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected


@needs_vocabulary
def test_no_documents(spark):
    path = Scratch(spark, "token-store").root
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, VOCABULARY, 2)
    assert read_token_files(spark, path).agg(F.count("*")).first()[0] == 0
