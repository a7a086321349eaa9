import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskline.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={token: rank for rank, token in enumerate(ranks)})


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_bpe.Encoder(byte_bpe.sentencepiece_model(ranks))


ODD = ["", " ", "  two  spaces \n\n end ", "don't we'll", "Ünïcode ß ñandú 漢字 🙂‍🙂", "<|endoftext|>", "\x00\x1f ⠀⠁ ▁",
       "1234567 8,9", "a" * 3000, " 　 x", "ab\r\n\tc", "=" * 500 + "-" * 77]


@pytest.mark.parametrize("text", ODD)
def test_ids_equal_the_reference_encoder(encoder, library, text):
    assert encoder.encode(text).tolist() == library.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=80))
def test_random_texts(encoder, library, ranks, text):
    ids = encoder.encode(text).tolist()
    assert ids == library.encode_ordinary(text)
    assert b"".join(ranks[i] for i in ids).decode() == text


def test_tables(spark, ranks, library):
    rows = [(i, text, i) for i, text in enumerate(ODD)] + [(3, None, 0), (None, "x", 1), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int")
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert sorted((repr(r.doc_id), r.ids, bytes(r.data)) for r in found) == sorted(
        (repr(i), library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_digests_of_documents(spark, sf001, library):
    rows = {r.doc_id: r for r in byte_bpe.encoded_document_digests(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    assert len(rows) == len(docs)
    for doc in docs:
        ids = library.encode_ordinary(doc.text or "")
        assert rows[doc.doc_id][1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                        hashlib.sha256((doc.text or "").encode()).hexdigest())
