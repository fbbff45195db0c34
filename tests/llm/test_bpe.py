"""BPE ids equal those of the tiktoken library and decode to the same bytes."""

import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from panelframe.llm import bpe, queries


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def peer(ranks):
    return tiktoken.Encoding("peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


# Made-up texts with odd spacing, scripts, controls and long runs.
ODD = [None, "", " ", "a", "  two  spaces ", "it's we'll 12.5%\n\n  x", "\tTab\x1c\x85　 y", " \x1cz \xa0q",
       "é́ 日本語 \U0001f600\U0001f600 ﬁ", "<|endoftext|>", "a" * 5000, " " * 3000 + "b", "!?" * 2000, "x \n y \r\n"]


def test_ids_and_bytes_match(spark, ranks, peer):
    rows = [(i, text, "kept") for i, text in enumerate(ODD + ODD[:3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        text = rows[row.doc_id][1] or ""
        assert row.token_ids == peer.encode_ordinary(text), repr(text[:20])
        assert bytes(row.decoded) == text.encode()


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, ranks), ranks).collect() == []


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs", "Cn"]), st.sampled_from(" \n\tae's1.")), max_size=60))
def test_any_text(ranks, peer, text):
    import numpy as np
    assert np.frombuffer(bpe.Encoder(ranks).encode(text), np.int32).tolist() == peer.encode_ordinary(text)


def test_stored_documents(spark, data_dir, peer):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.tokenize_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = peer.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
