"""Token counts equal those of the tokenizer's library, and repeated content is encoded once."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slotlake.llm.token_counts import count_tokens, piece_counter

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts, with special strings that are ordinary text here.
TEXTS = ["", " ", "  ", "a", " a", "a ", "a  ", "a  b   c", "▁a▁ b", "line\n\n next\t<s> </s><unk>", "é ß 漢字 🙂",
         "x" * 5000, "word " * 6000, None]


@given(st.lists(st.text(alphabet="ab ▁\n<s>é漢", max_size=40), max_size=8))
@settings(max_examples=60, deadline=None)
def test_counting_by_word_equals_encoding_whole_texts(texts):
    with open(PIECES, "rb") as f:
        count = piece_counter(f.read())
    whole = SentencePieceProcessor(model_file=PIECES)
    assert count(texts) == [len(whole.encode(t)) for t in texts]


@pytest.mark.parametrize("path", [PIECES, BYTES])
def test_counts_sizes_and_limit(spark, scratch, path):
    rows = [(i % 10, t, "kept") for i, t in enumerate(TEXTS + TEXTS[:3])] + [(None, "null id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string")
    got = count_tokens(spark, docs.drop("content"), path, f"{scratch}/cache", limit=4096).collect()
    if path == PIECES:
        library = SentencePieceProcessor(model_file=PIECES)
        size = lambda t: len(library.encode(t))
    else:
        library = Tokenizer.from_file(BYTES)
        size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    want = sorted((i if i is not None else -1, len((t or "").encode()), size(t or ""), size(t or "") > 4096)
                  for i, t, _ in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_bytes, r.n_tokens, r.over_limit)
                  for r in got) == want


def test_second_run_encodes_only_new_content(spark, scratch):
    cache = f"{scratch}/cache"
    docs = spark.createDataFrame([(1, "one"), (2, "one"), (3, "two")], "doc_id long, text string")
    assert count_tokens(spark, docs.limit(0), PIECES, cache).collect() == []
    count_tokens(spark, docs, PIECES, cache).collect()
    assert spark.read.parquet(cache).count() == 2
    more = docs.union(spark.createDataFrame([(4, "three")], docs.schema))
    assert count_tokens(spark, more, PIECES, cache).count() == 4
    assert spark.read.parquet(cache).count() == 3
