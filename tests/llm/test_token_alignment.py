"""Token alignment equals comparing all pairs of tokens of whole encoded texts."""

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slotlake.llm.token_alignment import Lexicon, align_tokenizers, overlaps

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
MODELS = [open(path, "rb").read() for path in PATHS]
LEXICON = Lexicon(*MODELS)


def encoded(text):
    """(ids, bytes) of a whole text by both libraries; none if either changes it."""
    a = Tokenizer.from_str(MODELS[0].decode())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=PATHS[1])
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
    parts = [[side.bytes[i] for i in found] for side, found in zip(LEXICON.sides, ids)]
    return (ids, parts) if text and all(b"".join(p) == (" " + text).encode() for p in parts) else ([[], []], [[], []])


def written(ids, parts):
    """(digest of the groups, linked ids) by looking for every end of one side among the other's."""
    (a, b), ends = ids, [list(accumulate(map(len, p))) for p in parts]
    cuts = [(ends[0].index(e) + 1, ends[1].index(e) + 1) for e in ends[0] if e in set(ends[1])]
    joined = ";".join(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}" for (i, j), (k, m) in zip([(0, 0), *cuts], cuts))
    return sha256(joined.encode()).hexdigest() if joined else "", [(a[i - 1], b[j - 1]) for i, j in cuts]


def test_vocabulary_bytes():
    a, b = LEXICON.sides
    assert a.bytes[Tokenizer.from_file(PATHS[0]).token_to_id("Ġthe")] == b" the" and len(a.bytes) == 50_257
    assert b.bytes[b.pieces.piece_to_id("<0x0A>")] == b"\n" and b.bytes[b.pieces.piece_to_id("▁the")] == b" the"


@given(st.lists(st.text(alphabet="ab's1 ▁\n\t\x00\x1c\x85<é漢|", max_size=30), max_size=6))
@settings(max_examples=60, deadline=None)
def test_aligning_by_word_equals_encoding_whole_texts(texts):
    want = [encoded(t) for t in texts]
    counts, digests, links, starts = LEXICON.align(texts)
    assert counts[:2].T.tolist() == [list(map(len, ids)) for ids, _ in want]
    assert digests == [written(*w)[0] for w in want]
    assert [[(link >> 32, link & 0xFFFFFFFF) for link in links[s:e]] for s, e in zip(starts, starts[1:])] == [written(*w)[1] for w in want]


@given(st.sets(st.integers(1, 40)), st.sets(st.integers(1, 40)), st.integers(1, 9))
def test_overlaps_equal_trying_all_pairs(a, b, piece):
    a, b = (np.array(sorted(ends | {41})) for ends in (a, b))
    want = [(i, j, a[i] == b[j]) for i in range(len(a)) for j in range(len(b))
            if max(a[i - 1] if i else 0, b[j - 1] if j else 0) < min(a[i], b[j])]
    assert list(zip(*overlaps(a, b, piece))) == want


def test_documents_and_corpus_counts(spark):
    texts = ["The tokens of both, aligned.", "the  tokens\n of both ", None, "", " ", "changed ▁ here", "<|endoftext|></s><0x41>", "漢字 🙂", "word " * 3000,
             "The tokens of both, aligned."]
    rows = [(i % 9, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, n_a int")
    counts, want, groups = Counter(), [], {}
    for text in texts:
        ids, parts = encoded(text)
        digest, links = written(ids, parts)
        counts.update(links)
        groups[text] = (*map(len, ids), links, digest)
    for (i, text, *_) in rows:
        n_a, n_b, links, digest = groups[text]
        best = sum(counts[a, b] == max(n for (_, other), n in counts.items() if other == b) for a, b in links)
        want.append((i, n_a, n_b, len(links), len(links), best, sum(counts[link] for link in links), digest))
    got, links = align_tokenizers(spark, docs, *PATHS)
    assert sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got.collect()) == sorted(want)
    assert {(r.a, r.b): r.n for r in links.collect()} == counts


def test_an_empty_table(spark):
    got, links = align_tokenizers(spark, spark.createDataFrame([], "doc_id long, text string"), *PATHS)
    assert got.collect() == [] and links.collect() == []
