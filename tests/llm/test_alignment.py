"""Token alignment against a plain comparison of all byte offsets."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest

from churnlens.llm import alignment

# Texts made up for the test.
TEXTS = [
    None, "", " ", "a", "the cat  sat\n\non the mat. ", " leading", "don't stop, naïve café 😀 日本語", "x▁y", "<|endoftext|> <s> </s>",
    "a\tb\r\nc   d", "word " * 40, "unbelievably tokenization interoperability 1234567", "the cat sat on the mat",
    "a" * 3000, "  " * 50 + "end", "ﬁne ①", "\x00 null", "trailing \n", "tab\t\tspace  two",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_RANKS_FILE, alignment.PIECE_MODEL_FILE)]


def by_offsets(text):
    """Groups and links of a text from whole encodings by the reference libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_MODEL_FILE))
    names = {i: token for token, i in alignment.byte_ranks(os.path.join(folder, alignment.BYTE_RANKS_FILE)).items()}
    if not text:
        return [], []
    a = [(i, names[i]) for i in whole.encode(f" {text}", add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
        return [], []
    spans = []
    for side in (a, b):
        at, own = 0, []
        for i, token in side:
            own.append((i, at, at + len(token)))
            at += len(token)
        spans.append(own)
    links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
    cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    inside = lambda own, low, high: ",".join(str(i) for i, s, e in own if low <= s and e <= high)
    return [f"{inside(spans[0], low, high)}|{inside(spans[1], low, high)}" for low, high in zip([0, *cuts], cuts)], links


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_equals_comparison_of_all_offsets(spark, paths, most_broadcast):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, row long, pairs long")
    expected = [by_offsets(text) for text in TEXTS]
    counts = Counter(link for _, links in expected for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    aligned = alignment.stored(alignment.align_documents(docs, *paths), "test")
    found = alignment.with_link_counts(aligned, most_broadcast).orderBy("doc_id").collect()
    assert len(found) == len(TEXTS) and sum(r.n_groups > 0 for r in found) > 12
    for row, (groups, links) in zip(found, expected):
        assert row.groups == ";".join(groups), TEXTS[row.doc_id]
        assert row.groups_sha256 == (sha256(row.groups.encode()).hexdigest() if groups else "")
        assert (row.n_groups, row.n_links, row.count_sum) == (len(groups), len(links), sum(counts[link] for link in links))
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert (row.n_a, row.n_b) == tuple(sum(g.split("|")[k].count(",") + 1 for g in groups) for k in (0, 1))


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_link_counts(alignment.stored(alignment.align_documents(docs, *paths), "test")).count() == 0


def test_groups_without_inner_cut():
    assert list(alignment.token_groups([1, 3, 5, 8], [2, 4, 8])) == [(0, 4, 0, 3)]
    assert list(alignment.token_groups([2, 4, 5, 8], [1, 2, 5, 6, 8])) == [(0, 1, 0, 2), (1, 3, 2, 3), (3, 4, 3, 5)]
