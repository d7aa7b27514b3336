"""Token alignment on odd texts, all made up for the tests."""

from __future__ import annotations

import plain
from furrow.llm import alignment
from furrow.llm.tokens import TokenPacker, piece_model, tokenizer_source

TEXTS = [
    "plain words here", "plain words here", "  two  spaces\n\n\tand tabs ", "a▁b", None, "", "<|endoftext|> and <s> </s> <0x0A>", "naïve 漢字かな 😀😀 é",
    "\x00\x7f\u2028", "antidisestablishmentarianism!!! ...", " ", "\n", "x" * 3000, "words and " * 2000, "漢" * 2000,
]


def test_odd_texts(spark, monkeypatch):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id bigint, text string, block string").coalesce(1)
    want = plain.aligned_tokens(rows, "byte_bpe_50k.json", "piece_bpe_32k.model")
    tokenizers = tokenizer_source("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model")
    for size in (alignment.TOKENS_PER_BLOCK, 1):
        monkeypatch.setattr(alignment, "TOKENS_PER_BLOCK", size)
        got = {row.doc_id: tuple(row)[1:] for row in alignment.align_documents(docs, *tokenizers).collect()}
        assert got == want
    assert want[0] != want[3] == want[4] == want[5] == (0, 0, 0, 0, 0, 0, "")
    assert alignment.align_documents(docs.limit(0), *tokenizers).count() == 0


def test_special_tokens_in_packed_texts():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokens = TokenPacker(tokenizer_source(name), 4)
        texts = [(i, text) for i, text in enumerate([*TEXTS, "one <|endoftext|> two", "One <|ENDOFTEXT|> two <| three", "a b c d e f g h a b c d e f g h"])]
        for i, ids in plain.token_ids(texts, name, 2).items():
            assert plain.digest(ids) == plain.zlib.crc32(tokens.pack(texts[i][1], 2))
