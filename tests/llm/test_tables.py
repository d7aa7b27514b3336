"""The corpus jobs over whole small tables give what their plain versions give."""

from __future__ import annotations

import hashlib
import os

import pytest

import plain
from furrow.llm import lm_scoring, queries

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(params=FOLDERS)
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(spark, folder, name, *columns):
    return [tuple(row) for row in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def by_id(result, *columns):
    rows = result.select(*columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row)[1:] for row in rows}


def test_license_scan(spark, folder):
    got = by_id(queries.license_scan(spark, folder), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == plain.license_phrases(table(spark, folder, "documents", "doc_id", "text"))


def test_packed_sequences(spark, folder):
    rows = queries.packed_sequences(spark, folder).collect()
    want = plain.token_ids(table(spark, folder, "documents", "doc_id", "text"), "byte_bpe_50k.json", 2)
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        ids = want[row.doc_id][row.start : row.start + row.length]
        assert len(ids) == row.length and row.ids_crc32 == plain.digest(ids)
    assert set(pieces) == set(want)
    for doc_id, own in pieces.items():
        own.sort(key=lambda row: row.piece)
        assert [row.piece for row in own] == list(range(len(own)))
        assert [row.start for row in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert sum(row.length for row in own) == len(want[doc_id]) and all(row.length == 1024 for row in own[1:])
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 1024
    rooms = []
    for length in sorted((row.length for row in rows), reverse=True):
        fitting = min((room for room in rooms if room >= length), default=None)
        if fitting is not None:
            rooms.remove(fitting)
        rooms.append((1024 if fitting is None else fitting) - length)
    assert len(sequences) <= len(rooms)


def test_near_embeddings(spark, folder):
    got = by_id(queries.near_embeddings(spark, folder), "vec_id", "n_links", "component_id")
    assert got == plain.near_vectors(table(spark, folder, "embeddings", "vec_id", "embedding"), 0.9)


def test_benchmark_passages(spark, folder):
    got = by_id(queries.benchmark_passages(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == plain.benchmark_hits(table(spark, folder, "documents", "doc_id", "text"), table(spark, folder, "benchmark", "item_id", "text"))


def test_common_lines(spark, folder):
    got = by_id(queries.common_lines_dropped(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert got == plain.lines_left(table(spark, folder, "documents", "doc_id", "text"), 10)


def test_stored_tokens(spark, folder):
    got = by_id(queries.stored_tokens(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32")
    ids = plain.token_ids(table(spark, folder, "documents", "doc_id", "text"), "word_bpe_49k.json", 2)
    start = 0
    for doc_id in sorted(ids):
        assert got.pop(doc_id) == (start, len(ids[doc_id]), plain.digest(ids[doc_id]))
        start += len(ids[doc_id])
    assert not got


def test_language_scores(spark, folder, monkeypatch):
    # Small blocks and buckets, so that counts really come from several.
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_BLOCK", 20_000)
    monkeypatch.setattr(lm_scoring, "GRAMS_PER_BUCKET", 50_000)
    got = by_id(queries.language_scores(spark, folder), "doc_id", "n_tokens", "score")
    ids = plain.token_ids(table(spark, folder, "documents", "doc_id", "text"), "byte_bpe_50k.json", 2)
    want = plain.language_scores(ids, 3)
    assert {i: row[0] for i, row in got.items()} == {i: len(tokens) for i, tokens in ids.items()}
    assert {i: row[1] for i, row in got.items()} == pytest.approx(want)


def test_near_documents(spark, folder):
    got = by_id(queries.near_documents(spark, folder), "doc_id", "n_shingles", "component_id")
    assert got == plain.near_documents(table(spark, folder, "documents", "doc_id", "text"), 3, 85)


def test_url_verdicts(spark, folder):
    got = by_id(queries.url_verdicts(spark, folder), "page_id", "host", "path", "rule", "verdict")
    assert got == plain.url_verdicts(table(spark, folder, "pages", "page_id", "url"), queries.CRAWL_RULES, "allow")


def test_aligned_tokens(spark, folder):
    got = by_id(queries.aligned_tokens(spark, folder), "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    want = plain.aligned_tokens(table(spark, folder, "documents", "doc_id", "text"), "byte_bpe_50k.json", "piece_bpe_32k.model")
    assert got == {i: (*row[:6], hashlib.sha256(row[6].encode()).hexdigest() if row[6] else "") for i, row in want.items()}


def test_quality_scores(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = queries.quality_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scored.select("predicted", "quality").collect()
    assert len(rows) > 500 and sum(row.predicted == row.quality for row in rows) >= 0.97 * len(rows)
