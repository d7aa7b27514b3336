"""How the tokens of two tokenizers cover the same texts.

Each text is tokenized whole, once by a byte-level BPE file and once by a sentencepiece model. Where
both have a token end right before tokens that begin with a space, the text is cut: between two
such anchors lies a window, mostly a word, given by its two tuples of token ids. Windows repeat far
more often than texts, so documents are kept in blocks, and a block aligns each pair of tuples once and
keeps the result for all places where it occurs.

How often two token ids are linked in the whole corpus needs a second step. Each block's id pairs are counted, the counts are added up by pair, and
every block gets back the totals of its own pairs.
"""

from __future__ import annotations

import base64
import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import saved

#: How byte-level BPE splits a text before merging, as its tokenizer files leave it to the library.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENS_PER_BLOCK, DOCS_PER_BLOCK = 200_000, 100_000
# A pair of ids is kept in one number of 32 bits.
VOCABULARY = 1 << 16
NO_IDS = np.zeros(0, dtype=np.int64)


def packed(numbers: np.ndarray, kind: str) -> bytes:
    """Numbers of a block in compressed form; blocks are the bulk of what is stored and shuffled."""
    import zstandard

    return zstandard.compress(numbers.astype(kind).tobytes(), 1)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.decompress(data), kind).astype(np.int64)

BLOCK_SCHEMA = "block bigint, doc_ids array<bigint>, sizes binary, windows binary, links binary, pairs binary, steps binary"
RESULT_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def byte_of_letter() -> dict[str, int]:
    """The letter that byte-level BPE files write for each byte, as letter to byte.

    Printable bytes stand for themselves; the others are numbered on from 256.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class TokenTable:
    """Bytes, length and leading space of every token id of one tokenizer."""

    def __init__(self, tokens: list[bytes]):
        if len(tokens) > VOCABULARY:
            raise ValueError(f"a vocabulary may have {VOCABULARY} tokens at most")
        self.tokens = tokens
        self.length = np.array([len(token) for token in tokens], dtype=np.int64)
        self.spaced = np.array([token.startswith(b" ") for token in tokens])


def gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` at ``starts`` with these ``sizes``, one after the other."""
    return ids[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


class WindowAlignments(NamedTuple):
    """The links of distinct windows one after the other; those of window n end at ``ends[n]``."""

    ends: np.ndarray
    #: Both token ids of each link, B's in the higher half.
    pairs: np.ndarray
    #: Which tokens end with each link: 1 for A's, 2 for B's, 3 for both, which ends a group.
    steps: np.ndarray


class Aligner:
    """Tokenizes texts both ways and aligns the distinct windows of many texts at once."""

    def __init__(self, byte_bpe: str, pieces: str):
        import sentencepiece
        import tiktoken

        source = json.loads(byte_bpe)
        special = {token["id"] for token in source["added_tokens"]}
        letters = byte_of_letter()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in source["model"]["vocab"].items() if i not in special}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.a = TokenTable(tokens)
        self.encode_a = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        model = sentencepiece.SentencePieceProcessor(model_proto=base64.b64decode(pieces))
        self.encode_b = model.encode
        self.b = TokenTable([
            bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ])

    def tokenize(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text by both tokenizers; none where the second loses a byte (the first never does)."""
        b = self.encode_b(text) if text else []
        if not text or b"".join(map(self.b.tokens.__getitem__, b)) != b" " + text.encode():
            return NO_IDS, NO_IDS
        return np.array(self.encode_a(" " + text), dtype=np.int64), np.array(b, dtype=np.int64)

    def windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, WindowAlignments]:
        """Cut the ids of one or more texts at their anchors and align each distinct window once.

        Returns where each window starts in the texts' bytes, its number and the alignments.
        """
        starts_a, starts_b = np.cumsum(self.a.length[a]) - self.a.length[a], np.cumsum(self.b.length[b]) - self.b.length[b]
        spaced_a, spaced_b = np.flatnonzero(self.a.spaced[a]), np.flatnonzero(self.b.spaced[b])
        # Every text begins with a space, so its first tokens are an anchor too.
        anchors, in_a, in_b = np.intersect1d(starts_a[spaced_a], starts_b[spaced_b], assume_unique=True, return_indices=True)
        first_a, first_b = spaced_a[in_a], spaced_b[in_b]
        size_a, size_b = np.diff(first_a, append=len(a)), np.diff(first_b, append=len(b))
        own, numbers = distinct_windows(((a, first_a, size_a), (b, first_b, size_b)))
        return anchors, numbers, self.align(gather(a, first_a[own], size_a[own]), gather(b, first_b[own], size_b[own]), size_a[own], size_b[own])

    def align(self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> WindowAlignments:
        """Align windows that lie one after the other in ``a`` and ``b``.

        The token ends of both cut the bytes into stretches, and each stretch links the two tokens it lies in.
        """
        ends_a, ends_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        cuts = np.union1d(ends_a, ends_b)
        in_a, in_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        steps = (ends_a[in_a] == cuts) + 2 * (ends_b[in_b] == cuts)
        return WindowAlignments(np.searchsorted(cuts, ends_a[np.cumsum(size_a) - 1], side="right"), b[in_b] << 16 | a[in_a], steps)


_NUMBERS: dict[str, np.ndarray] = {}


def numbers_before(mark: str) -> np.ndarray:
    """All token ids as text with ``mark`` after each, kept in the worker process."""
    if mark not in _NUMBERS:
        _NUMBERS[mark] = np.array([f"{i}{mark}" for i in range(VOCABULARY)], dtype=object)
    return _NUMBERS[mark]


def group_texts(found: WindowAlignments) -> list[str]:
    """The groups of each window, such as ``5,6|7;8|9,10;``."""
    with_a, with_b, last = found.steps & 1 > 0, found.steps & 2 > 0, found.steps == 3
    a, b = found.pairs[with_a] & 0xFFFF, found.pairs[with_b] >> 16
    group = np.cumsum(last) - last
    # A group's tokens are written A before B, so each token comes after some of the other side.
    places_a = np.arange(len(a)) + np.searchsorted(group[with_b], group[with_a])
    places_b = np.arange(len(b)) + np.searchsorted(group[with_a], group[with_b], side="right")
    written = np.empty(len(a) + len(b), dtype=object)
    written[places_a] = np.where(last[with_a], numbers_before("|")[a], numbers_before(",")[a])
    written[places_b] = np.where(last[with_b], numbers_before(";")[b], numbers_before(",")[b])
    parts, until = written.tolist(), np.cumsum(with_a.astype(np.int64) + with_b)[found.ends - 1].tolist()
    return ["".join(parts[start:end]) for start, end in zip([0, *until], until)]


def distinct_windows(sides) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct window, and the number of every window among these.

    ``sides`` has for both tokenizers the ids and each window's start and size. Windows are told apart by a
    random hash of their two id tuples, and compared id by id with the one they were taken for.
    """
    random = np.random.default_rng(len(sides[0][0]))
    while True:
        key = np.zeros(len(sides[0][1]), dtype=np.uint64)
        for ids, start, size in sides:
            place = np.arange(len(ids)) - np.repeat(start, size)
            factors = random.integers(1 << 62, size=(2, max(ids.max(), place.max()) + 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            key += np.add.reduceat(factors[0][ids] * factors[1][place], start)
        _, own, numbers = np.unique(key, return_index=True, return_inverse=True)
        alike = own[numbers]
        if all((size == size[alike]).all() and (ids == gather(ids, start[alike], size)).all() for ids, start, size in sides):
            return own, numbers


_ALIGNERS: dict[int, Aligner] = {}


def aligner(byte_bpe: str, pieces: str) -> Aligner:
    """The worker process's aligner for a pair of tokenizers, kept from task to task."""
    key = hash((byte_bpe, pieces))
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(byte_bpe, pieces)
    return _ALIGNERS[key]


def aligned_blocks(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Blocks of whole documents with their distinct windows.

    ``sizes`` holds each document's numbers of tokens by both tokenizers and of windows, ``windows`` the
    windows of all documents in order, as places in the block's own ``WindowAlignments``. Of these, ``links``
    holds the number of links per window.
    """
    def run(batches):
        from pyspark import TaskContext

        own, number = aligner(byte_bpe, pieces), TaskContext.get().partitionId() << 32
        doc_ids, tokens, held = [], [], 0

        def block():
            a, b = (np.concatenate(side) for side in zip(*tokens))
            size_a, size_b = (np.array([len(ids) for ids in side]) for side in zip(*tokens))
            starts, numbers, found = own.windows(a, b) if len(a) else (NO_IDS, NO_IDS, WindowAlignments(NO_IDS, NO_IDS, NO_IDS))
            ends = np.concatenate([[0], np.cumsum(own.a.length[a])])[np.cumsum(size_a)]
            sizes = np.stack([size_a, size_b, np.diff(np.searchsorted(starts, ends), prepend=0)], axis=1)
            parts = packed(sizes, "<i8"), packed(numbers, "<u4"), packed(np.diff(found.ends, prepend=0), "<u4"), packed(found.pairs, "<u4"), packed(found.steps, "u1")
            columns = [pa.array([number]), pa.array([doc_ids], pa.list_(pa.int64())), *(pa.array([part], pa.binary()) for part in parts)]
            return pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                tokens.append(own.tokenize(text.as_py()))
                held += len(tokens[-1][0])
                if held >= TOKENS_PER_BLOCK or len(doc_ids) >= DOCS_PER_BLOCK:
                    yield block()
                    doc_ids, tokens, held, number = [], [], 0, number + 1
        if doc_ids:
            yield block()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, BLOCK_SCHEMA)


def block_pairs(blocks: DataFrame) -> DataFrame:
    """``block``, ``pair`` (ids of B and A in one number) and how many ``times`` the block links them."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                links = unpacked(row["links"], "<u4")
                seen = np.bincount(unpacked(row["windows"], "<u4"), minlength=len(links))
                own, places = np.unique(unpacked(row["pairs"], "<u4"), return_inverse=True)
                times = np.bincount(places, np.repeat(seen, links), len(own)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), row["block"])), pa.array(own), pa.array(times)], names=["block", "pair", "times"])

    return blocks.select("block", "windows", "links", "pairs").mapInArrow(run, "block bigint, pair bigint, times bigint")


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` that end before the places ``ends``."""
    through = np.concatenate([[0], np.cumsum(values)])[ends]
    return np.diff(through, prepend=0)


def align_documents(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """How two tokenizers' tokens of every document cover each other.

    ``byte_bpe`` is the content of a byte-level BPE file and ``pieces`` a sentencepiece model in base 64.
    Both tokenize a space and the whole text, special tokens taken as plain text. Returns per document
    ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups``, the smallest stretches
    that begin and end with tokens of both, and of ``n_links``, pairs of tokens that share bytes; ``n_best``, the
    links whose two ids are linked at least as often in the corpus as any other id is with the same B id;
    ``count_sum``, how often the corpus links the ids of each link, added up; and ``groups``, such as
    ``5,6|7;8|9,10``, token ids of A and B in order.

    Null and empty texts, and texts of which a tokenizer loses a byte, have no tokens: zeros and no
    groups. Repeated rows are documents of their own; other columns are ignored.
    """
    blocks = saved(aligned_blocks(docs, byte_bpe, pieces))
    counted = saved(block_pairs(blocks))
    totals = saved(counted.groupBy("pair").agg(F.sum("times").alias("total")))
    # One row per id of the second tokenizer, so its vocabulary bounds what is broadcast.
    highest = totals.groupBy(F.shiftright("pair", 16).alias("b")).agg(F.max("total").alias("highest"))
    known = totals.join(F.broadcast(highest), F.shiftright("pair", 16) == F.col("b")).select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    sent = counted.select("block", "pair").join(known, "pair")

    def finish(held: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found.column("pair").to_numpy())
        pair, total, best = (found.column(name).to_numpy()[order] for name in ("pair", "total", "best"))
        columns: list[list] = [[] for _ in range(8)]
        for row in held.to_pylist():
            own = WindowAlignments(np.cumsum(unpacked(row["links"], "<u4")), unpacked(row["pairs"], "<u4"), unpacked(row["steps"], "u1"))
            at, ends, windows = np.searchsorted(pair, own.pairs), own.ends, unpacked(row["windows"], "<u4")
            n_a, n_b, n_windows = unpacked(row["sizes"], "<i8").reshape(-1, 3).T
            until = np.cumsum(n_windows)
            links = _sums(np.diff(ends, prepend=0)[windows], until)
            texts, places = group_texts(own), windows.tolist()
            values = (
                row["doc_ids"], n_a, n_b, n_a + n_b - links, links, _sums(_sums(best[at].astype(np.int64), ends)[windows], until),
                _sums(_sums(total[at], ends)[windows], until),
                ["".join(map(texts.__getitem__, places[end - n : end]))[:-1] for n, end in zip(n_windows.tolist(), until.tolist())],
            )
            for column, value in zip(columns, values):
                column.extend(value)
        types = [pa.int64()] * 7 + [pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=[part.split()[0] for part in RESULT_SCHEMA.split(", ")])

    return blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(finish, RESULT_SCHEMA)
