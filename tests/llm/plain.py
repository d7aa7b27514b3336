"""Plain single-machine versions of the corpus jobs, for comparison on small tables."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def lower(text):
    return (text or "").translate(LOWER)


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def near_documents(docs, words, percent):
    sets = {}
    for doc_id, text in docs:
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc_id] = {tuple(own[i : i + words]) for i in range(len(own) - words + 1)} or ({tuple(own)} if own else set())
    who = {}
    for doc_id, own in sets.items():
        for shingle in own:
            who.setdefault(shingle, []).append(doc_id)
    links = []
    for doc_id, own in sets.items():
        shared = Counter(other for shingle in own for other in who[shingle] if other > doc_id)
        links += [(doc_id, other) for other, n in shared.items() if 100 * n >= percent * (len(own) + len(sets[other]) - n)]
    component = components(sets, links)
    return {i: (len(own), component[i]) for i, own in sets.items()}


def license_phrases(docs):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    result = {}
    for doc_id, text in docs:
        words = WORD.findall(lower(text))
        found = [(i, label) for phrase, label in phrases.items() for own in [phrase.split()]
                 for i in range(len(words)) if words[i : i + len(own)] == own]
        places = [i for i, _ in found]
        result[doc_id] = (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))
    return result


def benchmark_hits(docs, items):
    windows = {}
    for item_id, text in items:
        words = WORD.findall(lower(text))
        for i in range(max(1, len(words) - 9)):
            if words:
                windows.setdefault(tuple(words[i : i + 10]), set()).add(item_id)
    sizes = {len(window) for window in windows}
    result = {}
    for doc_id, text in docs:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                owners = windows.get(tuple(words[i : i + size]))
                if owners:
                    hit.update(range(i, i + size))
                    found |= owners
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        result[doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    return result


def lines_left(docs, least):
    key = lambda line: lower(line.strip(" \t\n\r\x0b\x0c"))
    seen = Counter(k for _, text in docs for k in {key(line) for line in (text or "").split("\n")} if k)
    result = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if seen[key(line)] < least]
        result[doc_id] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return result


def token_ids(docs, name, end_id):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id] for doc_id, text in docs}


def digest(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def near_vectors(rows, cosine):
    usable = {i: np.array(v, dtype=float) for i, v in rows if v is not None and len(v) and None not in v}
    usable = {i: v / np.linalg.norm(v) for i, v in usable.items() if np.isfinite(v).all() and v.any()}
    links = [(a, b) for a, b in itertools.combinations(usable, 2) if len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= cosine]
    count = Counter(i for pair in links for i in pair)
    component = components([i for i, _ in rows], links)
    return {i: (count[i], component[i]) for i, _ in rows}


def url_verdicts(pages, rules, default):
    """Host, path, longest fitting rule and verdict per page; rules are (verdict, host, path)."""
    result = {}
    for page_id, url in pages:
        _, scheme_end, rest = (url or "").partition("://")
        address = re.match(r"([^/?#]*)([^?#]*)", rest)
        host, path = lower(address[1]), address[2]
        fitting = [(len(own + start), len(own), verdict, own + start) for verdict, own, start in rules
                   if scheme_end and (host == own or host.endswith("." + own)) and path.startswith(start)]
        best = max(fitting, default=(0, 0, default, None))
        result[page_id] = (host, path, best[3], best[2])
    return result


def aligned_tokens(docs, byte_bpe, pieces):
    """Counts and groups per document, by comparing every pair of tokens in a stretch between shared ends."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, byte_bpe))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, pieces))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    def spans(ids, token):
        ends = list(itertools.accumulate(len(token(i)) for i in ids))
        return list(zip([0, *ends], ends, ids))

    links, groups, sizes = {}, {}, {}
    for doc_id, text in docs:
        links[doc_id], groups[doc_id], sizes[doc_id] = [], [], (0, 0)
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        token_a = lambda i: bytes(letters[c] for c in first.id_to_token(i))
        if not b"".join(map(token_a, a)) == b"".join(map(piece_bytes, b)) == (" " + text).encode():
            continue
        sizes[doc_id], a, b = (len(a), len(b)), spans(a, token_a), spans(b, piece_bytes)
        shared, start_a, start_b = {end for _, end, _ in b}, 0, 0
        for n, (_, end, _) in enumerate(a):
            if end in shared:
                m = next(m for m in range(start_b, len(b)) if b[m][1] == end)
                own_a, own_b = a[start_a : n + 1], b[start_b : m + 1]
                groups[doc_id].append("|".join(",".join(str(i) for _, _, i in own) for own in (own_a, own_b)))
                links[doc_id] += [(x[2], y[2]) for x in own_a for y in own_b if x[0] < y[1] and y[0] < x[1]]
                start_a, start_b = n + 1, m + 1
    count, highest = Counter(pair for own in links.values() for pair in own), {}
    for (_, b), times in count.items():
        highest[b] = max(times, highest.get(b, 0))
    return {doc_id: (*sizes[doc_id], len(groups[doc_id]), len(own), sum(count[p] == highest[p[1]] for p in own), sum(count[p] for p in own), ";".join(groups[doc_id]))
            for doc_id, own in links.items()}


def conversation_nodes(turns, conversations):
    """All nodes of the trie by (smallest conversation, depth), from every conversation's full prefixes."""
    whole = {conv_id: [] for conv_id in conversations}
    for conv_id, _, role, text in sorted(turns, key=lambda row: (row[0], row[1] is not None, row[1] or 0)):
        whole.setdefault(conv_id, []).append((role or "", text or ""))
    through = {}
    for conv_id, own in whole.items():
        for depth in range(len(own) + 1):
            through.setdefault(tuple(own[:depth]), []).append(conv_id)
    below = {node: [other for other in through if other[: len(node)] == node] for node in through}
    children = {node: sum(len(other) == len(node) + 1 for other in own) for node, own in below.items()}
    gain = {node: (len(members) - 1) * len(node[-1][1]) if node else 0 for node, members in through.items()}
    return {(min(members), len(node)): (
        min(through[node[:-1]]) if node else None, len(members), children[node], sum(not children[other] for other in below[node]),
        sum(gain[other] for other in below[node]), sorted(i for i in members if len(whole[i]) == len(node)),
    ) for node, members in through.items()}


def language_scores(tokens, order, backoff=0.4):
    """Mean log score per token of each document, {id: tokens}, against n-gram counts of all the others."""
    def grams(ids):
        return Counter(tuple(ids[i : i + n]) for n in range(1, order + 1) for i in range(len(ids) - n + 1))

    total, size, scores = Counter(), sum(map(len, tokens.values())), {}
    for ids in tokens.values():
        total.update(grams(ids))
    for doc_id, ids in tokens.items():
        own, score = grams(ids), 0.0
        rest = lambda gram: total[gram] - own[gram]
        for end in range(1, len(ids) + 1):
            n = next((n for n in range(min(order, end), 1, -1) if rest(tuple(ids[end - n : end]))), 1)
            gram = tuple(ids[end - n : end])
            part = rest(gram) / rest(gram[:-1]) if n > 1 else max(rest(gram), 0.5) / max(1, size - len(ids))
            score += math.log(part * backoff ** (order - n))
        scores[doc_id] = score / len(ids)
    return scores
