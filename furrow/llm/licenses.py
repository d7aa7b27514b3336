"""Licence notices in texts, found through a positional index of their rarest words.

Every notice has a key phrase that must stand in a text word for word. The index holds, per notice,
the key phrase's words with the highest inverse document frequency over all notices, with their
places. A text's words are looked up there, and each hit fixes where the notice would begin. Only
where all rare words of a notice agree on its beginning is the key phrase verified, and the words
around it are compared at the same relative places.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of digits, letters and all characters beyond ASCII, in lower-cased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of each key phrase that are indexed, or all of a shorter one.
RARE_WORDS = 3


class Notice(NamedTuple):
    label: str
    words: str
    #: The part of ``words`` that must stand in the text exactly.
    key: str


#: Short phrases that mark a licence on their own.
PHRASES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)

#: Wordings of well-known licences and their usual notices.
NOTICES = (
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
    Notice("bsd", "bsd license", "bsd license"),
    Notice("bsd", "bsd 2 clause", "bsd 2 clause"),
    Notice("bsd", "bsd 3 clause", "bsd 3 clause"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc0", "cc0 1 0 universal public domain dedication", "public domain dedication"),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee",
        "distribute this software for any purpose with or without fee",
    ),
    Notice("isc", "isc license", "isc license"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge",
    ),
    Notice("mit", "mit license", "mit license"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "unencumbered software released into the public domain",
    ),
)


def rare_word_index(notices: tuple[Notice, ...]) -> list[dict[str, list[tuple[int, int]]]]:
    """Postings (notice, place in it) of the notices' rarest key words, then of their second rarest and so on.

    Ties go to the earlier word. A key phrase with fewer words has its last one in the further postings too.
    """
    seen = Counter(word for notice in notices for word in set(notice.words.split()))
    index: list[dict[str, list[tuple[int, int]]]] = [{} for _ in range(RARE_WORDS)]
    for number, notice in enumerate(notices):
        words, key = notice.words.split(), notice.key.split()
        start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        places = sorted(range(start, start + len(key)), key=lambda place: -math.log(len(notices) / seen[words[place]]))
        for rank, postings in enumerate(index):
            place = places[min(rank, len(places) - 1)]
            postings.setdefault(words[place], []).append((number, place))
    return index


def _literal_notices(notices: tuple[Notice, ...]) -> Column:
    rows = []
    for notice in notices:
        words, key = notice.words.split(), notice.key.split()
        start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rows.append(F.struct(
            F.lit(notice.label).alias("label"),
            F.array(*map(F.lit, words)).alias("words"),
            F.array(*map(F.lit, key)).alias("key"),
            F.lit(start).alias("key_start"),
        ))
    return F.array(*rows)


def text_words(text: Column) -> Column:
    """Words of a text in lower case; null has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), F.lit(0))


def find_notices(words: Column, notices: tuple[Notice, ...]) -> Column:
    """Array of (label, start, coverage) for every place where a notice's key phrase stands.

    ``start`` is the place of the key phrase's first word, from 0. ``coverage`` is the share of the
    notice's words that stand at their places around it.
    """
    index = rare_word_index(notices)
    known = _literal_notices(notices)
    rare = F.filter(
        F.transform(words, lambda word, i: F.when(word.isin(*set().union(*index)), F.struct(word.alias("word"), i.alias("at")))),
        lambda hit: hit.isNotNull(),
    )

    def implied(hits: Column, postings: dict[str, list[tuple[int, int]]]) -> Column:
        """Notices and their beginnings as single numbers, begin * len(notices) + notice."""
        steps = F.create_map(*(
            part
            for word, places in postings.items()
            for part in (F.lit(word), F.array(*(F.lit(number - place * len(notices)) for number, place in places)))
        ))
        return F.flatten(F.transform(
            F.filter(hits, lambda hit: hit["word"].isin(*postings)),
            lambda hit: F.transform(steps[hit["word"]], lambda step: hit["at"] * len(notices) + step),
        ))

    # One element, so that the hits are looked up once for all postings.
    agreed = F.flatten(F.transform(F.array(rare), lambda hits: reduce(F.array_intersect, (implied(hits, postings) for postings in index))))
    begins = F.transform(agreed, lambda number: F.struct(
        F.get(known, F.pmod(number, F.lit(len(notices)))).alias("notice"),
        F.floor(number / len(notices)).cast("int").alias("begin"),
    ))

    def key_stands(found: Column) -> Column:
        start = found["begin"] + found["notice"]["key_start"]
        key = found["notice"]["key"]
        return (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(key)) == key)

    def coverage(found: Column) -> Column:
        same = F.filter(found["notice"]["words"], lambda word, i: F.when(
            found["begin"] + i >= 0, F.get(words, found["begin"] + i) == word
        ))
        return F.size(same) / F.size(found["notice"]["words"])

    return F.transform(F.filter(begins, key_stands), lambda found: F.struct(
        found["notice"]["label"].alias("label"),
        (found["begin"] + found["notice"]["key_start"]).cast("long").alias("start"),
        coverage(found).alias("coverage"),
    ))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` holds every place of a short licence phrase and ``notices`` every place of a longer
    wording, as arrays of (label, start, coverage). A null or empty text has no words and none of
    either. Repeated rows give repeated rows; other columns are ignored. All work happens inside
    each row, so nothing is shuffled.
    """
    words = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    return words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        find_notices(F.col("words"), PHRASES).alias("phrases"),
        find_notices(F.col("words"), NOTICES).alias("notices"),
    )
