"""Find software and content licence notices by a positional index of rare words.

Each ``Notice`` has a text and a key phrase that must stand in a document word for
word. A first pass counts in how many documents each notice word occurs. The two words
of a key phrase with the highest inverse document frequency are its postings, kept in
one index from word to notice and position. A document's rare words are looked up
there; their positions, less the word's place in the phrase, are intersected, which
leaves the few starts where the rare words stand in the right relation. Only there is
the whole phrase verified and the rest of the notice compared. Every occurrence of a
rare word is looked up, so no place is missed, and each document is judged within its
own row, without a shuffle.

Defined results: a null or empty text has no words and no places; repeated rows
each get their own result; an empty table gives an empty result; columns other
than the text pass through unread, but ``places`` and ``n_words`` are replaced.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwave.llm.words import words_of


class Notice(NamedTuple):
    label: str
    phrase: str
    text: str


# Labels whose phrase names a licence family.
FAMILIES = (
    Notice("mit", "mit license", "released under the mit license"),
    Notice("apache", "apache license", "licensed under the apache license"),
    Notice("gpl", "general public license", "licensed under the gnu general public license"),
)
# Labels for one version of a licence, or for notices that do not name their licence.
NOTICES = (
    Notice("apache-2.0", "apache license version 2 0", """
        licensed under the apache license version 2 0 the license you may not use this file except in
        compliance with the license you may obtain a copy of the license at http www apache org licenses
        license 2 0 unless required by applicable law or agreed to in writing software distributed under
        the license is distributed on an as is basis without warranties or conditions of any kind either
        express or implied see the license for the specific language governing permissions and limitations
        under the license"""),
    Notice("gpl-2.0", "general public license version 2",
           "licensed under the gnu general public license version 2"),
    Notice("gpl-3.0", "general public license version 3",
           "licensed under the gnu general public license version 3"),
    Notice("gpl-notice", "free software you can redistribute it and or modify it", """
        this program is free software you can redistribute it and or modify it under the terms of the gnu
        general public license as published by the free software foundation either version 3 of the license
        or at your option any later version this program is distributed in the hope that it will be useful
        but without any warranty without even the implied warranty of merchantability or fitness for a
        particular purpose see the gnu general public license for more details"""),
    Notice("lgpl", "lesser general public license", "under the gnu lesser general public license"),
    Notice("mpl", "mozilla public license", """
        this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl
        was not distributed with this file you can obtain one at http mozilla org mpl 2 0"""),
    Notice("bsd", "redistribution and use in source and binary forms", """
        redistribution and use in source and binary forms with or without modification are permitted provided
        that the following conditions are met 1 redistributions of source code must retain the above copyright
        notice this list of conditions and the following disclaimer 2 redistributions in binary form must
        reproduce the above copyright notice this list of conditions and the following disclaimer in the
        documentation and or other materials provided with the distribution"""),
    Notice("mit-text", "permission is hereby granted free of charge", """
        permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including
        without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies
        of the software and to permit persons to whom the software is furnished to do so subject to the
        following conditions the above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the software the software is provided as is without warranty of any
        kind express or implied including but not limited to the warranties of merchantability fitness for a
        particular purpose and noninfringement"""),
    Notice("isc", "permission to use copy modify and or distribute this software", """
        permission to use copy modify and or distribute this software for any purpose with or without fee is
        hereby granted provided that the above copyright notice and this permission notice appear in all copies"""),
    Notice("cc", "creative commons attribution",
           "licensed under a creative commons attribution license"),
)
RARE_WORDS = 2
# A place is one number: the notice's number in the bits above these, its first word below.
PLACE_BITS = 32


def document_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Number of documents with each word of ``vocabulary``, over all rows of ``words``."""
    listed = F.array(*[F.lit(w) for w in vocabulary])
    # Outer, so that no filter on the array's size intersects the words a second time.
    found = words.select(F.explode_outer(F.array_intersect("words", listed)).alias("word"))
    counts = dict.fromkeys(vocabulary, 0)
    counts.update({r.word: r["count"] for r in found.groupBy("word").count().collect() if r.word})
    return counts


def _rarest(phrase: list[str], frequency: dict[str, int]) -> list[tuple[str, int]]:
    distinct = sorted(set(phrase), key=lambda w: (frequency[w], phrase.index(w)))
    return [(w, phrase.index(w)) for w in distinct[:RARE_WORDS]]


def _postings(notices: tuple[Notice, ...], frequency: dict[str, int], rank: int) -> Column:
    """Where the phrases' rare words number ``rank`` stand, by word: one constant for all notices."""
    found: dict[str, list] = {}
    for number, notice in enumerate(notices):
        rarest = _rarest(notice.phrase.split(), frequency)
        word, offset = rarest[min(rank, len(rarest) - 1)]
        found.setdefault(word, []).append({"notice": number, "offset": offset})
    return F.from_json(F.lit(json.dumps(found)), "map<string, array<struct<notice: long, offset: int>>>")


def _candidates(postings: Column) -> Column:
    """Places at which a phrase must start for a rare word of the document to stand in it."""
    def starts(rare: Column) -> Column:
        return F.transform(F.try_element_at(postings, rare["word"]), lambda p: F.when(
            rare["at"] >= p["offset"], F.shiftleft(p["notice"], PLACE_BITS) + rare["at"] - p["offset"]))

    return F.array_compact(F.flatten(F.array_compact(F.transform("rare", starts))))


def _places(notices: tuple[Notice, ...], frequency: dict[str, int]) -> Column:
    """Verified places of all notices: label, first word, share of the notice's text found."""
    listed = []
    for notice in notices:
        phrase, text = notice.phrase.split(), notice.text.split()
        lead = next(i for i in range(len(text)) if text[i:i + len(phrase)] == phrase)
        listed.append({"label": notice.label, "phrase": phrase, "text": text, "lead": lead})
    known = F.from_json(F.lit(json.dumps(listed)), "array<struct<label: string, phrase: array<string>, "
                                                   "text: array<string>, lead: int>>")

    def notice_at(place: Column) -> Column:
        return F.get(known, F.shiftright(place, PLACE_BITS).cast("int"))

    def start_of(place: Column) -> Column:
        return place.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")

    def is_whole(place: Column) -> Column:
        phrase = notice_at(place)["phrase"]
        return F.slice("words", start_of(place) + 1, F.size(phrase)) == phrase

    def described(place: Column) -> Column:
        notice, start = notice_at(place), start_of(place)
        same = F.transform(notice["text"], lambda w, i: F.get("words", start - notice["lead"] + i) == w)
        return F.struct(notice["label"].alias("label"), start.cast("long").alias("start"),
                        (F.size(F.filter(same, lambda x: x)) / F.size(notice["text"])).alias("score"))

    met = F.array_intersect(*[_candidates(_postings(notices, frequency, rank)) for rank in range(RARE_WORDS)])
    return F.transform(F.filter(F.array_sort(met), is_whole), described)


def license_places(documents: DataFrame, text_col: str = "text",
                   notices: tuple[Notice, ...] = FAMILIES + NOTICES) -> DataFrame:
    """Add ``n_words`` and ``places``: ``array<struct<label, start, score>>``, by notice and start."""
    # All columns travel in one, so that their names never meet those used here.
    kept = F.struct(*[c for c in documents.columns if c not in ("n_words", "places")]).alias("row")
    # Letters beyond A-Z are lowered too: no notice holds one, and ``lower`` is far faster.
    words = documents.select(kept, words_of(F.lower(text_col), lowered=True).alias("words"))
    vocabulary = sorted({w for n in notices for w in n.phrase.split()})
    frequency = document_frequencies(words, vocabulary)
    rare = sorted({w for n in notices for w, _ in _rarest(n.phrase.split(), frequency)})
    held = F.array_compact(F.transform("words", lambda w, i: F.when(
        w.isin(rare), F.struct(w.alias("word"), i.alias("at")))))
    found = words.withColumn("rare", held).select(
        "row", _places(notices, frequency).alias("places"), F.size("words").cast("long").alias("n_words"))
    return found.select("row.*", "places", "n_words")
