"""Licence scan by sentences.

Each sentence of a text is normalised and looked up among sentences known from
licence notices. The identifiers found in a row are then held against ordered
rules, longest rule first, so that a notice of several sentences is reported
once, as the licence it spells out. Sentences may run over several lines, with
comment marks in front, and the conditions that a notice lists are passed over.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.llm.common import map_columns, whole_text
from cartscope.sources.tables import read_table

# Known sentences, normalised: lower case, everything but letters and digits as one space.
SENTENCES = {
    "released under the mit license": "mit-note",
    "licensed under the mit license": "mit-note",
    "this project is licensed under the mit license": "mit-note",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "licensed under the apache license version 2 0": "apache-note",
    "licensed under the apache license version 2 0 the license": "apache-note",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at": "apache-copy",
    "this work is licensed under the gnu general public license version 3": "gpl3-note",
    "licensed under the gnu general public license version 3": "gpl3-note",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl2-later",
    "licensed under cc by nc 4 0": "cc-by-nc-note",
    "licensed under cc by 4 0": "cc-by-note",
    "licensed under cc by sa 4 0": "cc-by-sa-note",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-note",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-note",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "all rights reserved": "reserved",
}
# Sentences that stand between the parts of a notice and don't tell licences apart.
CONDITIONS = {
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
}
# What a run of identifiers stands for; of two rules that match at a place, the longer one holds.
RULES = {
    ("mit-grant", "mit-notice"): "MIT",
    ("mit-note",): "MIT",
    ("mit-grant",): "MIT",
    ("apache-note", "apache-compliance", "apache-copy"): "Apache-2.0",
    ("apache-note", "apache-compliance"): "Apache-2.0",
    ("apache-note",): "Apache-2.0",
    ("gpl3-note",): "GPL-3.0-only",
    ("gpl3-later",): "GPL-3.0-or-later",
    ("gpl2-later",): "GPL-2.0-or-later",
    ("cc-by-nc-note",): "CC-BY-NC-4.0",
    ("cc-by-note",): "CC-BY-4.0",
    ("cc-by-sa-note",): "CC-BY-SA-4.0",
    ("reserved", "bsd-grant", "bsd-names"): "BSD-3-Clause",
    ("bsd-grant", "bsd-names"): "BSD-3-Clause",
    ("reserved", "bsd-grant"): "BSD-2-Clause",
    ("bsd-grant",): "BSD-2-Clause",
    ("reserved",): "all-rights-reserved",
}
LONGEST_RULE = max(map(len, RULES))
# Every known sentence has one of these, so texts without them need no splitting.
MARKS = ("licen", "reserved", "permission", "permitted", "copy of")
# Pieces end at punctuation and at line ends. A sentence is one piece or several, but ends at a full stop or an empty line.
PIECE = re.compile(r"(?:[^.!?:;\n]|[.!?:;](?![\s]|$))+", re.MULTILINE)
FULL_STOP = re.compile(r"[.!?]|\n\s*\n")
LIST_MARK = re.compile(r"\W*(?:[0-9]{1,2}|[a-z])\)\s", re.IGNORECASE)
NOT_WORD = re.compile(r"[^a-z0-9]+")
# All beginnings of known sentences, by whole words.
BEGINNINGS = {" ".join(words[:n]) for words in map(str.split, [*SENTENCES, *CONDITIONS]) for n in range(1, len(words) + 1)}


def sentence_ids(text: str) -> list[tuple[int, int, str | None]]:
    """Start, end and identifier (None: unknown) of each sentence with a word in it, without known conditions and list numbers."""
    pieces = []
    for m in PIECE.finditer(text):
        mark = LIST_MARK.match(m[0])
        pieces.append((m.end() - len(m[0].lstrip()), m.end(), NOT_WORD.sub(" ", m[0][mark.end() if mark else 0 :].lower()).strip()))
    found, i = [], 0
    while i < len(pieces):
        start, end, words = pieces[i]
        last, known, j = i, words if words in SENTENCES or words in CONDITIONS else None, i
        while words in BEGINNINGS and j + 1 < len(pieces) and pieces[j + 1][2] and not FULL_STOP.search(text, pieces[j][1], pieces[j + 1][0]):
            j += 1
            words += " " + pieces[j][2]
            if words in SENTENCES or words in CONDITIONS:
                last, known = j, words
        if known in SENTENCES:
            found.append((start, pieces[last][1], SENTENCES[known]))
        elif known is None and pieces[i][2] and not (pieces[i][2].isdigit() and len(pieces[i][2]) < 3):
            found.append((start, end, None))
        i = last + 1
    return found


def licences_in(text: str) -> list[tuple[str, int, int]]:
    """Licences named in ``text`` with their places, in order."""
    lower = text.lower()
    if not any(mark in lower for mark in MARKS):
        return []
    sentences, found, i = sentence_ids(text), [], 0
    while i < len(sentences):
        for length in range(min(LONGEST_RULE, len(sentences) - i), 0, -1):
            run = sentences[i : i + length]
            if licence := RULES.get(tuple(s[2] for s in run)):
                found.append((licence, run[0][0], run[-1][1]))
                break
        else:
            length = 1
        i += length
    return found


def _scan_all():
    def work(ids, texts):
        found = [licences_in(text) for text in texts]
        names = [list(dict.fromkeys(name for name, _, _ in f)) for f in found]
        return [ids, [len(n) for n in names], [",".join(n) for n in names], [",".join(f"{n}:{a}:{b}" for n, a, b in f) for f in found]]

    return work


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences per document: ``n_licences``, ``licences`` and ``spans`` (``licence:start:end``, in code points).

    A missing text names none. Repeated rows give repeated results, an empty
    table an empty one.
    """
    picked = docs.select(F.col(id_column).cast("long"), whole_text(text_column))
    return map_columns(picked, _scan_all, "doc_id long, n_licences int, licences string, spans string")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in all ``documents``."""
    return find_licences(read_table(spark, data_dir, "documents"))
