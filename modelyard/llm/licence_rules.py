"""Finds licences by recognising their sentences and the order in which they come.

Each text is cut into sentences, which are normalised and numbered. Known licence sentences are
found where they start and end with a sentence of the text, or with a line that may be one, such
as a heading. The identifiers found, in order, are
matched against rules; a rule is a sequence of identifiers that stands for a licence. All of it is
one DataFrame projection.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and notices: identifier, then the sentence.
SENTENCES = """
mit-name: Released under the MIT License
mit-name: Licensed under the MIT License
mit-name: The MIT License
mit-name: MIT License
mit-grant: Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
mit-notice: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software
apache-name: Licensed under the Apache License, Version 2.0
apache-name: Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License
apache-copy: You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
apache-title: Apache License Version 2.0, January 2004
apache-title: Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
apache-terms: TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
gpl2-name: Licensed under the GNU General Public License, version 2
gpl2-only-grant: This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation
gpl2-grant: This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version
lgpl21-grant: This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version
lgpl3-grant: This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version
agpl3-grant: This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version
mpl2-form: This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0
isc-grant: Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies
0bsd-grant: Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
unlicense-release: This is free and unencumbered software released into the public domain
gpl3-name: This work is licensed under the GNU General Public License, version 3
gpl3-name: Licensed under the GNU General Public License, version 3
gpl-grant: This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version
gpl-warranty: This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE
cc-by-name: Licensed under CC BY 4.0
cc-by-name: This work is licensed under a Creative Commons Attribution 4.0 International License
cc-by-sa-name: Licensed under CC BY-SA 4.0
cc-by-nc-name: Licensed under CC BY-NC 4.0
bsd-grant: Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
bsd-source: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer
bsd-binary: Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution
bsd-endorse: Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission
"""

#: Licences and the sentences that state them, in order.
RULES = """
MIT: mit-name
MIT: mit-grant mit-notice
MIT: mit-name mit-grant mit-notice
Apache-2.0: apache-name
Apache-2.0: apache-name apache-copy
Apache-2.0: apache-title
Apache-2.0: apache-title apache-terms
GPL-2.0-only: gpl2-name
GPL-2.0-only: gpl2-only-grant
GPL-2.0-or-later: gpl2-grant
GPL-2.0-or-later: gpl2-grant gpl-warranty
LGPL-2.1-or-later: lgpl21-grant
LGPL-3.0-or-later: lgpl3-grant
AGPL-3.0-or-later: agpl3-grant
MPL-2.0: mpl2-form
ISC: isc-grant
0BSD: 0bsd-grant
Unlicense: unlicense-release
GPL-3.0-only: gpl3-name
GPL-3.0-or-later: gpl-grant
GPL-3.0-or-later: gpl-grant gpl-warranty
CC-BY-4.0: cc-by-name
CC-BY-SA-4.0: cc-by-sa-name
CC-BY-NC-4.0: cc-by-nc-name
BSD-2-Clause: bsd-grant bsd-source bsd-binary
BSD-3-Clause: bsd-grant bsd-source bsd-binary bsd-endorse
"""

# Punctuation, or a line without letters and digits.
_SENTENCE_END = r"[.!?:]+(?=\s|$)\s*|\n[^\p{L}\p{N}\n]*+(?=\n|$)"
# A line that starts with a capitalised word can be a new sentence or go on with the last one.
_LINE_START = r"\n(?=[^\p{L}\p{N}\n]*+\p{Lu}\p{Ll})"


def read_rows(text: str) -> list[tuple[str, str]]:
    """``(name, value)`` of lines ``name: value``."""
    return [tuple(line.split(": ", 1)) for line in text.strip().splitlines()]


def normalised(sentence: Column) -> Column:
    """Lower case, with one space for each run of anything but letters and digits."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentences(text: str) -> Column:
    """The sentences of column ``text``, in order; none if it is null."""
    return F.coalesce(F.split(text, _SENTENCE_END), F.array().cast("array<string>"))


def _numbered(text: str) -> Column:
    """Column ``text`` as one string of its normalised words.

    ``|`` stands before each sentence; ``/`` and the sentence's number before each line that may
    start one.
    """
    def marked(sentence: Column, number: Column) -> Column:
        start = F.concat(F.lit("/"), number.cast("string"), F.lit(" "))
        lines = F.transform(F.split(sentence, _LINE_START), lambda line: F.concat(start, normalised(line)))
        return F.concat(F.lit("|"), F.array_join(lines, ""))

    return F.array_join(F.transform(sentences(text), marked), "")


def _pattern(numbered: list[str]) -> str:
    """Finds known sentences, the longest first, in a numbered text.

    Between any two words the text may start a line. Where a known sentence has an end inside,
    such as a colon, the text may have one too.
    """
    known = [re.sub(r"(\|?)/\d+ ", lambda m: m[1] or " ", text) for text in numbered]
    known = sorted({text.strip("| ") for text in known}, key=lambda k: (-len(k), k))
    gaps = {" ": r"(?:/\d+)? ", "|": r"(?:\|?/\d+)? "}
    known = [re.sub(r"[ |]+", lambda m: gaps["|" if "|" in m[0] else " "], text) for text in known]
    return rf"/\d+ (?:{'|'.join(known)})(?=[|/]|$)"


def _matches(found: Column, rules: list[tuple[str, str]]) -> Column:
    """Licences of the rules that fit, without those whose sentences a longer fitting rule covers."""
    line = F.concat(F.lit(" "), F.array_join(found, " "), F.lit(" "))
    left, licences = line, []
    for licence, ids in sorted(rules, key=lambda r: (-len(r[1].split()), r)):
        sequence = F.lit(f" {ids} ")
        licences.append(F.when(F.contains(left, sequence), F.lit(licence)))
        left = F.replace(left, sequence, F.lit(" | "))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*licences))))


def scan_licences(
    docs: DataFrame, known: list[tuple[str, str]] | None = None, rules: list[tuple[str, str]] | None = None
) -> DataFrame:
    """``doc_id, licences, found`` for each row of ``docs``.

    ``found`` has ``place`` (the sentence's number, from 0) and ``sentence`` (its identifier) for
    each licence sentence; unknown sentences between them don't matter. ``licences`` is
    empty if no rule fits, also for null and empty texts. Repeated rows give repeated rows, and an
    empty table an empty result. ``known`` has identifiers and sentences, ``rules`` licences and
    identifiers; they default to the lists above.
    """
    known = read_rows(SENTENCES) if known is None else known
    rules = read_rows(RULES) if rules is None else rules
    spark = docs.sparkSession
    table = spark.createDataFrame(known, "id string, sentence string").select(
        "id", normalised(F.col("sentence")).alias("sentence"), _numbered("sentence").alias("numbered")
    )
    listed = [row for row in table.collect() if row.sentence]
    by_sentence = {row.sentence: row.id for row in listed}
    lookup = F.create_map(*[F.lit(x) for pair in sorted(by_sentence.items()) for x in pair])
    hits = F.regexp_extract_all(_numbered("text"), F.lit(_pattern([row.numbered for row in listed])), F.lit(0))
    # A filter on the result isn't moved below an explode, so each text is searched once.
    searched = docs.select("doc_id", F.explode(F.array(hits)).alias("hits"))
    found = F.transform(
        "hits",
        lambda hit: F.struct(
            F.regexp_extract(hit, r"\d+", 0).cast("int").alias("place"),
            F.element_at(lookup, F.trim(F.regexp_replace(hit, r"\|?/\d+ ", " "))).alias("sentence"),
        ),
    )
    return searched.select("doc_id", found.alias("found")).select(
        "doc_id", _matches(F.col("found.sentence"), rules).alias("licences"), "found"
    )
