"""Recognise licences by their sentences, in the order in which licences have them.

Each normalised sentence of a text that belongs to a licence is replaced by its
identifier. The identifiers, in order, are compared with rules; a rule is found
where its identifiers follow each other with no other known sentence between.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table

#: Identifiers and sentences that notices and licence texts consist of.
SENTENCES = {
    "rights": "All rights reserved.",
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "mit-short": "Released under the MIT License.",
    "mit-under": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 'associated documentation files (the "Software"), to deal in the Software without restriction, '
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                 "or (at your option) any later version.",
    "lgpl2-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                  "License, or (at your option) any later version.",
    "lgpl3-free": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                  "License, or (at your option) any later version.",
    "agpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version.",
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "by-nc-short": "Licensed under CC BY-NC 4.0.",
    "by-short": "Licensed under CC BY 4.0.",
    "by-sa-short": "Licensed under CC BY-SA 4.0.",
}
#: Licence and the identifiers it has in this order.
RULES = [
    ("Apache-2.0", ["apache-short"]), ("Apache-2.0", ["apache-grant", "apache-use", "apache-copy"]),
    ("MIT", ["mit-short"]), ("MIT", ["mit-under"]), ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-3.0-only", ["gpl3-short"]), ("GPL-3.0-or-later", ["gpl-free"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("GPL-2.0-or-later", ["gpl2-free"]), ("LGPL-2.1-or-later", ["lgpl2-free"]), ("LGPL-3.0-or-later", ["lgpl3-free"]),
    ("AGPL-3.0-or-later", ["agpl-free"]), ("MPL-2.0", ["mpl-form"]), ("ISC", ["isc-grant"]), ("Unlicense", ["unlicense"]),
    ("CC-BY-NC-4.0", ["by-nc-short"]), ("CC-BY-4.0", ["by-short"]), ("CC-BY-SA-4.0", ["by-sa-short"]),
    ("proprietary", ["rights"]),
]
#: What a text without any licence is under; beside a licence it says nothing.
RESERVED = "proprietary"
# Every licence may also be stated by its short identifier, as may these.
for _licence in sorted({x for x, _ in RULES} - {RESERVED} | {"AGPL-3.0-only", "GPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only"}):
    SENTENCES[f"spdx {_licence}"] = f"SPDX-License-Identifier: {_licence}"
    RULES.append((_licence, [f"spdx {_licence}"]))
#: Free places in sentences, such as those for names, and the form that ``SENTENCES`` has.
VARIANTS = [
    ("neither the names? of (?:[a-z0-9]+ ){1,30}?nor the names of (?:(?:its|their|other|the|any) )*contributors",
     "neither the name of the copyright holder nor the names of its contributors"),
]
#: What turns a text into lines that start and end where sentences may: patterns and what replaces them, in turn.
CUTS = [
    (r"\r\n?", "\n"),
    # Comment marks and indentation.
    (r"(?m)^[ \t]*(?:(?:/\*+|\*+/?|//+|#+|;+|--+|%+|>+|<!--+|dnl\b)[ \t]*)?|[ \t]*\*+/[ \t]*$|[ \t]+$", ""),
    # Lines are joined where a sentence runs on.
    (r"""(?<=[a-zA-Z,)"])\n(?=[a-z("])(?!https?:)""", " "),
    (r"(?<=[.:;])\s+|\s+(?=https?://)", "\n"),
]


def plain(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def scan_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """``doc_id`` with ``sentences``, the identifiers found in order, and ``licences``, sorted, for every document.

    A rule whose identifiers all lie in a longer one that is found doesn't
    count, nor do reserved rights beside a licence. Line breaks, indentation and comment marks within a licence sentence
    don't matter. Null and empty texts have none; repeated rows are scanned each.
    """
    # Most texts have none of the sentences' longest words, and aren't cut at all.
    marks = sorted({min(plain(s).split(), key=lambda word: (-len(word), word)) for s in sentences.values()})
    lower = F.lower(F.col("text"))
    known_text = F.when(reduce(Column.__or__, [F.contains(lower, F.lit(m)) for m in marks]), F.col("text"))
    text = F.coalesce(known_text, F.lit(""))
    for pattern, by in CUTS:
        text = F.regexp_replace(text, pattern, by)
    text = F.regexp_replace(F.regexp_replace(F.lower(text), r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "\n")
    for pattern, by in VARIANTS:
        text = F.regexp_replace(text, pattern.replace(" ", r"[ \n]"), by)
    # A sentence starts and ends at a cut, perhaps behind its number in a list; cuts within it don't matter.
    by_length = sorted(map(plain, sentences.values()), key=len, reverse=True)
    pattern = r"(?<![^\n])(?:[0-9] )?(" + "|".join(s.replace(" ", r"[ \n]") for s in by_length) + r")(?= ?(?:\n|\z))"
    known = F.create_map(*[F.lit(x) for name, s in sentences.items() for x in (plain(s), name)])
    names = F.transform(F.regexp_extract_all(F.ltrim(text), F.lit(pattern), F.lit(1)),
                        lambda x: F.try_element_at(known, F.translate(x, "\n", " ")))
    line = F.concat(F.lit("|"), F.array_join("sentences", "|"), F.lit("|"))

    def found(rule: Sequence[str]) -> Column:
        return F.contains(line, F.lit("|" + "|".join(rule) + "|"))
    licences = []
    for licence, rule in rules:
        longer = [found(r) for _, r in rules if len(r) > len(rule) and set(rule) <= set(r)]
        alone = found(rule)
        for x in longer:
            alone &= ~x
        licences.append(F.when(alone, F.lit(licence)))
    none = F.array().cast("array<string>")
    every = F.when(F.size("sentences") > 0, F.sort_array(F.array_distinct(F.array_compact(F.array(*licences))))).otherwise(none)
    return (docs.select("doc_id", F.array_compact(names).alias("sentences")).select("doc_id", "sentences", every.alias("every"))
            .select("doc_id", "sentences", F.when(F.size("every") > 1, F.array_remove("every", RESERVED)).otherwise(F.col("every")).alias("licences")))


def licence_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
