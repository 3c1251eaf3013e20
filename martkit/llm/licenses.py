"""Licence scans by sentences, in DataFrame functions only.

Known licence sentences have identifiers. A text's sentences are put into a plain
form (lower case, words only) and looked up, which leaves a short sequence of
identifiers. Licence rules are sequences too; they are tried in order, the more specific first,
and each takes the identifiers that it matches. So the clause that tells two
licences apart decides, though they share most sentences.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Licences by SPDX identifier, with the names under which notices cite them.
NAMES = {
    "MIT": ["MIT License", "MIT licence"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0"],
    **{f"CC-{kind}-4.0": [f"CC {kind} 4.0", f"Creative Commons {kind} 4.0", f"Creative Commons {title} 4.0 International License"]
       for kind, title in CREATIVE_COMMONS.items()},
}
#: How a notice sentence begins, before "the" and the licence's name.
NOTICES = ["Released under", "Licensed under", "Distributed under", "Available under",
           *[f"This {what} is {how} under" for what, how in
             product(["work", "software", "project", "file", "document"], ["licensed", "released", "distributed"])]]
#: Sentences of licence texts, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.",
    "apache-file": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License.",
}
#: What the file headers of the GNU licences say after "is free software", by name and version.
GNU_TERMS = "you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
GNU_HEADERS = [GNU_TERMS + end for end in (
    " as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    " as published by the Free Software Foundation, either version {version}, or (at your option) any later version.",
    " as published by the Free Software Foundation, version {version} of the License.",
    " as published by the Free Software Foundation, version {version}.",
    " version {version} as published by the Free Software Foundation.",
    ", version {version}, as published by the Free Software Foundation.")]
GNU = {"GPL-2.0": ("General", 2), "GPL-3.0": ("General", 3), "LGPL-2.1": ("Lesser General", 2.1),
       "LGPL-3.0": ("Lesser General", 3), "AGPL-3.0": ("Affero General", 3)}
#: Sentences of file headers and full texts that no other licence has. Headers of the MPL, and some of the EPL, are cut after "v.".
OWN_SENTENCES = {
    "Apache-2.0": ["\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by "
                   "Sections 1 through 9 of this document."],
    "GPL-2.0": ["By contrast, the GNU General Public License is intended to guarantee your freedom to share and "
                "change free software--to make sure the software is free for all its users."],
    "GPL-3.0": ["The GNU General Public License is a free, copyleft license for software and other kinds of works."],
    "LGPL-2.1": ["This license, the Lesser General Public License, applies to some specially designated software packages--"
                 "typically libraries--of the Free Software Foundation and other authors who decide to use it."],
    "LGPL-3.0": ["This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
                 "the GNU General Public License, supplemented by the additional permissions listed below."],
    "AGPL-3.0": ["The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
                 "specifically designed to ensure cooperation with the community in the case of network server software."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v.",
                "\"Secondary License\" means either the GNU General Public License, Version 2.0, the GNU Lesser General"
                " Public License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later "
                "versions of those licenses."],
    "EPL-2.0": [*[text.format(scheme) for scheme in ("http", "https") for text in (
                    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                    "which is available at {}://www.eclipse.org/legal/epl-2.0.",
                    "2.0 which is available at {}://www.eclipse.org/legal/epl-2.0.")],
                "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE (\"AGREEMENT\")."],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions:"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "BSL-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
                "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
                "permit third-parties to whom the Software is furnished to do so, all subject to the following:"],
    "CC0-1.0": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
                "rights to this software to the public domain worldwide.",
                "Certain owners wish to permanently relinquish those rights to a Work for the purpose of contributing"
                " to a commons of creative, cultural and scientific works (\"Commons\") that the public can reliably "
                "and without fear of later claims of infringement build upon, modify, incorporate in other works, "
                "reuse and redistribute as freely as possible in any form whatsoever and for any purposes, including "
                "without limitation commercial purposes."],
    **{f"CC-{kind}-4.0": ["By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
                          f"conditions of this Creative Commons {title} 4.0 International Public License (\"Public License\")."]
       for kind, title in CREATIVE_COMMONS.items()},
}
#: Licence texts as sequences of sentences, the more specific first; notices follow.
TEXT_RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-file"]),
]
#: Every known sentence has one of these, so a text without them is not cut into sentences.
MARKS = ["licen", "permi", "redistribution", "released under", "distributed under", "available under",
         "relinquish", "neighboring", "unencumbered", "eclipse"]
#: Sentences end at a full stop, question or exclamation mark or colon before white space, at a line without words (it may
#: hold a comment sign), or, in texts of one sentence a line, at any line end. Both readings are looked up. "X is free
#: software;" also ends one, as X may be any name.
ENDS = [r"(?<=[.!?:]|software;)\s+|\n", r"(?<=[.!?:]|software;)\s+|\n[^\p{L}\p{N}\n]*\n"]
#: A line that names licences by identifier, and what may follow an identifier there.
SPDX_LINE, SPDX_SUFFIX = r"(?i)SPDX-License-Identifier:([^\r\n]*)", r"(-only|-or-later|\+)?-*$"
#: The BSD clause on names has those of the owner, which may be any.
OWNER, ANY_OWNER = r"^neither the name of .* nor the names of", "neither the name of the copyright holder nor the names of"


def plain(sentence: str) -> str:
    """Lower case, words and numbers only, without a list mark at the start."""
    return re.sub(r"^(\d+|[a-z]) (?=[a-z]{2})", "", " ".join(re.findall(r"[a-z0-9]+", sentence.lower())))


def known_sentences() -> dict[str, str]:
    """Identifier by plain sentence: those of licence texts, and all notices."""
    notices = {plain(f"{start} {the} {name}"): f"notice-{licence}" for licence, names in NAMES.items()
               for start, the, name in product(NOTICES, ("", "the", "a"), names) if the != "a" or name.startswith("Creative Commons")}
    headers = {plain(form.format(name=name, version=version)): f"own-{licence}"
               for licence, (name, version) in GNU.items() for form in GNU_HEADERS}
    own = {plain(text): f"own-{licence}" for licence, texts in OWN_SENTENCES.items() for text in texts}
    return notices | headers | own | {plain(text): key for key, text in SENTENCES.items()}


def _plain(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.regexp_replace(F.regexp_replace(words, r"^(\d+|[a-z]) (?=[a-z]{2})", ""), OWNER, ANY_OWNER)


def find_licenses(docs: DataFrame, name: str = "licenses") -> DataFrame:
    """Add a struct column ``name``: ``found``, the SPDX identifiers in ``text``, sorted, and ``sentences``, how many it knows.

    Lines "SPDX-License-Identifier: ..." count as sentences if they name a known licence; all known ones in them are found.

    A missing or empty text has none. Nothing is shuffled.
    """
    known, rules = known_sentences(), TEXT_RULES + [
        *((x, [f"own-{x}"]) for x in OWN_SENTENCES), *((x, [f"notice-{x}"]) for x in NAMES)]
    identifiers = F.create_map(*[F.lit(x) for item in known.items() for x in item])

    def sequence(ends: str) -> Column:
        sentences = F.filter(F.transform(F.split("text", ends), _plain), lambda s: s.isin(*known))
        return F.transform(sentences, lambda s: F.element_at(identifiers, s))

    sequences = F.array(*map(sequence, ENDS))
    tried = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit(f" {'  '.join(ids)} ").alias("ids")) for licence, ids in rules])
    # Each identifier stands between two spaces, so a rule never matches part of one.
    matched = F.transform(sequences, lambda ids: F.aggregate(
        tried, F.struct(F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("found")),
        lambda done, rule: F.when(F.contains(done["left"], rule["ids"]), F.struct(
            F.replace(done["left"], rule["ids"], F.lit("|")).alias("left"),
            F.concat(done["found"], F.array(rule["licence"])).alias("found"))).otherwise(done),
        lambda done: done["found"]))
    named = F.create_map(*[F.lit(x) for licence in NAMES for x in (licence.lower(), licence)])
    lines = F.filter(F.transform(
        F.regexp_extract_all("text", F.lit(SPDX_LINE), F.lit(1)),
        lambda line: F.filter(F.transform(F.split(F.lower(line), "[^a-z0-9.+-]+"), lambda x: F.element_at(named, F.regexp_replace(x, SPDX_SUFFIX, ""))),
                              lambda x: x.isNotNull())), lambda known_ones: F.size(known_ones) > 0)
    lower = F.lower("text")
    marked = docs.withColumn("__marked", F.coalesce(F.greatest(*[lower.contains(m) for m in MARKS]), F.lit(False)))
    none = F.struct(F.array().cast("array<string>").alias("found"), F.lit(0).alias("sentences"))
    return marked.withColumn(name, F.when(F.col("__marked"), F.struct(
        F.array_sort(F.array_distinct(F.concat(F.flatten(matched), F.flatten(lines)))).alias("found"),
        (F.array_max(F.transform(sequences, F.size)) + F.size(lines)).alias("sentences"))).otherwise(none)).drop("__marked")
