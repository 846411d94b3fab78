"""Licence notices: recognise licences by their sentences.

A text is cut into sentences, each is normalised and looked up in a table of
known licence sentences, and the sequence of their identifiers is matched
against rules. A rule names the identifiers a licence shows, in order; other
sentences may stand between them. A notice that names a licence may go on with
further words.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import text_or_empty

# Names that notices use, by licence identifier.
NAMES = {
    "MIT": ["mit license"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license"],
    "GPL-2.0": ["gnu general public license version 2", "gnu gpl version 2", "gpl v2", "gplv2"],
    "GPL-3.0": ["gnu general public license version 3", "gnu gpl version 3", "gpl v3", "gplv3"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "lgpl v2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "lgpl v3"],
    "AGPL-3.0": ["gnu affero general public license version 3", "agpl v3"],
    "BSD-2-Clause": ["bsd 2 clause license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "new bsd license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license v 2 0"],
    "ISC": ["isc license"],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 universal"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-ND-4.0": ["cc by nd 4 0", "creative commons attribution noderivatives 4 0 international license"],
}
# How notices begin, before the name.
NOTICES = [
    "licensed under", "licensed under the", "released under", "released under the", "distributed under the",
    "this work is licensed under", "this work is licensed under the", "this work is licensed under a",
    "this project is licensed under the", "this software is licensed under the", "this file is licensed under the",
    "available under the", "provided under the", "published under the", "spdx license identifier",
]
# Sentences of full licence texts, normalised.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-link": "http www apache org licenses license 2 0",
    "mpl-form": "this source code form is subject to the terms of the mozilla public license v",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
}
# The GNU licences share one header: a sentence with the licence's name, then one with its version.
GNU = {"GPL": "general", "LGPL": "lesser general", "AGPL": "affero general"}
GNU_VERSIONS = {"GPL": ["2.0", "3.0"], "LGPL": ["2.1", "3.0"], "AGPL": ["3.0"]}
# Licences by the sentences they show, in order. Two blanks stand between sentences that follow each other.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-use", "apache-link"]),
    ("MPL-2.0", ["mpl-form"]),
    *[(f"{k}-{v}-or-later", [f"gnu-{k}  later-{v}"]) for k, versions in GNU_VERSIONS.items() for v in versions],
    *[(f"{k}-{v}", [f"gnu-{k}  version-{v}"]) for k, versions in GNU_VERSIONS.items() for v in versions],
    ("Unlicense", ["unlicense"]),
    *[(name, [f"notice-{name}"]) for name in NAMES],
    ("proprietary", ["reserved(?!  bsd-grant)"]),  # the BSD licences begin with these words
]
# A rule is dropped when another one with more of the same sentences matches too.
IMPLIED = {"BSD-2-Clause": "BSD-3-Clause"}

# Any known sentence holds one of these.
CUE = r"(?i)licen[cs]e|permission|redistribut|warrant|gnu |\bcc0|public domain|rights reserved"
SENTENCE_END = r"[.!?;]+\s|\n|(?<=free software):\s|(?<=Free Software Foundation),\s"
# A line goes on when the next begins in lower case, in capitals or with a word from a
# licence's name, unless a notice begins there.
LINE_GOES_ON = (
    r"\r?\n[\x20\t#*/]*(?=[\p{Ll}(\"]|(?!(?:THIS|LICENSED|RELEASED|DISTRIBUTED|AVAILABLE|PROVIDED|PUBLISHED|PERMISSION|"
    r"REDISTRIBUTIONS?|NEITHER|ALL)\b)\p{Lu}{2,}[\x20,.]|(?:General|Public|Licen[cs]e|Version|Free|Software|Foundation|"
    r"Apache|Lesser|Affero|Mozilla|Creative|Commons|Attribution|International)\b)"
)


def known_sentences() -> dict[str, str]:
    """Normalised sentence to identifier, as the texts are cut."""
    out = {text: key for key, text in SENTENCES.items()}
    link = SENTENCES["apache-link"]
    for start in ("", "you may obtain a copy of the license at "):
        out |= {start + link: "apache-link", start + link.replace("http", "https"): "apache-link"}
    for key, name in GNU.items():
        out[
            f"you can redistribute it and or modify it under the terms of the gnu {name} public license"
            " as published by the free software foundation"
        ] = f"gnu-{key}"
    for version in {v for versions in GNU_VERSIONS.values() for v in versions}:
        number = version.removesuffix(".0").replace(".", " ")
        out[f"either version {number} of the license or at your option any later version"] = f"later-{version}"
        out[f"version {number} of the license"] = f"version-{version}"
    return out


def _any(phrases: Iterable[str]) -> str:
    return "(?:" + "|".join(sorted(phrases, key=len, reverse=True)) + ")"


def known_names() -> dict[str, str]:
    """Normalised name in a notice to identifier."""
    return {form: f"notice-{name}" for name, forms in NAMES.items() for form in forms}


def known_tags() -> dict[str, str]:
    """Normalised SPDX tag to identifier."""
    return {name.lower().replace(".", " ").replace("-", " "): f"notice-{name}" for name in NAMES}


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known licence sentences of a text, in order."""
    joined = F.regexp_replace(text, LINE_GOES_ON, " ")
    normal = F.transform(
        F.filter(F.split(joined, SENTENCE_END), lambda s: s.rlike(CUE)),
        lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")),
    )
    table, names, tags = (
        F.create_map(*[F.lit(x) for x in chain.from_iterable(known.items())])
        for known in (known_sentences(), known_names(), known_tags())
    )
    notice = rf"^{_any(NOTICES)} ({_any(known_names())})(?= |$)"
    # More words after a tag may make it another licence's, except these.
    tag = rf"^spdx license identifier ({_any(known_tags())})(?= (?:only|or|and|with)\b|$)"
    found = F.transform(
        normal,
        lambda s: F.coalesce(
            F.try_element_at(table, s),
            F.try_element_at(names, F.regexp_extract(s, notice, 1)),
            F.try_element_at(tags, F.regexp_extract(s, tag, 1)),
        ),
    )
    return F.when(text.rlike(CUE), F.array_compact(found)).otherwise(F.array().cast("array<string>"))


def matched_rules(ids: Column) -> Column:
    """The licences whose sentences occur among the identifiers in the rule's order."""
    sequence = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    patterns: dict[str, list[str]] = {}
    for name, steps in RULES:
        patterns.setdefault(name, []).append(".*".join(f" {step} " for step in steps))
    found = {name: sequence.rlike("|".join(ways)) for name, ways in patterns.items()}
    hits = [
        F.when(hit & ~found[IMPLIED[name]] if name in IMPLIED else hit, F.lit(name)) for name, hit in found.items()
    ]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: sentences (identifiers in text order) and licences.

    The whole scan is one projection: no row moves between tasks. Null and empty
    texts have neither. Repeated rows each get a row; other columns are ignored.
    """
    ids = docs.select(F.col(id_col), sentence_ids(text_or_empty(text_col)).alias("sentences"))
    return ids.select(
        id_col,
        "sentences",
        F.when(F.size("sentences") > 0, matched_rules(F.col("sentences")))
        .otherwise(F.array().cast("array<string>"))
        .alias("licences"),
    )
