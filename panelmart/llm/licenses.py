"""Licence recognition by sentences.

Normalised sentences of a text are mapped to identifiers of known licence sentences. A licence is recognised where the
identifiers of one of its rules follow each other, whatever unknown sentences lie between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.expressions import let
from panelmart.sources.tables import read_table

#: Known licence sentences by identifier, lower-cased, with every run of other characters than letters and digits as one blank.
SENTENCES = {
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-basis": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-title": "mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advert": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v",
    "mpl2-copy": "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
    "rights-reserved": "all rights reserved",
    "apache-title": "apache license version 2 0 january 2004 http www apache org licenses",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl21-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "mpl2-title": "mozilla public license version 2 0",
    "mpl2-contributor": "contributor means each individual or legal entity that creates contributes to the creation of or owns covered software",
    "epl1-title": "eclipse public license v 1 0",
    "epl2-title": "eclipse public license v 2 0",
    "epl-terms": "the accompanying program is provided under the terms of this eclipse public license agreement",
    "cc0-title": "cc0 1 0 universal",
    "cc0-advice": "creative commons corporation is not a law firm and does not provide legal services",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "zlib-notice": "this notice may not be removed or altered from any source distribution",
    "mpl11-notice": "the contents of this file are subject to the mozilla public license version 1 1 the license",
    "mpl11-title": "mozilla public license version 1 1",
    "mpl11-contributor": "contributor means each entity that creates or contributes to the creation of modifications",
    "gpl1-title": "gnu general public license version 1 february 1989",
    "lgpl2-title": "gnu library general public license version 2 june 1991",
    "gfdl12-title": "gnu free documentation license version 1 2 november 2002",
    "gfdl13-title": "gnu free documentation license version 1 3 3 november 2008",
    "artistic-intent": "the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control over the development of the package while giving the users of the package the right to use and distribute the package in a more or less customary fashion plus the right to make reasonable modifications",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Sentences that name a holder or vary in a few words, as patterns over the normalised sentence.
WORDINGS = {
    "bsd-names": "^(?:neither |nor )?the names? .*may (?:not )?be used to endorse or promote products derived from this software without .*permission",
    "bsd-advert": "^all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    "isc-grant": "^permission to use copy modify and (?:or )?distribute this software (?:and its documentation )?for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies$",
}

#: Licence, kind, and the sentences that must follow each other.
RULES = (
    ("Apache-2.0", "permissive", ("apache-comply", "apache-basis")),
    ("MIT", "permissive", ("mit-grant", "mit-notice")),
    ("ISC", "permissive", ("isc-grant",)),
    ("BSD-4-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-names")),
    ("BSD-3-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MPL-2.0", "copyleft", ("mpl-notice", "mpl2-copy")),
    ("MPL-1.1", "copyleft", ("mpl11-notice",)),
    ("MPL-1.1", "copyleft", ("mpl11-title", "mpl11-contributor")),
    ("Zlib", "permissive", ("zlib-grant", "zlib-notice")),
    ("Artistic-1.0", "permissive", ("artistic-intent",)),
    ("all-rights-reserved", "restricted", ("rights-reserved",)),
    ("Apache-2.0", "permissive", ("apache-title",)),
    ("GPL-1.0", "copyleft", ("gpl1-title",)),
    ("GPL-2.0", "copyleft", ("gpl2-title",)),
    ("GPL-3.0", "copyleft", ("gpl3-title",)),
    ("LGPL-2.0", "copyleft", ("lgpl2-title",)),
    ("LGPL-2.1", "copyleft", ("lgpl21-title",)),
    ("LGPL-3.0", "copyleft", ("lgpl3-title",)),
    ("AGPL-3.0", "copyleft", ("agpl3-title",)),
    ("GFDL-1.2", "copyleft", ("gfdl12-title",)),
    ("GFDL-1.3", "copyleft", ("gfdl13-title",)),
    ("MPL-2.0", "copyleft", ("mpl2-title", "mpl2-contributor")),
    ("EPL-1.0", "copyleft", ("epl1-title", "epl-terms")),
    ("EPL-2.0", "copyleft", ("epl2-title", "epl-terms")),
    ("CC0-1.0", "permissive", ("cc0-title", "cc0-advice")),
    ("Unlicense", "permissive", ("unlicense",)),
)

#: Licences whose notice has the words of the GNU General Public License's: name, start of the identifiers, title and version.
GNU_NOTICES = (
    ("GPL-2.0", "gpl", "general public license", "2"),
    ("GPL-3.0", "gpl", "general public license", "3"),
    ("LGPL-2.1", "lgpl", "lesser general public license", "2 1"),
    ("LGPL-3.0", "lgpl", "lesser general public license", "3"),
    ("AGPL-3.0", "agpl", "affero general public license", "3"),
)
for _name, _start, _title, _version in GNU_NOTICES:
    # a sentence ends before the version where a semicolon stands there, and after 'at your option)'
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_title} as published by the free software foundation"
    _either = f"either version {_version} of the license or at your option"
    SENTENCES |= {f"{_start}-terms": _terms, f"version-{_version}": _either, f"{_start}-terms-{_version}": f"{_terms} {_either}"}
    RULES += ((_name, "copyleft", (f"{_start}-terms", f"version-{_version}")), (_name, "copyleft", (f"{_start}-terms-{_version}",)))

#: Licence, kind, and what it is called after words such as 'licensed under', without 'the', 'gnu', 'license', 'version' and zeros.
TITLES = [
    ("Apache-2.0", "permissive", ("apache 2", "apache software 2", "asl 2")),
    ("MIT", "permissive", ("mit", "expat", "mit x11")),
    ("ISC", "permissive", ("isc",)),
    ("BSD-2-Clause", "permissive", ("bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd")),
    ("BSD-3-Clause", "permissive", ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd")),
    ("BSL-1.0", "permissive", ("boost software 1", "boost 1", "bsl 1")),
    ("Zlib", "permissive", ("zlib",)),
    ("Unlicense", "permissive", ("unlicense",)),
    ("CC0-1.0", "permissive", ("cc0 1", "cc0", "creative commons zero 1", "creative commons cc0 1")),
    ("MPL-2.0", "copyleft", ("mozilla public 2", "mpl 2")),
    ("EPL-1.0", "copyleft", ("eclipse public 1", "epl 1")),
    ("EPL-2.0", "copyleft", ("eclipse public 2", "epl 2")),
]
for _short, _title, _versions in (("gpl", "general public", ("2", "3")), ("lgpl", "lesser general public", ("2 1", "3")), ("agpl", "affero general public", ("3",))):
    for _version in _versions:
        _name = f"{_short.upper()}-{_version.replace(' ', '.') if ' ' in _version else _version + '.0'}"
        _titles = (f"{_short} {_version}", f"{_title} {_version}", f"{_title} {_short} {_version}", f"{_title} {_version} {_short} {_version}")
        TITLES.append((_name, "copyleft", _titles))
for _parts, _titles, _kind in (
    ("by", ("attribution",), "permissive"),
    ("by sa", ("attribution sharealike", "attribution share alike"), "copyleft"),
    ("by nc", ("attribution noncommercial", "attribution non commercial"), "restricted"),
    ("by nd", ("attribution noderivatives", "attribution noderivs", "attribution no derivatives"), "restricted"),
    ("by nc sa", ("attribution noncommercial sharealike", "attribution non commercial share alike"), "restricted"),
    ("by nc nd", ("attribution noncommercial noderivatives", "attribution noncommercial noderivs"), "restricted"),
):
    for _version in ("3", "4"):
        _name = f"CC-{_parts.upper().replace(' ', '-')}-{_version}.0"
        _long = [f"creative commons {t} {_version}" for t in (*_titles, _parts)]
        TITLES.append((_name, _kind, (f"cc {_parts} {_version}", *_long, *[f"{t} cc {_parts} {_version}" for t in _long])))
for _name, _kind, _ in TITLES:
    SENTENCES[f"under-{_name}"] = f"licensed under {_name}"
    RULES += ((_name, _kind, (f"under-{_name}",)),)

#: A text without any of these words, and without _UNDER, holds no licence. Each is one word, as blanks and line ends vary.
HINTS = ("licen", "permission", "permitted", "redistribution", "reserved", "unencumbered", "cc0", "artistic")

_VERBS = "(?:licensed|released|distributed|available|published|provided|offered|shared|covered)"
_UNDER = rf"{_VERBS}[^\\p{{L}}\\p{{N}}]+under[^\\p{{L}}\\p{{N}}]"
#: 'This project is licensed under the terms of the', and the tag of source files.
_OPENING = (
    r"^(?:(?:[\\p{L}\\p{N}]++ ){1,8}(?:is|are) )?(?:(?:also|now|hereby|dual|free|freely|made|open source|and) )*"
    rf"{_VERBS} under (?:(?:the|a|an) )?(?:terms (?:and conditions )?of )?|^spdx license identifier "
)
#: What may follow a title: where to read more, a name for it, or later versions.
_CLOSING = r" (?:(?:please |for details )?(?:see|refer|which|as|found|unless|included) .*|the license|only|or later|or (?:at your option|any later|newer) ?.*)$"

_CLEAN = r"replace(trim(regexp_replace(lower(p), '[^\\p{L}\\p{N}]+', ' ')), 'https ', 'http ')"
_SENTENCE_END = r"(?<![Ii]dentifier)[.:;!?)]+[\"\']*(?=\\s|$)"


def _name_license(sentence: str) -> str:
    """`sentence`, or 'licensed under' and the licence's name where it says so in other words."""
    title = f"regexp_replace(regexp_replace(replace({sentence}, 'licence', 'license'), '{_OPENING}', ''), '{_CLOSING}', '')"
    for pattern in (r"(?:\\b|(?<=gpl))v?(?=[0-9])", r"\\b(?:the|license|version|v|gnu|international|universal|unported|0)\\b", " +"):
        title = f"regexp_replace({title}, '{pattern}', ' ')"
    titles = ", ".join(f"'{t}', 'licensed under {name}'" for name, _, known in TITLES for t in known)
    return f"if({sentence} rlike '{_OPENING}', coalesce(element_at(map({titles}), trim({title})), {sentence}), {sentence})"


def _standard_wording(sentence: str) -> str:
    """`sentence`, or the known sentence of which it is another wording."""
    cases = " ".join(f"WHEN {sentence} rlike '{pattern}' THEN '{SENTENCES[i]}'" for i, pattern in WORDINGS.items())
    return f"CASE {cases} ELSE {_name_license(sentence)} END"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences in each row of `docs` (doc_id, text): doc_id, sentence_ids (in order), licenses (sorted) and kinds (sorted).

    Sentences end at their punctuation, whether they are wrapped over lines or a line ends them; both readings are tried. Of two rules that fit, one whose
    sentences begin the other's is left out. "All rights reserved" beside the text of a licence is part of its copyright line and counts only
    without one, or beside a mere statement such as 'licensed under'. Null and empty texts have none; repeated rows are scanned alike.
    """
    known = ", ".join(f"'{s}'" for s in SENTENCES.values())
    names = ", ".join(f"'{s}', '{i}'" for i, s in SENTENCES.items())
    read = lambda pieces: f"transform(filter(transform(transform({pieces}, p -> {_CLEAN}), s -> {_standard_wording('s')}), s -> s in ({known})), s -> element_at(map({names}), s))"
    wrapped = read(rf"split(text, '{_SENTENCE_END}|\\n\\s*\\n')")
    lines = read(rf"split(text, '{_SENTENCE_END}|\\n')")
    hinted = " or ".join(f"contains(lower(text), '{h}')" for h in HINTS) + f" or lower(text) rlike '{_UNDER}'"
    both = f"if({hinted}, array({wrapped}, {lines}), array(cast(array() as array<string>), cast(array() as array<string>)))"
    rows = []
    for name, kind, ids in RULES:
        follow = "".join(f"<{i}>" for i in ids)
        longer = [other for _, _, other in RULES if other[: len(ids)] == ids and len(other) > len(ids)]
        fits = f"exists(q, x -> contains(x, '{follow}')" + "".join(f" and not contains(x, '{''.join(f'<{i}>' for i in o)}')" for o in longer) + ")"
        rows.append(f"if({fits}, struct('{name}' AS name, '{kind}' AS kind, {str(ids != ("rights-reserved",) and not ids[0].startswith("under-")).lower()} AS is_text), null)")
    joined = "transform(r, x -> concat('<', array_join(x, '><'), '>'))"
    found = let("q", joined, f"filter(array({', '.join(rows)}), x -> x is not null)")
    found = let("f", found, "filter(f, x -> x.name != 'all-rights-reserved' or not exists(f, y -> y.is_text))")
    longest = "if(size(r[0]) >= size(r[1]), r[0], r[1])"
    result = let("r", both, f"struct({longest} AS sentence_ids, {found} AS found)")
    scanned = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", F.expr(result).alias("r"))
    return scanned.selectExpr(
        "doc_id",
        "r.sentence_ids",
        "array_sort(array_distinct(transform(r.found, x -> x.name))) AS licenses",
        "array_sort(array_distinct(transform(r.found, x -> x.kind))) AS kinds",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document, comma-joined, with their kinds and the number of known sentences."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "bigint(size(sentence_ids)) AS n_sentences", "array_join(licenses, ',') AS licenses", "array_join(kinds, ',') AS kinds"
    )
