"""Licence recognition by sentences.

A text is cut into sentences, each is normalised to lower-case words, and those
that are known sentences of licences become identifiers.  Ordered rules then
read the sequence of identifiers: the first rule that finds its run of
identifiers takes it out of the sequence and names a licence, so a longer or
narrower licence stands before one that it contains.

Notices are often wrapped over several lines, or stand on a line of their own
below text without a full stop; a text is therefore read both with its line ends as sentence
ends and with its lines joined, and the findings are united.

Known are the usual notices and defining sentences of MIT, MIT-0, ISC, 0BSD, BSD (2, 3 and 4 clauses),
Apache 2.0, GPL, LGPL and AGPL, MPL 1.1 and 2.0, EPL, Boost, zlib, Unlicense, CC0 and Creative Commons, and
``SPDX-License-Identifier`` lines that name one of them.  Names of works and holders may be any.

All steps are column expressions: no Python runs in the tasks and nothing is shuffled.

Edge cases: a null or empty text has no sentences and no licences; a known
sentence that no rule uses is listed but names no licence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Where a text is cut; a known sentence must not be cut there itself.
SENTENCE_END = r"(?<=[.!?:])\s+|\n"
#: A line end with all blanks around it, entered only where the blanks begin.
LINE_END = r"(?<!\s)[^\S\n]*+\n\s*+"

#: GNU licences: identifier, title, versions.
GNU = (
    ("gpl", "General Public License", ("1", "2", "3")),
    ("lgpl", "Lesser General Public License", ("2", "2.1", "3")),
    ("lgpl-library", "Library General Public License", ("2",)),
    ("agpl", "Affero General Public License", ("3",)),
)

#: Creative Commons licences: identifier, and the title in full before and since version 4.0.
CREATIVE_COMMONS = (
    ("BY", "Attribution", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivs", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs", "Attribution-NonCommercial-NoDerivatives"),
)

#: How "licensed under ..." may name a licence, without the word "License" at the end.
NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "BSD-2-Clause": ["BSD-2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD-3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "BSD-4-Clause": ["BSD-4-Clause"],
    "0BSD": ["0BSD"],
    "MIT-0": ["MIT-0"],
    "Apache-2.0": ["Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0"],
    "MPL-1.1": ["MPL-1.1", "Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["MPL-2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0"],
    "EPL-1.0": ["EPL-1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["EPL-2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "BSL-1.0": ["BSL-1.0", "Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["Zlib"],
    "CC0-1.0": ["CC0-1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal"],
} | {
    f"{short}-{spdx}-{way}": [
        f"{title}{end}"
        for title in (f"{short}-{spdx}", f"{short}v{number}", *(f"GNU {name}{joint}{v}" for joint in (" version ", " v", " ") for v in sorted({number, spdx})))
        for end in ends
    ]
    for short, name, versions in (
        ("GPL", "General Public License", (("2", "2.0"), ("3", "3.0"))),
        ("LGPL", "Lesser General Public License", (("2.1", "2.1"), ("3", "3.0"))),
        ("AGPL", "Affero General Public License", (("3", "3.0"),)),
    )
    for number, spdx in versions
    for way, ends in (("only", ("", " only")), ("or-later", (" or later", " or any later version", " or (at your option) any later version")))
} | {
    f"CC-{short}-{version}": [f"Creative Commons {new if version == '4.0' else old} {version}{port}" for port in ("", f" {port}")]
    for short, old, new in CREATIVE_COMMONS
    for version, port in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
}

#: Known sentences of licences and licence notices, by identifier.  Those of "... is free software: you can
#: redistribute it ..." start after the colon, where texts are cut; :data:`VARIANTS` tells which wordings stand for all others.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is-software": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "mit-name": "Released under the MIT License.",
    "mit-name-2": "Licensed under the MIT License.",
    "mit-name-3": "This project is licensed under the MIT License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-2": "Licensed under the Apache License, Version 2.0.",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl-family": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-family": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "mit-0-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "bsd-adverts": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-2-text": "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.",
    "gpl-2-text": "This License applies to any program or other work which contains a notice placed by the copyright holder saying it may be distributed under the terms of this General Public License.",
    "gpl-3-text": "\"This License\" refers to version 3 of the GNU General Public License.",
    "agpl-3-text": "\"This License\" refers to version 3 of the GNU Affero General Public License.",
    "lgpl-2.1-text": "This License Agreement applies to any software library or other program which contains a notice placed by the copyright holder or other authorized party saying it may be distributed under the terms of this Lesser General Public License (also called \"this License\").",
    "lgpl-3-text": "As used herein, \"this License\" refers to version 3 of the GNU Lesser General Public License, and the \"GNU GPL\" refers to version 3 of the GNU General Public License.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v2.0.",
    "mpl-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License.",
    "epl-1-text": "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE (\"AGREEMENT\").",
    "epl-2-text": "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE (\"AGREEMENT\").",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "cc0-text": "Certain owners wish to permanently relinquish those rights to a Work for the purpose of contributing to a commons of creative, cultural and scientific works (\"Commons\") that the public can reliably and without fear of later claims of infringement build upon, modify, incorporate in other works, reuse and redistribute as freely as possible in any form whatsoever and for any purposes, including without limitation commercial purposes.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "or-later": "Any later version of the License may be used.",
} | {
    f"{name}-{version}": f"This work is licensed under the GNU {title}, version {version}."
    for name, title, versions in (
        ("gpl", "General Public License", ("1", "2", "3")),
        ("lgpl", "Lesser General Public License", ("2.1", "3")),
        ("agpl", "Affero General Public License", ("3",)),
    )
    for version in versions
} | {
    f"{name.lower().replace(' ', '-')}-{version}": f"Licensed under {name} {version}."
    for name in ("CC BY", "CC BY-SA", "CC BY-ND", "CC BY-NC", "CC BY-NC-SA", "CC BY-NC-ND")
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
} | {
    f"{name}-{version}-{form}": f"you can redistribute it and/or modify it under the terms of the GNU {terms}."
    for name, title, versions in GNU
    for version in versions
    for form, terms in (
        ("later", f"{title} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version"),
        ("alone", f"{title} as published by the Free Software Foundation, version {version} of the License"),
        ("alone-2", f"{title} as published by the Free Software Foundation, version {version}"),
        ("alone-3", f"{title} version {version} as published by the Free Software Foundation"),
    )
    if (name, version, form) not in (("gpl", "2", "later"), ("gpl", "3", "later"))
} | {
    f"name-{spdx}-{n}": f"Licensed under {title}." for spdx, titles in NAMES.items() for n, title in enumerate(titles)
} | {
    f"cc-text-{spdx}": f"By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this {titles[1]} Public License (\"Public License\")."
    for spdx, titles in NAMES.items() if spdx.startswith("CC-BY") and spdx.endswith("4.0")
}

#: Runs of sentence identifiers and the licences that they make, in the order in which they are tried.
RULES = [
    # the text of a GNU licence ends with a notice to copy, which says nothing about the work at hand
    ("GPL-2.0-only", ["gpl-2-text", "gpl-2-family"]),
    ("GPL-3.0-only", ["gpl-3-text", "gpl-family"]),
    ("AGPL-3.0-only", ["agpl-3-text", "agpl-3-later"]),
    ("LGPL-2.1-only", ["lgpl-2.1-text", "lgpl-2.1-later"]),
    ("GPL-2.0-only", ["gpl-2-text"]),
    ("GPL-3.0-only", ["gpl-3-text"]),
    ("AGPL-3.0-only", ["agpl-3-text"]),
    ("LGPL-2.1-only", ["lgpl-2.1-text"]),
    ("LGPL-3.0-only", ["lgpl-3-text"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-adverts", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is-software"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-name-2"]),
    ("MIT", ["mit-name-3"]),
    ("MIT-0", ["mit-0-grant"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-2"]),
    ("0BSD", ["0bsd-grant"]),
    ("MPL-2.0", ["mpl-2"]),
    ("MPL-1.1", ["mpl-1.1"]),
    ("EPL-1.0", ["epl-1-text"]),
    ("EPL-2.0", ["epl-2-text"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-text"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Apache-2.0", ["apache-2-text"]),
    ("Apache-2.0", ["apache-2-header", "apache-copy"]),
    ("Apache-2.0", ["apache-2-header"]),
    ("Apache-2.0", ["apache-2"]),
    ("GPL-3.0-or-later", ["gpl-family"]),
    ("GPL-2.0-or-later", ["gpl-2-family"]),
] + [
    rule
    for name, version, spdx in (
        ("gpl", "1", "GPL-1.0"), ("gpl", "2", "GPL-2.0"), ("gpl", "3", "GPL-3.0"),
        ("lgpl", "2.1", "LGPL-2.1"), ("lgpl", "3", "LGPL-3.0"), ("agpl", "3", "AGPL-3.0"),
    )
    for rule in ((f"{spdx}-or-later", [f"{name}-{version}", "or-later"]), (f"{spdx}-only", [f"{name}-{version}"]))
] + [
    (key.upper(), [key]) for key in SENTENCES if key.startswith("cc-by")
] + [
    (f"{name.split('-')[0].upper()}-{version if '.' in version else version + '.0'}-{'or-later' if form == 'later' else 'only'}", [f"{name}-{version}-{form}"])
    for name, _, versions in GNU
    for version in versions
    for form in ("later", "alone", "alone-2", "alone-3")
    if f"{name}-{version}-{form}" in SENTENCES
] + [
    (spdx, [f"name-{spdx}-{n}"]) for spdx, titles in NAMES.items() for n in range(len(titles))
] + [
    (key.removeprefix("cc-text-"), [key]) for key in SENTENCES if key.startswith("cc-text-")
]

#: Licences whose run begins a longer one, and the licences that the longer ones name.
WIDER = {
    name: sorted({wider for wider, longer in RULES if wider != name and longer[: len(run)] == run})
    for name, run in RULES
    if any(wider != name and longer[: len(run)] == run for wider, longer in RULES)
}

#: Wordings that vary from notice to notice (names above all), and the one that stands for all of them.
VARIANTS = (
    (r"(?is)\bneither the names? of .{1,200}? nor the names? of .{1,100}?\bcontributors\b", "Neither the name of the copyright holder nor the names of its contributors"),
    (r"(?is)\bto the extent possible under law,?\s.{1,200}?\sha(?:s|ve)\s+waived\s+all\s+copyright\s+and\s+related\s+or\s+neighboring\s+rights\s+to\s[^.\n]{1,200}", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    (r"(?i)\bis free software[;,]", "is free software:"),
    (r"(?i)\bv\.\s+(?=[0-9])", "v"),
    (r"(?i)\bSPDX-License-Identifier:[ \t]*", "\nLicensed under "),
)

#: "This library is released under the terms of the X License, see ..." says "licensed under X"; a denied or supposed licence is none.
GRANT = (
    r"^(?:(?!(?:not|never|no|nobody|nor|if|whether|unless|was|were|t)\b)[a-z0-9]+ ){0,20}?"
    r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the |an? )?"
    r"(.+?)(?: license)?(?: (?:see|which) .*)?$"
)

#: Each known sentence holds one of these; a text without them is not cut into sentences.
SIGNS = (
    "licen", "permission", "redistribution", "warranty", "acknowledgement", "unencumbered", "waived", "relinquish",
    "released under", "distributed under", "available under", "published under",
)


def _normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _known(text: Column, known: Column) -> Column:
    """The identifiers of the known sentences of a text, in their order."""
    sentences = F.transform(F.split(text, SENTENCE_END), _normalised)

    def identifier(s: Column) -> Column:
        named = F.when(F.contains(s, F.lit(" under ")), F.element_at(known, F.regexp_replace(s, GRANT, "licensed under $1")))
        return F.coalesce(F.element_at(known, s), named)

    return F.filter(F.transform(sentences, identifier), lambda k: k.isNotNull())


def _by_rules(identifiers: Column) -> Column:
    """The licences that the rules read from a sequence of identifiers."""
    marked = F.array_join(F.transform(identifiers, lambda k: F.concat(F.lit("<"), k, F.lit(">"))), "")
    rules = F.array(*(
        F.struct(F.lit("".join(f"<{k}>" for k in run)).alias("run"), F.lit(name).alias("name")) for name, run in RULES
    ))
    start = F.struct(marked.alias("left"), F.array().cast("array<string>").alias("names"))

    def read(state: Column, rule: Column) -> Column:
        return F.when(
            F.contains(state["left"], rule["run"]),
            F.struct(
                F.replace(state["left"], rule["run"], F.lit("|")).alias("left"),
                F.array_append(state["names"], rule["name"]).alias("names"),
            ),
        ).otherwise(state)

    return F.aggregate(rules, start, read, lambda state: state["names"])


def _united(one: Column, other: Column) -> Column:
    """The licences of two readings; what one of them read as a wider licence is not also the narrower one."""
    wider = F.create_map(*(c for name, names in WIDER.items() for c in (F.lit(name), F.array(*map(F.lit, names)))))

    def left(own: Column, others: Column) -> Column:
        return F.filter(own, lambda name: F.array_contains(others, name) | ~F.coalesce(
            F.arrays_overlap(F.element_at(wider, name), others), F.lit(False)
        ))

    return F.array_sort(F.array_union(left(one, other), left(other, one)))


def licences(text: str | Column = "text") -> Column:
    """A struct for each text: ``sentences`` (identifiers of known ones) and ``names`` (sorted SPDX ids)."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    known = F.create_map(*(c for key, s in SENTENCES.items() for c in (_normalised(F.lit(s)), F.lit(key))))
    lower = F.lower(text)
    signs = F.contains(lower, F.lit(SIGNS[0]))
    for sign in SIGNS[1:]:
        signs |= F.contains(lower, F.lit(sign))
    usual = text
    for wording, stands_for in VARIANTS:
        usual = F.regexp_replace(usual, wording, stands_for)
    none = F.array().cast("array<string>")
    # each step is the element of an array, so that it is computed once however often the next one names it
    readings = F.flatten(F.transform(F.array(usual), lambda t: F.array(t, F.regexp_replace(t, LINE_END, " "))))
    sequences = F.transform(readings, lambda t: _known(t, known))
    read = F.transform(sequences, lambda ids: F.struct(ids.alias("ids"), F.when(F.size(ids) > 0, _by_rules(ids)).otherwise(none).alias("names")))
    found = F.transform(F.array(read), lambda r: F.struct(
        F.array_distinct(F.flatten(r["ids"])).alias("sentences"), _united(r["names"][0], r["names"][1]).alias("names")
    ))
    return F.when(signs, found[0]).otherwise(F.struct(none.alias("sentences"), none.alias("names")))
