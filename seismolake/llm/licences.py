"""Which texts are known licences or licence notices, whatever their spelling.

A text's canonical form has no copyright lines, case, punctuation or spacing
and one spelling of words that vary. The SHA-256 digest of that form is
looked up among the digests of known texts: for the whole document, and for
each of its lines taken as a text of its own. The table of known digests is
fixed and small, so every executor holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal, as words of the canonical form.
EQUIVALENT = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "organisation": "organization",
    "sublicence": "sublicense",
    "v": "version",
    "noninfringement": "non infringement",
    "merchantibility": "merchantability",
}

#: Names under which notices refer to licences.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "Modified BSD License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL version 3", "GPLv3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL version 3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL version 3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
}
#: Lines of the headers that licences ask for in source files, as far as one line tells the licence.
HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License");',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    "MPL-2.0": (
        "License, v. 2.0. If a copy of the MPL was not distributed with this",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    **{
        licence: tuple(
            f"""This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
            published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
            for what in ("program", "library")
        )
        for licence, name, version in (
            ("GPL-2.0", "General Public License", "2"),
            ("GPL-3.0", "General Public License", "3"),
            ("LGPL-2.1", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "3"),
            ("AGPL-3.0", "Affero General Public License", "3"),
        )
    },
}
SUBJECTS = ("", "This work is ", "This software is ", "This document is ", "This file is ", "This project is ")
VERBS = ("licensed under ", "released under ", "distributed under ", "available under ")

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Whole licence texts, without their titles and copyright lines.
TEXTS = {
    "MIT": f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
{_AS_IS}""",
    "ISC": f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.
{_ISC_AS_IS}""",
    "0BSD": f"{_ISC_GRANT}.\n{_ISC_AS_IS}",
    "BSD-2-Clause": f"{_BSD_GRANT}\n{_BSD_AS_IS}",
    "BSD-3-Clause": f"{_BSD_GRANT}\n{_BSD_NAMES}\n{_BSD_AS_IS}",
}
#: Digests of longer licence texts: whole, and for some also without the appendix on their use, with and without the closing line.
LONG_TEXTS = {
    "Apache-2.0": (
        "5c005f5b92e272aa4e4d97436d0a9dbfc205d708cc95bca370912db235d7af2c",
        "f47877a515859acb20223d6cd0901e88fe5ce58d4fdcd3614434f4ed627d9d40",
        "110168645873d77ab4ffb7b4b2f29f70bd588f2dcb5772d4cc7bef587d980777",
    ),
    "Artistic-1.0-Perl": (
        "e963bc30f4d3c45f45030c34409ee37315564625649c1394e32bb5ddd99e01b2",
    ),
    "BSD-3-Clause": (
        "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651",
    ),
    "CC0-1.0": (
        "7f83887fe389a7521ea4cc263a3cdb81522256d027e4ac08b50f40769ead5fa1",
    ),
    "GFDL-1.2": (
        "f495efcd8cd574ddfdbf0d83c0e14739236c053cbc5d1a2b5eae7b3b55e25289",
    ),
    "GFDL-1.3": (
        "c18b7b8ae43ad104bf4b351734e67d5ad93c67ae663842857a9f16efb9f502da",
    ),
    "GPL-1.0": (
        "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224",
        "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc",
        "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70",
    ),
    "GPL-2.0": (
        "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821",
        "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34",
        "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808",
    ),
    "GPL-3.0": (
        "a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68",
        "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636",
        "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191",
    ),
    "LGPL-2.0": (
        "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908",
        "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260",
        "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2",
    ),
    "LGPL-2.1": (
        "09c34c8059db4790c2ae5884e884dbbc1fc6c6485a8e5dc4a0f7c69f4adcba6c",
        "7b3dd165965dac68027e3b6bccb21e7a934bf5891aa39fab4fe30b2688c3163a",
        "5bd764ba36807a365f3a2e278dbb978da8e132bcf156e422b143504d7009980d",
    ),
    "LGPL-3.0": (
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ),
    "MPL-1.1": (
        "5d4ae5fd8e087beab19a0b2bfe2610d26fe7efed08c006e2cb7ac5cb407c1c67",
    ),
    "MPL-2.0": (
        "1aa233dba8603a61bc014bf7312824f03968bf47f5ddc6e03a62b8f9886c4d96",
    ),
}
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License",),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
}


#: Lines that name a holder: with a year, with a sign or a blank to fill in, or with a name that no licence goes on with.
_COPYRIGHT = r"""(?im)^[^\p{L}\p{N}\n(©]*(?:(?:copyright|\(c\)|©)[^\n]*\d{4}|copyright:?\s*(?:\(c\)|©|[\[<{])|©
|(?-i:[Cc]opyright):?[ \t]+(?!(?:and|or|in|holders?|interests?|laws?|licen[cs]es?|notices?|owners?|permission|protection|rights?|statements?
|treaty|disclaimer)\b)(?-i:\p{Lu}))[^\n]*$""".replace("\n", "")
_RESERVED = r"(?im)^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"


def canonical(text: Column) -> Column:
    """The words of a text, in one case and spelling, without copyright lines."""
    bare = F.regexp_replace(F.regexp_replace(text, _COPYRIGHT, " "), _RESERVED, " ")
    words = F.trim(F.regexp_replace(F.lower(bare), r"[^\p{L}\p{N}.]+|\.(?!\d)|(?<!\d)\.", " "))
    words = F.regexp_replace(words, r"\b([a-z]*)v(\d)", "$1 version $2")
    for spelling, usual in EQUIVALENT.items():
        words = F.regexp_replace(words, rf"\b{spelling}\b", usual)
    return F.trim(F.regexp_replace(words, " +", " "))


#: Every known text holds one of these; other texts need no canonical form.
SIGNS = ("licen", "released", "distributed", "available", "permi")


def digest(text: Column) -> Column:
    """SHA-256 of the canonical form; null for texts that cannot be a licence."""
    return F.when(F.rlike(text, F.lit(f"(?i){'|'.join(SIGNS)}")), F.sha2(canonical(text), 256))


def known_digests(spark: SparkSession) -> DataFrame:
    """digest and licence of all known texts: whole licences with and without title, headers and notices."""
    rows = [(name, text) for name, text in TEXTS.items()]
    rows += [(name, f"{title}\n{TEXTS[name]}") for name, titles in TITLES.items() for title in titles]
    rows += [(name, line) for name, lines in HEADERS.items() for line in lines]
    for licence, names in NAMES.items():
        for name in names:
            rows += [(licence, f"{s}{v}{the}{name}") for s in SUBJECTS for v in VERBS for the in ("", "the ")]
    known = spark.createDataFrame(rows, "licence string, text string").select("licence", digest(F.col("text")).alias("digest"))
    long = [(name, digest) for name, digests in LONG_TEXTS.items() for digest in digests]
    known = known.union(spark.createDataFrame(long, "licence string, digest string"))
    return known.groupBy("digest").agg(F.min("licence").alias("licence"))


def scan(documents: DataFrame) -> DataFrame:
    """Per document the licence that its whole text is, and the licences that lines of it name.

    Returns ``doc_id``, ``licence`` (null if the text as a whole is no known
    licence or notice) and ``notices``, the distinct licences of its lines in
    alphabetical order, empty if there are none. Null and empty texts match
    nothing; repeated rows each come back.
    """
    known = F.broadcast(known_digests(documents.sparkSession))  # fixed size, under two thousand rows
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    lines = rows.select("doc_key", F.explode(F.split("text", "\n")).alias("line"))
    named = lines.select("doc_key", digest(F.col("line")).alias("digest")).join(known, "digest")
    named = named.groupBy("doc_key").agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    whole = rows.select("doc_id", "doc_key", digest(F.col("text")).alias("digest")).join(known, "digest", "left")
    none = F.expr("cast(array() as array<string>)")
    return whole.join(named, "doc_key", "left").select("doc_id", "licence", F.coalesce("notices", none).alias("notices"))
