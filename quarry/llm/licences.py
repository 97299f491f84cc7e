"""Licence texts and notices, recognised by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, copyright lines
and spelling. The canonical form removes those differences, so entire texts are
compared by one hash join instead of a search. A document is compared as a
whole, and each of its lines as a notice that stands on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.evaluation import with_columns_once
from quarry.sources.tables import read_table

# Names that notices use, by SPDX identifier.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "MIT": ("MIT License", "MIT license (MIT)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPL v2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPL v3", "GPLv3"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPL v3", "LGPLv3"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPL v3", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}

NOTICES = (
    "Licensed under {0}.",
    "Licensed under the {0}.",
    "Released under {0}.",
    "Released under the {0}.",
    "This work is licensed under {0}.",
    "This work is licensed under the {0}.",
    "This work is licensed under a {0}.",
    "{0}",
    "License: {0}",
)

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE "
    "SOFTWARE."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of the Software. " + _AS_IS
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
)
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT {0} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _bsd(clauses: int, *titles: str) -> tuple[str, ...]:
    """The licence with each title, with numbered and plain conditions, and with either word for the holder."""
    numbered = " ".join(f"{i}. {text}" for i, text in enumerate(_BSD_CONDITIONS[:clauses], 1))
    return tuple(
        f"{title}\n{_BSD_GRANT} {conditions} {_BSD_WARRANTY.format(holder)}"
        for title in ("", *titles) for conditions in (numbered, " ".join(_BSD_CONDITIONS[:clauses])) for holder in ("HOLDER", "OWNER")
    )


TEXTS = {
    "BSD-2-Clause": _bsd(2, "BSD 2-Clause License", "The 2-Clause BSD License"),
    "BSD-3-Clause": _bsd(3, "BSD 3-Clause License", "The 3-Clause BSD License"),
    "MIT": ("MIT License\n" + _MIT, _MIT),
    "ISC": (
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_WARRANTY}",
    ),
    "0BSD": (f"{_ISC_GRANT}. {_ISC_WARRANTY}",),
}

# Digests of the canonical forms of longer texts: as published, and without the advice on how to apply them.
DIGESTS: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "75acde0fb516a7ba4597dfc23680cf78281f7fae7f3b74a78e06ef83c1c375c6",
        "f9138026e58bdb767e6c6e974637ff9aacbaedf2695e30fef144e5d7d84448ff",
        "6fb8411669deea22294b6190fad00b8e39899d0b7b6c5cf97a3b15b47e129c38",
        "7dc0ccfedfe9cf9e59c97a3e43eea7b035a0e7a7be84d714acef36eb5c9fb4bc",
        "4f14b6cbdd362d5a6d1023eaee7538d57a6c9271c5e1de4bdc60e02a182c0730",
        "ac68c71d53e621b3beea1252644799f10f9c4712422f05798ef36f47219e5ad1",
    ),
    "GPL-2.0-only": (
        "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821",
        "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34",
        "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808",
    ),
    "GPL-3.0-only": (
        "a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68",
        "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636",
        "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191",
        "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a",
    ),
    "LGPL-3.0-only": (
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ),
    "MPL-2.0": (
        "9672a697b80e59f5b1b0201e64d65dee8762b193cdd934dc5bcf2b57350a2ead",
        "4544af666fc42fe3ea03e86d5db9fef4f4c41c50c15f04550119fdb67822747b",
    ),
    "CC0-1.0": (
        "e259b3e0bf831ddcd5351d255b832a3eccf42a266790e35dd570e35b737e30f2",
    ),
    "CC-BY-SA-4.0": (
        "b1da10ee58078d30c724470a5521da6db32f2258b3149509ba6895581efad1f1",
    ),
}

# Spellings that count as one.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement",
             "v": "version", "non commercial": "noncommercial", "share alike": "sharealike"}

# Words after "copyright" or "(c)" in the running text of licences, where a line may break before them.
PROSE = (
    "notices?|licen[cs]es?|holders?|owners?|law|laws|and|or|on|in|to|interest|statement|permission|treaty|disclaimer|you must|"
    "if|is|are|as|under|for|including|doctrines|ownership|resulting|prevent|accompany|conditioned|any|patent|trademark|that|protection|status|rights"
)
COPYRIGHT_LINE = rf"(?im)^[ \t]*(?:(?:copyright\b|\(c\))(?![-.,;\x22]|\s+(?:{PROSE})\b)|©)[^\n]*$|^[ \t]*all rights reserved\.?[ \t]*$"


def canonical(text: Column) -> Column:
    """``text`` in lower case, its words joined by single spaces, without copyright lines and spelling variants."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}]+", " ")
    words = F.regexp_replace(words, r"\bv(?=\d)", "v ")
    for variant, spelling in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {spelling} "))
    return F.trim(words)


def known_digests(spark: SparkSession) -> DataFrame:
    """``(digest, licence)`` of the known texts and notices: some hundred rows."""
    forms = [(name, form) for name, forms in TEXTS.items() for form in forms]
    forms += [(spdx, notice.format(name)) for spdx, names in NAMES.items() for name in names for notice in NOTICES]
    known = spark.createDataFrame(forms, "licence string, form string")
    digest = F.sha2(canonical(F.concat(F.lit(" "), "form", F.lit(" "))), 256)
    published = spark.createDataFrame([(name, d) for name, digests in DIGESTS.items() for d in digests], "licence string, digest string")
    known = known.select("licence", digest.alias("digest")).union(published)
    return known.groupBy("digest").agg(F.min("licence").alias("licence"))


def licence_matches(docs: DataFrame) -> DataFrame:
    """Documents and lines that are, as a whole, a known licence text or notice.

    Returns ``doc_id``, ``line`` (from 0; null where the whole document
    matches) and ``licence``, an SPDX identifier. Null and empty texts match
    nothing; repeated rows give repeated matches. A document of one line is
    reported once, as a whole.
    """
    whole = "struct(CAST(NULL AS INT) AS line, text AS unit)"
    lines = "transform(split(text, '\n'), (x, i) -> struct(i AS line, x AS unit))"
    units = F.expr(f"IF(contains(text, '\n'), concat({lines}, array({whole})), array({whole}))")
    split = docs.where("text IS NOT NULL").select("doc_id", F.inline(units))
    padded = F.concat(F.lit(" "), "unit", F.lit(" "))
    digests = with_columns_once(split, {"digest": F.sha2(canonical(padded), 256)}).select("doc_id", "line", "digest")
    return digests.join(F.broadcast(known_digests(docs.sparkSession)), "digest").select("doc_id", "line", "licence")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return licence_matches(read_table(spark, data_dir, "documents"))
