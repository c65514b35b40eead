"""Finding licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, the copyright
line and a few spellings.  Once those are made alike, equal licences have equal
digests, so known ones are found by a hash join, without comparing texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.sources.tables import read_table

#: Spellings that count as the same, as whole canonical words.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "licencing": "licensing", "sub license": "sublicense",
    "non commercial": "noncommercial", "merchantibility": "merchantability", "version": "v", "gnu general public license": "gpl", "creative commons": "cc",
}
#: Names under which notices refer to licences.
NAMES = {
    "MIT": ("MIT License", "Expat License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL version 2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL version 3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL version 3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL version 3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
}
#: Forms of a notice around a licence's name.
NOTICES = (
    "Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "This work is licensed under {}",
    "This project is licensed under {}", "This software is licensed under {}", "License: {}",
)
#: Whole licence texts.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
}
#: Longer licence texts: name, first four letters and SHA-256 of the canonical text.  Where a name stands twice,
#: the second digest is that of the text up to "END OF TERMS AND CONDITIONS".
DIGESTS = (
    ("Apache-2.0", "apac", "9ee3e47036d60bcdac1aa37db3dbd65df3f461934daf4aeb4a4868ae389722ca"),
    ("Apache-2.0", "apac", "9d1ca8d0898e8126f06d4e34036f079e2753dd845d722cb7335a292cf6c9f61d"),
    ("Artistic-1.0-Perl", "the ", "748074a6b75acff75524019ae674bbe0673df584b124a5cd2b0db2ef4537f878"),
    ("BSD-3-Clause", "redi", "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651"),
    ("CC0-1.0", "cc l", "a22c9d709ae1e2cd88d799807e8b31638dd5b2c9d8f7a641329e1e05543c27cf"),
    ("GFDL-1.2", "gnu ", "ed66a77f75bd0e60a64f2ff3ef83f02fb6755c89e98e6629a649c2b591c66300"),
    ("GFDL-1.3", "gnu ", "51789938b8b6977fe4783137cb867df64dfdb038f5ed405b3ca47565dddc0e07"),
    ("GPL-1.0", "gpl ", "92b33c91b9d02183dad1508e3e51fff838fb01e591be7cbc7b5c92812ae55654"),
    ("GPL-1.0", "gpl ", "435c34d3dfd162d62f8e4dc8508efa24304b50e208f8dbd9b8e849c04e1e7a86"),
    ("GPL-2.0", "gpl ", "273f5d83264f047527f160d22310d2a4ae5b99e4a22e879ca4eb7d35a3e82378"),
    ("GPL-2.0", "gpl ", "4d5a419939fe8ab1b8551f883f2bb521c75712b7170e6242ffa39b8f02e8b143"),
    ("GPL-3.0", "gpl ", "42fa47565f41d72557b040bed1b1d9988db7f03cb00198ffd9036a7519dee50b"),
    ("GPL-3.0", "gpl ", "9ca2fed85379dc2a9515895fe7a737bf91ed5e9f23126b06f94a517536cc3007"),
    ("LGPL-2.0", "gnu ", "eb686a60d3e8b1e7082adc5abc751a69e971c971bed932ddc54c706bcb208025"),
    ("LGPL-2.0", "gnu ", "5c484592fd40fe789be9d9f46ccb60af25b5deaf5c335e1a6cad06c8f38346b9"),
    ("LGPL-2.1", "gnu ", "f923907d7454b457be1136f739003e0f258b2af9bb7b157cab95bae3f9975c59"),
    ("LGPL-2.1", "gnu ", "e3dca29f228e442716463262bfdef134b785e1b93725385ca33e3baab388df4b"),
    ("LGPL-3.0", "gnu ", "e1391e3cddef3dd31d799b942f461adf72ac8530a7ec3900c83370bf613d9efe"),
    ("MPL-1.1", "mozi", "2c3ff3c12098ab5143ee9416024d6f39b6908f10d4ec711ca9477404a4b296e1"),
    ("MPL-2.0", "mozi", "4abe6bd3eba5e9e98df62e30621ede0ee073987ccb3ebd7e384ea0b8619ed67b"),
)
#: The title that often stands above a text.
TITLES = {"MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"), "ISC": ("ISC License", "The ISC License")}

_COPYRIGHT_LINE = r"(?m)^[ \t#*/]*(copyright\b(?! notice| holder)|\(c\)|©|all rights reserved).*$"
#: Longer than any spelling, so that a text's first letters don't depend on what follows.
_BEGINNING = 60


def _respelled(words: Column) -> Column:
    """Words of one unit, parted by one space, in their common spelling."""
    words = F.concat(F.lit(" "), words, F.lit(" "))
    for spelling, common in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {common} "))
    return F.trim(words)


def _units(texts: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns, ``line`` and ``words`` of each ``text`` as a whole (line 0) and of its lines, if it has several.

    ``words`` is in lower case without punctuation and copyright lines; line breaks stay in whole texts.
    """
    lower = texts.select(*kept, F.lower("text").alias("lower"))
    notice = F.col("lower").contains("copyright") | F.col("lower").contains("(c)") | F.col("lower").contains("©") | F.col("lower").contains("all rights reserved")
    plain = lower.select(*kept, F.when(notice, F.regexp_replace("lower", _COPYRIGHT_LINE, "")).otherwise(F.col("lower")).alias("lower"))
    worded = plain.select(*kept, F.regexp_replace("lower", r"[^\p{L}\p{N}\n]+", " ").alias("words"))
    split = worded.select(*kept, "words", F.split("words", "\n").alias("lines"))
    every = F.concat(F.array("words"), F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.expr("cast(array() as array<string>)")))
    return split.select(*kept, F.posexplode(every).alias("line", "words"))


def _canonical(words: Column) -> Column:
    return _respelled(F.trim(F.regexp_replace(words, r"\s+", " ")))


def _first_letters(words: Column) -> Column:
    return F.substring(_canonical(F.substring(F.ltrim(words), 1, _BEGINNING)), 1, 4)


def known_licences(spark: SparkSession) -> DataFrame:
    """``(license, text)``: whole texts, with and without a title, and one-line notices of every listed licence."""
    rows = [(k, t) for k, t in TEXTS.items()] + [(k, f"{title}\n\n{TEXTS[k]}") for k, titles in TITLES.items() for title in titles]
    for name, forms in NAMES.items():
        rows += [(name, notice.format(the + form)) for form in forms for the in ("", "the ", "a ") for notice in NOTICES]
        rows.append((name, f"SPDX-License-Identifier: {name}"))
    return spark.createDataFrame(rows, "license string, text string")


def known_digests(spark: SparkSession) -> DataFrame:
    """``(license, letters, digest)`` of the licences whose texts are too long to keep here."""
    return spark.createDataFrame(DIGESTS, "license string, letters string, digest string")


def find_licences(documents: DataFrame, known: DataFrame, more: DataFrame | None = None) -> DataFrame:
    """``(doc_id, line, license)`` for every licence of ``known (license, text)`` in ``documents (doc_id, text)``.

    ``more (license, letters, digest)`` names further licences by the first four
    letters and the digest of their canonical text.

    A licence is found where it is the whole text of a document (``line`` 0) or
    one whole line of it (numbered from 1).  Null and empty texts have none.
    Rows that repeat give their licences again.
    """
    digests = _units(known, "license").where("line = 0").select("license", _canonical(F.col("words")).alias("words")).where("words <> ''")
    digests = digests.select("license", F.substring("words", 1, 4).alias("letters"), F.sha2("words", 256).alias("digest")).distinct()
    if more is not None:
        digests = digests.unionByName(more)
    # Few lines begin like a licence; only those are spelled out and digested.
    letters = [r["letters"] for r in digests.select("letters").distinct().collect()]
    begun = _units(documents, "doc_id").where(_first_letters(F.col("words")).isin(letters))
    found = begun.select("doc_id", "line", F.sha2(_canonical(F.col("words")), 256).alias("digest"))
    return found.join(digests.select("license", "digest"), "digest").select("doc_id", "line", "license")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"), known_licences(spark), known_digests(spark))
