"""Licences named in texts, recognised sentence by sentence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What a sentence about licences mentions.
MENTION = (
    r"(?i)licen[cs]|unencumbered|copyright|rights\W+reserved|warrant|permission|redistribut|public\W+domain|creative\W+commons|spdx|\bcc0\b")
#: A sentence ends at . ! or ? and at a line without letters or digits, not where a line is wrapped.
SENTENCE_END = r"(?<=[.!?])\s+|\n[^\p{L}\p{N}\n]*\n"

_GNU = r".*\b(is free software you can redistribute it and or modify it|licensed) under (the terms of )?the gnu {}general public license (as published by the free software foundation )?"
_GPL, _LGPL, _AGPL = (_GNU.format(kind) for kind in ("", "lesser ", "affero "))
_LATER = r"( of the license)? or (at your option )?(any )?later.*"
_CC = r"(.*\bis )?licensed under (an? |the )?"

#: Known licence phrases, as patterns over normalised text (lower case, words parted by one space). A phrase begins and
#: ends with its sentence, at a line break or at ; or :, any of which may also stand for a space in it; "." stays in a line.
SENTENCES = (
    ("apache2-notice", r"(.*\bis )?licensed under the apache license version 2 0.*"),
    ("apache2-copy", r"you may obtain a copy of the license at.*"),
    ("apache2-use", r"you may not use this file except in compliance with the license"),
    ("as-is", r".*\b(provided|distributed) (on an )?as is (?s:.*?)without (any )?warrant.*"),
    ("mit-name", r"(.*\bis )?(released|licensed|distributed) under the (terms of the )?mit license"),
    ("mit-name", r"(the )?mit license( mit)?"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software.*"),
    ("notice-kept", r"the above copyright notice and this permission notice shall be included in.*"),
    ("bsd-grant", r"redistribution and use in source and binary forms (?s:.*?)are permitted.*"),
    ("bsd-source", r"(1 )?redistributions of source code must retain the above copyright notice.*"),
    ("bsd-binary", r"(2 )?redistributions in binary form must reproduce the above copyright notice.*"),
    ("bsd-names", r"(3 )?(neither the name of|nor the names of) (?s:.*?)may be used to endorse or promote products.*"),
    ("gpl3-later", _GPL + r"(either )?version 3" + _LATER),
    ("gpl2-later", _GPL + r"(either )?version 2" + _LATER),
    ("gpl3-notice", _GPL + r"version 3.*"),
    ("gpl2-notice", _GPL + r"version 2.*"),
    ("gpl3-text", r"gnu general public license version 3 29 june 2007.*"),
    ("gpl2-text", r"gnu general public license version 2 june 1991.*"),
    ("apache2-text", r"apache license version 2 0 january 2004.*"),
    ("lgpl3-later", _LGPL + r"(either )?version 3" + _LATER),
    ("lgpl21-later", _LGPL + r"(either )?version 2 1" + _LATER),
    ("lgpl3-notice", _LGPL + r"version 3.*"),
    ("lgpl21-notice", _LGPL + r"version 2 1.*"),
    ("agpl3-later", _AGPL + r"(either )?version 3" + _LATER),
    ("agpl3-notice", _AGPL + r"version 3.*"),
    ("mpl2", r"(.* )?mozilla public license( v| v 2 0.*| version 2 0.*)"),
    ("isc-name", r"(the )?isc license( isc)?"),
    ("isc-grant", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted.*"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("epl2", r".*\bunder the terms of the eclipse public license (v |version )?2 0.*"),
    ("cc-by-nc4", _CC + r"(cc by nc|creative commons attribution non ?commercial) 4 0.*"),
    ("cc-by-sa4", _CC + r"(cc by sa|creative commons attribution share ?alike) 4 0.*"),
    ("cc-by4", _CC + r"(cc by|creative commons attribution) 4 0.*"),
    ("cc0", r".*\b(cc0 1 0|dedicated (the work )?to the public domain).*"),
    ("reserved", r".*\ball rights reserved"),
    ("copyright", r"(copyright )?(c )?copyright (?!holders?\b|owners?\b|notice\b).*"),
)

#: Licences that a line like "SPDX-License-Identifier: MIT" is known to name. Several in one line are unknown.
TAGGED = (
    "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0",
    "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only",
    "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense")
SENTENCES = (*((f"tag-{tag}", "spdx license identifier " + tag.lower().replace("-", " ").replace(".", " ")) for tag in TAGGED), *SENTENCES)

#: Sequences of sentences and the licence that they grant, tried in this order.
RULES = (
    (("apache2-notice", "apache2-use", "apache2-copy"), "Apache-2.0"),
    (("apache2-notice",), "Apache-2.0"),
    (("mit-name", "mit-grant", "notice-kept", "as-is"), "MIT"),
    (("mit-grant", "notice-kept", "as-is"), "MIT"),
    (("mit-grant", "notice-kept"), "MIT"),
    (("mit-name",), "MIT"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("gpl3-later",), "GPL-3.0-or-later"),
    (("gpl2-later",), "GPL-2.0-or-later"),
    (("gpl3-notice",), "GPL-3.0-only"),
    (("gpl2-notice",), "GPL-2.0-only"),
    (("gpl3-text",), "GPL-3.0-only"),
    (("gpl2-text",), "GPL-2.0-only"),
    (("apache2-text",), "Apache-2.0"),
    (("lgpl3-later",), "LGPL-3.0-or-later"),
    (("lgpl21-later",), "LGPL-2.1-or-later"),
    (("lgpl3-notice",), "LGPL-3.0-only"),
    (("lgpl21-notice",), "LGPL-2.1-only"),
    (("agpl3-later",), "AGPL-3.0-or-later"),
    (("agpl3-notice",), "AGPL-3.0-only"),
    (("mpl2",), "MPL-2.0"),
    (("isc-grant",), "ISC"),
    (("isc-name",), "ISC"),
    (("unlicense",), "Unlicense"),
    (("epl2",), "EPL-2.0"),
    (("cc-by-nc4",), "CC-BY-NC-4.0"),
    (("cc-by-sa4",), "CC-BY-SA-4.0"),
    (("cc-by4",), "CC-BY-4.0"),
    (("cc0",), "CC0-1.0"),
    (("reserved",), "all-rights-reserved"),
    *(((f"tag-{tag}",), tag) for tag in TAGGED),
)


def _words(sentence: Column) -> Column:
    """The lower-case words of a sentence, parted by a line break where a phrase may begin or end and else by a space."""
    parted = F.regexp_replace(F.lower(sentence), r"(?<![^\p{L}\p{N}])[^\p{L}\p{N}]*(?:[;:]\s|\n)[^\p{L}\p{N}]*", "\n")
    return F.trim(F.regexp_replace(parted, r"[^\p{L}\p{N}\n]+", " "))


def _pattern(phrases: list[str]) -> str:
    return f"(?m)^(?:{'|'.join(phrases)})$".replace(" ", r"\s")


def _identifier(phrase: Column) -> Column:
    known = F.lit("unknown")
    for name, pattern in reversed(SENTENCES):
        known = F.when(phrase.rlike(_pattern([pattern])), F.lit(name)).otherwise(known)
    return known


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences of each row of ``docs`` (doc_id, text): doc_id, licenses, sentences, n_unknown.

    The phrases of SENTENCES are sought in the sentences that mention
    licensing, however their lines are wrapped, then rules replace runs of
    their names by the licence they amount to, the first rule first.
    ``licenses`` has each licence once, in order of appearance; ``sentences``
    has all names in order; ``n_unknown`` counts sentences that mention
    licensing but have no known phrase. A text that mentions none, is empty or
    null has empty lists. Works within each row, so no rows move.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(MENTION))
    phrases = F.transform(parts, lambda s: F.regexp_extract_all(_words(s), F.lit(_pattern([p for _, p in SENTENCES])), F.lit(0)))
    names = F.transform(phrases, lambda p: F.when(F.size(p) == 0, F.array(F.lit("unknown"))).otherwise(F.transform(p, _identifier)))
    none = F.array().cast("array<string>")
    named = docs.select("doc_id", F.when(text.rlike(MENTION), F.flatten(names)).otherwise(none).alias("sentences"))
    run = F.concat(F.lit(";"), F.array_join("sentences", ";;"), F.lit(";"))
    for names, license_name in RULES:
        run = F.regexp_replace(run, "".join(f";{n};" for n in names), f";={license_name};")
    found = F.filter(F.split(run, ";"), lambda s: s.startswith("="))
    return named.select(
        "doc_id", F.array_distinct(F.transform(found, lambda s: F.substring(s, F.lit(2), F.length(s)))).alias("licenses"),
        "sentences", F.size(F.filter("sentences", lambda s: s == "unknown")).cast("bigint").alias("n_unknown"),
    )


def documents_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in the ``documents`` of ``folder``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
