"""Licence notices and licence expressions in texts.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a pass over a text's words; the
expression after a tag is evaluated with a shunting-yard parser.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeferry.llm.rows import words_of

# Phrases that name a licence by themselves, and their labels.
COMMON_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# More notices, found by the same automaton.
OTHER_PHRASES = {
    "academic free license": "afl", "affero general public license": "agpl", "apache license": "apache", "apache software license": "apache",
    "artistic license": "artistic", "boost software license": "bsl", "bsd license": "bsd", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa", "cc0": "public-domain", "common development and distribution license": "cddl",
    "creative commons": "creative-commons", "eclipse public license": "epl", "european union public licence": "eupl",
    "free documentation license": "gfdl", "isc license": "isc", "lesser general public license": "lgpl",
    "microsoft public license": "ms-pl", "mit license": "mit", "mozilla public license": "mpl", "open database license": "odbl",
    "open font license": "ofl", "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "public domain": "public-domain", "python software foundation license": "psf",
    "redistribution and use in source and binary forms": "bsd", "unlicense": "unlicense", "zlib license": "zlib",
}
TAG = "spdx license identifier"
# How much a licence restricts reuse: 0 not at all, 1 no reuse. By label, or by how an identifier begins.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1, "zlib": 0.1, "bsl": 0.1,
    "psf": 0.1, "apache": 0.2, "afl": 0.2, "ms-pl": 0.3, "ofl": 0.3, "artistic": 0.3, "creative-commons": 0.3, "cc-by": 0.3,
    "cc-by-sa": 0.5, "cc-by-nd": 0.8, "cc-by-nc": 0.8, "mpl": 0.5, "epl": 0.5, "cddl": 0.5, "lgpl": 0.5, "odbl": 0.5, "eupl": 0.6,
    "gfdl": 0.7, "gpl": 0.7, "agpl": 0.9, "reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.8
# SPDX identifiers without a version number, in lower case.
PLAIN_IDENTIFIERS = set("""
0bsd aal abstyles adobe-glyph adsl afmparse aml apafml baekmuk bahyph barr beerware bittorrent borceux bzip2 caldera copyleft-next
crossword crystalstacker cube curl diffmark doc dotseqn dsdp dvipdfm egenix eurosym fair freeimage ftl giftware gl2ps glide glulxe
gnuplot haskellreport hpnd ibm-pibs icu ijg imagemagick imatix info-zip intel intel-acpi isc jasper json latex2e leptonica libpng
libtiff linux-openib makeindex miros mit mit-0 mit-advertising mit-cmu mit-enna mit-feh mitnfa motosoto mpich2 ms-pl ms-rl mtll multics
mup naumen ncsa net-snmp netcdf newsletr ngpl nlpl noweb nrl ntp oclc openssl plexus postgresql psfrag psutils qhull rdisc rsa-md ruby
saxpath scea sendmail sissl smppl snia ssh-openssh ssh-short tcl tcp-wrappers tosl unlicense vim w3c wsuipa wtfpl x11 xerox xinetd xnet
xpp xskat zed zlib zlib-acknowledgement
""".split())
# All others carry a version, or are custom ones.
VERSIONED = re.compile(r"[a-z][a-z0-9.+-]*-v?[0-9]+(\.[0-9]+)*([+a-z-][a-z0-9+-]*)?|bsd-[1-4]-clause[a-z0-9-]*|(documentref-[a-z0-9.-]+:)?licenseref-[a-z0-9.-]+")
PRIORITY = {"or": 1, "and": 2, "with": 3}
FOUND = "struct<n_words:bigint, places:array<bigint>, common:array<string>, labels:array<string>, restriction:double>"


def restriction(identifier: str) -> float:
    """Restriction of a licence identifier, by the longest known name it begins with."""
    known = [name for name in RESTRICTION if identifier.lower().startswith(name)]
    return RESTRICTION[max(known, key=len)] if known else UNKNOWN_RESTRICTION


def is_identifier(word: str) -> bool:
    """Whether a word, in lower case, is a licence identifier rather than prose."""
    return word.removesuffix("+") in PLAIN_IDENTIFIERS or bool(VERSIONED.fullmatch(word))


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """Identifiers of a licence expression and its restriction, None if it isn't one.

    Either side of `or` may be chosen, so the milder counts; under `and` the stricter; an exception after
    `with` takes a quarter off. `with` binds closest, then `and`. The expression ends where prose begins: of
    `MIT and so on` it is `MIT`."""
    values: list[float] = []
    operators: list[str] = []
    names: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append({"or": min, "and": max, "with": lambda a, b: 0.75 * a}[operator](left, right))

    operand_next = True
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+", expression):
        word = token.lower()
        if word == "(" and operand_next:
            operators.append(word)
        elif word == ")" and not operand_next and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif word in PRIORITY and not operand_next:
            while operators and PRIORITY.get(operators[-1], 0) >= PRIORITY[word]:
                apply()
            operators.append(word)
            operand_next = True
        elif operand_next and word not in PRIORITY and word not in "()":
            exception = bool(operators) and operators[-1] == "with"
            if not exception and not is_identifier(word.rstrip(".:")):
                if values and operators[-1] != "(":  # the operator was a word of the prose
                    operators.pop()
                    operand_next = False
                break
            word = word.rstrip(".:")
            values.append(0.0 if exception else restriction(word))
            names += [] if exception else [word]
            operand_next = False
        else:
            break  # what follows is no part of the expression
    if operand_next or "(" in operators:
        return None
    while operators:
        apply()
    return names, values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*COMMON_PHRASES, *OTHER_PHRASES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(texts: pd.Series) -> pd.DataFrame:
    automaton, rows = _automaton(), []
    for text in texts:
        words = words_of(text)
        plain = f" {b' '.join(words).decode('latin-1')} "  # one character a byte
        places, common, notices, at, n, tagged = [], set(), set(), 0, 0, False
        for end, phrase in automaton.iter(plain):
            tagged |= phrase == TAG
            if phrase in COMMON_PHRASES:
                start = end - len(phrase) - 1
                if start >= at:  # words are counted once, from match to match
                    n, at = n + plain.count(" ", at, start), start
                    places.append(n)
                else:
                    places.append(n - plain.count(" ", start, at))
                common.add(COMMON_PHRASES[phrase])
            elif phrase != TAG:
                notices.add(OTHER_PHRASES[phrase])
        labels, restrictions = common | notices, [restriction(x) for x in common | notices]
        if tagged:
            for m in re.finditer(rb"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)", text):
                if found := evaluate(m[1].decode()):
                    labels.update(found[0])
                    restrictions.append(found[1])
        rows.append((len(words), places, sorted(common), sorted(labels), max(restrictions, default=0.0)))
    return pd.DataFrame(rows, columns=["n_words", "places", "common", "labels", "restriction"])


def licenses(text: Column) -> Column:
    """Licences named in a text: a struct of `n_words`, `places` (word numbers at which common notices start),
    their labels `common`, all `labels`, and `restriction` from 0 (free to use, or nothing found) to 1.

    Expressions count as a whole, so `MIT OR GPL-3.0-only` restricts as MIT does. A null text is an empty one."""
    return F.pandas_udf(_scan, FOUND)(text.cast("binary"))


def license_notices_job(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in every document: how many, the first and last, their labels and how they restrict reuse."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = docs.select("doc_id", licenses(F.col("text")).alias("found"))
    return found.select(
        "doc_id", "found.n_words", F.size("found.places").cast("long").alias("n_base"),
        F.array_min("found.places").alias("first_word"), F.array_max("found.places").alias("last_word"),
        F.concat_ws(",", "found.common").alias("base_labels"), F.concat_ws(",", "found.labels").alias("labels"),
        F.col("found.restriction").alias("score"))
