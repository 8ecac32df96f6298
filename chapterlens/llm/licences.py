"""Licences of documents by the sentences that state them.

Known sentences of licence texts have identifiers.  A document is put in a normal
form without case, punctuation and line breaks, its known sentences are found in
order, and the sequence of their identifiers is matched with the rules below:
the first rule that fits at a place gives the licence and uses up its sentences.
A known sentence that no rule uses is reported as part of an unknown licence, and so is
a statement of a licence that is not in the table.

Null and empty texts hold no licence, and an empty table gives no rows.  A licence named
several times in a document is reported once, with the number of its places; repeated
rows are reported each for itself.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from chapterlens.llm.texts import whole_texts

#: Common identifiers of the SPDX licence list.
SPDX = (
    "0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0"
    " CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 ECL-2.0"
    " EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1-only LGPL-2.1-or-later"
    " LGPL-3.0-only LGPL-3.0-or-later MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL NCSA OFL-1.1 OSL-3.0 PostgreSQL Python-2.0 Unlicense WTFPL Zlib"
).split()
SPDX_NAMES = {name.lower().replace("-", " "): name for name in SPDX}
VERSION = r"(?:version |v ?)?"

#: Sentences and names in normal form by identifier, as patterns: groups name the variant.
SENTENCES = {
    "spdx": rf"spdx licen[sc]e identifier (?P<spdx>{'|'.join(re.escape(name) for name in sorted(SPDX_NAMES, key=len, reverse=True))})",
    "mit_name": r"mit licen[sc]e",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "keep_notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "as_is": r"the software is provided as is without warranty of any kind",
    "no_liability": r"in no event shall the authors or copyright holders be liable for any claim",
    "bsd_name": r"(?P<bsd>[234]) clause bsd licen[sc]e",
    "bsd_number": r"bsd (?P<bsd_clauses>[234]) clause",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_names": r"neither the name of .{1,120}? may be used to endorse or promote products",
    "apache": rf"apache (?:software )?licen[sc]e {VERSION}(?P<apache>[12]\.[01])",
    "apache_number": r"apache (?P<apache_version>[12]\.[01])",
    "gpl": rf"gnu (?P<gpl>lesser |affero |)general public licen[sc]e (?:as published by the free software foundation )?(?:either )?"
           rf"{VERSION}(?P<gpl_version>[123](?:\.[01])?)",
    "or_later": r"or at your option any later version",
    "mpl": rf"mozilla public licen[sc]e {VERSION}(?P<mpl>[12]\.[01])",
    "epl": rf"eclipse public licen[sc]e {VERSION}(?P<epl>[12]\.0)",
    "eupl": rf"european union public licen[sc]e {VERSION}(?P<eupl>1\.[0-2])",
    "boost": rf"boost software licen[sc]e(?: {VERSION}1\.0)?",
    "font": rf"sil open font licen[sc]e(?: {VERSION}1\.1)?",
    "isc_name": r"isc licen[sc]e",
    "isc_grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "zlib_name": r"zlib licen[sc]e",
    "zlib_grant": r"this software is provided as is without any express or implied warranty",
    "unlicense": r"free and unencumbered software released into the public domain|the unlicense",
    "cc": r"(?:creative commons|cc) (?P<cc>by(?: nc)?(?: sa| nd)?) (?P<cc_version>[1-4]\.0)",
    "cc_words": r"creative commons attribution(?P<cc_nc> non ?commercial)?(?:(?P<cc_sa> share ?alike)|(?P<cc_nd> no ?deriv(?:ative)?s?))? "
                r"(?P<cc_number>[1-4]\.0)",
    "cc0": r"(?:creative commons zero|cc0)(?: 1\.0)?",
    "reserved": r"all rights reserved",
}
#: Identifiers in order and the licence that they make; longer rules stand first.
RULES = (
    (("mit_grant", "keep_notice", "as_is", "no_liability"), "MIT"),
    (("mit_grant", "keep_notice", "as_is"), "MIT"),
    (("bsd_grant", "bsd_source", "bsd_binary", "bsd_names"), "BSD-3-Clause"),
    (("bsd_grant", "bsd_source", "bsd_binary"), "BSD-2-Clause"),
    (("gpl", "or_later"), "{gpl}GPL-{gpl_version}-or-later"),
    (("gpl",), "{gpl}GPL-{gpl_version}-only"),
    (("spdx",), "{spdx}"),
    (("mit_name",), "MIT"),
    (("bsd_name",), "BSD-{bsd}-Clause"),
    (("bsd_number",), "BSD-{bsd_clauses}-Clause"),
    (("apache",), "Apache-{apache}"),
    (("apache_number",), "Apache-{apache_version}"),
    (("mpl",), "MPL-{mpl}"),
    (("epl",), "EPL-{epl}"),
    (("eupl",), "EUPL-{eupl}"),
    (("boost",), "BSL-1.0"),
    (("font",), "OFL-1.1"),
    (("isc_name",), "ISC"),
    (("isc_grant",), "ISC"),
    (("zlib_name",), "Zlib"),
    (("zlib_grant",), "Zlib"),
    (("unlicense",), "Unlicense"),
    (("cc",), "CC-{cc}-{cc_version}"),
    (("cc_words",), "CC-BY{cc_nc}{cc_sa}{cc_nd}-{cc_number}"),
    (("cc0",), "CC0-1.0"),
    (("reserved",), "proprietary"),
)
#: One of these words, in any case, stands in every known sentence.
KEY_WORDS = re.compile(
    r"(?i)licen[sc]e|permission|warranty|liable|redistribution|copyright|any later|creative|cc0|cc by|endorse|reserved|bsd|apache|public domain"
)
KNOWN = re.compile("|".join(rf"(?P<id_{name}>\b(?:{pattern})\b)" for name, pattern in SENTENCES.items()))
#: What states a licence, whichever it is; without a known sentence close by, it is an unknown one.
STATEMENT = re.compile(
    r"\b(?:(?:licensed|released|distributed|available) under (?:the |a |an )?(?:terms of )?(?:\S+ ){1,8}?licen[sc]e|spdx licen[sc]e identifier \S+)\b"
)
#: Characters behind such a statement in which a known sentence explains it.
NEAR = 40
NOT_NORMAL = re.compile(r"[^a-z0-9.]+|\.(?![0-9])")


def known_sentences(text: str) -> list[tuple[str, dict[str, str]]]:
    """Identifiers of the known sentences in order, each with its variants."""
    if not KEY_WORDS.search(text):
        return []
    normal = " ".join(NOT_NORMAL.sub(" ", text.lower()).split())
    found, starts = [], []
    for m in KNOWN.finditer(normal):
        groups = {name: value for name, value in m.groupdict().items() if value is not None}
        name = next(name for name in groups if name.startswith("id_"))
        found.append((name[3:], groups))
        starts.append(m.start())
    for m in STATEMENT.finditer(normal):
        place = bisect_left(starts, m.start())
        if place == len(starts) or starts[place] > m.end() + NEAR:
            found.insert(place, ("other", {}))
            starts.insert(place, m.start())
    return found


def licences_of(text: str) -> Counter[str]:
    """How often each licence is stated."""
    sentences, found, at = known_sentences(text), Counter(), 0
    names = [name for name, _ in sentences]
    while at < len(names):
        rule, licence = next(
            (rule for rule in RULES if tuple(names[at : at + len(rule[0])]) == rule[0]), ((names[at],), "unknown")
        )
        variants = {k: v for _, groups in sentences[at : at + len(rule)] for k, v in groups.items()}
        if "gpl" in variants:
            variants["gpl"] = variants["gpl"][:1].upper()
            variants["gpl_version"] = variants["gpl_version"].removesuffix(".0")
        if "spdx" in variants:
            variants["spdx"] = re.sub(r"(GPL-[0-9])\.0", r"\1", SPDX_NAMES[variants["spdx"]])
        if "cc" in variants:
            variants["cc"] = variants["cc"].upper().replace(" ", "-")
        if "cc_number" in variants:
            variants |= {name: f"-{name[3:].upper()}" if name in variants else "" for name in ("cc_nc", "cc_sa", "cc_nd")}
        found[licence.format(**variants)] += 1
        at += len(rule)
    return found


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licence`` and ``places`` for each licence that a document states."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, licence, places)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                for licence, places in sorted(licences_of(text).items())
            ]
            columns = list(zip(*rows)) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
                names=["doc_id", "licence", "places"],
            )

    return whole_texts(docs).mapInArrow(find, "doc_id long, licence string, places long")
