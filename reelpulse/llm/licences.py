"""Find licence statements in texts with ordered signature rules.

Texts are reduced to lower-case words of letters and digits.  A rule is a
regular expression over those words with a keyword that must occur first.
Where matches overlap, rules of higher priority and longer matches win.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that are always reported, wherever their words stand side by side.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_CC_VERSION = r"(?: [1-4] [05])?(?: (?:international|unported|generic))?"
_CC_ND = r"no ?deriv(?:ative)?s?(?: works)?"

# Label, keyword, and the names a licence goes by, as patterns over lower-case words.
LICENCES = [
    ("mit", "mit", r"(?:the )?mit"),
    ("mit", "expat", r"(?:the )?expat"),
    ("mit-0", "mit", r"(?:the )?mit (?:no attribution|0)"),
    ("apache-1.1", "apache", r"apache(?: software)? (?:license )?(?:version )?1 1"),
    ("apache-2.0", "apache", r"apache(?: software)? (?:license )?(?:version |v)?2(?: 0)?"),
    ("gpl-1.0", "general public", r"gnu general public license (?:version |v)1(?: 0)?"),
    ("gpl-2.0", "general public", r"gnu general public license (?:version |v)2(?: 0)?"),
    ("gpl-3.0", "general public", r"gnu general public license (?:version |v)3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lesser general", r"gnu lesser general public license (?:version |v)2 1"),
    ("lgpl-3.0", "lesser general", r"gnu lesser general public license (?:version |v)3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v?2 1(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?(?: only| or later)?"),
    ("agpl-3.0", "affero", r"gnu affero general public license(?: (?:version |v)3(?: 0)?)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl ?v?3(?: 0)?(?: only| or later)?"),
    ("gfdl-1.3", "free documentation", r"gnu free documentation license(?: (?:version |v)1 3)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("bsd", "bsd", r"bsd"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("lgpl", "lesser general", r"gnu lesser general public license"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("isc", "isc", r"isc"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:version |v)?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: (?:version |v)?2(?: 0)?)?"),
    ("mpl-2.0", "mpl", r"mpl ?v?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license (?:version |v)?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: (?:version |v)?2(?: 0)?)?"),
    ("cddl-1.0", "common development", r"common development and distribution license(?: (?:version )?1(?: [01])?)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: (?:version |v)?1 2)?"),
    ("artistic-2.0", "artistic", r"artistic license(?: (?:version )?2(?: 0)?)?"),
    ("bsl-1.0", "boost", r"boost software license(?: (?:version )?1(?: 0)?)?"),
    ("busl-1.1", "business source", r"business source license(?: (?:version )?1 1)?"),
    ("sspl-1.0", "server side", r"server side public license(?: (?:version |v)?1)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python-2.0", "python", r"python(?: software foundation)? license(?: (?:version )?2(?: 0)?)?"),
    ("openssl", "openssl", r"openssl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: (?:version |v)?1 1)?"),
    ("odbl-1.0", "open database", r"open (?:data commons open )?database license(?: (?:version |v)?1(?: 0)?)?"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "creative commons", rf"creative commons attribution{_CC_VERSION}"),
    ("cc-by-sa", "creative commons", rf"creative commons attribution share ?alike{_CC_VERSION}"),
    ("cc-by-nd", "creative commons", rf"creative commons attribution {_CC_ND}{_CC_VERSION}"),
    ("cc-by-nc", "creative commons", rf"creative commons attribution non ?commercial{_CC_VERSION}"),
    ("cc-by-nc-sa", "creative commons", rf"creative commons attribution non ?commercial share ?alike{_CC_VERSION}"),
    ("cc-by-nc-nd", "creative commons", rf"creative commons attribution non ?commercial {_CC_ND}{_CC_VERSION}"),
]

# Priority (smaller wins), confidence, and the statement around a licence's name.
STATEMENTS = [
    (1, 1.00, r"spdx license identifier {name}"),
    (2, 0.95, r"(?:licensed|released|distributed|published|available|provided) under (?:the |an? )?(?:terms of )?(?:the )?{name}(?: licen[cs]e)?"),
    (3, 0.90, r"licen[cs]e {name}(?: licen[cs]e)?"),
    (4, 0.80, r"(?:{name} licen[cs]e|{name}(?<=licen[cs]e))(?: agreement)?"),
    (5, 0.70, r"(?:subject to|governed by|see) (?:the )?(?:terms of )?(?:the )?{name}(?: licen[cs]e)?"),
    # Further licences of an SPDX expression; the match is the name alone, so that all of them stand.
    (1, 1.00, r"spdx license identifier (?:\S+ ){1,20}?(?:or|and) ({name})"),
]
# Names that say "licence" themselves need no statement around them.
_NAMED = (4, 0.80, r"{name}(?: only| or later| or any later version)?")

# Statements that name no licence: label, keyword, priority, confidence, pattern.
NOTICES = [
    ("all-rights-reserved", "rights reserved", 6, 0.60, r"all rights reserved"),
    ("public-domain", "public domain", 6, 0.60, r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
    ("proprietary", "proprietary", 6, 0.60, r"(?:proprietary and confidential|confidential and proprietary)"),
]


_GRANT = r"permission is hereby granted free of charge"
_USE = r"permission to use copy modify and (?:or )?distribute this software"
_FORMS = r"redistribution and use in source and binary forms"


def _after(opening: str, later: str) -> str:
    """``later`` at any distance, but before ``opening`` occurs again; the first place counts."""
    return rf"(?>(?:(?! {opening}).)*? {later})"


_ENDORSE = r"endorse or promote products derived"
_FREEDOM = r"the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public"
_AS_PUBLISHED = r"general public license as published by the free software foundation (?:either )?version"

# Sentences of the licence texts themselves: label, keyword, priority, pattern.
# Texts that share sentences are told apart by the longer match or the smaller priority.
TEXTS = [
    ("mit", "hereby granted", 3, _GRANT),
    ("mit-0", "hereby granted", 3, rf"{_GRANT} to any person obtaining a copy of this software{_after(_GRANT, 'is furnished to do so the software is provided')}"),
    ("bsl-1.0", "hereby granted", 3, rf"{_GRANT} to any person or organization obtaining a copy"),
    ("ofl-1.1", "hereby granted", 3, rf"{_GRANT} to any person obtaining a copy of the font software"),
    ("isc", "hereby granted", 3, rf"{_USE} for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "hereby granted", 3, rf"{_USE} for any purpose with or without fee is hereby granted the software is provided"),
    ("postgresql", "hereby granted", 3, rf"{_USE} and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("openssl", "source and binary forms", 1, rf"{_FORMS}{_after(_FORMS, 'by the openssl project')}{_after(_FORMS, _ENDORSE)}"),
    ("apache-1.1", "source and binary forms", 1, rf"{_FORMS}{_after(_FORMS, 'by the apache software foundation')}{_after(_FORMS, _ENDORSE)}"),
    ("bsd-4-clause", "source and binary forms", 2, rf"{_FORMS}{_after(_FORMS, 'all advertising materials')}{_after(_FORMS, _ENDORSE)}"),
    ("bsd-3-clause", "source and binary forms", 3, rf"{_FORMS}{_after(_FORMS, _ENDORSE)}"),
    ("bsd-2-clause", "source and binary forms", 4, _FORMS),
    ("apache-2.0", "hereby grants", 3, r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free"),
    ("mpl-2.0", "hereby grants", 3, r"each contributor hereby grants you a world wide royalty free non exclusive license"),
    ("gpl-2.0", "your freedom", 3, rf"{_FREEDOM} license is intended"),
    ("lgpl-2.1", "your freedom", 3, rf"{_FREEDOM} licenses are intended"),
    ("gpl-3.0", "free copyleft", 3, r"the gnu general public license is a free copyleft license"),
    ("agpl-3.0", "free copyleft", 3, r"the gnu affero general public license is a free copyleft license"),
    ("gpl-2.0", "as published by", 3, rf"gnu {_AS_PUBLISHED} 2"),
    ("gpl-3.0", "as published by", 3, rf"gnu {_AS_PUBLISHED} 3"),
    ("lgpl-2.1", "as published by", 3, rf"gnu lesser {_AS_PUBLISHED} 2 1"),
    ("lgpl-3.0", "as published by", 3, rf"gnu lesser {_AS_PUBLISHED} 3"),
    ("agpl-3.0", "as published by", 3, rf"gnu affero {_AS_PUBLISHED} 3"),
    ("zlib", "plainly marked", 3, r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", 3, r"this is free and unencumbered software released into the public domain"),
]
_TEXT_CONFIDENCE = 0.90


class Rule(NamedTuple):
    label: str
    keyword: bytes
    priority: int
    confidence: float
    pattern: re.Pattern


def signature_rules() -> list[Rule]:
    """Every statement form for every licence name, the licence texts and the notices, by priority."""
    made = [
        Rule(label, keyword.encode(), priority, confidence, re.compile(rf"(?<= ){form.replace('{name}', name)}(?= )".encode()))
        for label, keyword, name in LICENCES
        for priority, confidence, form in STATEMENTS + [_NAMED] * ("licen" in name)
    ]
    made += [Rule(t[0], t[1].encode(), t[2], _TEXT_CONFIDENCE, re.compile(rf"(?<= ){t[3]}(?= )".encode())) for t in TEXTS]
    made += [Rule(n[0], n[1].encode(), n[2], n[3], re.compile(rf"(?<= ){n[4]}(?= )".encode())) for n in NOTICES]
    return sorted(made, key=lambda rule: rule.priority)


# Every rule's match contains one of these, so most texts need no further look.
_HINTS = (b"licen", b" under ", b"rights reserved", b"public domain", b"proprietary", b"subject to", b"governed by", b" see ")
_HINTS += tuple({text[1].encode() for text in TEXTS})
_STRETCH = 256
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def detections(words: bytes, rules: list[Rule]) -> list[tuple[int, int, Rule]]:
    """The matches that stand, as (start, end, rule) in bytes.

    Rules are tried by priority and, within one, longer matches first; a
    match inside the span of one that already stands is dropped.
    """
    if not any(hint in words for hint in _HINTS):
        return []
    has: dict[bytes, bool] = {}
    found = []
    for rule in rules:
        if rule.keyword not in has:
            has[rule.keyword] = rule.keyword in words
        if has[rule.keyword]:
            found += [(*m.span(m.lastindex or 0), rule) for m in rule.pattern.finditer(words)]
    found.sort(key=lambda d: (d[2].priority, d[0] - d[1], d[0], d[2].label))
    standing: list[tuple[int, int, Rule]] = []
    spans: dict[int, list[tuple[int, int]]] = defaultdict(list)  # what stands in each stretch of the text
    for start, end, rule in found:
        if not any(a <= start and end <= b for a, b in spans[start // _STRETCH]):
            standing.append((start, end, rule))
            for stretch in range(start // _STRETCH, end // _STRETCH + 1):
                spans[stretch].append((start, end))
    return sorted(standing, key=lambda d: d[:2])


def _places(words: bytes, phrase: bytes) -> list[int]:
    """Byte offsets of the phrase between spaces; matches may share a space."""
    places, at = [], words.find(phrase)
    while at >= 0:
        places.append(at)
        at = words.find(phrase, at + 1)
    return places


_RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
    ]
)


def scan_text(text: str | None, rules: list[Rule]) -> dict:
    """Phrase places, labels and confidence of one text; a null text has no words."""
    listed = (text or "").encode().translate(_TO_WORDS).split()
    words = b" " + b" ".join(listed) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        found = _places(words, f" {phrase} ".encode())
        if found:
            places += found
            base.add(label)
    standing = detections(words, rules)
    return {
        "n_words": len(listed),
        "n_base": len(places),
        "first_word": words.count(b" ", 0, min(places)) if places else None,
        "last_word": words.count(b" ", 0, max(places)) if places else None,
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {rule.label for _, _, rule in standing})),
        "score": max([rule.confidence for _, _, rule in standing] + [0.5] * bool(base), default=0.0),
    }


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence statements of each document: doc_id and the fields of ``scan_text``.

    One row per input row, whatever its id; a null or empty text has no
    words, no places, empty label lists and score 0.
    """

    @F.arrow_udf(
        "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, "
        "base_labels: string, labels: string, score: double>"
    )
    def scanned(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = signature_rules()
        for batch in texts:
            yield pa.array([scan_text(text.as_py(), rules) for text in batch], type=_RESULT)

    return docs.select("doc_id", scanned("text").alias("found")).select("doc_id", "found.*")
