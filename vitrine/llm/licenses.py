"""License notices in text, by an ordered list of signature rules.

A text is first reduced to its words (letters, digits and anything beyond ASCII), joined
by single blanks, so punctuation and line breaks do not matter. A rule is a regular
expression over that text and is tried only if its keyword occurs. Rules stand in order of
priority: a detection is suppressed if it lies within one of a higher rule. Rules of the
fixed vocabulary (``PHRASES``) are reported wherever they match and are never suppressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

NOTICES_TYPE = ("words int, notices array<struct<label:string,first_word:int,end_word:int,"
                "score:double,phrase:boolean>>")


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: bytes
    pattern: re.Pattern
    score: float
    phrase: bool = False


# Phrase -> label; reported at every place where the words stand side by side.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Identifiers that follow a machine-readable license tag.
TAGGED = """
0BSD AFL-2.1 AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0
BSD-1-Clause BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1 CC0-1.0 CC-BY-3.0 CC-BY-4.0
CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CPL-1.0
ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ISC LGPL-2.0
LGPL-2.1 LGPL-3.0 LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 OFL-1.1
OSL-3.0 PostgreSQL PSF-2.0 QPL-1.0 Ruby SSPL-1.0 Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C WTFPL X11
Zlib ZPL-2.1
""".split()

# label | keyword | expression over the reduced text, highest priority first. ``%v`` stands
# for an optional "version" or "v", ``%l`` for "license" in either spelling.
NOTICES = r"""
mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
isc | permission to use copy modify | permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted
hpnd | permission to use copy modify | permission to use copy modify and distribute this software and its documentation for any purpose
bsl-1.0 | permission is hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
ofl-1.1 | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of the font software
bsd-4-clause | redistribution and use | redistribution and use in source and binary forms .{0,900}all advertising materials mentioning features
bsd-3-clause | redistribution and use | redistribution and use in source and binary forms .{0,1200}neither the name
bsd-2-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
zlib | this software is provided as is | this software is provided as is without any express or implied warranty in no event will the authors be held liable
unlicense | public domain | this is free and unencumbered software released into the public domain
wtfpl | you just do what | you just do what the fuck you want to
agpl-3.0 | affero | gnu affero general public %l( as published by the free software foundation)?( either)? %v3( 0)?
agpl-1.0 | affero | affero general public %l %v1( 0)?
agpl | affero | (gnu )?affero general public %l
lgpl-3.0 | lesser | gnu lesser general public %l( as published by the free software foundation)?( either)? %v3( 0)?
lgpl-2.1 | lesser | gnu lesser general public %l( as published by the free software foundation)?( either)? %v2 1
lgpl-2.0 | library general | gnu library general public %l( as published by the free software foundation)?( either)? %v2( 0)?
lgpl | lesser | (gnu )?lesser general public %l
gpl-3.0-or-later | general public | gnu general public %l( as published by the free software foundation)?( either)? %v3( 0)? (of the license )?or (at your option )?any later version
gpl-2.0-or-later | general public | gnu general public %l( as published by the free software foundation)?( either)? %v2( 0)? (of the license )?or (at your option )?any later version
gpl-3.0 | general public | (gnu )?general public %l( as published by the free software foundation)?( either)? %v3( 0)?
gpl-2.0 | general public | (gnu )?general public %l( as published by the free software foundation)?( either)? %v2( 0)?
gpl-1.0 | general public | (gnu )?general public %l( as published by the free software foundation)?( either)? %v1( 0)?
gpl-3.0 | gplv3 | (gnu )?gplv3
gpl-2.0 | gplv2 | (gnu )?gplv2
gpl-3.0 | gpl | (gnu )?gpl %v3( 0)?
gpl-2.0 | gpl | (gnu )?gpl %v2( 0)?
lgpl-3.0 | lgpl | (gnu )?lgpl %v3( 0)?
lgpl-2.1 | lgpl | (gnu )?lgpl %v2 1
gfdl-1.3 | free documentation | gnu free documentation %l %v1 3
gfdl-1.2 | free documentation | gnu free documentation %l %v1 2
gfdl | free documentation | gnu free documentation %l
apache-2.0 | apache | licensed under the apache %l %v2 0( the license you may not use this file except in compliance with the license)?
apache-2.0 | apache | apache (software )?%l %v2( 0)?
apache-2.0 | apache | apache org licenses license 2 0
apache-1.1 | apache | apache (software )?%l %v1 1
apache-1.0 | apache | apache (software )?%l %v1 0
apache | apache | licensed under the apache %l
mpl-2.0 | mozilla | (subject to the terms of the )?mozilla public %l %v2( 0)?
mpl-1.1 | mozilla | mozilla public %l %v1 1
mpl-1.0 | mozilla | mozilla public %l %v1 0
mpl | mozilla | mozilla public %l
epl-2.0 | eclipse | eclipse public %l %v2( 0)?
epl-1.0 | eclipse | eclipse public %l %v1( 0)?
epl | eclipse | eclipse public %l
edl-1.0 | eclipse | eclipse distribution %l( %v1 0)?
cpl-1.0 | common public | common public %l( %v1 0)?
cddl-1.1 | common development | common development and distribution %l( cddl)? %v1 1
cddl-1.0 | common development | common development and distribution %l( cddl)?( %v1 0)?
cpal-1.0 | common public attribution | common public attribution %l( %v1 0)?
bsl-1.0 | boost | boost software %l( %v1 0)?
busl-1.1 | business source | business source %l( %v1 1)?
sspl-1.0 | server side public | server side public %l( %v1)?
elastic-2.0 | elastic | elastic %l %v2( 0)?
eupl-1.2 | european union public | european union public %l %v1 2
eupl-1.1 | european union public | european union public %l %v1 1
eupl | european union public | european union public %l
cecill | cecill | cecill (free software )?%l( agreement)?( %v2 1)?
artistic-2.0 | artistic | (the )?artistic %l %v?2( 0)?
artistic-1.0 | artistic | (the )?artistic %l
afl-3.0 | academic free | academic free %l %v3( 0)?
afl | academic free | academic free %l
osl-3.0 | open software | open software %l %v3( 0)?
ecl-2.0 | educational community | educational community %l( %v2 0)?
apsl-2.0 | apple public | apple public source %l( %v2 0)?
ms-pl | microsoft | microsoft public %l
ms-rl | microsoft | microsoft reciprocal %l
python | python software | python software foundation %l( %v2)?
php-3.01 | php | php %l %v3 01
ruby | ruby | same terms as ruby
perl | perl | same terms as perl( itself)?
postgresql | postgresql | postgresql %l
openssl | openssl | openssl %l
ncsa | ncsa | university of illinois ncsa open source %l
w3c | w3c | w3c software (notice and )?%l
zpl-2.1 | zope | zope public %l( %v2 1)?
qpl-1.0 | q public | q public %l( %v1 0)?
ofl-1.1 | open font | sil open font %l( %v1 1)?
lppl-1.3 | latex | latex project public %l( %v1 3c?)?
unicode | unicode | unicode (inc )?%l agreement
upl-1.0 | universal permissive | universal permissive %l( %v1 0)?
mulan-2.0 | mulan | mulan (permissive software|psl) %l? ?%v2
blueoak-1.0.0 | blue oak | blue oak model %l( 1 0 0)?
odbl-1.0 | open database | open (data commons )?open database %l|open database %l( odbl)?( %v1 0)?
odc-by-1.0 | open data commons | open data commons attribution %l
pddl-1.0 | open data commons | open data commons public domain dedication
ogl-uk-3.0 | open government | open government licence( for public sector information)? %v3( 0)?
ogl-uk | open government | open government licence
cc0-1.0 | creative | creative ?commons org publicdomain zero 1 0
cc0-1.0 | cc0 | cc0( 1 0)?( universal)?( public domain dedication)?
cc-by-nc-nd-4.0 | creative | creative ?commons org licenses by nc nd 4 0
cc-by-nc-sa-4.0 | creative | creative ?commons org licenses by nc sa 4 0
cc-by-nc-4.0 | creative | creative ?commons org licenses by nc 4 0
cc-by-nd-4.0 | creative | creative ?commons org licenses by nd 4 0
cc-by-sa-4.0 | creative | creative ?commons org licenses by sa 4 0
cc-by-sa-3.0 | creative | creative ?commons org licenses by sa 3 0
cc-by-4.0 | creative | creative ?commons org licenses by 4 0
cc-by-3.0 | creative | creative ?commons org licenses by 3 0
cc-by-nc-nd-4.0 | creative | creative commons attribution non ?commercial no ?deriv(ative)?s 4 0( international)?( %l)?
cc-by-nc-sa-4.0 | creative | creative commons attribution non ?commercial share ?alike 4 0( international)?( %l)?
cc-by-nc-4.0 | creative | creative commons attribution non ?commercial 4 0( international)?( %l)?
cc-by-sa-4.0 | creative | creative commons attribution share ?alike 4 0( international)?( %l)?
cc-by-sa-3.0 | creative | creative commons attribution share ?alike 3 0( unported)?( %l)?
cc-by-4.0 | creative | creative commons attribution 4 0( international)?( %l)?
cc-by-3.0 | creative | creative commons attribution 3 0( unported)?( %l)?
cc-by-nc-nd | cc by | cc by nc nd( [1-4] 0)?
cc-by-nc-sa | cc by | cc by nc sa( [1-4] 0)?
cc-by-nc | cc by | cc by nc( [1-4] 0)?
cc-by-nd | cc by | cc by nd( [1-4] 0)?
cc-by-sa-4.0 | cc by | cc by sa 4 0
cc-by-sa-3.0 | cc by | cc by sa 3 0
cc-by-sa | cc by | cc by sa
cc-by-4.0 | cc by | cc by 4 0
cc-by-3.0 | cc by | cc by 3 0
creative-commons | creative | creative commons (attribution )?%l
mit | mit | (licensed|released|distributed|available|published) under (the )?(terms of the )?mit( %l)?
mit | mit | mit %l
x11 | x11 | x11 %l
bsd-3-clause | bsd | (3|three) clause (modified )?bsd( %l)?|(new|modified|revised) bsd %l|bsd 3 clause( %l)?
bsd-2-clause | bsd | (2|two) clause (simplified )?bsd( %l)?|(simplified|freebsd) bsd %l|bsd 2 clause( %l)?
bsd-4-clause | bsd | (4|four) clause bsd( %l)?|original bsd %l|bsd 4 clause( %l)?
bsd | bsd | bsd (style )?%l
isc | isc | isc %l
zlib | zlib | zlib (libpng )?%l
unlicense | unlicense | (the )?unlicense
wtfpl | wtfpl | wtfpl
beerware | beer | beer ?ware( %l)?
public-domain | public domain | (released|placed|dedicated|is) (in|into|to) the public domain
public-domain | public domain | public domain dedication
proprietary | proprietary | proprietary and confidential
proprietary | unauthorized | unauthorized (copying|reproduction|use) of this (file|document|material|work)( via any medium)? is (strictly )?prohibited
proprietary | without | without (the )?(prior |express )?(written )?permission of the (copyright (holder|owner)|publisher|author)
no-redistribution | redistributed | may not be (published broadcast rewritten or )?redistributed
copyright | copyright | copyright (c )?(19|20)\d\d( (19|20)\d\d)?
"""


def _expression(text: str) -> re.Pattern:
    """An expression that matches whole words of the reduced text."""
    text = text.replace("%v?", "(?:version |v ?)?").replace("%v", "(?:version |v ?)?").replace("%l", "licen[cs]e")
    return re.compile(f"(?<= )(?:{text})(?= )".encode())


@lru_cache(maxsize=1)
def signatures() -> tuple[Signature, ...]:
    """All rules, highest priority first: tags, then notices, then the fixed phrases."""
    rules = []
    for name in sorted(TAGGED, key=len, reverse=True):
        words = " ".join(re.findall(r"[a-z0-9]+", name.lower()))
        rules.append(Signature(name.lower(), b"spdx license identifier",
                               _expression(f"spdx license identifier {words}"), 1.0))
    for line in NOTICES.strip().splitlines():
        label, keyword, text = (part.strip() for part in line.split(" | ", 2))
        # The more words a signature fixes, the surer it is.
        rules.append(Signature(label, keyword.encode(), _expression(text),
                               min(0.5 + 0.1 * len(text.split()), 0.95)))
    for phrase, label in PHRASES.items():
        rules.append(Signature(label, phrase.encode(), _expression(phrase), 0.6, phrase=True))
    return tuple(rules)


# Bytes of the reduced text: A-Z in lower case, other ASCII letters and digits and all
# bytes of non-ASCII characters as they are, everything else blank.
_REDUCED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def notices(text: str | None) -> tuple[int, list[tuple[str, int, int, float, bool]]]:
    """The number of words of a text and its (label, first word, end word, score, phrase)
    detections by first word. Null and empty texts have none."""
    words = (text or "").encode("utf-8", "replace").translate(_REDUCED).split()
    reduced = b" " + b" ".join(words) + b" "
    present: dict[bytes, bool] = {}
    kept: list[tuple[int, int, Signature]] = []
    for rule in signatures():
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in reduced
        if not present[rule.keyword]:
            continue
        higher = list(kept)
        for match in rule.pattern.finditer(reduced):
            start, end = match.span()
            if rule.phrase or not any(s <= start and end <= e for s, e, _ in higher):
                kept.append((start, end, rule))
    found, done, word = [], 1, 0
    for start, end, rule in sorted(kept, key=lambda k: (k[0], k[1], k[2].label)):
        word += reduced.count(b" ", done, start)
        done = start
        found.append((rule.label, word, word + reduced.count(b" ", start, end) + 1, rule.score, rule.phrase))
    return len(words), found


def license_notices(text: str | Column) -> Column:
    """Word count and license detections of a text column, as struct<words, notices>."""
    fields = ("label", "first_word", "end_word", "score", "phrase")

    @F.pandas_udf(NOTICES_TYPE)
    def detected(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [notices(t) for t in texts]
            yield pd.DataFrame({"words": [n for n, _ in rows],
                                "notices": [[dict(zip(fields, f)) for f in found] for _, found in rows]})

    return detected(F.col(text) if isinstance(text, str) else text)
