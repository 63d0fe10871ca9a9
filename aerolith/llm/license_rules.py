"""Signature rules for licences, in order of priority.

Rules read a text as its words in lower case, joined by one blank ("Apache-2.0" is
``apache 2 0``).  ``NAMES`` lists, for each label, the words that gate its patterns and one
regular expression for the names that the licence goes by; more specific licences come before
general ones.  ``signatures`` derives three rules from each: a notice that grants the licence, a
tag with its short identifier, and the bare name.  ``SENTENCES`` are typical sentences of licence
texts, and ``PHRASES`` are always reported, whatever else covers them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# label | words of which any match holds one | pattern
NAMES = r"""
agpl-3.0-or-later | affero agpl | (gnu )?(affero general public license|agpl)( version |( v ?)|v| )?3( 0)? (or later|or any later version|or at your option any later version)
agpl-3.0 | affero agpl | (gnu )?(affero general public license|agpl)( version |( v ?)|v| )?3( 0)?( only)?
agpl-1.0 | affero agpl | (affero general public license|agpl)( version |( v ?)|v| )?1( 0)?
agpl | affero agpl | (gnu )?affero general public license|(gnu )?agpl
lgpl-3.0-or-later | lesser lgpl | (gnu )?(lesser general public license|lgpl)( version |( v ?)|v| )?3( 0)? (or later|or any later version|or at your option any later version)
lgpl-3.0 | lesser lgpl | (gnu )?(lesser general public license|lgpl)( version |( v ?)|v| )?3( 0)?( only)?
lgpl-2.1-or-later | lesser lgpl | (gnu )?(lesser general public license|lgpl)( version |( v ?)|v| )?2 1 (or later|or any later version|or at your option any later version)
lgpl-2.1 | lesser lgpl | (gnu )?(lesser general public license|lgpl)( version |( v ?)|v| )?2 1( only)?
lgpl-2.0 | library lgpl | (gnu )?(library general public license|lgpl)( version |( v ?)|v| )?2( 0)?( only)?
lgpl | lesser library lgpl | (gnu )?(lesser|library) general public license|(gnu )?lgpl
gpl-3.0-or-later | general gpl | (gnu )?(general public license|gpl)( version |( v ?)|v| )?3( 0)? (or later|or any later version|or at your option any later version)
gpl-3.0 | general gpl | (gnu )?(general public license|gpl)( version |( v ?)|v| )?3( 0)?( only)?
gpl-2.0-or-later | general gpl | (gnu )?(general public license|gpl)( version |( v ?)|v| )?2( 0)? (or later|or any later version|or at your option any later version)
gpl-2.0-with-classpath | classpath | (gnu )?(general public license|gpl)( version |( v ?)|v| )?2( 0)? with( the)? classpath exception
gpl-2.0 | general gpl | (gnu )?(general public license|gpl)( version |( v ?)|v| )?2( 0)?( only)?
gpl-1.0 | general gpl | (gnu )?(general public license|gpl)( version |( v ?)|v| )?1( 0)?( only)?
gpl | gpl gnu | gnu general public license|(gnu )?gpl
gfdl-1.3 | documentation gfdl | (gnu )?(free documentation license|gfdl)( version |( v ?)|v| )?1 3
gfdl-1.2 | documentation gfdl | (gnu )?(free documentation license|gfdl)( version |( v ?)|v| )?1 2
gfdl | documentation gfdl | (gnu )?free documentation license|gfdl
apache-2.0-with-llvm | llvm | apache (license )?(version |v)?2 0 with( the)? llvm exceptions?
apache-2.0 | apache | apache( software)?( license)?( version |( v ?)|v| )?2( 0)?
apache-1.1 | apache | apache( software)?( license)?( version |( v ?)|v| )?1 1
apache-1.0 | apache | apache( software)?( license)?( version |( v ?)|v| )?1 0
apache | apache | apache( software)? license
mit-0 | mit | mit 0|mit no attribution( license)?
mit-modern | mit | mit modern variant
x11 | x11 | (the )?x11 license|mit x11( license)?
mit | mit expat | (the )?mit license|(the )?expat license|license mit|mit licensed
bsd-4-clause | bsd | (original|old|4 clause|four clause) bsd( license)?|bsd 4 clause( license)?
bsd-3-clause-clear | clear | (the )?clear bsd license|bsd 3 clause clear
bsd-3-clause | bsd | (new|modified|revised|3 clause|three clause) bsd( license)?|bsd 3 clause( license)?
bsd-2-clause-patent | bsd | bsd (2 clause )?(plus )?patent( license)?
bsd-2-clause | bsd | (simplified|freebsd|2 clause|two clause) bsd( license)?|bsd 2 clause( license)?
0bsd | 0bsd bsd | 0bsd|(zero clause|0 clause) bsd( license)?|bsd zero clause( license)?
bsd | bsd | bsd (style )?license|bsd licensed
isc | isc consortium | (the )?isc license|internet systems consortium license
mpl-2.0-no-copyleft | mozilla mpl | (mozilla public license|mpl)( version |( v ?)|v| )?2 0 no copyleft exception
mpl-2.0 | mozilla mpl | (mozilla public license|mpl)( version |( v ?)|v| )?2( 0)?
mpl-1.1 | mozilla mpl | (mozilla public license|mpl)( version |( v ?)|v| )?1 1
mpl-1.0 | mozilla mpl | (mozilla public license|mpl)( version |( v ?)|v| )?1 0
mpl | mozilla | mozilla public license
epl-2.0 | eclipse epl | (eclipse public license|epl)( version |( v ?)|v| )?2( 0)?
epl-1.0 | eclipse epl | (eclipse public license|epl)( version |( v ?)|v| )?1( 0)?
epl | eclipse | eclipse public license
edl-1.0 | eclipse | eclipse distribution license( version| v)?( 1 0)?
eupl-1.2 | eupl union | (european union public licen[cs]e|eupl)( version |( v ?)|v| )?1 2
eupl-1.1 | eupl union | (european union public licen[cs]e|eupl)( version |( v ?)|v| )?1 1
eupl | eupl union | european union public licen[cs]e|eupl
cddl-1.1 | cddl development | (common development and distribution license|cddl)( version |( v ?)|v| )?1 1
cddl-1.0 | cddl development | (common development and distribution license|cddl)( version |( v ?)|v| )?1( 0)?
cddl | cddl development | common development and distribution license|cddl
cpl-1.0 | common | common public license( version| v)?( 1 0)?
ipl-1.0 | ibm | ibm public license( version| v)?( 1 0)?
cpal-1.0 | attribution cpal | (common public attribution license|cpal)( version| v)?( 1 0)?
artistic-2.0 | artistic | artistic license( version |( v ?)|v| )?2( 0)?|artistic 2 0
artistic-1.0 | artistic | artistic license( version |( v ?)|v| )?1( 0)?|artistic 1 0
artistic | artistic | (the )?(perl )?artistic license
bsl-1.0 | boost | boost software license( version| v)?( 1 0)?
busl-1.1 | business | business source license( version| v)?( 1 1)?
sspl-1.0 | sspl server | server side public license( version| v)?( 1)?|sspl
elastic-2.0 | elastic | elastic license( version| v)?( ?2( 0)?)?
commons-clause | clause | commons clause( license condition)?
polyform-noncommercial | polyform | polyform noncommercial( license)?( 1 0 0)?
polyform-small-business | polyform | polyform small business( license)?( 1 0 0)?
zlib-acknowledgement | zlib | zlib libpng( license)? with acknowledge?ment
zlib | zlib | zlib( libpng)? license
libpng | libpng png | (png reference library|libpng) license( version| v)?( 2)?
unlicense | unlicense | (the )?unlicense
wtfpl | wtfpl fuck | wtfpl|do what the fuck you want to public license
beerware | beerware beer | (the )?beer ?ware license
json | json | (the )?json license
python-2.0 | psf python | (python software foundation|psf) license( version| v)?( 2)?|python license
php-3.01 | php | php license( version| v)?( 3 0 1| 3 01)
php | php | (the )?php license
ruby | ruby | (the )?ruby license
openssl | openssl | (dual )?openssl( ssleay)? license
curl | curl | (the )?curl license
postgresql | postgresql | postgresql licen[cs]e
ncsa | ncsa illinois | (university of illinois )?ncsa (open source )?license
upl-1.0 | universal | universal permissive license( version| v)?( 1 0)?
afl-3.0 | academic | academic free license( version| v)?( 3 0)?
osl-3.0 | osl open | open software license( version| v)?( 3 0)?|osl 3 0
ecl-2.0 | educational | educational community license( version| v)?( 2 0)?
ms-pl | microsoft ms | microsoft public license|ms pl
ms-rl | microsoft ms | microsoft reciprocal license|ms rl
cecill-b | cecill | cecill b( license)?
cecill-c | cecill | cecill c( license)?
cecill-2.1 | cecill | cecill( free software license agreement)?( version| v)? 2 1
cecill | cecill | cecill( free software license agreement)?
qpl-1.0 | qpl public | q public license( version| v)?( 1 0)?
sleepycat | sleepycat | sleepycat license
vim | vim | (the )?vim license
w3c | w3c | w3c software( notice)?( and)?( document)? license
sil-ofl-1.1 | sil ofl font | (sil )?open font license( version| v)?( 1 1)?|ofl 1 1
bitstream-vera | vera | bitstream vera( fonts?)?( license| copyright)
odbl-1.0 | odbl database | (open data commons )?open database license( version| v)?( 1 0)?|odbl( 1 0)?
odc-by-1.0 | odc commons | open data commons attribution license( version| v)?( 1 0)?|odc by( 1 0)?
pddl-1.0 | pddl dedication | (open data commons )?public domain dedication and license|pddl( 1 0)?
cdla-permissive-2.0 | cdla community | (community data license agreement|cdla) permissive( version| v)?( 2 0)?
cdla-sharing-1.0 | cdla community | (community data license agreement|cdla) sharing( version| v)?( 1 0)?
ogl-3.0 | government | open government licen[cs]e( version| v)?( 3 0)?
ogl-canada | canada | open government licen[cs]e canada
etalab-2.0 | etalab ouverte | (etalab )?licence ouverte( version| v)?( 2 0)?|etalab 2 0
dl-de-by-2.0 | deutschland | datenlizenz deutschland( namensnennung)?( version)?( 2 0)?
cc-by-nc-nd-4.0 | cc commons | (cc|creative commons) (by nc nd|attribution non ?commercial no ?deriv(ative)?s)( version| v)? 4 0
cc-by-nc-nd-3.0 | cc commons | (cc|creative commons) (by nc nd|attribution non ?commercial no ?deriv(ative)?s)( version| v)? 3 0
cc-by-nc-nd | cc commons | (cc|creative commons) (by nc nd|attribution non ?commercial no ?deriv(ative)?s)
cc-by-nc-sa-4.0 | cc commons | (cc|creative commons) (by nc sa|attribution non ?commercial share ?alike)( version| v)? 4 0
cc-by-nc-sa-3.0 | cc commons | (cc|creative commons) (by nc sa|attribution non ?commercial share ?alike)( version| v)? 3 0
cc-by-nc-sa | cc commons | (cc|creative commons) (by nc sa|attribution non ?commercial share ?alike)
cc-by-nc-4.0 | cc commons | (cc|creative commons) (by nc|attribution non ?commercial)( version| v)? 4 0
cc-by-nc-3.0 | cc commons | (cc|creative commons) (by nc|attribution non ?commercial)( version| v)? 3 0
cc-by-nc | cc commons | (cc|creative commons) (by nc|attribution non ?commercial)
cc-by-nd-4.0 | cc commons | (cc|creative commons) (by nd|attribution no ?deriv(ative)?s)( version| v)? 4 0
cc-by-nd | cc commons | (cc|creative commons) (by nd|attribution no ?deriv(ative)?s)
cc-by-sa-4.0 | cc commons | (cc|creative commons) (by sa|attribution share ?alike)( version| v)? 4 0
cc-by-sa-3.0 | cc commons | (cc|creative commons) (by sa|attribution share ?alike)( version| v)? 3 0
cc-by-sa-2.5 | cc commons | (cc|creative commons) (by sa|attribution share ?alike)( version| v)? 2 5
cc-by-sa | cc commons | (cc|creative commons) (by sa|attribution share ?alike)
cc-by-4.0 | cc commons | (cc|creative commons) (by|attribution)( version| v)? 4 0
cc-by-3.0 | cc commons | (cc|creative commons) (by|attribution)( version| v)? 3 0
cc-by-2.0 | cc commons | (cc|creative commons) (by|attribution)( version| v)? 2 0
cc0-1.0 | cc0 zero | cc0( 1 0)?( universal)?|creative commons zero( version| v)?( 1 0)?( universal)?
cc-by | commons | creative commons attribution
cc | commons | creative commons licen[cs]e
public-domain | domain | (released|dedicated|placed|donated) (in|in ?to|to) the public domain
"""

# label | words of which any match holds one | pattern, for sentences that grant or refuse rights
SENTENCES = r"""
mit | deal | permission is hereby granted free of charge to any person obtaining a copy of this software .{0,200}?to deal in the software without restriction
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution redistributions | redistributions? (and use )?(of|in) source (code|and binary forms) (must retain|with or without modification)
zlib | misrepresented | the origin of this software must not be misrepresented
unlicense | unencumbered | this is free and unencumbered software released into the public domain
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute | you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
agpl | redistribute | you can redistribute it and or modify it under the terms of the gnu affero general public license
apache-2.0 | compliance | you may not use this file except in compliance with the license
public-domain | copyright rights | no (known )?copyright( restrictions)?|no rights reserved
proprietary | proprietary | (this (software|document|work|material) is |confidential and )proprietary( and confidential)?
proprietary | permission | (no part of this|may not be) .{0,80}?(reproduced|copied|distributed) .{0,120}?without( the)?( prior)?( express)?( written)? permission
proprietary | unauthori[sz]ed | unauthori[sz]ed (copying|reproduction|distribution|use) .{0,60}?is( strictly)? prohibited
non-commercial | commercial noncommercial | (for|limited to) (personal and )?non ?commercial (use|purposes) only|commercial use is (not permitted|prohibited)
copyright | copyright | copyright( c)? (19|20)[0-9]{2}
"""

# Always reported: label | words of which any match holds one | the phrase
PHRASES = """
cc-by | cc | cc by
gpl | general | general public license
reserved | reserved | all rights reserved
"""

GRANT = (r"(licensed|released|distributed|published|available|provided|offered|covered|governed|shared) (under|by|with) "
         r"(the )?((terms|conditions)( and conditions)? of )?(the |a )?")


@dataclass(frozen=True)
class Rule:
    """One signature; ``confidence`` says how surely a match states the licence of its text."""
    label: str
    gates: tuple[str, ...]
    pattern: str
    confidence: float
    always: bool = False


def _entries(table: str) -> list[list[str]]:
    return [[field.strip() for field in line.split(" | ")] for line in table.strip().splitlines()]


def signatures() -> list[Rule]:
    """All rules, the most important first."""
    names = [(label, _numbered(label, gates), pattern) for label, gates, pattern in _entries(NAMES)]
    sentences = [Rule(label, _spelt(gates), pattern, 0.9) for label, gates, pattern in _entries(SENTENCES)]
    tags = [Rule(label, ("spdx",), "spdx license identifier " + label.replace("-", " ").replace(".", " "), 1.0)
            for label, _, _ in sorted(names, key=lambda name: -len(name[0]))]
    grants = [Rule(label, gates, f"{GRANT}({pattern})( licen[cs]e)?", 1.0) for label, gates, pattern in names]
    bare = [Rule(label, gates, f"({pattern})", 0.6) for label, gates, pattern in names]
    phrases = [Rule(label, tuple(gates.split()), phrase, 0.5, always=True) for label, gates, phrase in _entries(PHRASES)]
    return tags + grants + sentences + bare + phrases


def _numbered(label: str, gates: str) -> tuple[str, ...]:
    """Gate words, also with the label's version written to them ("gpl3", "gplv3")."""
    version = re.search(r"-(\d+)", label)
    endings = ["", version[1], "v" + version[1]] if version else [""]
    return tuple(word + ending for word in gates.split() for ending in endings)


def _spelt(gates: str) -> tuple[str, ...]:
    """Gate words with both spellings of [sz]."""
    return tuple(dict.fromkeys(word.replace("[sz]", letter) for word in gates.split() for letter in "sz"))
