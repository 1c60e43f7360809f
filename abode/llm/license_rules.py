"""Signature rules of the license scan.

Rules are matched against texts reduced to lower-case words with one space
between them, so they need not deal with case, punctuation or line breaks.
"""

from __future__ import annotations

from typing import NamedTuple

# Precedence of a detection: a lower number wins over what it contains.
TAG, TEXT, NAME, MENTION = 1, 2, 3, 4

# License names: identifier, a phrase that every match contains, and the
# pattern of the name.
NAMES = """
0BSD|zero clause|(bsd )?zero clause bsd license
AFL-3.0|academic free|academic free license( version)? v?3 0
AGPL-1.0|affero|affero general public license( version)? v?1( 0)?
AGPL-3.0|affero|(gnu )?affero general public license( version)? ?v?3( 0)?
AGPL|affero|(gnu )?affero general public license
Apache-1.0|apache|apache (software )?license( version)? v?1 0
Apache-1.1|apache|apache (software )?license( version)? v?1 1
Apache-2.0|apache|apache (software )?license( version)? ?v?2( 0)?
APSL-2.0|apple public|apple public source license( version)? v?2( 0)?
Artistic-1.0|artistic|artistic license( version)? v?1( 0)?
Artistic-2.0|artistic|artistic license( version)? v?2( 0)?
Artistic|artistic|(perl )?artistic license
Beerware|beer|beer ?ware license
BlueOak-1.0.0|blue oak|blue oak model license( version)?( 1 0 0)?
BSD-2-Clause|bsd|(simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) license
BSD-3-Clause|bsd|((new|revised|modified) bsd|bsd 3 clause|3 clause bsd|three clause bsd) license
BSD-4-Clause|bsd|((original|old) bsd|bsd 4 clause|4 clause bsd|four clause bsd) license
BSD|bsd license|bsd license
BSL-1.0|boost|boost software license( version)?( v?1 0)?
BUSL-1.1|business source|business source license( version)?( v?1 1)?
CAL-1.0|cryptographic autonomy|cryptographic autonomy license( version)?( 1 0)?
CATOSL-1.1|computer associates|computer associates trusted open source license( 1 1)?
CC0-1.0|cc0|cc0( 1 0)?( universal)?
CC0-1.0|creative commons zero|creative commons zero( v)?( 1 0)?( universal)?( public domain dedication)?
CC-BY-2.0|cc by|cc by 2 0
CC-BY-2.5|cc by|cc by 2 5
CC-BY-3.0|cc by|cc by 3 0
CC-BY-4.0|cc by|cc by 4 0
CC-BY-4.0|creative commons|creative commons attribution 4 0( international)?( public)?( license)?
CC-BY-3.0|creative commons|creative commons attribution 3 0( unported)?( license)?
CC-BY-NC-3.0|cc by nc|cc by nc 3 0
CC-BY-NC-4.0|cc by nc|cc by nc 4 0
CC-BY-NC-4.0|noncommercial|creative commons attribution noncommercial 4 0( international)?( public)?( license)?
CC-BY-NC-ND-4.0|cc by nc nd|cc by nc nd 4 0
CC-BY-NC-SA-3.0|cc by nc sa|cc by nc sa 3 0
CC-BY-NC-SA-4.0|cc by nc sa|cc by nc sa 4 0
CC-BY-ND-4.0|cc by nd|cc by nd 4 0
CC-BY-SA-3.0|cc by sa|cc by sa 3 0
CC-BY-SA-4.0|cc by sa|cc by sa 4 0
CC-BY-SA-4.0|alike|creative commons attribution share ?alike 4 0( international)?( public)?( license)?
CC|creative commons|creative commons( public)? license
CDDL-1.0|development and distribution|common development and distribution license( version)?( 1 0)?
CDDL-1.1|development and distribution|common development and distribution license( version)? 1 1
CECILL-2.1|cecill|cecill( free software)? license( agreement)?( version)?( v?2 1)?
CECILL-B|cecill b|cecill b( free software)? license( agreement)?
CECILL-C|cecill c|cecill c( free software)? license( agreement)?
CPAL-1.0|public attribution|common public attribution license( version)?( 1 0)?
CPL-1.0|common public license|common public license( version)?( 1 0)?
ECL-2.0|educational community|educational community license( version)?( 2 0)?
EFL-2.0|eiffel|eiffel forum license( version)?( 2 0)?
Elastic-2.0|elastic license|elastic license( version)?( v?2 0)?
EPL-1.0|eclipse public|eclipse public license( version)?( v?1 0)?
EPL-2.0|eclipse public|eclipse public license( version)? v?2( 0)?
EUDatagrid|datagrid|eu datagrid software license
EUPL-1.1|european union public|european union public licen[cs]e( version)? v?1 1
EUPL-1.2|european union public|european union public licen[cs]e( version)?( v?1 2)?
Fair|fair license|fair license
FTL|freetype|freetype( project)? license
GFDL-1.1|free documentation|(gnu )?free documentation license( version)? v?1 1
GFDL-1.2|free documentation|(gnu )?free documentation license( version)? v?1 2
GFDL-1.3|free documentation|(gnu )?free documentation license( version)?( v?1 3)?
GPL-1.0|general public license|(gnu )?general public license( version)? ?v?1( 0)?
GPL-2.0|general public license|(gnu )?general public license( version)? ?v?2( 0)?
GPL-2.0-or-later|general public license|(gnu )?general public license( version)? ?v?2( 0)? or( at your option)?( any)? later( version)?
GPL-3.0|general public license|(gnu )?general public license( version)? ?v?3( 0)?
GPL-3.0-or-later|general public license|(gnu )?general public license( version)? ?v?3( 0)? or( at your option)?( any)? later( version)?
GPL|gnu general public|gnu general public license
HPND|historical permission|historical permission notice and disclaimer
ICU|icu license|icu license
IJG|jpeg group|independent jpeg group license
IPL-1.0|ibm public|ibm public license( version)?( v?1 0)?
ISC|isc license|isc license
JSON|json license|json license
LAL-1.3|free art|free art license( 1 3)?
LGPL-2.0|library general public|(gnu )?library general public license( version)?( v?2( 0)?)?
LGPL-2.1|lesser general public|(gnu )?lesser general public license( version)? v?2 1
LGPL-3.0|lesser general public|(gnu )?lesser general public license( version)? ?v?3( 0)?
LGPL|lesser general public|(gnu )?lesser general public license
libpng-2.0|libpng|(png reference library|libpng) license( version)?( 2( 0)?)?
LPL-1.02|lucent public|lucent public license( version)?( 1 02)?
LPPL-1.3c|latex project|latex project public license( version)?( v?1 3c)?
MIT|mit license|mit license
MIT|expat|expat license
MIT-0|no attribution|mit no attribution license
MPL-1.0|mozilla public|mozilla public license( version)? v?1 0
MPL-1.1|mozilla public|mozilla public license( version)? v?1 1
MPL-2.0|mozilla public|mozilla public license( version)? ?v?2( 0)?
MPL|mozilla public|mozilla public license
MS-PL|microsoft public|microsoft public license( ms pl)?
MS-RL|microsoft reciprocal|microsoft reciprocal license( ms rl)?
MulanPSL-2.0|mulan|mulan permissive software license( version)?( v?2)?
NCSA|university of illinois|university of illinois( ncsa)?( open source)? license
NPL-1.1|netscape public|netscape public license( version)?( v?1 1)?
ODbL-1.0|open database|open (data commons open )?database license( version)?( v?1 0)?
ODC-By-1.0|data commons attribution|open data commons attribution license( version)?( v?1 0)?
PDDL-1.0|public domain dedication|(open data commons )?public domain dedication( and)? license( 1 0)?
OFL-1.1|open font|(sil )?open font license( version)?( v?1 1)?
OLDAP-2.8|openldap|openldap public license( version)?( v?2 8)?
OpenSSL|openssl|openssl license
OSL-3.0|open software license|open software license( version)?( v?3 0)?
PHP-3.01|php license|php license( version)?( v?3 01)?
PostgreSQL|postgresql|postgresql licen[cs]e
PSF-2.0|python software|python software foundation license( version)?( 2)?
QPL-1.0|q public|q public license( version)?( 1 0)?
Ruby|ruby license|ruby license
SISSL|industry standards|sun industry standards source license
SSPL-1.0|server side public|server side public license( version)?( v?1( 0)?)?
TCL|tcl|tcl( tk)? license
Unicode-DFS-2016|unicode|unicode license( agreement)?( data files and software)?
UPL-1.0|universal permissive|universal permissive license( version)?( v?1 0)?
Unlicense|unlicense|(the )?unlicense
Vim|vim license|vim license
W3C|w3c|w3c software( notice)?( and)?( document)? license
WTFPL|do what the|do what the f[a-z]+ you want to public license
X11|x11 license|x11 license
Zend-2.0|zend|zend( engine)? license( version)?( 2 0+)?
Zlib|zlib|zlib( libpng)? license
ZPL-2.1|zope public|zope public license( version)?( zpl)?( v?2 1)?
"""

# Sentences that only the named license's own text or notice contains.
TEXTS = """
Apache-2.0|you may not use this file|you may not use this file except in compliance with the license
AGPL-3.0|remote network interaction|remote network interaction use with the gnu general public license
BSD|redistribution and use|redistribution and use in source and binary forms with or without modification are permitted
BSD-3-Clause|endorse or promote|may be used to endorse or promote products derived from this software without specific prior written permission
GPL|free software you can redistribute|this program is free software you can redistribute it and or modify it
GPL|everyone is permitted|everyone is permitted to copy and distribute verbatim copies of this license document
ISC|with or without fee|permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
LGPL|free software you can redistribute|this library is free software you can redistribute it and or modify it
MIT|free of charge|permission is hereby granted free of charge to any person obtaining a copy
MPL-2.0|source code form is subject|this source code form is subject to the terms of the mozilla public license
Public-Domain|public domain|(released|placed|dedicated)( in)?( in?to)? the public domain
Unlicense|free and unencumbered|this is free and unencumbered software released into the public domain
"""

# Phrases counted as such wherever they stand, whatever contains them.
MENTIONS = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Only texts in which this is found can match any rule.
ANCHOR = r"(?i)licen[cs]e|redistribution|redistribute|permission|public[^a-z]+domain|cc0|cc[^a-z]+by|creative[^a-z]+commons"


class Rule(NamedTuple):
    label: str
    rank: int
    phrase: str
    pattern: str


def _lines(table: str) -> list[list[str]]:
    return [line.split("|", 2) for line in table.strip().splitlines()]


def rules() -> list[Rule]:
    """All rules in order of precedence: tags such as ``SPDX-License-Identifier:
    MIT``, sentences of license texts, names, and plain mentions."""
    names, out = _lines(NAMES), []
    for label in dict.fromkeys(n[0] for n in names):
        words = " ".join("".join(c if c.isalnum() else " " for c in label.lower()).split())
        out.append(Rule(label, TAG, "license identifier", f"(spdx )?license identifier {words}( only| or later)?"))
        out.append(Rule(label, TAG, "licenses", f"(opensource|spdx) org licenses {words}"))
    out += [Rule(label, TEXT, phrase, pattern) for label, phrase, pattern in _lines(TEXTS)]
    out += [Rule(label, NAME, phrase, pattern) for label, phrase, pattern in names]
    return out + [Rule(label, MENTION, phrase, phrase) for label, phrase in MENTIONS.items()]
