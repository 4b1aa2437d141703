"""Regex signatures for detecting licences and other usage rights statements.

Patterns match whole words in normalised text: lowercased, stripped of punctuation and joined by single spaces, so
"GPL-2.0+" becomes ``gpl 2 0``. A ``~`` prefix allows up to six intervening words before the prefixed word.
Literal words outside any group are the pattern's keywords; every pattern must have at least one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """A licence detection rule. Higher priority wins when matches overlap; unlabelled rules only suppress others."""

    label: str | None
    pattern: str
    priority: int
    confidence: float

    def keywords(self) -> list[str]:
        """Return the literal words required for a match, longest first."""
        flattened, n_replaced = self.pattern, 1
        while n_replaced:
            flattened, n_replaced = re.subn(r"\([^()]*\)", "_", flattened)
        words = {word for word in flattened.replace("~", "").split() if word.isalnum()}
        if not words or "|" in flattened or re.search(r" [?*{]", flattened):
            raise ValueError(
                f"the pattern {self.pattern!r} must spell out a word that every match has"
            )
        return sorted(words, key=lambda word: (-len(word), word))


_LICENSE_NAME_PATTERN = "(the |an? )?(gnu )?(lesser |affero )?(mit|apache|bsd|[al]?gpl|general|mozilla|cc|creative)"

# Each line in the rule tables below holds a label followed by a pattern.
_NEGATION_RULES = f"""
-             not (licen[cs]ed|released|distributed|available|covered) (under|by) {_LICENSE_NAME_PATTERN}
-             no longer (licen[cs]ed |released |available )?under {_LICENSE_NAME_PATTERN}
-             incompatible with {_LICENSE_NAME_PATTERN}
-             not in the public domain
-             public domain (name|names|registry|registrar)
-             mit licen[cs]e (plate|plates|office)
-             apache licen[cs]e (plate|plates)
"""

_SPDX_RULES = """
mit           spdx license identifier mit
mit-0         spdx license identifier mit 0
apache-2.0    spdx license identifier apache 2 0
gpl-2.0       spdx license identifier gpl 2 0( only| or later)?
gpl-3.0       spdx license identifier gpl 3 0( only| or later)?
lgpl-2.1      spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0      spdx license identifier lgpl 3 0( only| or later)?
agpl-3.0      spdx license identifier agpl 3 0( only| or later)?
bsd-2-clause  spdx license identifier bsd 2 clause
bsd-3-clause  spdx license identifier bsd 3 clause
mpl-2.0       spdx license identifier mpl 2 0
epl-2.0       spdx license identifier epl 2 0
isc           spdx license identifier isc
zlib          spdx license identifier zlib
bsl-1.0       spdx license identifier bsl 1 0
cc0-1.0       spdx license identifier cc0 1 0
unlicense     spdx license identifier unlicense
mit           opensource org licenses? mit
mit           mit license org
apache-2.0    apache org licenses license 2 0
gpl           gnu org (licenses|copyleft) gpl
gpl-2.0       gnu org licenses (old licenses )?gpl 2 0
gpl-3.0       gnu org licenses gpl 3 0
lgpl          gnu org (licenses|copyleft) (lgpl|lesser)
agpl-3.0      gnu org licenses agpl
gfdl          gnu org (licenses|copyleft) fdl
mpl-2.0       mozilla org mpl 2 0
epl-1.0       eclipse org legal epl v10
epl-2.0       eclipse org legal epl (2 0|v20)
bsl-1.0       boost org license 1 0
ofl           scripts sil org ofl
unlicense     unlicense org
cc-by         creativecommons org licenses by
cc-by-sa      creativecommons org licenses by sa
cc-by-nd      creativecommons org licenses by nd
cc-by-nc      creativecommons org licenses by nc
cc-by-nc-sa   creativecommons org licenses by nc sa
cc-by-nc-nd   creativecommons org licenses by nc nd
cc0-1.0       creativecommons org publicdomain zero
public-domain creativecommons org publicdomain mark
odbl          opendatacommons org licenses odbl
"""

_LICENSE_TEXT_RULES = """
mit           permission is hereby granted free of charge to any person obtaining a copy of this software
mit           to deal in the software without restriction including without limitation the rights
mit           this permission notice shall be included in all copies or substantial portions of the software
x11           shall not be used in advertising or otherwise to promote the sale use or other dealings
ncsa          to deal with the software without restriction
apache-2.0    licensed to the apache software foundation ~under one or more contributor license agreements
apache-2.0    unless required by applicable law or agreed to in writing software distributed under the license
apache-2.0    terms and conditions for use reproduction and distribution
apache-1.1    this product includes software developed by the apache software foundation
gpl           the gnu general public license is a free copyleft license
gpl           you should have received a copy of the gnu general public license
lgpl          you should have received a copy of the gnu (lesser|library) general public license
agpl-3.0      you should have received a copy of the gnu affero general public license
agpl-3.0      ensure cooperation with the community in the case of network server software
gpl-exception as a special exception the copyright holders of this library give you permission to link
gfdl          with no invariant sections no front cover texts and no back cover texts
bsd           redistribution and use in source and binary forms with or without modification are permitted
bsd           redistributions of source code must retain the above copyright notice
bsd           redistributions in binary form must reproduce the above copyright notice
bsd-3-clause  be used to endorse or promote products derived from this software without specific prior written
bsd-4-clause  all advertising materials mentioning features or use of this software must display
isc           permission to use copy modify and (or )?distribute this software for any purpose with or without fee
zlib          the origin of this software must not be misrepresented
zlib          altered source versions must be plainly marked as such
bsl-1.0       to any person or organization obtaining a copy of the software and accompanying documentation
mpl-2.0       if a copy of the mpl was not distributed with this file
mpl-2.0       this source code form is incompatible with secondary licenses
epl           the accompanying program is provided under the terms of this eclipse public license
cddl          when distributing covered code include this cddl header
artistic      under the same terms as perl itself
postgresql    without fee and without a written agreement is hereby granted
openssl       software developed by the openssl project for use in the openssl toolkit
json          the software shall be used for good not evil
unlicense     this is free and unencumbered software released into the public domain
unlicense     anyone is free to copy modify publish use compile sell or distribute this software
beerware      you think this stuff is worth it you can buy me a beer
fsf-permissive copying and distribution of this file with or without modification are permitted in any medium
ofl           neither the font software nor any of its individual components
cc0-1.0       has waived all copyright and related or neighbou?ring rights
public-domain the author disclaims copyright to this source code
public-domain free of known restrictions under copyright law
cc-by         permits unrestricted use distribution and reproduction in any medium provided the original
proprietary   no part of this (publication|book|work|document|website|material) may be (reproduced|copied|transmitted)
proprietary   unauthori[sz]ed (copying|reproduction|distribution|use) ~is strictly prohibited
proprietary   may not be published broadcast rewritten or redistributed
proprietary   this software is the confidential and proprietary information of
proprietary   software is licen[cs]ed not sold
"""

_VERSION_RULES = """
apache-2.0    apache (software )?licen[cs]e (version |v ?)?2( 0)?
apache-2.0    apache (v2( 0)?|2 0) licen[cs]ed?
apache-2.0    under (the )?apache (v2|2 0)
apache-1.1    apache (software )?licen[cs]e (version |v ?)?1 1
apache-1.0    apache (software )?licen[cs]e (version |v ?)?1 0
gpl-3.0       general public licen[cs]e (gpl )?(version |v ?)?3( 0)?
gpl-2.0       general public licen[cs]e (gpl )?(version |v ?)?2( 0)?
gpl-1.0       general public licen[cs]e (gpl )?(version |v ?)1( 0)?
gpl-3.0       gnu general public licen[cs]e as published by the free software foundation (either )?version 3
gpl-2.0       gnu general public licen[cs]e as published by the free software foundation (either )?version 2
gpl-3.0       version 3 of the gnu general public licen[cs]e
gpl-2.0       version 2 of the gnu general public licen[cs]e
gpl-3.0       gpl (version |v ?)?3( 0)?
gpl-2.0       gpl (version |v ?)?2( 0)?
gpl-3.0       gplv3
gpl-2.0       gplv2
lgpl          (lesser|library) general public licen[cs]e
lgpl-3.0      lesser general public licen[cs]e (lgpl )?(version |v ?)?3( 0)?
lgpl-2.1      lesser general public licen[cs]e (lgpl )?(version |v ?)?2 1
lgpl-2.0      (lesser|library) general public licen[cs]e (lgpl )?(version |v ?)?2( 0)?
lgpl-3.0      lesser general public licen[cs]e as published by the free software foundation (either )?version 3
lgpl-2.1      lesser general public licen[cs]e as published by the free software foundation (either )?version 2 1
lgpl-3.0      lgpl (version |v ?)?3( 0)?
lgpl-2.1      lgpl (version |v ?)?2 1
lgpl-3.0      lgplv3
lgpl-2.1      lgplv2 1
agpl-3.0      affero general public licen[cs]e( (agpl )?(version |v ?)?3( 0)?)?
agpl-1.0      affero general public licen[cs]e (version |v ?)1( 0)?
agpl-3.0      agpl (version |v ?)?3( 0)?
agpl-3.0      agplv3
gfdl-1.3      free documentation licen[cs]e (version |v ?)?1 3
gfdl-1.2      free documentation licen[cs]e (version |v ?)?1 2
mit-0         mit no attribution
bsd-2-clause  bsd (2|two) clause
bsd-2-clause  (2|two) clause bsd
bsd-2-clause  simplified bsd licen[cs]e
bsd-2-clause  freebsd licen[cs]e
bsd-3-clause  bsd (3|three) clause
bsd-3-clause  (3|three) clause bsd
bsd-3-clause  (new|modified|revised) bsd licen[cs]e
bsd-4-clause  bsd (4|four) clause
bsd-4-clause  (original|old) bsd licen[cs]e
0bsd          (bsd zero|zero) clause (bsd|licen[cs]e)
mpl-2.0       mozilla public licen[cs]e (mpl )?(version |v ?)?2( 0)?
mpl-1.1       mozilla public licen[cs]e (mpl )?(version |v ?)?1 1
mpl-2.0       mpl (version |v ?)?2 0
mpl-1.1       mpl (version |v ?)?1 1
epl-2.0       eclipse public licen[cs]e (epl )?(version |v ?)?2( 0)?
epl-1.0       eclipse public licen[cs]e (epl )?(version |v ?)?1( 0)?
eupl-1.2      eupl (version |v ?)?1 2
eupl-1.1      eupl (version |v ?)?1 1
cddl-1.0      cddl (version |v ?)?1 0
cddl-1.1      cddl (version |v ?)?1 1
artistic-2.0  artistic licen[cs]e (version |v ?)?2( 0)?
artistic-1.0  artistic licen[cs]e (version |v ?)?1 0
bsl-1.0       boost software licen[cs]e
ofl-1.1       open font licen[cs]e (version |v ?)?1 1
cc-by         cc by [1-4] [05]
cc-by-sa      cc by sa
cc-by-nd      cc by nd
cc-by-nc      cc by nc
cc-by-nc-sa   cc by nc sa
cc-by-nc-nd   cc by nc nd
cc-by         creative commons attribution
cc-by-sa      creative commons attribution (share ?alike)
cc-by-nd      creative commons attribution (no ?deriv(s|atives|ative works))
cc-by-nc      creative commons attribution (non ?commercial)
cc-by-nc-sa   creative commons attribution (non ?commercial) (share ?alike)
cc-by-nc-nd   creative commons attribution (non ?commercial) (no ?deriv(s|atives|ative works))
cc-by         creative commons (namensnennung|reconocimiento|atribución|paternité)
cc-by-sa      creative commons namensnennung weitergabe unter gleichen bedingungen
cc-by-nc      creative commons namensnennung nicht kommerziell
cc-by-sa      creative commons attribution partage dans les mêmes conditions
cc-by-nc      creative commons attribution pas d(’| )utilisation commerciale
cc-by-sa      creative commons (reconocimiento|atribución) (compartir ?igual)
cc-by-nc      creative commons (reconocimiento|atribución) (no ?comercial)
cc0-1.0       cc0 (1 0|licen[cs]e|universal|public domain)
cc0-1.0       creative commons (zero|cc0)
"""

_NAME_RULES = """
mit           mit license
apache        apache license
gpl           general public license
mit           mit (licence|licen[cs]ed)
mit           mit (style|x11|expat) licen[cs]e
mit           expat licen[cs]e
mit           (licence|licencia|licenza) mit
apache        apache (licence|licen[cs]ed|software licen[cs]e|lizenz)
gpl           general public licence
gpl           gnu gpl
gpl           gpl licen[cs]ed?
gpl           under (the )?(terms of the )?gpl
gpl           licence publique générale
gpl           licencia pública general
lgpl          lgpl
agpl-3.0      agpl
gfdl          gnu free documentation licen[cs]e
bsd           bsd (style |like )?licen[cs]ed?
isc           isc licen[cs]ed?
zlib          zlib (libpng )?licen[cs]e
mpl           mozilla public licen[cs]e
epl           eclipse public licen[cs]e
edl           eclipse distribution licen[cs]e
cpl           common public licen[cs]e
cddl          common development and distribution licen[cs]e
eupl          european union public licen[cs]e
cecill        cecill ([bc] )?(licen[cs]e|v2)
osl           open software licen[cs]e
afl           academic free licen[cs]e
ecl           educational community licen[cs]e
upl           universal permissive licen[cs]e
ms-pl         microsoft public licen[cs]e
ms-rl         microsoft reciprocal licen[cs]e
apsl          apple public source licen[cs]e
ncsa          ncsa open source licen[cs]e
psf           python software foundation licen[cs]e
php           php licen[cs]e
postgresql    postgresql licen[cs]e
openssl       openssl licen[cs]e
zpl           zope public licen[cs]e
lppl          latex project public licen[cs]e
artistic      (perl|clarified) artistic licen[cs]e
ofl           open font licen[cs]e
unlicense     the unlicense
wtfpl         wtfpl
sspl          server side public licen[cs]e
busl          business source licen[cs]e
elastic       elastic licen[cs]e
polyform      polyform (noncommercial|shield|strict|small business|perimeter)
commons-clause commons clause
openrail      (creativeml|bigscience|bigcode) (open rail|openrail) m
odbl          open database licen[cs]e
odc-by        open data commons attribution
pddl          public domain dedication and licen[cs]e
cdla          community data licen[cs]e agreement
ogl           open government licen[cs]e
cc-by         (under|under a|under the|licen[cs]e) cc by
cc            creative commons (licen[cs]ed?|lizenz)
cc            (licence|licencia) creative commons
public-domain (in|into|to) the public domain
public-domain gemeinfrei
public-domain dans le domaine public
public-domain (de|en el) dominio público
proprietary   all rights reserved
proprietary   alle rechte vorbehalten
proprietary   tous droits réservés
proprietary   todos los derechos reservados
proprietary   todos os direitos reservados
proprietary   tutti i diritti riservati
proprietary   alle rechten voorbehouden
proprietary   end user licen[cs]e agreement
proprietary   proprietary and confidential
noncommercial for (personal (and )?)?(non ?commercial) (use|purposes) only
noncommercial not for commercial use
no-training   not be used (to train|for training) ~(ai|artificial intelligence|machine learning|language models?)
no-training   rights (for|to) text and data mining ~reserved
"""


def _parse_signatures(table: str, priority: int, confidence: float) -> list[Signature]:
    lines = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [
        Signature(None if label == "-" else label, pattern, priority, confidence)
        for label, pattern in lines
    ]


SIGNATURES = (
    *_parse_signatures(_NEGATION_RULES, priority=50, confidence=0.0),
    *_parse_signatures(_SPDX_RULES, priority=40, confidence=1.0),
    *_parse_signatures(_LICENSE_TEXT_RULES, priority=30, confidence=0.95),
    *_parse_signatures(_VERSION_RULES, priority=20, confidence=0.9),
    *_parse_signatures(_NAME_RULES, priority=10, confidence=0.7),
)
