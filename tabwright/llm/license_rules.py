"""Detection rules for software, content and data licenses.

Patterns are matched against normalized text: lowercase words joined by single spaces, so
"Version 2.0" becomes `version 2 0`. A rule's keyword must appear as a word in every match.
"""

from collections.abc import Iterator
from typing import NamedTuple

# Priorities from 0 to 100, reflecting how reliably each rule type identifies a text's license.
TAG = 100
WORDING = 95
ADDRESS = 90
VERSIONED_NAME = 85
NAME = 70
NOTICE = 50


class Rule(NamedTuple):
    """A license detection rule. Matches of a `pinned` rule are reported regardless of overlaps."""

    label: str
    keyword: str
    pattern: str
    priority: int
    pinned: bool = False


# In the rule tables, LICENSE expands to both spellings and V to an optional version prefix.
PATTERN_MACROS = {"LICENSE": "licen[cs]e", "V": "(?:version |ver |v |v)?"}

# Phrases from the license texts. Format: label, keyword, pattern.
LICENSE_TEXT_RULES = """
mit hereby permission is hereby granted free of charge to any person obtaining a copy
mit substantial this permission notice shall be included in all copies or substantial portions
x11 consortium the name of the x consortium shall not be used in advertising
apache-2 compliance you may not use this file except in compliance with the LICENSE
apache-2 apache licensed to the apache software foundation asf under one or more contributor
apache-1.1 apache this product includes software developed by the apache software foundation
bsd redistribution redistribution and use in source and binary forms with or without modification
bsd-3-clause endorse neither the name of (?:[^ ]+ ){1,16}may be used to endorse or promote products
bsd-4-clause advertising all advertising materials mentioning features or use of this software
bsd-3-clause-clear patent no express or implied licenses to any party s patent rights are granted
isc hereby for any purpose with or without fee is hereby granted provided that the above copyright
0bsd hereby for any purpose with or without fee is hereby granted the software is provided
zlib misrepresented the origin of this software must not be misrepresented
zlib plainly altered source versions must be plainly marked as such
bsl-1 hereby permission is hereby granted free of charge to any person or organization obtaining
unlicense unencumbered this is free and unencumbered software released into the public domain
mpl-2 mozilla this source code form is subject to the terms of the mozilla public LICENSE V2 0
mpl-2 mpl if a copy of the mpl was not distributed with this file
epl eclipse the accompanying materials are made available under the terms of the eclipse
gfdl invariant with no invariant sections no front cover texts and no back cover texts
ofl font this font software is licensed under the sil
ofl font with reserved font names?
cc0 waived has waived all copyright and related or neighbou?ring rights
beerware beer you can buy me a beer in return
postgresql agreement without fee and without a written agreement is hereby granted
ncsa deal to deal with the software without restriction
json evil the software shall be used for good not evil
fsfap royalty are permitted in any medium without royalty provided the copyright notice
fsful unlimited gives unlimited permission to copy (?:and or )?distribute
hpnd supporting that copyright notice and this permission notice appear in supporting documentation
artistic perl under the same terms as perl(?: 5)? itself
ruby ruby under the same terms as ruby
openssl openssl this product includes software developed by the openssl project
php php this product includes php software freely available
ijg jpeg based in part on the work of the independent jpeg group
blessing blessing in place of a legal notice here is a blessing
fair instrument usage of the works is permitted provided that this instrument is retained
commons-clause sell the LICENSE does not grant to you the right to sell the software
elastic-2 hosted you may not provide the software to third parties as a hosted or managed service
ogl sector contains public sector information licensed under
gpl copyleft is a free copyleft license for software and other kinds of works the licenses
agpl cooperation specifically designed to ensure cooperation with the community
lgpl designated applies to some specially designated (?:software packages|free software foundation)
gfdl textbook the purpose of this license is to make a manual textbook or other
apache-2 reproduction terms and conditions for use reproduction and distribution
mpl-2 secondary this source code form is incompatible with secondary licenses
epl recipient distribution of the program constitutes recipient s acceptance of this agreement
cddl header include this cddl header in each file
artistic semblance maintains some semblance of artistic control
ms-pl governs this license governs use of the accompanying software
osl authorship applies to any original work of authorship the original work whose owner
eupl commission as soon they will be approved by the european commission
cecill french is governed by the cecill (?:b |c )?license under french law
psf psf this license agreement is between the python software foundation psf
unicode unicode a copy of the unicode data files and any associated documentation
libpng png the png reference library is supplied as is
sleepycat accompanied redistributions in any form must be accompanied by information on how to
vim vim there are no restrictions on distributing unmodified copies of vim
tcl royalty no written agreement license or royalty fee is required for any of the authorized uses
upl lrgrwrks any piece of software and or hardware listed in the lrgrwrks txt file
blueoak permission gives everyone as much permission to work with this software as possible
busl production create derivative works redistribute and make non production use of
sspl service you must make the service source code available via network download
"""

# License URLs. Format: label, keyword, pattern.
URL_RULES = """
apache-2 apache apache org licenses license 2 0
apache-1.1 apache apache org licenses license 1 1
apache-2 opensource opensource org licenses? apache 2 0
mit opensource opensource org licenses? mit
mit mit mit license org
isc opensource opensource org licenses? isc
bsd-2-clause opensource opensource org licenses? bsd 2 clause
bsd-3-clause opensource opensource org licenses? bsd 3 clause
gpl gnu gnu org (?:licenses|copyleft) gpl
lgpl gnu gnu org (?:licenses lgpl|copyleft lesser)
agpl gnu gnu org licenses agpl
gfdl gnu gnu org (?:licenses|copyleft) fdl
mpl-2 mozilla mozilla org (?:en us )?mpl 2 0
epl-1 eclipse eclipse org legal epl v10
epl-2 eclipse eclipse org legal epl (?:2 0|v20)
bsl-1 boost boost org license 1 0
unlicense unlicense unlicense org
ofl sil scripts sil org ofl
lppl latex latex project org lppl
cc0 creativecommons creativecommons org publicdomain zero
public-domain creativecommons creativecommons org publicdomain mark
odbl opendatacommons opendatacommons org licenses odbl
odc-by opendatacommons opendatacommons org licenses by
pddl opendatacommons opendatacommons org licenses pddl
mpl-2 opensource opensource org licenses? mpl 2 0
gpl-2 opensource opensource org licenses? gpl 2 0
gpl-3 opensource opensource org licenses? gpl 3 0
zlib opensource opensource org licenses? zlib
mit choosealicense choosealicense com licenses mit
artistic-2 perlfoundation perlfoundation org artistic license 2 ?0
psf python docs python org (?:3 )?license
php php php net license
openssl openssl openssl org source license
postgresql postgresql postgresql org about licence
unicode unicode unicode org (?:license|copyright)
w3c w3 w3 org consortium legal
cecill cecill cecill info licences
blueoak blueoakcouncil blueoakcouncil org license
busl mariadb mariadb com bsl11
fal artlibre artlibre org licence
"""

# License names. Format: label, keyword, pattern. See VERSIONS for each label's versions.
NAME_RULES = """
mit mit mit LICENSEd?
mit mit LICENSE mit
mit expat expat LICENSE
mit-0 mit mit no attribution
x11 x11 x11 LICENSE
isc isc isc LICENSEd?
apache apache apache (?:software |public )?LICENSE
bsd bsd bsd (?:style |like )?LICENSEd?
0bsd bsd (?:bsd zero clause|zero clause bsd)(?: LICENSE)?
bsd-2-clause bsd (?:bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd)(?: LICENSE)?
bsd-2-clause freebsd freebsd LICENSE
bsd-3-clause bsd (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: LICENSE)?
bsd-3-clause bsd (?:new|revised|modified) bsd LICENSE
bsd-4-clause bsd (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: LICENSE)?
gpl gnu gnu (?:general )?public LICENSE
gpl gpl (?:gnu )?gpl
lgpl lesser (?:gnu )?lesser (?:general )?public LICENSE
lgpl library (?:gnu )?library general public LICENSE
lgpl lgpl (?:gnu )?lgpl
agpl affero (?:gnu )?affero (?:(?:general )?public LICENSE|gpl)
agpl agpl (?:gnu )?agpl
gfdl gnu gnu (?:free documentation LICENSE|fdl)
gfdl gfdl gfdl
mpl mozilla mozilla public LICENSE
npl netscape netscape public LICENSE
epl eclipse eclipse public LICENSE
edl eclipse eclipse distribution LICENSE
cpl common common public LICENSE
cpal attribution common public attribution LICENSE
cddl distribution common development and distribution LICENSE
cddl cddl cddl
eupl european european union public LICENSE
eupl eupl eupl
cecill cecill cecill(?: free software)?(?: LICENSE)?
artistic artistic artistic LICENSE
afl academic academic free LICENSE
osl software open software LICENSE
ecl educational educational community LICENSE
bsl boost boost software LICENSE
zlib zlib zlib (?:libpng )?LICENSE
zpl zope zope public LICENSE
psf python python software foundation LICENSE
php php php LICENSE
postgresql postgresql postgresql LICENSE
openssl openssl openssl LICENSE
oldap openldap openldap public LICENSE
ncsa ncsa ncsa open source LICENSE
ms-pl microsoft microsoft public LICENSE
ms-rl microsoft microsoft reciprocal LICENSE
apsl apple apple public source LICENSE
ipl ibm ibm public LICENSE
upl permissive universal permissive LICENSE
mulanpsl mulan mulan (?:psl|permissive software LICENSE)
blueoak oak blue oak model LICENSE
lppl latex latex project public LICENSE
ofl font (?:sil )?open font LICENSE
sleepycat sleepycat sleepycat (?:public )?LICENSE
w3c w3c w3c (?:software|document) (?:notice and )?LICENSE
unlicense unlicense the unlicense
wtfpl wtfpl wtfpl
sspl server server side public LICENSE
busl business business source LICENSE
elastic elastic elastic LICENSE
polyform-noncommercial polyform polyform non ?commercial
polyform-shield polyform polyform shield
commons-clause commons commons clause
hippocratic hippocratic hippocratic LICENSE
openrail openrail openrail(?: m)?
odbl database open database LICENSE
odbl odbl odbl
odc-by commons open data commons attribution LICENSE
pddl dedication public domain dedication and LICENSE
cdla-permissive permissive (?:cdla|community data LICENSE agreement) permissive
cdla-sharing sharing (?:cdla|community data LICENSE agreement) sharing
ogl government open government LICENSE
fal art (?:free art LICENSE|licence art libre)
opl publication open publication LICENSE
etalab ouverte licence ouverte
dl-de datenlizenz datenlizenz deutschland
bsd-2-clause netbsd netbsd LICENSE
bsd-3-clause-clear clear clear bsd LICENSE
qpl q q public LICENSE
spl sun sun public LICENSE
sissl sun sun industry standards source LICENSE
rpl reciprocal reciprocal public LICENSE
lpl lucent lucent public LICENSE
erlpl erlang erlang public LICENSE
efl eiffel eiffel forum LICENSE
nasa nasa nasa open source agreement
cal autonomy cryptographic autonomy LICENSE
cern-ohl cern cern (?:open hardware LICENSE|ohl)
ftl freetype freetype (?:project )?LICENSE
unicode unicode unicode (?:inc )?LICENSE
ufl ubuntu ubuntu font LICENSE
ipa ipa ipa font LICENSE
fsl functional functional source LICENSE
parity parity parity public LICENSE
prosperity prosperity prosperity public LICENSE
c-uda computational computational use of data agreement
o-uda agreement open use of data agreement
nlod norwegian norwegian LICENSE for open government data
cc0 cc0 cc0(?: 1 0)?(?: universal)?
cc0 commons creative commons zero
"""

# Published versions of each versioned license.
VERSIONS = {
    "apache": "1 1.1 2",
    "gpl": "1 2 3",
    "lgpl": "2 2.1 3",
    "agpl": "1 3",
    "gfdl": "1.1 1.2 1.3",
    "mpl": "1 1.1 2",
    "epl": "1 2",
    "cddl": "1 1.1",
    "eupl": "1.1 1.2",
    "artistic": "1 2",
    "afl": "2.1 3",
    "osl": "2.1 3",
    "bsl": "1",
    "elastic": "2",
}

# Rights notices that do not name a license. Format: label, keyword, pattern.
NOTICE_RULES = """
all-rights-reserved reserved all rights reserved
all-rights-reserved vorbehalten alle rechte vorbehalten
all-rights-reserved droits tous droits r[eéÉ]serv[eéÉ]s
all-rights-reserved reservados todos los derechos reservados
all-rights-reserved reservados todos os direitos reservados
all-rights-reserved riservati tutti i diritti (?:sono )?riservati
all-rights-reserved voorbehouden alle rechten voorbehouden
all-rights-reserved reproduced no part of this [^ ]+ may be reproduced
proprietary proprietary (?:proprietary and confidential|confidential and proprietary)
proprietary prohibited unauthori[sz]ed (?:copying|reproduction) (?:[^ ]+ ){1,10}prohibited
proprietary agreement end user LICENSE agreement
non-commercial only for (?:personal )?non ?commercial (?:use|purposes) only
research-only research for (?:academic )?research (?:use|purposes) only
no-text-mining mining text and data mining (?:rights )?(?:is|are) (?:reserved|prohibited)
public-domain domain (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain domain this (?:work|file|software|text) is in the public domain
"""

# Labels that are used unchanged as SPDX identifiers.
PLAIN_SPDX_TAGS = """
mit mit-0 x11 isc 0bsd bsd-2-clause bsd-3-clause bsd-3-clause-clear bsd-4-clause zlib unlicense
postgresql openssl ncsa ms-pl ms-rl wtfpl beerware json hpnd cc0 odbl ofl upl sspl busl
"""

# Creative Commons license codes, versions, and patterns for the full condition names.
CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = ("2", "2.5", "3", "4")
CC_CONDITIONS = {
    "by": "attribution",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "nc": "non ?commercial",
}


def build_default_rules() -> list[Rule]:
    """Return all built-in rules. List order breaks ties between equal priorities."""
    name_rules = list(_parse_rules(NAME_RULES, NAME))
    return [
        *_build_spdx_rules(),
        *_parse_rules(LICENSE_TEXT_RULES, WORDING),
        *_parse_rules(URL_RULES, ADDRESS),
        *_build_versioned_rules(name_rules),
        *_build_cc_rules(),
        *name_rules,
        *_parse_rules(NOTICE_RULES, NOTICE),
    ]


def _parse_rules(rule_table: str, priority: int) -> Iterator[Rule]:
    for line in rule_table.strip().splitlines():
        label, keyword, pattern = line.split(" ", 2)
        for macro, expansion in PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        yield Rule(label, keyword, pattern, priority)


def _version_pattern(version: str) -> str:
    return version.replace(".", " ") if "." in version else f"{version}(?: 0)?"


def _build_spdx_rules() -> Iterator[Rule]:
    tag = "spdx license identifier"
    for label in PLAIN_SPDX_TAGS.split():
        yield Rule(label, "spdx", f"{tag} {label.replace('-', ' ')}", TAG)
    for label, versions in VERSIONS.items():
        for version in versions.split():
            yield Rule(
                f"{label}-{version}",
                "spdx",
                f"{tag} {label} {_version_pattern(version)}",
                TAG,
            )


def _build_versioned_rules(name_rules: list[Rule]) -> Iterator[Rule]:
    for rule in name_rules:
        for version in VERSIONS.get(rule.label, "").split():
            pattern = f"{rule.pattern} {PATTERN_MACROS['V']}{_version_pattern(version)}"
            yield Rule(f"{rule.label}-{version}", rule.keyword, pattern, VERSIONED_NAME)
    for label in ("gpl", "lgpl", "agpl"):
        for version in VERSIONS[label].split():
            keyword = f"{label}v{version[0]}"
            pattern = f"{label}v{_version_pattern(version)}"
            yield Rule(f"{label}-{version}", keyword, pattern, VERSIONED_NAME)


def _build_cc_rules() -> Iterator[Rule]:
    for code in CC_LICENSES:
        short_form = code.replace("-", " ")
        long_form = " ".join(map(CC_CONDITIONS.get, code.split("-")))
        for keyword, pattern in (
            ("cc", f"cc {short_form}"),
            ("commons", f"creative commons (?:{long_form}|{short_form})"),
            ("creativecommons", f"creativecommons org licenses {short_form}"),
        ):
            yield Rule(f"cc-{code}", keyword, pattern, NAME)
            for version in CC_VERSIONS:
                versioned_pattern = f"{pattern} {_version_pattern(version)}"
                yield Rule(
                    f"cc-{code}-{version}", keyword, versioned_pattern, VERSIONED_NAME
                )
