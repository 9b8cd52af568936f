"""Regex patterns for detecting licenses and rights notices.

Patterns match whole words in normalized text, which consists of lowercase words separated by single
spaces: "Apache-2.0" becomes ``apache 2 0``. Uppercase words in a pattern are its prefilter keywords.
Every match must contain one of them, because the pattern is only evaluated on texts that do.

Tiers, and the rules within each tier, are listed in descending priority order.
"""

# Shared regex fragments.
LICENSE = "licen[cs]e"
NAMED_LICENSE = "(?:LICENSE|LICENCE)"
VERSION = "(?:version |ver |v ?)?"
OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
PUBLISHED_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
OF_THE_LICENSE = f"(?: of the {LICENSE})?"
GPL = f"(?:gnu )?GENERAL public {LICENSE}"
LGPL = f"(?:gnu )?(?:LESSER|LIBRARY) general public {LICENSE}"
AGPL = f"(?:gnu )?AFFERO general public {LICENSE}"
GFDL = f"(?:gnu )?free DOCUMENTATION {LICENSE}"
CC = "creative COMMONS"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"

# Phrases unique to a single license's text or its standard notice.
LICENSE_TEXTS = [
    ("apache-2.0", "www APACHE org licenses license 2 0"),
    (
        "apache-2.0",
        f"licensed to the APACHE software foundation asf under one or more contributor {LICENSE}",
    ),
    ("apache-2.0", "terms and conditions for use REPRODUCTION and distribution"),
    (
        "mit",
        "permission is HEREBY granted free of charge to any person obtaining a copy of this software",
    ),
    ("mit", "shall be included in all copies or SUBSTANTIAL portions of the software"),
    (
        "bsl-1.0",
        "HEREBY granted free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "ofl",
        "HEREBY granted free of charge to any person obtaining a copy of the font software",
    ),
    ("unicode", "to any person obtaining a copy of the UNICODE data files"),
    (
        "isc",
        "for any purpose with or without fee is HEREBY granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "for any purpose with or without fee is HEREBY granted the software is provided as is",
    ),
    (
        "bsd-4-clause",
        "all ADVERTISING materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause",
        "be used to ENDORSE or promote products derived from this software",
    ),
    (
        "bsd-3-clause-clear",
        "no express or implied licenses to any party s PATENT rights are granted",
    ),
    ("bsd", "REDISTRIBUTION and use in source and binary forms"),
    ("bsd", "REDISTRIBUTIONS of source code must retain the above copyright notice"),
    ("zlib", "the origin of this software must not be MISREPRESENTED"),
    ("zlib", "altered source versions must be PLAINLY marked as such"),
    (
        "unlicense",
        "this is free and UNENCUMBERED software released into the public domain",
    ),
    (
        "mpl-2.0",
        f"this source code form is subject to the terms of the MOZILLA public {LICENSE} v 2 0",
    ),
    ("mpl-2.0", "source code form is INCOMPATIBLE with secondary licenses"),
    (
        "gpl-2.0",
        "the LICENSES for most software are designed to take away your freedom to share and change it",
    ),
    (
        "gpl-3.0",
        f"general public {LICENSE} is a free COPYLEFT {LICENSE} for software and other kinds of works",
    ),
    (
        "agpl-3.0",
        f"{AGPL} is a free copyleft {LICENSE} for software and other kinds of works",
    ),
    ("gfdl", "with no INVARIANT sections no front cover texts and no back cover texts"),
    ("cc0", "has WAIVED all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "the person who associated a work with this DEED has dedicated the work to the public domain",
    ),
    ("public-domain", "free of known RESTRICTIONS under copyright law"),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is HEREBY granted",
    ),
    ("hpnd", "its documentation for any purpose and without fee is HEREBY granted"),
    ("x11", "the name of the x CONSORTIUM shall not be used in advertising"),
    ("json", "the software shall be used for good not EVIL"),
    ("beerware", "you can buy me a BEER in return"),
    (
        "fsfap",
        "are permitted in any medium without ROYALTY provided the copyright notice",
    ),
    ("sqlite-blessing", "in place of a legal notice here is a BLESSING"),
    ("openssl", "this product includes software developed by the OPENSSL project"),
    (
        "perl",
        "under the same terms as (?:the )?PERL(?: 5)?(?: programming language system)? itself",
    ),
    ("ruby", "under the same terms as RUBY(?: itself)?"),
    (
        "classpath-exception",
        "permission to link this library with INDEPENDENT modules to produce an executable",
    ),
    (
        "commons-clause",
        f"the {LICENSE} does not GRANT to you the right to sell the software",
    ),
]

# License URLs.
LICENSE_URLS = [
    ("cc-by-nc-nd", "CREATIVECOMMONS org licenses by nc nd"),
    ("cc-by-nc-sa", "CREATIVECOMMONS org licenses by nc sa"),
    ("cc-by-nc", "CREATIVECOMMONS org licenses by nc"),
    ("cc-by-nd", "CREATIVECOMMONS org licenses by nd"),
    ("cc-by-sa", "CREATIVECOMMONS org licenses by sa"),
    ("cc-by", "CREATIVECOMMONS org licenses by"),
    ("cc0", "CREATIVECOMMONS org publicdomain zero"),
    ("public-domain", "CREATIVECOMMONS org publicdomain mark"),
    ("agpl", "GNU org licenses agpl"),
    ("lgpl", "GNU org (?:licenses (?:old licenses )?lgpl|copyleft lesser)"),
    ("gpl", "GNU org (?:licenses|copyleft) (?:old licenses )?gpl"),
    ("gfdl", "GNU org (?:licenses|copyleft) fdl"),
    ("mit", "OPENSOURCE org licenses? mit"),
    ("isc", "OPENSOURCE org licenses? isc"),
    ("mpl-2.0", "MOZILLA org mpl 2 0"),
    ("epl-2.0", "ECLIPSE org legal epl (?:2 0|v20)"),
    ("epl-1.0", "ECLIPSE org legal epl v10"),
    ("bsl-1.0", "BOOST org license 1 0 txt"),
    ("unlicense", "UNLICENSE org"),
    ("odbl", "OPENDATACOMMONS org licenses odbl"),
    ("odc-by", "OPENDATACOMMONS org licenses by"),
    ("pddl", "OPENDATACOMMONS org licenses pddl"),
    ("ogl-uk", "NATIONALARCHIVES gov uk doc open government licence"),
    ("ofl", "(?:scripts sil org OFL|OPENFONTLICENSE org)"),
    ("lppl", "latex project org LPPL"),
    ("gutenberg", "GUTENBERG org license"),
]

# License names that include a version or variant.
VERSIONED_NAMES = [
    (
        "agpl-3.0-or-later",
        f"{AGPL} {PUBLISHED_BY_FSF}{VERSION}3(?: 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("agpl-3.0-or-later", f"(?:AGPL {VERSION}3|AGPLV3)(?: 0)? {OR_LATER}"),
    ("agpl-3.0", f"{AGPL} {PUBLISHED_BY_FSF}{VERSION}3(?: 0)?"),
    ("agpl-3.0", f"(?:gnu )?(?:AGPL {VERSION}3|AGPLV3|AGPL3)(?: 0)?"),
    (
        "lgpl-3.0-or-later",
        f"{LGPL} {PUBLISHED_BY_FSF}{VERSION}3(?: 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("lgpl-3.0-or-later", f"(?:LGPL {VERSION}3|LGPLV3)(?: 0)? {OR_LATER}"),
    (
        "lgpl-2.1-or-later",
        f"{LGPL} {PUBLISHED_BY_FSF}{VERSION}2 1{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("lgpl-2.1-or-later", f"(?:LGPL {VERSION}2|LGPLV2) 1 {OR_LATER}"),
    (
        "lgpl-2.0-or-later",
        f"{LGPL} {PUBLISHED_BY_FSF}{VERSION}2(?: 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("lgpl-3.0", f"{LGPL} {PUBLISHED_BY_FSF}{VERSION}3(?: 0)?"),
    ("lgpl-3.0", f"(?:gnu )?(?:LGPL {VERSION}3|LGPLV3|LGPL3)(?: 0)?"),
    ("lgpl-2.1", f"{LGPL} {PUBLISHED_BY_FSF}{VERSION}2 1"),
    ("lgpl-2.1", f"(?:gnu )?(?:LGPL {VERSION}2|LGPLV2|LGPL2) 1"),
    ("lgpl-2.0", f"{LGPL} {PUBLISHED_BY_FSF}{VERSION}2(?: 0)?"),
    ("lgpl-2.0", f"(?:gnu )?(?:LGPL {VERSION}2|LGPLV2|LGPL2)(?: 0)?"),
    (
        "gpl-3.0-or-later",
        f"{GPL} {PUBLISHED_BY_FSF}{VERSION}3(?: 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("gpl-3.0-or-later", f"(?:gnu )?(?:GPL {VERSION}3|GPLV3|GPL3)(?: 0)? {OR_LATER}"),
    (
        "gpl-2.0-or-later",
        f"{GPL} {PUBLISHED_BY_FSF}{VERSION}2(?: 0)?{OF_THE_LICENSE} {OR_LATER}",
    ),
    ("gpl-2.0-or-later", f"(?:gnu )?(?:GPL {VERSION}2|GPLV2|GPL2)(?: 0)? {OR_LATER}"),
    ("gpl-3.0", f"{GPL} {PUBLISHED_BY_FSF}{VERSION}3(?: 0)?"),
    ("gpl-3.0", f"(?:gnu )?(?:GPL {VERSION}3|GPLV3|GPL3)(?: 0)?"),
    ("gpl-3.0", f"version 3 of the {GPL}"),
    ("gpl-2.0", f"{GPL} {PUBLISHED_BY_FSF}{VERSION}2(?: 0)?"),
    ("gpl-2.0", f"(?:gnu )?(?:GPL {VERSION}2|GPLV2|GPL2)(?: 0)?"),
    ("gpl-2.0", f"version 2 of the {GPL}"),
    ("gpl-1.0", f"{GPL} {PUBLISHED_BY_FSF}{VERSION}1(?: 0)?"),
    ("gfdl-1.3", f"(?:{GFDL}|GFDL) {VERSION}1 3"),
    ("gfdl-1.2", f"(?:{GFDL}|GFDL) {VERSION}1 2"),
    ("gfdl-1.1", f"(?:{GFDL}|GFDL) {VERSION}1 1"),
    ("apache-2.0", f"APACHE (?:software )?{LICENSE} {VERSION}2(?: 0)?"),
    ("apache-2.0", f"APACHE {VERSION}2(?: 0(?! \\d)(?: {LICENSE})?| {LICENSE})"),
    ("apache-1.1", f"APACHE (?:software )?{LICENSE} {VERSION}1 1"),
    ("mpl-2.0", f"(?:MOZILLA public {LICENSE}|MPL) {VERSION}2(?: 0)?"),
    ("mpl-1.1", f"(?:MOZILLA public {LICENSE}|MPL) {VERSION}1 1"),
    ("epl-2.0", f"(?:ECLIPSE public {LICENSE}|EPL) {VERSION}2 0"),
    ("epl-1.0", f"(?:ECLIPSE public {LICENSE}|EPL) {VERSION}1 0"),
    ("eupl-1.2", f"(?:EUROPEAN union public {LICENSE}|EUPL) {VERSION}1 2"),
    ("eupl-1.1", f"(?:EUROPEAN union public {LICENSE}|EUPL) {VERSION}1 1"),
    (
        "cddl-1.1",
        f"(?:common development and DISTRIBUTION {LICENSE}|CDDL) {VERSION}1 1",
    ),
    (
        "cddl-1.0",
        f"(?:common development and DISTRIBUTION {LICENSE}|CDDL) {VERSION}1 0",
    ),
    ("artistic-2.0", f"ARTISTIC (?:{LICENSE} )?{VERSION}2 0"),
    ("artistic-1.0", f"ARTISTIC (?:{LICENSE} )?{VERSION}1 0"),
    ("afl-3.0", f"(?:ACADEMIC free {LICENSE}|AFL) {VERSION}3 0"),
    ("osl-3.0", f"(?:open software {NAMED_LICENSE}|OSL) {VERSION}3 0"),
    ("ecl-2.0", f"(?:EDUCATIONAL community {LICENSE}|ECL) {VERSION}2 0"),
    ("ofl-1.1", f"(?:sil )?(?:open FONT {LICENSE}|OFL) {VERSION}1 1"),
    (
        "lppl-1.3",
        f"(?:LATEX project public {LICENSE}|LPPL) (?:either )?{VERSION}1 3[abc]?",
    ),
    ("elastic-2.0", f"(?:ELASTIC {LICENSE} {VERSION}2(?: 0)?|ELV2)"),
    ("cecill-b", "CECILL b"),
    ("cecill-c", "CECILL c"),
    ("cecill-2", f"CECILL {VERSION}2(?: [01])?"),
    ("bsd-3-clause-clear", f"(?:BSD 3 clause clear|clear BSD)(?: {LICENSE})?"),
    ("bsd-2-clause-patent", f"BSD (?:2 clause )?(?:plus )?patent(?: {LICENSE})?"),
    ("bsd-4-clause", f"(?:BSD (?:4|four) clause|(?:4|four) clause BSD)(?: {LICENSE})?"),
    ("bsd-4-clause", f"(?:original|old) BSD {LICENSE}"),
    (
        "bsd-3-clause",
        f"(?:BSD (?:3|three) clause|(?:3|three) clause BSD)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", f"(?:new|modified|revised) BSD {LICENSE}"),
    ("bsd-2-clause", f"(?:BSD (?:2|two) clause|(?:2|two) clause BSD)(?: {LICENSE})?"),
    ("bsd-2-clause", f"(?:simplified BSD|FREEBSD) {LICENSE}"),
    ("0bsd", f"(?:BSD zero clause|zero clause BSD|0BSD)(?: {LICENSE})?"),
    ("mit-0", f"mit (?:no ATTRIBUTION|0 {NAMED_LICENSE})"),
    ("cc-by-nc-nd", "CC by nc nd"),
    ("cc-by-nc-nd", f"(?:creative commons )?ATTRIBUTION {NC} {ND}"),
    ("cc-by-nc-nd", "NAMENSNENNUNG nicht ?kommerziell keine ?bearbeitung(?:en)?"),
    ("cc-by-nc-nd", "attribution pas d utilisation COMMERCIALE pas de modification"),
    ("cc-by-nc-nd", "(?:atribución|reconocimiento) NOCOMERCIAL sin(?:obra)?derivadas?"),
    ("cc-by-nc-sa", "CC by nc sa"),
    ("cc-by-nc-sa", f"(?:creative commons )?ATTRIBUTION {NC} {SA}"),
    (
        "cc-by-nc-sa",
        "NAMENSNENNUNG nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc-sa",
        "attribution pas d utilisation COMMERCIALE partage dans les mêmes conditions",
    ),
    ("cc-by-nc-sa", "(?:atribución|reconocimiento) NOCOMERCIAL compartirigual"),
    ("cc-by-nc", "CC by nc"),
    ("cc-by-nc", f"(?:creative commons )?ATTRIBUTION {NC}"),
    ("cc-by-nc", "NAMENSNENNUNG nicht ?kommerziell"),
    ("cc-by-nc", "attribution pas d utilisation COMMERCIALE"),
    ("cc-by-nc", "(?:atribución|reconocimiento) NOCOMERCIAL"),
    ("cc-by-nd", "CC by nd"),
    ("cc-by-nd", f"(?:creative commons )?ATTRIBUTION {ND}"),
    ("cc-by-nd", "NAMENSNENNUNG keine ?bearbeitung(?:en)?"),
    ("cc-by-nd", "ATTRIBUTION pas de modification"),
    ("cc-by-sa", "CC by sa"),
    ("cc-by-sa", f"(?:creative commons )?ATTRIBUTION {SA}"),
    ("cc-by-sa", "NAMENSNENNUNG weitergabe unter gleichen bedingungen"),
    ("cc-by-sa", "ATTRIBUTION partage dans les mêmes conditions"),
    ("cc-by-sa", "(?:atribución|reconocimiento) COMPARTIRIGUAL"),
    (
        "cc0",
        "(?:creative commons )?CC0(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    ("cc0", f"(?:{CC}|CC) zero"),
    ("llvm-exception", "LLVM exceptions?"),
    ("classpath-exception", "CLASSPATH exception"),
    ("gcc-exception", "GCC runtime library exception"),
]

# Names of licenses and license families.
LICENSE_NAMES = [
    ("agpl", AGPL),
    ("agpl", "(?:gnu )?(?:AGPL|AFFERO gpl)"),
    ("lgpl", LGPL),
    ("lgpl", "(?:gnu )?(?:LGPL|LESSER gpl)"),
    ("gpl", f"(?:gnu )?GPL(?: {LICENSE}d?)?"),
    ("gpl", f"GNU (?:general public licence|public {LICENSE})"),
    ("gpl", "licence publique générale GNU"),
    ("gpl", "licencia pública general (?:de )?GNU"),
    ("gfdl", f"(?:{GFDL}|GFDL|gnu FDL)"),
    ("apache", f"APACHE (?:software {LICENSE}|licence|{LICENSE}d)"),
    ("mit", "mit (?:LICENCE|LICENSED|LICENCED|LIZENZ)"),
    ("mit", f"(?:{NAMED_LICENSE}|LICENCIA)(?: identifier)? mit"),
    ("mit", "LICENSED under (?:the )?mit(?! no | 0 )"),
    ("mit", f"EXPAT {LICENSE}"),
    ("x11", f"X11 {LICENSE}"),
    ("bsd", f"BSD (?:style |like )?{LICENSE}d?"),
    ("isc", f"(?:ISC {LICENSE}|{LICENSE}(?: identifier)? ISC)"),
    ("mpl", f"MOZILLA public {LICENSE}"),
    ("npl", f"NETSCAPE public {LICENSE}"),
    ("epl", f"ECLIPSE public {LICENSE}"),
    ("edl", f"ECLIPSE distribution {LICENSE}"),
    ("cpl", f"common public {NAMED_LICENSE}"),
    ("cpal", f"common public ATTRIBUTION {LICENSE}"),
    ("ipl", f"IBM public {LICENSE}"),
    ("eupl", f"(?:EUROPEAN union public {LICENSE}|EUPL)"),
    ("cddl", f"(?:common development and DISTRIBUTION {LICENSE}|CDDL)"),
    ("cecill", "CECILL"),
    ("artistic", f"(?:perl|clarified|terms of the) ARTISTIC {LICENSE}"),
    ("afl", f"ACADEMIC free {LICENSE}"),
    ("osl", f"open software {NAMED_LICENSE}"),
    ("apsl", f"apple public source {NAMED_LICENSE}"),
    ("ms-pl", f"microsoft public {NAMED_LICENSE}"),
    ("ms-rl", f"microsoft RECIPROCAL {LICENSE}"),
    ("rpl", f"RECIPROCAL public {LICENSE}"),
    ("qpl", f"q public {NAMED_LICENSE}"),
    ("upl", f"universal PERMISSIVE {LICENSE}"),
    ("bsl-1.0", f"BOOST software {LICENSE}"),
    ("zlib", f"ZLIB (?:libpng )?{LICENSE}"),
    ("psf", f"(?:python software foundation|psf) {NAMED_LICENSE}"),
    ("php", f"php {NAMED_LICENSE}"),
    ("ruby", f"ruby {NAMED_LICENSE}"),
    ("postgresql", f"POSTGRESQL {LICENSE}"),
    ("openssl", f"(?:OPENSSL|SSLEAY) {LICENSE}"),
    ("openldap", f"OPENLDAP public {LICENSE}"),
    ("zpl", f"ZOPE public {LICENSE}"),
    ("ncsa", f"NCSA (?:open source )?{LICENSE}"),
    ("sleepycat", f"SLEEPYCAT (?:public )?{LICENSE}"),
    ("vim", f"VIM {LICENSE}"),
    (
        "w3c",
        f"W3C (?:software |document |software and document )?(?:notice and )?{LICENSE}",
    ),
    ("unicode", f"UNICODE (?:inc )?{LICENSE}"),
    ("nasa", "NASA open source agreement"),
    ("mulan", f"(?:MULAN (?:permissive software {LICENSE}|psl)|MULANPSL)"),
    ("blue-oak", f"blue OAK model {LICENSE}"),
    ("lppl", f"(?:LATEX project public {LICENSE}|LPPL)"),
    ("ofl", f"(?:sil )?open FONT {LICENSE}"),
    ("ubuntu-font", f"UBUNTU font {LICENSE}"),
    ("cern-ohl", f"CERN (?:open hardware {LICENSE}|ohl)"),
    ("solderpad", f"SOLDERPAD hardware {LICENSE}"),
    ("unlicense", "UNLICENSE"),
    ("wtfpl", "WTFPL"),
    ("beerware", f"(?:BEERWARE|beer WARE {LICENSE})"),
    ("cc-by", f"{CC} (?:attribution|namensnennung|atribución|reconocimiento)"),
    ("cc-by", "ATTRIBUTION [1-4] [05] (?:international|unported|generic)"),
    ("odbl", f"(?:open database {NAMED_LICENSE}|ODBL)"),
    ("odc-by", f"(?:open data COMMONS attribution {LICENSE}|ODC by)"),
    ("pddl", f"(?:public domain DEDICATION (?:and )?{LICENSE}|PDDL)"),
    ("cdla-permissive", f"(?:community data {LICENSE} agreement|cdla) PERMISSIVE"),
    ("cdla-sharing", f"(?:community data {NAMED_LICENSE} agreement|CDLA) sharing"),
    ("ogl-canada", f"open government {NAMED_LICENSE} canada"),
    ("ogl-uk", f"open government {NAMED_LICENSE}"),
    ("open-parliament", f"open parliament {NAMED_LICENSE}"),
    ("etalab", "licence OUVERTE"),
    ("dl-de", "DATENLIZENZ deutschland"),
    ("nlod", f"NORWEGIAN {LICENSE} for open government data"),
    ("free-art", f"(?:free art {NAMED_LICENSE}|LICENCE art libre)"),
    ("open-publication", f"open publication {NAMED_LICENSE}"),
    ("open-game", f"open gam(?:e|ing) {NAMED_LICENSE}"),
    ("gutenberg", f"project GUTENBERG (?:tm )?{LICENSE}"),
    ("sspl", f"(?:server side public {NAMED_LICENSE}|SSPL)"),
    ("busl", f"(?:business source {NAMED_LICENSE}|BUSL)"),
    ("fsl", f"functional source {NAMED_LICENSE}"),
    ("elastic", f"ELASTIC {LICENSE}"),
    ("commons-clause", f"COMMONS clause {LICENSE} condition"),
    (
        "polyform",
        "POLYFORM (?:noncommercial|strict|shield|perimeter|small business|free trial)",
    ),
    ("prosperity", f"PROSPERITY public {LICENSE}"),
    ("hippocratic", f"HIPPOCRATIC {LICENSE}"),
    ("openrail", f"(?:OPENRAIL|open RAIL m|responsible ai {NAMED_LICENSE})"),
    ("llama", f"LLAMA (?:\\d )*community {LICENSE}"),
]

# Basic names of the four most common licenses.
CORE_PHRASES = [
    ("gpl", "GNU general public license"),
    ("apache", "APACHE license"),
    ("cc-by", "CC by"),
    ("mit", "mit LICENSE"),
]

# Notices that reserve or waive rights without naming a license.
NOTICES = [
    (
        "no-ai-training",
        "not be used (?:for|to) (?:TRAIN|TRAINING)(?: of)? (?:ai|artificial intelligence|machine learning)",
    ),
    (
        "no-ai-training",
        "(?:all )?rights (?:are )?reserved including (?:those |rights )?for text and data MINING",
    ),
    ("no-ai-training", "(?:NOAI|NOIMAGEAI|TDM reservation)"),
    ("all-rights-reserved", "all rights (?:are )?RESERVED"),
    ("all-rights-reserved", "alle rechte VORBEHALTEN"),
    ("all-rights-reserved", "tous DROITS r[eéÉ]serv[eéÉ]s"),
    ("all-rights-reserved", "(?:todos los )?derechos RESERVADOS"),
    ("all-rights-reserved", "todos os direitos RESERVADOS"),
    ("all-rights-reserved", "tutti i diritti (?:sono )?RISERVATI"),
    ("all-rights-reserved", "alle rechten VOORBEHOUDEN"),
    ("all-rights-reserved", "WSZELKIE prawa zastrzeżone"),
    ("proprietary", "no part of this [a-z]+ may be REPRODUCED"),
    ("proprietary", "(?:PROPRIETARY and confidential|confidential and PROPRIETARY)"),
    (
        "proprietary",
        "unauthori[sz]ed (?:copying|reproduction|distribution)(?: [a-z]+){0,8}? PROHIBITED",
    ),
    ("proprietary", "may not be published broadcast REWRITTEN or redistributed"),
    ("proprietary", "NACHDRUCK (?:verboten|nur mit genehmigung)"),
    ("proprietary", "reproduction INTERDITE"),
    ("proprietary", "PROHIBIDA (?:su|la) reproducción"),
    ("eula", f"(?:end user {NAMED_LICENSE} agreement|EULA)"),
    (
        "non-commercial",
        "for (?:personal (?:and )?)?(?:non COMMERCIAL|NONCOMMERCIAL) (?:use|purposes) only",
    ),
    ("public-domain", "(?:released|placed|dedicated) (?:in|into|to) the public DOMAIN"),
    ("public-domain", "(?:work|file|code|text|image) is in the public DOMAIN"),
    ("public-domain", "public DOMAIN mark"),
    ("public-domain", "(?:no rights RESERVED|GEMEINFREI)"),
]

# Weak signals that indicate license terms apply but do not identify them.
HINTS = [
    ("creative-commons", CC),
    ("creative-commons", "some rights RESERVED"),
    ("copyright", "COPYRIGHT (?:c |© ?)?(?:19|20)\\d\\d"),
    (
        "see-license-file",
        f"see (?:the )?(?:(?:{NAMED_LICENSE}|COPYING) (?:file|txt|md)|file (?:{NAMED_LICENSE}|COPYING))",
    ),
    ("dual-licensed", "dual (?:LICENSED|LICENCED)"),
]

# Rule tiers, each paired with the confidence that a match identifies the text's license terms.
CONFIDENCE_TIERS = [
    (LICENSE_TEXTS, 1.0),
    (LICENSE_URLS, 0.95),
    (VERSIONED_NAMES, 0.9),
    (LICENSE_NAMES, 0.75),
    (CORE_PHRASES, 0.75),
    (NOTICES, 0.6),
    (HINTS, 0.3),
]
