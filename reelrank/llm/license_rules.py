"""License detection rules that match license notices, texts and names.

A signature is a regular expression over normalized text: lowercase words separated by single
spaces, without punctuation, so "GPL-2.0+" becomes ``gpl 2 0``. An underscore matches any single
word. Labels follow SPDX identifiers where available.

``RULES`` is ordered by priority. Negation rules come first and have no label: they only suppress
matches of the license name they contain.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

_LICENSE = "licen[cs]e"
_VERSION = "(version |ver |v |v)?"
_GRANT_VERBS = "(licen[cs]ed|released|distributed|published|available|provided|covered)"
_UNDER = "(under|by)( the terms( and conditions)? of)?( the| an?)?"
_INNERMOST_GROUP = re.compile(r"\(([^()]*)\)(\?|\{\d+,\d+\})?")
_MAX_KEYWORDS = 3


@dataclass(frozen=True)
class LicenseRule:
    label: str | None
    signature: str
    confidence: float

    @property
    def keywords(self) -> list[str]:
        """The longest literal words required by every match, up to ``_MAX_KEYWORDS``."""

        def mask_group(group: re.Match) -> str:
            return " " * group[1].startswith(" ") + "#" + " " * group[1].endswith(" ")

        masked = self.signature
        while "(" in masked:
            masked = _INNERMOST_GROUP.sub(mask_group, masked)
        literals = (
            [] if "|" in masked else [word for word in masked.split() if word.isalnum()]
        )
        return sorted(set(literals), key=lambda word: (-len(word), word))[
            :_MAX_KEYWORDS
        ]


# These three phrases are reported wherever they occur, even if another match suppresses them.
BASE_PHRASES = (
    LicenseRule("mit", "mit license", 0.8),
    LicenseRule("apache", "apache license", 0.7),
    LicenseRule("gpl", "general public license", 0.7),
)

_NEGATABLE_NAMES = (
    f"mit {_LICENSE}",
    f"apache( software)? {_LICENSE}( {_VERSION}[12] [01])?",
    f"bsd( _ clause)? {_LICENSE}",
    f"(gnu )?(lesser |library |affero )?general public {_LICENSE}( {_VERSION}[123]( [01])?)?",
    f"(gnu )?gpl( {_VERSION}[123]( 0)?)?",
    f"mozilla public {_LICENSE}( {_VERSION}[12] [01])?",
    f"creative commons( _){{0,5}} {_LICENSE}",
)

# Sentences unique to a single license's text or standard header.
_LICENSE_TEXTS = (
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    ("x11", "the name of the x consortium shall not be used in advertising"),
    (
        "isc",
        "software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "neither the names? of( _){1,12} nor the names of( _){1,3} may be used",
    ),
    (
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "bsd-3-clause-clear",
        "no express or implied licenses to any party s patent rights",
    ),
    ("apache-2.0", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-1.1",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "gpl-2.0",
        "the licenses for most software are designed to take away your freedom to share",
    ),
    (
        "gpl-3.0",
        "is a free copyleft license for software and other kinds of works the licenses",
    ),
    (
        "agpl-3.0",
        "cooperation with the community in the case of network server software",
    ),
    (
        "lgpl-2.1",
        "applies to some specially designated software packages typically libraries",
    ),
    ("lgpl-3.0", "supplemented by the additional permissions listed below"),
    ("gfdl", "with no invariant sections no front cover texts and no back cover texts"),
    (
        "classpath-exception-2.0",
        "permission to link this library with independent modules",
    ),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted",
    ),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file"),
    ("mpl-2.0", "mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org legal epl 2 0"),
    ("cddl", "include this cddl header in each file"),
    ("zlib", "the origin of this software must not be misrepresented"),
    (
        "bsl-1.0",
        "to any person or organization obtaining a copy of the software and accompanying",
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "wtfpl",
        "verbatim or modified copies of this license document and changing it is allowed",
    ),
    ("beerware", "you think this stuff is worth it you can buy me a beer in return"),
    ("json", "the software shall be used for good not evil"),
    ("blessing", "in place of a legal notice here is a blessing"),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "ncsa",
        "to deal with the software without restriction including without limitation",
    ),
    (
        "hpnd",
        "that copyright notice and this permission notice appear in supporting documentation",
    ),
    ("ofl", "neither the font software nor any of its individual components"),
    (
        "artistic",
        "under the same terms as (the )?perl( 5)?( programming language system)? itself",
    ),
    ("ruby", "under the same terms as ruby( itself)?"),
    (
        "openssl",
        "software developed by the openssl project for use in the openssl toolkit",
    ),
    ("unicode", "any person obtaining a copy of( the)? unicode data files"),
    ("cc0-1.0", "has waived all copyright and related or neighbou?ring rights"),
    ("cc0-1.0", "creativecommons org publicdomain zero 1 0"),
    ("cc-pdm-1.0", "creativecommons org publicdomain mark 1 0"),
    ("ogl-uk", "contains public sector information licensed under"),
    ("commons-clause", "does not grant to you the right to sell the software"),
    ("apache-2.0", "how to apply the apache license to your work"),
    (
        "gpl-1.0",
        "the license agreements of most software companies try to keep users at the mercy",
    ),
    ("gpl-3.0", "13 use with the gnu affero general public license"),
    ("agpl-3.0", "remote network interaction use with the gnu general public license"),
    ("lgpl-2.0", "this is the first released version of the library gpl"),
    ("lgpl-2.1", "this is the first released version of the lesser gpl"),
    ("gfdl", "the purpose of this license is to make a manual textbook or other"),
    ("mpl-2.0", "this source code form is incompatible with secondary licenses"),
    ("artistic-1.0", "is to state the conditions under which a package may be copied"),
    (
        "artistic-2.0",
        "establishes the terms under which a given free software package may be",
    ),
    (
        "ms-pl",
        "of the software in source code form you may do so only under this license",
    ),
    (
        "ms-rl",
        "reciprocal grants for any file you distribute that contains code from the software",
    ),
    ("psf", "this license agreement is between the python software foundation"),
    (
        "cnri-python",
        "agreement is between the corporation for national research initiatives",
    ),
    ("php", "this product includes php( software)? freely available from"),
    ("zend-2.0", "this product includes the zend engine freely available at"),
    (
        "sleepycat",
        "must be accompanied by information on how to obtain complete source code",
    ),
    (
        "bsd-2-clause-views",
        "the views and conclusions contained in the software and documentation",
    ),
    (
        "bsd-3-clause-no-nuclear",
        "construction operation or maintenance of any nuclear facility",
    ),
    ("libpng", "the png reference library is supplied as is"),
    ("ijg", "is based in part on the work of the independent jpeg group"),
    ("ftl", "the freetype project is distributed in several archive packages"),
    (
        "info-zip",
        "for the purposes of this copyright and license info zip is defined as",
    ),
    ("oldap", "the openldap foundation may revise this license from time to time"),
    (
        "tcl",
        "no written agreement license or royalty fee is required for any of the authorized",
    ),
    ("vim", "there are no restrictions on distributing unmodified copies of vim"),
    (
        "rsa-md",
        "is granted provided that it is identified as the rsa data security inc",
    ),
    ("sunpro", "developed at sun(pro|soft) a sun microsystems inc business"),
    (
        "cmu-mach",
        "carnegie mellon allows free use of this software in its as is condition",
    ),
    (
        "fair",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "fsful",
        "this configure script is free software the free software foundation gives",
    ),
    (
        "fsfullr",
        "unlimited permission to copy and or distribute it with or without modifications",
    ),
    (
        "blueoak",
        "this license gives everyone as much permission to work with this software as",
    ),
    ("upl-1.0", "listed in the lrgrwrks txt file"),
    ("lppl", "this work has the lppl maintenance status"),
    (
        "autoconf-exception",
        "a program that contains a configuration script generated by autoconf",
    ),
    (
        "bison-exception-2.2",
        "a larger work that contains part or all of the bison parser skeleton",
    ),
    (
        "libtool-exception",
        "as part of a program or library that is built using gnu libtool",
    ),
    (
        "gcc-exception-3.1",
        "additional permissions described in the gcc runtime library exception",
    ),
    (
        "font-exception-2.0",
        "if you create a document which uses this font and embed this font",
    ),
    (
        "linux-syscall-note",
        "cover user programs that use kernel services by normal system calls",
    ),
    (
        "llvm-exception",
        "as a result of your compiling your source code portions of this software",
    ),
    ("ofl", "with reserved font names?"),
    (
        "bitstream-vera",
        "to names not containing either the words bitstream or the word vera",
    ),
    (
        "w3c",
        "by obtaining( using)? and or copying this work you the licensee agree that you have",
    ),
    (
        "ietf-trust",
        "this document is subject to bcp 78 and the ietf trust s legal provisions",
    ),
    ("gutenberg", "this ebook is for the use of anyone anywhere"),
    ("nist-pd", "works of nist employees are not subject to copyright protection"),
    (
        "cc-by",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "cc-by-nc",
        "permits( unrestricted)? non commercial( re)? use distribution and reproduction",
    ),
    (
        "busl-1.1",
        "on the change date or the fourth anniversary of the first publicly available",
    ),
    (
        "sspl-1.0",
        "you must make the service source code available via network download",
    ),
    (
        "elastic-2.0",
        "may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "proprietary",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "no part of this (publication|book|document|work) may be reproduced",
    ),
    ("proprietary", "may not be published broadcast rewritten or redistributed"),
)

# Label, full name, short name and published versions.
_GNU_FAMILIES = (
    ("agpl", f"affero general public {_LICENSE}", "agpl", "1.0 3.0"),
    ("lgpl", f"(lesser|library) general public {_LICENSE}", "lgpl", "2.1 2.0 3.0"),
    ("gpl", f"general public {_LICENSE}", "gpl", "1.0 2.0 3.0"),
    ("gfdl", f"free documentation {_LICENSE}", "gfdl", "1.1 1.2 1.3"),
)
_VERSIONED_FAMILIES = (
    ("apache", f"apache( software)? {_LICENSE}", "apache", "1.1 1.0 2.0"),
    ("mpl", f"mozilla public {_LICENSE}", "mpl", "1.1 1.0 2.0"),
    ("epl", f"eclipse public {_LICENSE}", "epl", "1.0 2.0"),
    ("eupl", f"european union public {_LICENSE}", "eupl", "1.1 1.2"),
    ("cddl", f"common development and distribution {_LICENSE}", "cddl", "1.1 1.0"),
    ("cpl", f"common public {_LICENSE}", "cpl", "1.0"),
    ("artistic", f"artistic {_LICENSE}", "artistic", "1.0 2.0"),
    ("afl", f"academic free {_LICENSE}", "afl", "2.1 3.0"),
    ("osl", f"open software {_LICENSE}", "osl", "2.1 3.0"),
    ("ofl", f"open font {_LICENSE}", "ofl", "1.1 1.0"),
    ("bsl", f"boost software {_LICENSE}", "bsl", "1.0"),
    ("busl", f"business source {_LICENSE}", "busl", "1.1"),
    ("sspl", f"server side public {_LICENSE}", "sspl", "1.0"),
    ("ecl", f"educational community {_LICENSE}", "ecl", "2.0"),
    ("lppl", f"latex project public {_LICENSE}", "lppl", "1.2 1.3"),
    ("zpl", f"zope public {_LICENSE}", "zpl", "2.1 2.0"),
    ("apsl", f"apple public source {_LICENSE}", "apsl", "2.0"),
    ("upl", f"universal permissive {_LICENSE}", "upl", "1.0"),
    ("cecill", f"cecill( free software)? {_LICENSE}", "cecill", "2.1 2.0"),
    ("odbl", f"open database {_LICENSE}", "odbl", "1.0"),
    ("ogl-uk", f"open government {_LICENSE}", "ogl uk", "2.0 3.0"),
)

_NC = "(noncommercial|non commercial)"
_ND = "(noderivs|noderivatives|no derivatives)"
_SA = "(sharealike|share alike)"
# Abbreviated and full forms of each Creative Commons license's terms.
_CC_TERMS = (
    ("by nc nd", f"attribution {_NC} {_ND}"),
    ("by nc sa", f"attribution {_NC} {_SA}"),
    ("by nc", f"attribution {_NC}"),
    ("by nd", f"attribution {_ND}"),
    ("by sa", f"attribution {_SA}"),
    ("by", "attribution"),
)
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_LICENSE_NAMES = (
    ("mit-0", "mit no attribution"),
    ("mit-0", "spdx license identifier mit 0"),
    ("mit", "spdx license identifier mit"),
    ("mit", f"{_GRANT_VERBS} {_UNDER} mit( style| x11| expat)? {_LICENSE}"),
    ("mit", "opensource org licenses? mit"),
    ("mit", f"expat {_LICENSE}"),
    ("mit", "mit licence"),
    ("x11", f"x11 {_LICENSE}"),
    ("isc", "spdx license identifier isc"),
    ("isc", f"isc {_LICENSE}"),
    ("0bsd", "0bsd"),
    ("0bsd", f"zero clause bsd( {_LICENSE})?"),
    ("0bsd", "bsd zero clause"),
    ("bsd-2-clause", "bsd (2|two) clause"),
    ("bsd-2-clause", f"(2 clause|two clause|simplified) bsd {_LICENSE}"),
    ("bsd-2-clause", f"freebsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd 3 clause clear"),
    ("bsd-3-clause", "bsd (3|three) clause"),
    ("bsd-3-clause", f"(3 clause|three clause|new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause", f"eclipse distribution {_LICENSE}"),
    ("bsd-4-clause", "bsd (4|four) clause"),
    ("bsd-4-clause", f"(4 clause|four clause|original|old) bsd {_LICENSE}"),
    ("zlib", f"zlib( libpng)? {_LICENSE}"),
    ("zlib", "spdx license identifier zlib"),
    ("unlicense", "(the|identifier) unlicense"),
    ("unlicense", "unlicense org"),
    ("wtfpl", "wtfpl"),
    ("beerware", f"beer ware {_LICENSE}"),
    ("psf", f"python software foundation {_LICENSE}"),
    ("php", f"the php {_LICENSE}"),
    ("postgresql", f"postgresql {_LICENSE}"),
    ("openssl", f"openssl {_LICENSE}"),
    ("ncsa", f"ncsa open source {_LICENSE}"),
    ("vim", f"vim {_LICENSE}"),
    ("w3c", f"w3c (software|document)( and document)?( notice and)? {_LICENSE}"),
    ("ms-pl", f"microsoft public {_LICENSE}"),
    ("ms-rl", f"microsoft reciprocal {_LICENSE}"),
    ("ipl", f"ibm public {_LICENSE}"),
    ("npl", f"netscape public {_LICENSE}"),
    ("qpl", f"q public {_LICENSE}"),
    ("lpl", f"lucent public {_LICENSE}"),
    ("spl", f"sun public {_LICENSE}"),
    ("sissl", f"sun industry standards source {_LICENSE}"),
    ("erlpl", f"erlang public {_LICENSE}"),
    ("rpl", f"reciprocal public {_LICENSE}"),
    ("oldap", f"openldap public {_LICENSE}"),
    ("nasa", "nasa open source agreement"),
    ("imagemagick", f"imagemagick {_LICENSE}"),
    ("cal", f"cryptographic autonomy {_LICENSE}"),
    ("cpal", f"common public attribution {_LICENSE}"),
    ("cpol", f"code project open {_LICENSE}"),
    ("sleepycat", f"sleepycat {_LICENSE}"),
    ("mulanpsl", f"mulan (psl|permissive software {_LICENSE})"),
    ("blueoak", f"blue oak model {_LICENSE}"),
    ("elastic", f"elastic {_LICENSE}"),
    ("polyform", f"polyform( _){{1,2}} {_LICENSE}"),
    ("fsl", f"functional source {_LICENSE}"),
    ("confluent-community", f"confluent community {_LICENSE}"),
    ("rsal", f"redis source available {_LICENSE}"),
    ("parity", f"parity public {_LICENSE}"),
    ("prosperity", f"prosperity public {_LICENSE}"),
    ("hippocratic", f"hippocratic {_LICENSE}"),
    ("commons-clause", f"commons clause {_LICENSE} condition"),
    ("llvm-exception", "with llvm exceptions?"),
    ("classpath-exception-2.0", "classpath exception"),
    ("openrail", "openrail( m)?"),
    ("cern-ohl", f"cern (ohl|open hardware {_LICENSE})"),
    ("shl", f"solderpad hardware {_LICENSE}"),
    ("tapr-ohl", f"tapr open hardware {_LICENSE}"),
    ("ipa", f"ipa font {_LICENSE}"),
    ("ubuntu-font", f"ubuntu font {_LICENSE}"),
    ("opubl", f"open publication {_LICENSE}"),
    ("open-game", f"open gam(e|ing) {_LICENSE}"),
    ("c-uda", "computational use of data agreement"),
    ("o-uda", "open use of data agreement"),
    ("cdla", f"community data {_LICENSE} agreement"),
    ("odc-by", f"open data commons attribution {_LICENSE}"),
    ("pddl", f"public domain dedication (and )?{_LICENSE}"),
    ("free-art", f"free art {_LICENSE}"),
    ("free-art", "licence art libre"),
    ("etalab", "licence ouverte"),
    ("dl-de", "datenlizenz deutschland"),
    ("iodl", f"italian open data {_LICENSE}"),
    ("nlod", f"norwegian {_LICENSE} for open government data"),
    ("opl-uk", f"open parliament {_LICENSE}"),
    (
        "cc0-1.0",
        "(creative commons )?cc0( 1 0)?( universal)?( public domain dedication)?",
    ),
    ("cc0-1.0", "creative commons zero"),
    ("cc-pdm-1.0", "public domain mark"),
)

_LICENSE_HINTS = (
    ("bsd", f"bsd( style)? {_LICENSE}d?"),
    ("cc", f"creative commons {_LICENSE}"),
    ("public-domain", "(released|placed|dedicated|is) (in|into|to) the public domain"),
    ("public-domain", "gemeinfrei"),
    ("public-domain", "dans le domaine public"),
    ("public-domain", "de dominio público"),
    ("non-commercial", f"for( personal)?( and)? {_NC} (use|purposes) only"),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary"),
    ("proprietary", f"end user {_LICENSE} agreement"),
    ("all-rights-reserved", "all rights reserved"),
    ("all-rights-reserved", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits r[eéÉ]serv[eéÉ]s"),
    ("all-rights-reserved", "todos los derechos reservados"),
    ("all-rights-reserved", "todos os direitos reservados"),
    ("all-rights-reserved", "tutti i diritti riservati"),
    ("all-rights-reserved", "alle rechten voorbehouden"),
    ("all-rights-reserved", "alla r[äÄ]ttigheter f[öÖ]rbeh[åÅ]ll(na|s)"),
    ("all-rights-reserved", "kaikki oikeudet pid[äÄ]tet[äÄ][äÄ]n"),
    ("all-rights-reserved", "wszelkie prawa zastrze[żŻ]one"),
    ("all-rights-reserved", "v[šŠ]echna pr[áÁ]va vyhrazena"),
    ("all-rights-reserved", "minden jog fenntartva"),
    ("all-rights-reserved", "toate drepturile rezervate"),
    ("all-rights-reserved", "[вВ]се права защищены"),
)


def _version_pattern(version: str) -> str:
    """Return the signature pattern for a version, with a trailing ".0" made optional."""
    major, minor = version.split(".")
    return f"{major}( 0)?" if minor == "0" else f"{major} {minor}"


def _gnu_version_signatures() -> Iterator[tuple[str, str]]:
    publisher = "( as published by the free software foundation)?( either)?"
    or_later = f"( of the {_LICENSE})? or( at your option)?( any)? (later|newer|higher)"
    for label, full_name, short_name, versions in _GNU_FAMILIES:
        for version in versions.split():
            version_pattern = _version_pattern(version)
            patterns = (
                f"(gnu )?{full_name}( {short_name})?{publisher} {_VERSION}{version_pattern}",
                f"(gnu )?{short_name} {_VERSION}{version_pattern}",
                f"(gnu )?{short_name}v{version_pattern}",
            )
            yield from (
                (f"{label}-{version}-or-later", pattern + or_later)
                for pattern in patterns
            )
            yield from ((f"{label}-{version}", pattern) for pattern in patterns)


def _other_version_signatures() -> Iterator[tuple[str, str]]:
    # Require context before a short name: "Apache 2.0" alone could refer to a product.
    context = f"(under( the)?|{_LICENSE}( identifier)?|or|and)"
    for label, full_name, short_name, versions in _VERSIONED_FAMILIES:
        for version in versions.split():
            yield f"{label}-{version}", f"{full_name}( {short_name})? {_VERSION}{_version_pattern(version)}"
            yield f"{label}-{version}", f"{context} {short_name} {_VERSION}{version.replace('.', ' ')}"


def _cc_version_signatures() -> Iterator[tuple[str, str]]:
    for short_name, full_name in _CC_TERMS:
        for version in _CC_VERSIONS:
            label = f"cc {short_name} {version}".replace(" ", "-")
            version_pattern = version.replace(".", " ")
            yield label, f"(cc|creativecommons org licenses) {short_name} {version_pattern}"
            yield label, f"creative commons {full_name}( {_LICENSE})? {version_pattern}"


def _family_signatures() -> Iterator[tuple[str, str]]:
    for label, full_name, short_name, _ in _GNU_FAMILIES:
        yield label, f"(gnu )?{full_name}"
        yield label, f"(gnu|the) {short_name}"
    for label, full_name, _, _ in _VERSIONED_FAMILIES:
        yield label, full_name
    for short_name, full_terms in _CC_TERMS:
        yield f"cc {short_name}".replace(" ", "-"), f"creative commons {full_terms}"
        yield f"cc {short_name}".replace(
            " ", "-"
        ), f"(under( the| a)?|{_LICENSE}) cc {short_name}"


def _build_rules(
    confidence: float, pairs: Iterable[tuple[str | None, str]]
) -> list[LicenseRule]:
    return [LicenseRule(label, signature, confidence) for label, signature in pairs]


RULES = (
    *_build_rules(
        0.0,
        (
            (None, f"(not|no longer) {_GRANT_VERBS} {_UNDER} {name}")
            for name in _NEGATABLE_NAMES
        ),
    ),
    *_build_rules(1.0, _LICENSE_TEXTS),
    *_build_rules(
        0.95,
        (
            *_gnu_version_signatures(),
            *_other_version_signatures(),
            *_cc_version_signatures(),
        ),
    ),
    *_build_rules(0.9, _LICENSE_NAMES),
    *BASE_PHRASES,
    *_build_rules(0.7, _family_signatures()),
    *_build_rules(0.5, _LICENSE_HINTS),
)
