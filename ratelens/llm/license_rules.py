"""What licenses are called, and what their texts say, as expressions over lower-case words.

Punctuation separates words: "GPL-3.0" is ``gpl 3 0``, "v. 2.0" is ``v 2 0`` and "GPLv3" is
``gplv3``. Each entry lists keywords; whatever it matches contains one of them as a word.
"""


def _v(major: str, minor: str = "0") -> str:
    """A version right after a name: joined ("v3", "3") or apart ("version 3.0", "v 3")."""
    published = "(?: as published by the free software foundation)?(?: either)?"
    return f"(?:(?: licen[cs]e)?{published}(?: version| ver| v)? v?|v? ?){major}(?: {minor})?"


def _gnu(short: str, name: str, major: str) -> str:
    """A GNU license in one version, with the version after or before its name."""
    either = f"(?:gnu )?(?:{short}|{name}general public licen[cs]e)"
    return f"(?:{either}{_v(major)}|version {major}(?: 0)? of the {either})"


_SA, _NC, _ND = "share ?alike", "non ?commercial", "no ?deriv(?:ative)?s?(?: works)?"
_CC, _CC_URL, _CC_V = "(?:creative commons|cc) attribution", "creativecommons org licenses", "(?: [1-4] [05])?"


def _cc(short: str, name: str) -> str:
    return f"(?:(?:cc|{_CC_URL}) by{short}|{_CC}{name}){_CC_V}"


# label, keywords, SPDX identifier, names that are clear by themselves, and names that are
# also ordinary words or organizations and only count where a license is spoken of.
LICENSES = (
    ("mit", "mit expat", "mit", "mit x11|x11 mit|opensource org licenses mit", "mit|expat"),
    ("mit-0", "mit", "mit 0", "mit no attribution", "mit 0"),
    ("x11", "x11", "x11", "", "x11"),
    ("apache-2.0", "apache apachev apache2 apachev2 asl2", "apache 2 0", f"apache(?: software)?{_v('2 0')}|apache licenses? version 2|apache org licenses license 2 0|apache2 0|asl2 0", "apache(?: version)? v?2|apache2|asl2"),
    ("apache-1.1", "apache apachev apache1 apachev1", "apache 1 1", f"apache(?: software)?{_v('1 1')}", ""),
    ("apache-1.0", "apache apachev apache1 apachev1", "apache 1 0", f"apache(?: software)?{_v('1 0')}", ""),
    ("apache", "apache", "apache", "", "apache(?: software)?"),
    ("0bsd", "0bsd bsd", "0bsd", "0bsd|bsd zero clause|zero clause bsd|bsd 0 clause", ""),
    ("bsd-1-clause", "bsd", "bsd 1 clause", "bsd 1 clause|1 clause bsd", ""),
    ("bsd-2-clause", "bsd freebsd", "bsd 2 clause", "bsd 2 clause|(?:2|two) clause bsd|simplified bsd", "bsd 2|freebsd"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause patent", "bsd 2 clause (?:plus )?patent|bsd plus patent", ""),
    ("bsd-3-clause", "bsd", "bsd 3 clause", "bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd", "bsd 3"),
    ("bsd-3-clause-clear", "bsd", "bsd 3 clause clear", "bsd 3 clause clear|clear bsd", ""),
    ("bsd-4-clause", "bsd", "bsd 4 clause(?: uc)?", "bsd 4 clause|(?:4|four) clause bsd|(?:original|old) bsd", "bsd 4"),
    ("bsd", "bsd", "bsd", "bsd style", "bsd"),
    ("gpl-1.0", "gpl gplv gpl1 gplv1 general", "gpl 1 0", _gnu("gpl", "", "1"), ""),
    ("gpl-2.0", "gpl gplv gpl2 gplv2 general", "gpl 2 0", _gnu("gpl", "", "2"), ""),
    ("gpl-3.0", "gpl gplv gpl3 gplv3 general", "gpl 3 0", _gnu("gpl", "", "3"), ""),
    ("gpl", "gpl general", "gpl", "(?:gnu )?gpl", "(?:gnu )?general public licen[cs]e"),
    ("lgpl-2.0", "lgpl lgplv lgpl2 lgplv2 lesser library", "lgpl 2 0", _gnu("lgpl", "(?:lesser|library) ", "2"), ""),
    ("lgpl-2.1", "lgpl lgplv lgpl2 lgplv2 lesser library", "lgpl 2 1", _gnu("lgpl", "(?:lesser|library) ", "2 1"), ""),
    ("lgpl-3.0", "lgpl lgplv lgpl3 lgplv3 lesser", "lgpl 3 0", _gnu("lgpl", "lesser ", "3"), ""),
    ("lgpl", "lgpl lesser library", "lgpl", "(?:gnu )?(?:lgpl|(?:lesser|library) (?:general public|gpl)(?: licen[cs]e)?)", ""),
    ("agpl-1.0", "agpl agplv agpl1 agplv1 affero", "agpl 1 0", f"(?:agpl|affero general public licen[cs]e){_v('1')}", ""),
    ("agpl-3.0", "agpl agplv agpl3 agplv3 affero", "agpl 3 0", _gnu("agpl", "affero ", "3"), ""),
    ("agpl", "agpl affero", "agpl", "(?:gnu )?(?:agpl|affero (?:general public|gpl)(?: licen[cs]e)?)", ""),
    ("gfdl", "gfdl fdl documentation", "gfdl 1 [123]", "(?:gnu )?(?:gfdl|free documentation licen[cs]e)(?:(?: version)? v?1 [123])?", "gnu fdl"),
    ("mpl-1.0", "mpl mplv mpl1 mplv1 mozilla", "mpl 1 0", f"(?:mpl|mozilla public licen[cs]e){_v('1 0')}", ""),
    ("mpl-1.1", "mpl mplv mpl1 mplv1 mozilla", "mpl 1 1", f"(?:mpl|mozilla public licen[cs]e){_v('1 1')}", ""),
    ("mpl-2.0", "mpl mplv mpl2 mplv2 mozilla", "mpl 2 0", f"(?:mpl|mozilla public licen[cs]e){_v('2')}|mozilla org mpl 2 0", ""),
    ("mpl", "mpl mozilla", "mpl", "mozilla public licen[cs]e", "mpl"),
    ("epl-1.0", "epl eplv epl1 eplv1 eclipse", "epl 1 0", f"(?:epl|eclipse public licen[cs]e){_v('1')}", ""),
    ("epl-2.0", "epl eplv epl2 eplv2 eclipse", "epl 2 0", f"(?:epl|eclipse public licen[cs]e){_v('2')}", ""),
    ("epl", "epl eclipse", "epl", "eclipse public licen[cs]e", "epl"),
    ("edl-1.0", "eclipse edl", "edl 1 0", "eclipse distribution licen[cs]e(?:(?: version)? v? ?1 0)?", "edl(?: v?1 0)?"),
    ("cpl-1.0", "cpl common", "cpl 1 0", "common public licen[cs]e(?:(?: version)? v?1 0)?", "cpl(?: v?1 0)?"),
    ("ipl-1.0", "ipl ibm", "ipl 1 0", "ibm public licen[cs]e(?:(?: version)? v?1 0)?", "ipl(?: v?1 0)?"),
    ("cpal-1.0", "cpal attribution", "cpal 1 0", "common public attribution licen[cs]e(?:(?: version)? v?1 0)?", "cpal(?: v?1 0)?"),
    ("cddl-1.0", "cddl cddlv1 development", "cddl 1 0", "(?:cddl|common development and distribution licen[cs]e)(?: cddl)?(?: version)? v?1 0|cddlv1 0", ""),
    ("cddl-1.1", "cddl cddlv1 development", "cddl 1 1", "(?:cddl|common development and distribution licen[cs]e)(?: cddl)?(?: version)? v?1 1|cddlv1 1", ""),
    ("cddl", "cddl development", "cddl", "cddl|common development and distribution licen[cs]e", ""),
    ("eupl", "eupl european", "eupl 1 [012]", "(?:eupl|european union public licen[cs]e)(?:(?: version)? v? ?1 [012])?", ""),
    ("cecill", "cecill", "cecill(?: [bc]| [12] [01])?", "cecill(?: [bc]| v?[12](?: [01])?)?", ""),
    ("osl-3.0", "osl open", "osl 3 0", "open software licen[cs]e(?:(?: version)? v? ?3 0)?", "osl(?: v?3 0)?"),
    ("afl-3.0", "afl academic", "afl 3 0", "academic free licen[cs]e(?:(?: version)? v? ?3 0)?", "afl(?: v?3 0)?"),
    ("ecl-2.0", "ecl educational", "ecl 2 0", "educational community licen[cs]e(?:(?: version)? v? ?2 0)?", "ecl(?: v?2 0)?"),
    ("apsl-2.0", "apsl apple", "apsl 2 0", "apple public source licen[cs]e(?:(?: version)? v? ?2 0)?", "apsl(?: v?2 0)?"),
    ("ms-pl", "ms microsoft", "ms pl", "ms pl|microsoft public licen[cs]e", ""),
    ("ms-rl", "ms microsoft", "ms rl", "ms rl|microsoft reciprocal licen[cs]e", ""),
    ("isc", "isc", "isc", "", "isc"),
    ("zlib", "zlib", "zlib", "zlib libpng licen[cs]e", "zlib(?: libpng)?"),
    ("libpng", "libpng", "libpng(?: 2 0)?", "", "libpng"),
    ("artistic-1.0", "artistic artisticv artistic1 artisticv1", "artistic 1 0(?: perl| cl8)?", f"artistic{_v('1 0')}", ""),
    ("artistic-2.0", "artistic artisticv artistic2 artisticv2", "artistic 2 0", f"artistic{_v('2 0')}", ""),
    ("artistic", "artistic", "artistic", "", "artistic"),
    ("boost", "boost bsl", "bsl 1 0", "boost software licen[cs]e(?:(?: version)? v? ?1(?: 0)?)?|boost org license 1 0", "boost(?: software)?|bsl 1 0"),
    ("busl-1.1", "busl bsl business", "busl 1 1", "business source licen[cs]e(?:(?: version)? v? ?1 1)?|busl(?: 1 1)?", "bsl 1 1"),
    ("sspl-1.0", "sspl server", "sspl 1 0", "server side public licen[cs]e(?:(?: version)? v? ?1(?: 0)?)?|sspl(?: v?1(?: 0)?)?", ""),
    ("elastic-2.0", "elastic", "elastic 2 0", "elastic licen[cs]e(?: version)? v? ?2(?: 0)?", "elastic(?: v?2(?: 0)?)?"),
    ("unlicense", "unlicense unlicence", "unlicense", "the unlicen[cs]e|unlicense org", "unlicen[cs]e"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl", ""),
    ("ofl", "ofl sil", "ofl 1 [01](?: rfn| no rfn)?", "sil open font(?: licen[cs]e)?(?:(?: version)? v? ?1 [01])?|sil ofl(?: 1 [01])?|ofl 1 [01]", "ofl"),
    ("python", "python psf", "(?:psf|python) 2 0", "python software foundation licen[cs]e(?:(?: version)? v? ?2(?: 0)?)?", "psf|python(?: software foundation)?"),
    ("ruby", "ruby", "ruby", "", "ruby"),
    ("php-3.01", "php", "php 3 (?:0|01)", "php licen[cs]e(?: version)? v? ?3 (?:0|01)", "php"),
    ("perl", "perl", "", "same terms as perl(?: itself)?|same terms as the perl 5", "perl 5|perl"),
    ("postgresql", "postgresql", "postgresql", "", "postgresql"),
    ("openssl", "openssl", "openssl", "", "openssl(?: ssleay)?"),
    ("curl", "curl", "curl", "", "curl"),
    ("vim", "vim", "vim", "", "vim"),
    ("tcl", "tcl", "tcl", "", "tcl(?: tk)?"),
    ("icu", "icu", "icu", "", "icu"),
    ("unicode", "unicode", "unicode (?:3 0|dfs 201[56])", "unicode licen[cs]e v3", "unicode"),
    ("w3c", "w3c", "w3c(?: 1998[0-9]{4}| 2015[0-9]{4})?", "w3c software (?:notice and|and document) licen[cs]e", "w3c(?: software)?"),
    ("ncsa", "ncsa", "ncsa", "university of illinois ncsa open source licen[cs]e", "ncsa(?: open source)?"),
    ("upl-1.0", "upl universal", "upl 1 0", "universal permissive licen[cs]e(?:(?: version)? v? ?1 0)?", "upl(?: 1 0)?"),
    ("zpl-2.1", "zpl zope", "zpl 2 1", "zope public licen[cs]e(?:(?: version)? v? ?2 1)?", "zpl(?: 2 1)?"),
    ("sleepycat", "sleepycat", "sleepycat", "", "sleepycat"),
    ("beerware", "beerware beer", "beerware", "beer ?ware licen[cs]e", "beer ?ware"),
    ("json", "json", "json", "", "json"),
    ("hpnd", "hpnd historical", "hpnd", "historical permission notice and disclaimer", "hpnd"),
    ("blueoak-1.0.0", "blueoak oak", "blueoak 1 0 0", "blue oak model licen[cs]e(?: 1 0 0)?", ""),
    ("mulanpsl-2.0", "mulanpsl mulan", "mulanpsl 2 0", "mulan psl v2|mulan permissive software licen[cs]e(?: v2)?", ""),
    ("qpl-1.0", "qpl q", "qpl 1 0", "q public licen[cs]e(?:(?: version)? v?1 0)?", "qpl"),
    ("lppl", "lppl latex", "lppl 1 [0123][ac]?", "latex project public licen[cs]e(?:(?: version)? v?1 [0123][ac]?)?", "lppl(?: 1 [0123][ac]?)?"),
    ("nposl-3.0", "nposl profit", "nposl 3 0", "non profit open software licen[cs]e(?: 3 0)?", ""),
    ("cern-ohl", "cern", "cern ohl (?:1 [12]|[psw] 2 0)", "cern ohl(?: [psw])?|cern open hardware licen[cs]e", ""),
    ("odbl", "odbl odbl1 database", "odbl 1 0", "odbl(?:(?: v)? ?1 0)?|open database licen[cs]e(?:(?: version)? v?1 0)?", ""),
    ("odc-by", "odc data", "odc by 1 0", "odc by(?: 1 0)?|open data commons attribution licen[cs]e", ""),
    ("pddl", "pddl data", "pddl 1 0", "open data commons public domain dedication(?: and licen[cs]e)?", "pddl(?: 1 0)?"),
    ("cdla", "cdla community", "cdla (?:permissive [12] 0|sharing 1 0)", "cdla (?:permissive|sharing)|community data licen[cs]e agreement", ""),
    ("ogl-uk", "ogl government", "ogl uk [123] 0", "open government licen[cs]e(?: v?[123](?: 0)?)?", "ogl(?: v?[123](?: 0)?)?"),
    ("openrail", "openrail rail", "", "(?:creativeml |bigscience |bigcode )?open ?rail(?: [ms])?(?: licen[cs]e)?", ""),
    ("cc0", "cc0 creativecommons creative", "cc0 1 0", "cc0(?: 1 0)?|creativecommons org publicdomain zero|creative commons (?:cc0|zero)(?: v?1 0)?", ""),
    ("cc-by", "cc creativecommons creative", "cc by [1-4] [05]", f"{_CC_URL} by{_CC_V}|{_CC}{_CC_V}", f"cc by{_CC_V}"),
    ("cc-by-sa", "cc creativecommons creative", "cc by sa [1-4] [05]", _cc(" sa", f" {_SA}"), ""),
    ("cc-by-nd", "cc creativecommons creative", "cc by nd [1-4] [05]", _cc(" nd", f" {_ND}"), ""),
    ("cc-by-nc", "cc creativecommons creative", "cc by nc [1-4] [05]", _cc(" nc", f" {_NC}"), ""),
    ("cc-by-nc-sa", "cc creativecommons creative", "cc by nc sa [1-4] [05]", _cc(" nc sa", f" {_NC} {_SA}"), ""),
    ("cc-by-nc-nd", "cc creativecommons creative", "cc by nc nd [1-4] [05]", _cc(" nc nd", f" {_NC} {_ND}"), ""),
)

_USE = "permission to use copy modify and(?: or)? distribute this software"

# label, keywords and a sentence that only this license's text or notice has.
SENTENCES = (
    ("mit", "restriction", "(?:permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software )?to deal in the software without restriction"),
    ("ncsa", "restriction", "(?:permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software )?to deal with the software without restriction"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("isc", "hereby", f"{_USE} for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "hereby", f"{_USE} for any purpose with or without fee is hereby granted the software is provided as is"),
    ("hpnd", "hereby", f"{_USE} and its documentation for any purpose(?: and)? without fee is hereby granted provided that the above copyright notice"),
    ("postgresql", "hereby", f"{_USE} and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("tcl", "hereby", "the authors hereby grant permission to use copy modify distribute and license this software"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms(?: with or without modification)?(?: are permitted)?"),
    ("bsd-3-clause", "endorse", "neither the name of (?:[^ ]{1,60} ){1,15}nor the names of its contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache-2.0", "irrevocable", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("apache-1.1", "redistribution", "the end user documentation included with the redistribution if any must include the following acknowledge?ment"),
    ("gpl-2.0", "commit", "to any other program whose authors commit to using it"),
    ("gpl-3.0", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "copyleft", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "remotely", "must prominently offer all users interacting with it remotely through a computer network"),
    ("lgpl-2.1", "lesser", "the lesser general public license applies to some specially designated software packages"),
    ("lgpl-3.0", "lesser", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("gfdl", "textbook", "the purpose of this license is to make a manual textbook or other functional and useful document free"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("epl", "eclipse", "the accompanying program is provided under the terms of this eclipse public license"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("boost", "transmit", "to use reproduce display distribute execute and transmit the software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "do what the fuck you want to(?: public license)?"),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc0", "waiving", "has dedicated the work to the public domain by waiving all of"),
    ("ofl", "font", "neither the font software nor any of its individual components in original or modified versions may be sold by itself"),
    ("artistic-1.0", "semblance", "the copyright holder maintains some semblance of artistic control"),
    ("artistic-2.0", "artistic", "the copyright holder maintains some artistic control over the development of that package"),
    ("python", "psf", "this license agreement is between the python software foundation psf and the individual or organization"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("php-3.01", "php", "this product includes php software freely available from"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("ms-pl", "governs", "this license governs use of the accompanying software if you use the software you accept this license"),
    ("upl-1.0", "lrgrwrks", "listed in the lrgrwrks txt file"),
    ("blueoak-1.0.0", "infringe", "each contributor licenses you to do everything with this software that would otherwise infringe"),
    ("sleepycat", "redistributions", "redistributions in any form must be accompanied by information on how to obtain complete source code"),
    ("busl-1.1", "licensor", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use"),
    ("elastic-2.0", "hosted", "you may not provide the software to third parties as a hosted or managed service"),
    ("sspl-1.0", "functionality", "if you make the functionality of the program or a modified version available to third parties as a service"),
    ("vim", "vim", "there are no restrictions on distributing unmodified copies of vim"),
)
