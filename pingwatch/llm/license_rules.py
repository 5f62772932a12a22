r"""Signatures of licenses, as regular expressions over normalised text.

Normalised text is lower case and holds words of letters and digits with one
space between them: ``Apache-2.0`` reads ``apache 2 0``. A signature matches
whole words. Rules are listed under the keyword that a text must hold before
any of them is tried. Each names its license and a rank: 1 for a grant, notice
or identifier that settles the license, 2 for a license named without its
version, 3 for words that only tell that some license or reservation applies.
"""

from __future__ import annotations

_GRANT = r"(licensed|released|distributed|available|published|provided) under (the )?(terms of )?(the )?"
_V = r"(v|version |v )?"

#: Keyword: (license, rank, signature).
SIGNATURES = {
    "mit": (
        ("mit", 1, _GRANT + r"(expat |x11 )?mit( x11)?( open source| style)? licen[cs]e"),
        ("mit", 1, r"opensource org licenses? mit( license)?( php)?"),
        ("mit", 1, r"(dual |triple )?licensed (under )?mit( or| and)?"),
        ("mit", 1, r"licen[cs]e( is| type)? mit"),
        ("mit", 2, r"(the )?mit licen[cs]e"),
        ("mit-0", 1, r"mit no attribution( license)?"),
        ("mit-cmu", 1, r"cmu mit( style)? license"),
    ),
    "permission is hereby granted": (
        ("mit", 1, r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
        ("bsl-1", 1, r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
        ("ofl-1.1", 1, r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
        ("ncsa", 1, r"developed by .{0,200} university of illinois .{0,400} permission is hereby granted"),
        ("permissive-notice", 3, r"permission is hereby granted"),
    ),
    "permission to use": (
        ("isc", 1, r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
        ("hpnd", 1, r"permission to use copy modify and distribute this software and its documentation for any purpose (and )?without fee is hereby granted"),
        ("permissive-notice", 3, r"permission to use copy (and )?modify"),
    ),
    "apache": (
        ("apache-2", 1, r"(licensed |released |distributed )?(under )?(the )?apache( software)? licen[cs]e " + _V + r"2( 0)?"),
        ("apache-2", 1, r"apache org licenses license 2 0( txt| html)?"),
        ("apache-2", 1, r"(licensed under |license )?(the )?apache " + _V + r"2( 0)?( licen[cs]e)?"),
        ("apache-1.1", 1, r"(the )?apache( software)? licen[cs]e " + _V + r"1 1"),
        ("apache-1", 1, r"(the )?apache( software)? licen[cs]e " + _V + r"1( 0)?"),
        ("apache", 2, r"(the )?apache( software)? licen[cs]e"),
    ),
    "gnu": (
        ("gpl-3", 1, r"(the )?gnu (general public licen[cs]e|gpl)( as published by the free software foundation)?( either)? " + _V + r"3( 0)?( of the license)?( only| or (at your option )?(any )?later( version)?)?"),
        ("gpl-2", 1, r"(the )?gnu (general public licen[cs]e|gpl)( as published by the free software foundation)?( either)? " + _V + r"2( 0)?( of the license)?( only| or (at your option )?(any )?later( version)?)?"),
        ("gpl-1", 1, r"(the )?gnu (general public licen[cs]e|gpl) " + _V + r"1( 0)?"),
        ("lgpl-3", 1, r"(the )?gnu (lesser general public licen[cs]e|lgpl) " + _V + r"3( 0)?( or (any )?later( version)?)?"),
        ("lgpl-2.1", 1, r"(the )?gnu (lesser general public licen[cs]e|lgpl) " + _V + r"2 1( or (any )?later( version)?)?"),
        ("lgpl-2", 1, r"(the )?gnu (library general public licen[cs]e|lgpl) " + _V + r"2( 0)?"),
        ("agpl-3", 1, r"(the )?gnu (affero general public licen[cs]e|agpl) " + _V + r"3( 0)?( or (any )?later( version)?)?"),
        ("gfdl-1.3", 1, r"(the )?gnu free documentation licen[cs]e " + _V + r"1 3"),
        ("gfdl-1.2", 1, r"(the )?gnu free documentation licen[cs]e " + _V + r"1 2"),
        ("gfdl-1.1", 1, r"(the )?gnu free documentation licen[cs]e " + _V + r"1 1"),
        ("gpl-3", 1, r"gnu org licenses gpl 3 0( en)?( html| txt)?"),
        ("gpl-2", 1, r"gnu org licenses (old licenses )?gpl 2 0( en)?( html| txt)?"),
        ("lgpl-3", 1, r"gnu org licenses lgpl 3 0( html| txt)?"),
        ("lgpl-2.1", 1, r"gnu org licenses (old licenses )?lgpl 2 1( html| txt)?"),
        ("agpl-3", 1, r"gnu org licenses agpl 3 0( html| txt)?"),
        ("lgpl", 2, r"(the )?gnu (lesser|library) general public licen[cs]e"),
        ("agpl", 2, r"(the )?gnu affero general public licen[cs]e"),
        ("gfdl", 2, r"(the )?gnu free documentation licen[cs]e"),
        ("gpl", 2, r"(the )?gnu (general public licen[cs]e|gpl)"),
        ("all-permissive", 1, r"copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ),
    "gpl": (
        ("gpl-3", 1, r"gpl ?" + _V + r"3( 0)?( only| or later)?"),
        ("gpl-2", 1, r"gpl ?" + _V + r"2( 0)?( only| or later)?"),
        ("lgpl-3", 1, r"lgpl ?" + _V + r"3( 0)?( only| or later)?"),
        ("lgpl-2.1", 1, r"lgpl ?" + _V + r"2 1( only| or later)?"),
        ("lgpl-2", 1, r"lgpl ?" + _V + r"2( 0)?( only| or later)?"),
        ("agpl-3", 1, r"agpl ?" + _V + r"3( 0)?( only| or later)?"),
        ("gpl", 2, r"gpl( licensed| licen[cs]e)"),
        ("lgpl", 2, r"lgpl( licensed| licen[cs]e)"),
        ("agpl", 2, r"agpl( licensed| licen[cs]e)"),
    ),
    "cc by": (
        ("cc-by-nc-nd", 1, r"cc by nc nd( [1-4] [05])?"),
        ("cc-by-nc-sa", 1, r"cc by nc sa( [1-4] [05])?"),
        ("cc-by-nc", 1, r"cc by nc( [1-4] [05])?"),
        ("cc-by-nd", 1, r"cc by nd( [1-4] [05])?"),
        ("cc-by-sa", 1, r"cc by sa( [1-4] [05])?"),
        ("cc-by", 1, r"cc by [1-4] [05]"),
        ("cc-by", 2, r"cc by( licen[cs]e)?"),
    ),
    "cc0": (("cc0-1", 1, r"cc0( 1 0)?( universal)?( public domain dedication)?"),),
    "creativecommons": (
        ("cc-by-nc-nd", 1, r"creativecommons org licenses by nc nd [1-4] [05]"),
        ("cc-by-nc-sa", 1, r"creativecommons org licenses by nc sa [1-4] [05]"),
        ("cc-by-nc", 1, r"creativecommons org licenses by nc [1-4] [05]"),
        ("cc-by-nd", 1, r"creativecommons org licenses by nd [1-4] [05]"),
        ("cc-by-sa", 1, r"creativecommons org licenses by sa [1-4] [05]"),
        ("cc-by", 1, r"creativecommons org licenses by [1-4] [05]"),
        ("cc0-1", 1, r"creativecommons org publicdomain zero 1 0"),
        ("public-domain", 1, r"creativecommons org publicdomain mark 1 0"),
    ),
    "creative commons": (
        ("cc-by-nc-nd", 1, r"creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( [1-4] [05])?( international| unported| generic)?( licen[cs]e)?"),
        ("cc-by-nc-sa", 1, r"creative commons attribution non ?commercial share ?alike( [1-4] [05])?( international| unported| generic)?( licen[cs]e)?"),
        ("cc-by-nc", 1, r"creative commons attribution non ?commercial( [1-4] [05])?( international| unported| generic)?( licen[cs]e)?"),
        ("cc-by-nd", 1, r"creative commons attribution no ?deriv(ative)?s?( works)?( [1-4] [05])?( international| unported| generic)?( licen[cs]e)?"),
        ("cc-by-sa", 1, r"creative commons attribution share ?alike( [1-4] [05])?( international| unported| generic)?( licen[cs]e)?"),
        ("cc-by", 1, r"creative commons attribution( [1-4] [05])?( international| unported| generic)?( licen[cs]e)?"),
        ("cc0-1", 1, r"creative commons (zero|cc0)( 1 0)?( universal)?( public domain dedication)?"),
        ("creative-commons", 2, r"(a )?creative commons( licen[cs]e)?"),
        ("creative-commons", 2, r"(sous )?licence creative commons|licencia creative commons|creative commons lizenz"),
    ),
    "redistribution": (
        ("bsd-3-clause", 1, r"redistribution and use in source and binary forms with or without modification are permitted .{0,1200} neither the name of"),
        ("bsd-4-clause", 1, r"redistribution and use in source and binary forms .{0,1200} all advertising materials mentioning features"),
        ("bsd-2-clause", 1, r"redistribution and use in source and binary forms with or without modification are permitted"),
    ),
    "bsd": (
        ("bsd-4-clause", 1, r"(4|four) clause bsd|bsd (4|four) clause|original bsd licen[cs]e"),
        ("bsd-3-clause", 1, r"(3|three) clause bsd|bsd (3|three) clause|(new|modified|revised) bsd licen[cs]e"),
        ("bsd-2-clause", 1, r"(2|two) clause bsd|bsd (2|two) clause|(simplified|freebsd) (bsd )?licen[cs]e"),
        ("0bsd", 1, r"(0|zero) clause bsd|bsd zero clause|free public licen[cs]e 1 0 0"),
        ("bsd", 2, r"(a |the )?bsd( style| type)? licen[cs]e"),
    ),
    "mozilla": (
        ("mpl-2", 1, r"(the )?mozilla public licen[cs]e " + _V + r"2( 0)?"),
        ("mpl-1.1", 1, r"(the )?mozilla public licen[cs]e " + _V + r"1 1"),
        ("mpl-1", 1, r"(the )?mozilla public licen[cs]e " + _V + r"1( 0)?"),
        ("mpl-2", 1, r"mozilla org mpl 2 0"),
        ("mpl", 2, r"(the )?mozilla public licen[cs]e"),
    ),
    "mpl": (("mpl-2", 1, r"mpl ?" + _V + r"2( 0)?"), ("mpl-1.1", 1, r"mpl ?" + _V + r"1 1")),
    "eclipse": (
        ("epl-2", 1, r"(the )?eclipse public licen[cs]e " + _V + r"2( 0)?"),
        ("epl-1", 1, r"(the )?eclipse public licen[cs]e " + _V + r"1( 0)?"),
        ("edl-1", 1, r"(the )?eclipse distribution licen[cs]e " + _V + r"1( 0)?"),
        ("epl", 2, r"(the )?eclipse public licen[cs]e"),
    ),
    "common": (
        ("cddl-1.1", 1, r"common development and distribution licen[cs]e( cddl)? " + _V + r"1 1"),
        ("cddl-1", 1, r"common development and distribution licen[cs]e( cddl)?( " + _V + r"1( 0)?)?"),
        ("cpl-1", 1, r"common public licen[cs]e( " + _V + r"1( 0)?)?"),
        ("cpal-1", 1, r"common public attribution licen[cs]e( " + _V + r"1( 0)?)?"),
        ("commons-clause", 1, r"commons clause( licen[cs]e)?( condition)?"),
    ),
    "public domain": (
        ("unlicense", 1, r"this is free and unencumbered software released into the public domain"),
        ("public-domain", 1, r"(released|placed|dedicated|donated) (in|into|to) the public domain"),
        ("public-domain", 2, r"(is )?in the public domain"),
    ),
    "domaine public": (("public-domain", 2, r"(dans le )?domaine public"),),
    "dominio": (("public-domain", 2, r"(de |en el )?dominio (público|publico)"),),
    "gemeinfrei": (("public-domain", 2, r"gemeinfrei"),),
    "unlicense": (("unlicense", 1, r"(the )?unlicense( org)?"),),
    "wtfpl": (("wtfpl", 1, r"wtfpl( version 2)?"),),
    "zlib": (("zlib", 1, r"(the )?zlib( libpng)? licen[cs]e"),),
    "boost": (("bsl-1", 1, r"(the )?boost software licen[cs]e( " + _V + r"1( 0)?)?"), ("bsl-1", 1, r"boost org license 1 0( txt)?")),
    "business source": (("busl-1.1", 1, r"(the )?business source licen[cs]e( " + _V + r"1 1)?"),),
    "server side": (("sspl-1", 1, r"(the )?server side public licen[cs]e( " + _V + r"1)?"),),
    "elastic": (("elastic-2", 1, r"(the )?elastic licen[cs]e( " + _V + r"2( 0)?)?"),),
    "isc": (("isc", 1, r"(the )?isc licen[cs]e"),),
    "artistic": (("artistic-2", 1, r"(the )?artistic licen[cs]e " + _V + r"2( 0)?"), ("artistic-1", 1, r"(the )?artistic licen[cs]e( " + _V + r"1( 0)?)?")),
    "python": (("psf-2", 1, r"(the )?(python software foundation|psf) licen[cs]e( (agreement )?" + _V + r"2)?"), ("python-2", 2, r"(the )?python licen[cs]e")),
    "php": (("php-3", 1, r"(the )?php licen[cs]e( " + _V + r"3( 0)?( 1)?)?"),),
    "ruby": (("ruby", 1, r"(the )?ruby licen[cs]e"),),
    "openssl": (("openssl", 1, r"(the )?openssl licen[cs]e"),),
    "font": (("ofl-1.1", 1, r"(the )?(sil )?open font licen[cs]e( " + _V + r"1 1)?"), ("ofl-1.1", 1, r"scripts sil org ofl")),
    "ecl": (("ecl-2", 1, r"educational community licen[cs]e( " + _V + r"2( 0)?)?"),),
    "academic": (("afl-3", 1, r"(the )?academic free licen[cs]e( " + _V + r"3( 0)?)?"),),
    "open software": (("osl-3", 1, r"(the )?open software licen[cs]e( " + _V + r"3( 0)?)?"),),
    "european union": (("eupl-1.2", 1, r"(the )?european union public licen[cs]e( " + _V + r"1 2)?"),),
    "eupl": (("eupl-1.2", 1, r"eupl( " + _V + r"1 2)?"),),
    "cecill": (("cecill-2.1", 1, r"cecill( " + _V + r"2 1)?"), ("cecill-b", 1, r"cecill b"), ("cecill-c", 1, r"cecill c")),
    "etalab": (("etalab-2", 1, r"(licence ouverte )?etalab( " + _V + r"2 0)?"),),
    "microsoft": (("ms-pl", 1, r"microsoft public licen[cs]e( ms pl)?"), ("ms-rl", 1, r"microsoft reciprocal licen[cs]e( ms rl)?")),
    "open data": (
        ("odbl-1", 1, r"open (data commons open )?database licen[cs]e( odbl)?( " + _V + r"1 0)?|open data commons odbl"),
        ("odc-by-1", 1, r"open data commons attribution licen[cs]e( " + _V + r"1 0)?"),
        ("pddl-1", 1, r"open data commons public domain dedication( and)? licen[cs]e( " + _V + r"1 0)?"),
    ),
    "government": (("ogl-3", 1, r"open government licen[cs]e( " + _V + r"3 0)?"),),
    "community data": (("cdla-permissive-2", 1, r"community data licen[cs]e agreement permissive( " + _V + r"2 0)?"), ("cdla-sharing-1", 1, r"community data licen[cs]e agreement sharing( " + _V + r"1 0)?")),
    "openrail": (("openrail", 1, r"(creativeml |bigscience )?open ?rail( m| s)?( licen[cs]e)?"),),
    "copyleft": (("copyleft", 3, r"copyleft( licen[cs]e)?"),),
    "rights reserved": (("all-rights-reserved", 3, r"all rights reserved"),),
    "droits": (("all-rights-reserved", 3, r"tous droits réservés"),),
    "derechos": (("all-rights-reserved", 3, r"todos los derechos reservados"),),
    "rechte vorbehalten": (("all-rights-reserved", 3, r"alle rechte vorbehalten"),),
    "proprietary": (("proprietary", 2, r"proprietary (and confidential|licen[cs]e|software licen[cs]e)"),),
    "licen": (
        ("end-user-agreement", 2, r"end user licen[cs]e agreement"),
        ("unknown-license", 3, _GRANT + r"(following |an? )?(open source |free |free software )?licen[cs]e"),
        ("unknown-license", 3, r"see (the )?licen[cs]e (file )?for (the )?(details|terms|more information)"),
        ("unknown-license", 3, r"(sous licence|bajo (la )?licencia)( libre)?"),
    ),
    "lizenz": (("unknown-license", 3, r"unter (der|einer) (freien )?lizenz"),),
}

#: Registered short identifiers; each also gives a signature for its tag in source files.
IDENTIFIERS = (
    "0BSD", "AFL-3.0", "AGPL-3.0", "Apache-1.1", "Apache-2.0", "APSL-2.0", "Artistic-1.0", "Artistic-2.0", "BSD-1-Clause",
    "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "BSL-1.0", "BUSL-1.1", "CC-BY", "CC-BY-NC", "CC-BY-NC-ND", "CC-BY-NC-SA",
    "CC-BY-ND", "CC-BY-SA", "CC0-1.0", "CDDL-1.0", "CDDL-1.1", "CECILL-2.1", "CECILL-B", "CECILL-C", "CPAL-1.0", "CPL-1.0",
    "ECL-2.0", "EFL-2.0", "Elastic-2.0", "EPL-1.0", "EPL-2.0", "EUPL-1.1", "EUPL-1.2", "FTL", "GFDL-1.1", "GFDL-1.2", "GFDL-1.3",
    "GPL-1.0", "GPL-2.0", "GPL-3.0", "HPND", "ICU", "IJG", "IPL-1.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "LPPL-1.3c",
    "MIT", "MIT-0", "MPL-1.0", "MPL-1.1", "MPL-2.0", "MS-PL", "MS-RL", "MulanPSL-2.0", "NASA-1.3", "NCSA", "ODbL-1.0", "OFL-1.1",
    "OpenSSL", "OSL-3.0", "PDDL-1.0", "PHP-3.01", "PostgreSQL", "PSF-2.0", "Python-2.0", "QPL-1.0", "Ruby", "SSPL-1.0", "Unlicense",
    "UPL-1.0", "Vim", "W3C", "WTFPL", "X11", "Zlib", "ZPL-2.1",
)


def rules() -> dict[str, list[tuple[str, int, str]]]:
    """All signatures by keyword, the tags of ``IDENTIFIERS`` included."""
    by_keyword = {keyword: list(own) for keyword, own in SIGNATURES.items()}
    by_keyword["spdx"] = [
        (name.lower().removesuffix(".0"), 1, f"spdx license identifier {name.lower().replace('-', ' ').replace('.', ' ')}( [1-4] [05])?( only| or later)?")
        for name in IDENTIFIERS
    ]
    return by_keyword
