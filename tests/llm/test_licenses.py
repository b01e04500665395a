from panelmart.llm.licenses import HINTS, RULES, SENTENCES, scan_licenses

MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


def test_every_sentence_is_hinted_and_used():
    assert all(any(h in s for h in HINTS) or i == "rights-reserved" for i, s in SENTENCES.items() if any(i in ids for _, _, ids in RULES) and i in {r[2][0] for r in RULES})
    assert {i for _, _, ids in RULES for i in ids} <= SENTENCES.keys()


def test_recognises_licences(spark):
    texts = {
        1: "Some words | and more\nLicensed under the Apache License, Version 2.0.\nOther text",
        2: MIT,
        3: MIT.split("The above")[0],  # the grant alone is not the licence
        4: "x. ALL RIGHTS RESERVED. Licensed under CC BY-NC 4.0.",
        5: None,
        6: "",
        7: "We discuss the MIT license and the apache license here.",
        8: "word " * 50000 + ". Released under the MIT License.",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, licenses string")
    got = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert got == {1: ["Apache-2.0"], 2: ["MIT"], 3: [], 4: ["CC-BY-NC-4.0", "all-rights-reserved"], 5: [], 6: [], 7: [], 8: ["MIT"]}
    assert scan_licenses(docs.limit(0)).count() == 0


def licenses_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.licenses for r in sorted(scan_licenses(docs).collect(), key=lambda r: r.doc_id)]


def test_blanks_and_line_ends_within_a_notice(spark):
    assert licenses_of(spark, ["All rights\nreserved.", "Some text. All  rights  reserved.", "All rights"]) == [["all-rights-reserved"]] * 2 + [[]]


GPL3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
GPL2 = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
"""
MPL2 = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""


def test_notices_with_punctuation_inside(spark):
    texts = [GPL3, GPL2, MPL2, MPL2.replace("https", "http"), GPL3.replace("version 3", "version 2"), GPL2.replace("version 2", "version 3")]
    assert licenses_of(spark, texts) == [["GPL-3.0"], ["GPL-2.0"], ["MPL-2.0"], ["MPL-2.0"], ["GPL-2.0"], ["GPL-3.0"]]


def test_usual_openings_and_titles(spark):
    want = {
        "This project is licensed under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": "MIT",
        "The software is released under the terms of the MIT licence": "MIT",
        "Available  under\nthe GPLv3.": "GPL-3.0",
        "This work is distributed under the GNU General Public License v2.0 or later.": "GPL-2.0",
        "This library is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "Licensed under AGPL-3.0.": "AGPL-3.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at x": "EPL-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under CC0 1.0 Universal.": "CC0-1.0",
        "// SPDX-License-Identifier: Apache-2.0\nint x;": "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.': "Apache-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        GPL2.replace("General", "Lesser General").replace("version 2", "version 2.1"): "LGPL-2.1",
        GPL3.replace("General", "Affero General"): "AGPL-3.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007": "GPL-3.0",
        "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS": "Apache-2.0",
        "Eclipse Public License - v 2.0\n\n    THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE\n    PUBLIC LICENSE (\"AGREEMENT\"). ANY USE": "EPL-2.0",
        "This project is not licensed under the MIT License.": None,
        "If it is licensed under the MIT License you may copy it.": None,
    }
    assert dict(zip(want, licenses_of(spark, want), strict=True)) == {t: [name] if name else [] for t, name in want.items()}


BSD3 = """Copyright (c) 2009, Jo Doe, The Example Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

 * Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

 * Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

 * Neither the name of the Example Authors nor the names of its contributors
   may be used to endorse or promote products derived from this software without
   specific prior written permission.
"""
ISC = """Copyright (c) 2001 Jo Doe. All rights reserved.

Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
ZLIB = """This software is provided 'as-is', without any express or implied
warranty.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not
   claim that you wrote the original software.
2. Altered source versions must be plainly marked as such.
3. This notice may not be removed or altered from any source distribution.
"""
MPL11 = """The contents of this file are subject to the Mozilla Public License Version
1.1 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/
"""


def test_wordings_that_name_a_holder_or_vary(spark):
    third = BSD3.index(" * Neither")
    advert = " * All advertising materials mentioning features or use of this software must\n   display the following acknowledgement: This product includes software by Jo Doe.\n"
    want = {
        BSD3: "BSD-3-Clause",
        BSD3[:third]: "BSD-2-Clause",
        BSD3[:third] + advert + BSD3[third:]: "BSD-4-Clause",
        BSD3[:third] + " * The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.": "BSD-3-Clause",
        BSD3.replace("Example Authors nor", "Example, Inc. nor"): "BSD-3-Clause",
        ISC: "ISC",
        ISC.replace("and distribute", "and/or distribute"): "ISC",
        ZLIB: "Zlib",
        MPL11: "MPL-1.1",
        "GNU LIBRARY GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n Copyright (C) 1991": "LGPL-2.0",
    }
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id bigint, text string")
    got = sorted(scan_licenses(docs).collect(), key=lambda r: r.doc_id)
    assert [r.licenses for r in got] == [[name] for name in want.values()]
    assert all("restricted" not in r.kinds for r in got)
