"""Licence recognition on small headers."""

from ferry.llm import licenses as L

APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
"""
MIT = "/* " + L.SENTENCES["MITGrant"] + ":\n\n * " + L.SENTENCES["MITNotice"] + ".\n\n * " + L.SENTENCES["MITAsIs"] + ". */"
BSD = (L.SENTENCES["BSDPre"] + ":\n\n1. " + L.SENTENCES["BSDSource"] + ".\n2. " + L.SENTENCES["BSDBinary"] + ".\n")
CASES = {
    1: (None, [], False), 2: ("", [], False), 3: ("plain text. nothing here", [], False),
    4: ("Some words\nReleased under the MIT License.\nmore", ["MIT"], False), 5: (APACHE, ["Apache-2.0"], False), 6: (MIT, ["MIT"], False),
    7: (BSD, ["BSD-2-Clause"], False), 8: (BSD + "3. " + L.SENTENCES["BSDEndorse"] + ".", ["BSD-3-Clause"], False),
    9: ("Copyright 2020 Somebody. All rights reserved.", [], True),
    10: ("w " * 100_000 + ".\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.", ["MIT", "CC-BY-NC-4.0"], False),
}


def test_rules(spark):
    rows = [(i, t, "x") for i, (t, *_) in CASES.items()] * 2
    got = L.license_scan(spark.createDataFrame(rows, "doc_id long, text string, hint string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.licenses, r.unmatched) == CASES[r.doc_id][1:], r
    assert L.license_scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []


GPL3 = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""
GPL2 = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
"""
LGPL = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""


GPL2_ONLY = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.
"""


def test_identifier_lines(spark):
    cases = {"# SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"], "// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause\nint": [
        "MIT", "GPL-2.0-only", "BSD-3-Clause"], "SPDX-License-Identifier: MIT\nReleased under the MIT License.": ["MIT"], "SPDX-License-Identifier:": []}
    got = L.license_scan(spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")).collect()
    assert {list(cases)[r.doc_id]: r.licenses for r in got} == cases


def test_standard_headers(spark):
    want = [(GPL3, "GPL-3.0-or-later"), (GPL2, "GPL-2.0-or-later"), (GPL2.replace("version 2", "version 3"), "GPL-3.0-or-later"),
            (LGPL, "LGPL-2.1-or-later"), (MPL, "MPL-2.0"), (APACHE, "Apache-2.0"),
            (GPL3.replace("General", "Affero General", 1), "AGPL-3.0-or-later"), (GPL2_ONLY, "GPL-2.0-only"),
            (GPL2.replace("either version 2 of the License, or\n * (at your option) any later version", "version 2 of the License"), "GPL-2.0-only"),
            (BSD + "3. Neither the name of Some Company, Inc. nor the names of its contributors\n   may be used to endorse or promote products derived\n"
             "   from this software without specific prior written permission.\n", "BSD-3-Clause")]
    texts = [(i, "/* Copyright (C) 2020 Somebody */\n\n" + text + "\nint main;") for i, (text, _) in enumerate(want)]
    got = {r.doc_id: r for r in L.license_scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for i, (_, name) in enumerate(want):
        assert (got[i].licenses, got[i].unmatched) == ([name], False), got[i]
    assert got[5].sentences == ["ApacheHeader", "ApacheMayNotUse", "ApacheCopy", "ApacheURL", "ApacheAsIs", "ApacheSee"]


def test_every_rule_finds_its_sentences(spark):
    texts = [(i, ".\n\n".join(L.SENTENCES.get(s) or " Someone ".join(L.NAMED[s]) for s in ids) + ".") for i, (_, ids) in enumerate(L.RULES)]
    for r in L.license_scan(spark.createDataFrame(texts, "doc_id long, text string")).collect():
        name, ids = L.RULES[r.doc_id]
        assert (r.sentences, r.licenses) == (ids, [name]), r


def test_every_known_sentence_has_a_hint_or_a_rule():
    for name, s in L.SENTENCES.items():
        if name in {i for _, ids in L.RULES for i in ids[:1]}:
            assert any(h in s.lower() for h in L.HINTS) or name.startswith("CC"), name
