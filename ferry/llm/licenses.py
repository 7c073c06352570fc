"""Recognise licences by their sentences.

Each sentence of a text is normalised and mapped to the identifier of a known
licence sentence; the sequence of identifiers is then matched against ordered
rules.  Column expressions only, one row in and one row out, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences, as they read in the licences, by identifier.  Texts are split at _SENTENCE_END, so none goes across one.
SENTENCES = {
    "ApacheLicensed": "Licensed under the Apache License, Version 2.0",
    "ApacheHeader": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "ApacheMayNotUse": "You may not use this file except in compliance with the License",
    "ApacheCopyAt": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "ApacheCopy": "You may obtain a copy of the License at",
    "ApacheURL": "http://www.apache.org/licenses/LICENSE-2.0",
    "ApacheAsIs": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "ApacheSee": "See the License for the specific language governing permissions and limitations under the License",
    "MITReleased": "Released under the MIT License",
    "MITLicensed": "Licensed under the MIT License",
    "MITGrant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "MITNotice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "MITAsIs": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "ISCGrant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "BSDPre": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSDSource": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "BSDBinary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "BSDEndorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "GPL3Work": "This work is licensed under the GNU General Public License, version 3",
    "GPLFree": "This program is free software",
    "GPL3Terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "GPLTerms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "Version2OrLater": "either version 2 of the License, or (at your option) any later version",
    "Version3OrLater": "either version 3 of the License, or (at your option) any later version",
    "GPLHope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "GPLImplied": "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "LGPLFree": "This library is free software",
    "LGPLTerms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "Version21OrLater": "either version 2.1 of the License, or (at your option) any later version",
    "MPL2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CCBY": "Licensed under CC BY 4.0",
    "CCBYSA": "Licensed under CC BY-SA 4.0",
    "CCBYNC": "Licensed under CC BY-NC 4.0",
    "CCBYLong": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CCBYSALong": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CCBYNCLong": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "AGPLTerms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "AGPL3Terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "GPL2Only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "GPL3Only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation",
    "GPL3OnlyComma": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3",
    "GPL2OnlyComma": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 2",
    "Version2": "version 2 of the License",
    "Version3": "version 3 of the License",
    "Version2Bare": "version 2",
    "LGPL3Terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "EPL2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-2.0/",
    "BSL1": "Distributed under the Boost Software License, Version 1.0",
    "ZlibGrant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
}

#: Sentences that hold a name: what stands before and after it.
NAMED = {
    "BSDEndorse": ("Neither the name of", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    "CC0Waived": ("To the extent possible under law,", "has waived all copyright and related or neighboring rights to"),
}

#: Short lines that name licences by their public identifiers, such as `MIT OR Apache-2.0`.
_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() -]+)"

#: Licence and the sentences that show it, in order.  A rule takes its sentences away from later rules.
RULES = [
    ("Apache-2.0", ["ApacheHeader", "ApacheMayNotUse", "ApacheCopyAt", "ApacheAsIs", "ApacheSee"]),
    ("Apache-2.0", ["ApacheHeader", "ApacheMayNotUse", "ApacheCopy", "ApacheURL", "ApacheAsIs", "ApacheSee"]),
    ("Apache-2.0", ["ApacheHeader"]), ("Apache-2.0", ["ApacheLicensed"]),
    ("MIT", ["MITGrant", "MITNotice", "MITAsIs"]), ("MIT", ["MITReleased"]), ("MIT", ["MITLicensed"]),
    ("ISC", ["ISCGrant"]),
    ("BSD-3-Clause", ["BSDPre", "BSDSource", "BSDBinary", "BSDEndorse"]),
    ("BSD-2-Clause", ["BSDPre", "BSDSource", "BSDBinary"]),
    ("GPL-3.0-or-later", ["GPL3Terms"]), ("GPL-3.0-or-later", ["GPLTerms", "Version3OrLater"]),
    ("GPL-2.0-or-later", ["GPLTerms", "Version2OrLater"]), ("GPL-3.0-only", ["GPL3Work"]),
    ("LGPL-2.1-or-later", ["LGPLTerms", "Version21OrLater"]), ("MPL-2.0", ["MPL2"]),
    ("CC-BY-4.0", ["CCBY"]), ("CC-BY-SA-4.0", ["CCBYSA"]), ("CC-BY-NC-4.0", ["CCBYNC"]),
    ("CC-BY-4.0", ["CCBYLong"]), ("CC-BY-SA-4.0", ["CCBYSALong"]), ("CC-BY-NC-4.0", ["CCBYNCLong"]),
    ("Unlicense", ["Unlicense"]),
    ("AGPL-3.0-or-later", ["AGPL3Terms"]), ("AGPL-3.0-or-later", ["AGPLTerms", "Version3OrLater"]),
    ("GPL-2.0-only", ["GPL2Only"]), ("GPL-2.0-only", ["GPL2OnlyComma"]), ("GPL-2.0-only", ["GPLTerms", "Version2"]), ("GPL-2.0-only", ["GPLTerms", "Version2Bare"]),
    ("GPL-3.0-only", ["GPL3Only"]), ("GPL-3.0-only", ["GPL3OnlyComma"]), ("GPL-3.0-only", ["GPLTerms", "Version3"]),
    ("LGPL-3.0-or-later", ["LGPL3Terms"]), ("LGPL-3.0-or-later", ["LGPLTerms", "Version3OrLater"]),
    ("EPL-2.0", ["EPL2"]), ("BSL-1.0", ["BSL1"]), ("Zlib", ["ZlibGrant"]), ("CC0-1.0", ["CC0Waived"]),
]

#: Every known sentence and every text worth reporting holds one of these.
HINTS = ("licen", "permission", "redistribut", "copyright", "warrant", "free software", "public domain", "without fee", "spdx")

#: A sentence ends at a stop before white space, at an empty line, or at a list number on a new line; "v. 2.0" and "Inc. nor" go on.
_SENTENCE_END = r"(?<!\b(?:[vV]|Inc|INC|Ltd|LTD|Co|CO|Corp|CORP))[.;:!?]+(?=\s|$)|\n[^\p{L}\p{N}\n]*\n|\n[^\p{L}\p{N}\n]*(?:[0-9a-z][.)])\s"


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _normal_text(text: str) -> str:
    return " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, sentences, licenses, unmatched) for each row of `docs`.

    sentences: identifiers of known licence sentences in text order, once per
    occurrence.  licenses: what the rules find, in rule order, each once.
    unmatched: the text names a licence or copyright but no rule fits, so a
    person may want to read it.  Lines with an SPDX-License-Identifier add the
    licences that they name, after those of the rules.  Wrapped sentences and
    comment marks don't matter, nor does letter case.  A null, empty or plain text gives empty
    arrays and false.  Repeated rows give repeated results.
    """
    known = F.create_map(*(F.lit(x) for name, s in SENTENCES.items() for x in (_normal_text(s), name)))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lower = F.lower(text)
    hint = lower.contains(HINTS[0])
    for h in HINTS[1:]:
        hint = hint | lower.contains(h)
    none = F.array().cast("array<string>")

    def sentence(part: Column) -> Column:
        text, name = _normal(part), F.lit(None).cast("string")
        for key, (before, after) in NAMED.items():
            name = F.when(text.startswith(_normal_text(before) + " ") & text.contains(" " + _normal_text(after)), key).otherwise(name)
        return F.coalesce(F.element_at(known, text), name)

    def identify(part: Column) -> Column:
        whole = sentence(part)
        lines = F.transform(F.split(part, "\n"), lambda line: F.element_at(known, _normal(line)))
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(lines)

    found = F.filter(F.flatten(F.transform(F.split(text, _SENTENCE_END), identify)), lambda x: x.isNotNull())
    named = F.filter(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_TAG), 1), lambda x: F.split(F.regexp_replace(x, r" WITH +[^ )]+|[()]", " "), r" +(?:(?:AND|OR) +)?"))),
                     lambda x: x.rlike(r"^[A-Za-z0-9]"))
    rows = docs.select(F.col(id_col), hint.alias("hint"), F.when(hint, found).otherwise(none).alias("sentences"),
                       F.when(lower.contains("spdx"), named).otherwise(none).alias("tags"))
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{s}>" for s in ids)).alias("ids")) for name, ids in RULES))
    start = F.struct(F.concat_ws("", F.transform("sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">")))).alias("left"), none.alias("names"))

    def step(seen: Column, rule: Column) -> Column:
        hit = seen["left"].contains(rule["ids"])
        return F.when(hit, F.struct(F.replace(seen["left"], rule["ids"], F.lit("|")).alias("left"),
                                    F.array_union(seen["names"], F.array(rule["name"])).alias("names"))).otherwise(seen)

    licenses = F.when(F.size("sentences") > 0, F.aggregate(rules, start, step, lambda seen: seen["names"])).otherwise(none)
    return rows.select(F.col(id_col), "sentences", F.array_union(licenses, F.col("tags")).alias("licenses"), "hint") \
        .select(id_col, "sentences", "licenses", (F.col("hint") & (F.size("licenses") == 0)).alias("unmatched"))
