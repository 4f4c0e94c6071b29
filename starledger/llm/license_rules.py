"""Licence recognition by sentences: known licence sentences in a known order.

A text is made even (small letters, white space and punctuation as one sign),
with a mark wherever a sentence can start or end: at line ends and after stops.
Known licence sentences are looked for between two such marks. Marks inside them
do not matter, so a sentence is found whether it fills a line, is wrapped over
several or holds a colon. The identifiers found, in text order, are then
matched against licence rules, the longest rules first; identifiers that a rule
has used are not matched again. What no rule explains is reported as it is.

Everything here is a DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _gnu(name: str, version: str) -> str:
    """What the GNU licences' notices say after "This program is free software:"."""
    return (f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


# Licence sentences as they are written, by identifier. Several wordings may share one; * stands for a name.
SENTENCES: dict[str, list[str]] = {
    "allrights": ["All rights reserved."],
    "apache2": ["Licensed under the Apache License, Version 2.0.",
                "Licensed under the Apache License, Version 2.0 (the \"License\");",
                "This project is licensed under the Apache License 2.0.",
                "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\");"],
    "apachecomply": ["you may not use this file except in compliance with the License."],
    "apachecopy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                   "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"],
    "apacheasis": ["Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
                   "implied."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "This project is licensed under the MIT License."],
    "mitgrant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:"],
    "mitnotice": ["The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software."],
    "bsdgrant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:"],
    "bsdsource": ["Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer."],
    "bsdbinary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution."],
    "bsdnames": ["Neither the name of * nor the names of its contributors may be used to endorse or promote products "
                 "derived from this software without specific prior written permission.",
                 "The name of * may not be used to endorse or promote products derived from this software without specific "
                 "prior written permission."],
    "gpl3": ["This work is licensed under the GNU General Public License, version 3.",
             "Licensed under the GNU General Public License, version 3."],
    "gpl2": ["This work is licensed under the GNU General Public License, version 2.",
             "Licensed under the GNU General Public License, version 2."],
    "gplfree3": [_gnu("General", "3")],
    "gplfree2": [_gnu("General", "2")],
    "gplfixed3": ["you can redistribute it and/or modify it under the terms of the GNU General Public License version 3 as "
                  "published by the Free Software Foundation."],
    "gplfixed2": ["you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
                  "published by the Free Software Foundation."],
    "lgplfree3": [_gnu("Lesser General", "3")],
    "lgplfree21": [_gnu("Lesser General", "2.1")],
    "lgplfree2": [_gnu("Library General", "2")],
    "agplfree3": [_gnu("Affero General", "3")],
    "lgpl3": ["This work is licensed under the GNU Lesser General Public License, version 3.",
              "Licensed under the GNU Lesser General Public License, version 3."],
    "lgpl21": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
               "Licensed under the GNU Lesser General Public License, version 2.1."],
    "agpl3": ["This work is licensed under the GNU Affero General Public License, version 3.",
              "Licensed under the GNU Affero General Public License, version 3."],
    "mpl2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
             "Licensed under the Mozilla Public License, version 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.",
            "Licensed under the ISC License.", "Released under the ISC License."],
    "cc0": ["To the extent possible under law, * has waived all copyright and related or neighboring rights to *.",
            "This work is licensed under CC0 1.0.", "Licensed under CC0 1.0.", "Released under CC0 1.0.",
            "This work is licensed under CC0 1.0 Universal.", "This work is marked with CC0 1.0 Universal.",
            "CC0 1.0 Universal"],
    "ccbync4": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0.",
                "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "ccby4": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "ccbysa4": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0.",
                "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
}
# Ordered identifiers of each licence; of the rules, those with more identifiers are tried first.
RULES: list[tuple[str, list[str]]] = [
    ("Apache-2.0", ["apache2", "apachecomply", "apachecopy", "apacheasis"]),
    ("Apache-2.0", ["apache2", "apachecomply", "apachecopy"]),
    ("Apache-2.0", ["apache2"]),
    ("MIT", ["mitgrant", "mitnotice"]),
    ("MIT", ["mitgrant"]),
    ("MIT", ["mit"]),
    ("BSD-3-Clause", ["bsdgrant", "bsdsource", "bsdbinary", "bsdnames"]),
    ("BSD-2-Clause", ["bsdgrant", "bsdsource", "bsdbinary"]),
    ("GPL-3.0-only", ["gpl3"]),
    ("GPL-2.0-only", ["gpl2"]),
    ("GPL-3.0-or-later", ["gplfree3"]),
    ("GPL-2.0-or-later", ["gplfree2"]),
    ("GPL-3.0-only", ["gplfixed3"]),
    ("GPL-2.0-only", ["gplfixed2"]),
    ("LGPL-3.0-or-later", ["lgplfree3"]),
    ("LGPL-2.1-or-later", ["lgplfree21"]),
    ("LGPL-2.0-or-later", ["lgplfree2"]),
    ("LGPL-3.0-only", ["lgpl3"]),
    ("LGPL-2.1-only", ["lgpl21"]),
    ("AGPL-3.0-or-later", ["agplfree3"]),
    ("AGPL-3.0-only", ["agpl3"]),
    ("MPL-2.0", ["mpl2"]),
    ("ISC", ["isc"]),
    ("CC0-1.0", ["cc0"]),
    ("CC-BY-NC-4.0", ["ccbync4"]),
    ("CC-BY-4.0", ["ccby4"]),
    ("CC-BY-SA-4.0", ["ccbysa4"]),
    ("all-rights-reserved", ["allrights"]),
]
# Every known sentence has one of these in small letters; texts without one need no look-up.
CUE = "licen|permi|redistribution|rights reserved|copyright|cc0"
MOST_NAME_WORDS = 20


def marked(text: Column) -> Column:
    """Small letters and digits with one sign between words: a line end where a sentence can start or end, else a space.

    A full stop inside "2.0" ends no sentence. Comment signs and quotes vanish.
    """
    out = F.regexp_replace(F.lower(F.concat(F.lit("\n"), text, F.lit("\n"))), r"[.:;!?]\s+", "\n")
    return F.regexp_replace(F.regexp_replace(out, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "\n")


def known_sentences() -> dict[str, str]:
    """Identifier by expression for a marked text, longest first; the sentences above are plain ASCII."""
    name = rf"[a-z0-9]+(?:[ \n][a-z0-9]+){{0,{MOST_NAME_WORDS - 1}}}?"
    known = {r"[ \n]".join(name if word == "*" else word for word in re.findall(r"[a-z0-9]+|\*", text.lower())): identifier
             for identifier, texts in SENTENCES.items() for text in texts}
    return dict(sorted(known.items(), key=lambda pair: -len(pair[0])))


def _identifiers(text: Column, known: dict[str, str]) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    found = F.regexp_extract_all(marked(text), F.lit(rf"(?<=\n)(?:{'|'.join(known)})(?=\n)"), F.lit(0))
    fixed = {expression.replace(r"[ \n]", " "): name for expression, name in known.items() if "+" not in expression}
    table = F.create_map(*[F.lit(x) for pair in fixed.items() for x in pair])
    named = [(expression, name) for expression, name in known.items() if "+" in expression]

    def identifier(sentence: Column) -> Column:
        return F.coalesce(F.try_element_at(table, F.translate(sentence, "\n", " ")),
                          *[F.when(sentence.rlike(f"^(?:{expression})$"), name) for expression, name in named])

    return F.transform(found, identifier)


def recognised_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, licenses, sentences, n_sentences.

    ``licenses`` are the names of all matched rules, sorted and comma-joined
    (empty if none), ``sentences`` the identifiers in text order, and
    ``n_sentences`` their number. Null and empty texts have none; repeated rows
    and repeated sentences are read like any other.
    """
    known = known_sentences()
    text = F.col(text_col)
    # Only a text with a cue is searched for sentences.
    cued = F.coalesce(F.lower(text).rlike(CUE), F.lit(False))
    none = F.array().cast("array<string>")
    out = docs.select(F.col(id_col), F.when(cued, _identifiers(text, known)).otherwise(none).alias("sentences"))
    rules = sorted(RULES, key=lambda rule: -len(rule[1]))
    table = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(f" {'  '.join(ids)} ").alias("ids"))
                      for name, ids in rules])
    # Identifiers stand between two spaces each; a matched run is taken out, a bar keeps its neighbours apart.
    start = F.struct(F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")).alias("left"), none.alias("found"))
    matched = F.aggregate(table, start, lambda state, rule: F.when(
        F.contains(state["left"], rule["ids"]),
        F.struct(F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
                 F.array_append(state["found"], rule["license"]).alias("found"))).otherwise(state))
    return out.select(
        id_col, F.when(F.size("sentences") > 0, F.array_join(F.array_sort(F.array_distinct(matched["found"])), ","))
        .otherwise("").alias("licenses"),
        F.array_join("sentences", ",").alias("sentences"), F.size("sentences").cast("long").alias("n_sentences"))
