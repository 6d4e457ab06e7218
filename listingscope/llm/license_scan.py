"""Recognise licences in documents by their sentences.

Known licence sentences, cut like the documents and normalised to lower-case words,
carry identifiers.  The
sentences of a document are looked up among them, and the identifiers found, in
order, are matched against rules: a licence text is a sequence of sentences, a
notice is a single one.  Only DataFrame functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.llm.shared import ascii_lower, let, table, text_of

#: Identifier and text of known sentences; case, punctuation and line breaks don't matter.  A text that
#: documents are cut inside of gives several sentences, numbered from the second on.
SENTENCES = {
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache2-notice": "Licensed under the Apache License, Version 2.0",
    "apache2-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache2-use": "you may not use this file except in compliance with the License",
    "apache2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache2-obtain": "You may obtain a copy of the License at",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "gpl3-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    "gpl2-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "lgpl21-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-or-later": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "cc0-copy": "You should have received a copy of the CC0 Public Domain Dedication along with this software",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "bsd-forms": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
}
#: Licence and the sentences that show it, in order.  Sentences that are not known may stand between them.
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-licensed"]), ("MIT", ["mit-title"]), ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache2-notice"]), ("Apache-2.0", ["apache2-header", "apache2-use", "apache2-copy"]),
    ("Apache-2.0", ["apache2-header", "apache2-use", "apache2-obtain"]),
    ("GPL-2.0", ["gpl2-or-later"]), ("GPL-2.0", ["gpl2-only"]), ("GPL-3.0", ["gpl3-or-later"]),
    ("LGPL-2.1", ["lgpl21-or-later"]), ("LGPL-3.0", ["lgpl3-or-later"]), ("AGPL-3.0", ["agpl3-or-later"]),
    ("MPL-2.0", ["mpl2-terms"]), ("CC0-1.0", ["cc0-dedication", "cc0-copy"]),
    ("GPL-3.0", ["gpl3-notice"]), ("GPL-3.0", ["gpl-free", "gpl-hope"]),
    ("CC-BY-4.0", ["cc-by-notice"]), ("CC-BY-SA-4.0", ["cc-by-sa-notice"]), ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("BSD-2-Clause", ["bsd-forms", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-forms", "bsd-source", "bsd-binary", "bsd-names"]),
]
#: A sentence ends at . ! ? : or ; before white space, at a line without words (also inside comments), around a line that names
#: the owner of the copyright, or after a whole line (both readings are looked up).
SENTENCE_END = (r"(?m)[.!?:;]+(?=\s|$)|\n[\s#*/;%!<>-]*\n"
                r"|^[\s#*/;%!<>-]*(?:Copyright (?!notice|holder|owner|and |law|licen[cs]e)|\([cC]\) ?\d|©|All rights reserved).*$")
#: Only sentences with one of these are looked up.
TELLING = "licen|permi|redistribut|warranty|copyright|cc0"


def _normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(ascii_lower(text), r"[^a-z0-9]+", " "))


def _known_sentences() -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """Identifiers by normalised sentence, and for each rule its licence and identifiers in order."""
    known: dict[str, str] = {}
    ids: dict[str, list[str]] = {}
    for name, text in SENTENCES.items():
        pieces = [p for p in re.split(SENTENCE_END, text) if re.search(TELLING, p.lower())]
        words = [re.sub(r"[^a-z0-9]+", " ", p.lower()).strip() for p in pieces]
        ids[name] = [known.setdefault(w, f"{name}-{i}" if i > 1 else name) for i, w in enumerate(words, 1)]
    return known, [(licence, [i for name in names for i in ids[name]]) for licence, names in RULES]


def _parts(text: Column) -> Column:
    """Sentences with their place, then the lines that end none, so that a notice without a full stop is found too."""
    return let(F.split(text, SENTENCE_END), lambda parts: F.flatten(F.transform(parts, lambda part, i: F.transform(
        F.when(F.instr(part, "\n") > 0, F.concat(F.array(part), F.split(part, "\n"))).otherwise(F.array(part)),
        lambda piece, j: F.struct(i.alias("sentence"), j.alias("line"), piece.alias("piece"))))))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences each document names or holds: doc_id, sentences (identifiers in order), licenses (sorted).

    Documents without a known sentence, NULL texts included, have empty lists.
    Rows that share a doc_id are reported with their sentences together.
    """
    spark = docs.sparkSession
    sentences, sequences_of = _known_sentences()
    known = spark.createDataFrame(list(sentences.items()), "words string, known string")
    found = docs.select("doc_id", F.inline(_parts(text_of()))) \
        .where(F.lower("piece").rlike(TELLING)) \
        .select("doc_id", "sentence", "line", _normalised(F.col("piece")).alias("words")) \
        .join(F.broadcast(known), "words")
    order = F.array_sort(F.collect_set(F.struct("sentence", "line", "known")))
    sequences = found.groupBy("doc_id").agg(order.alias("found")).withColumn("sentences", F.col("found.known"))
    # a sentence on a line of its own was looked up twice, but counts once
    once = F.array_distinct(F.transform("found", lambda s: F.struct(s["sentence"], s["known"].alias("known"))))["known"]
    held = F.array_join(F.transform(once, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in ids)).alias("ids"))
                      for name, ids in sorted(sequences_of, key=lambda rule: -len(rule[1]))))
    # the longest rules come first and use up their sentences, so that a licence isn't taken for a shorter one that it contains
    start = F.struct(held.alias("left"), F.array().cast("array<string>").alias("names"))
    matched = F.aggregate(rules, start, lambda found, rule: F.struct(
        F.replace(found["left"], rule["ids"], F.lit("|")).alias("left"),
        F.when(F.contains(found["left"], rule["ids"]), F.array_append(found["names"], rule["name"])).otherwise(found["names"]).alias("names")))
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(
        sequences.select("doc_id", "sentences", F.array_sort(F.array_distinct(matched["names"])).alias("licenses")),
        "doc_id", "left").select("doc_id", F.coalesce("sentences", none).alias("sentences"),
                                 F.coalesce("licenses", none).alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences found in every document."""
    return scan_licenses(table(spark, data_dir, "documents"))
