"""Finding licences by their sentences.

A text is cut into sentences, each normalised to lower-case words.  A
sentence that a licence is known to use has an identifier, its place in
``SENTENCES``.  The identifiers of a text, in order, are then matched with
``RULES``: a licence is found where the identifiers of one of its rules
follow each other.  Sentences that no licence uses may lie between them.

Everything happens within a row, in Spark's own functions, so there is no
shuffle.

Defined cases: a null or empty text has no sentence and no licence; a
licence that is named several times is listed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences that licences and licence notices use, as ``normalised`` gives them, cut where ``SENTENCE_END`` cuts.
SENTENCES = {
    "mit-name": "released under the mit license",
    "mit-named": "licensed under the mit license",
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions"
    ),
    "mit-notice": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software"
    ),
    "apache-name": "licensed under the apache license version 2 0",
    "apache-notice": "licensed under the apache license version 2 0 the license",
    "apache-terms": "you may not use this file except in compliance with the license",
    "gpl3-name": "this work is licensed under the gnu general public license version 3",
    "gpl-program": "this program is free software",
    "gpl3-terms": (
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation either version 3 of the license or at your option any later version"
    ),
    "gpl2-terms": (
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation either version 2 of the license or at your option any later version"
    ),
    "gpl-terms": (
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation"
    ),
    "gpl3-version": "either version 3 of the license or at your option any later version",
    "gpl2-version": "either version 2 of the license or at your option any later version",
    "bsd-terms": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer"
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution"
    ),
    "bsd-names": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission"
    ),
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc0": "this work is dedicated to the public domain",
    "reserved": "all rights reserved",
}

#: Licence and the sentences that state it, in their order.  Longer rules of a family come first.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-named"]),
    ("Apache-2.0", ["apache-notice", "apache-terms"]),
    ("Apache-2.0", ["apache-name"]),
    ("GPL-3.0", ["gpl3-name"]),
    ("GPL-3.0-or-later", ["gpl-program", "gpl3-terms"]),
    ("GPL-3.0-or-later", ["gpl-program", "gpl-terms", "gpl3-version"]),
    ("GPL-2.0-or-later", ["gpl-program", "gpl2-terms"]),
    ("GPL-2.0-or-later", ["gpl-program", "gpl-terms", "gpl2-version"]),
    ("BSD-3-Clause", ["bsd-terms", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-terms", "bsd-source", "bsd-binary"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC0-1.0", ["cc0"]),
    ("All rights reserved", ["reserved"]),
]

#: A sentence ends before white space after one of these signs, or at an empty line.
SENTENCE_END = r"(?<=[.!?:;])\s+|\n\s*\n"
#: List marks that may stand before a sentence.
LEAD = r"^ *(?:[0-9]{1,2}|[a-z]) (?=redistribution|neither )"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between them."""
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.regexp_replace(words, LEAD, "")


def find_licences(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, licences, sentences), the latter the names of the licence sentences in order.

    A sentence is looked up whole, over its line breaks; if it is not known, each of its lines is looked up.
    """
    names, known = list(SENTENCES), F.array(*[F.lit(s) for s in SENTENCES.values()])
    place = lambda s: F.array_position(known, normalised(s))
    parts = F.split(F.coalesce("text", F.lit("")), SENTENCE_END)
    lines = F.flatten(F.transform(parts, lambda p: F.when(place(p) > 0, F.array(p)).otherwise(F.split(p, "\n"))))
    ids = F.filter(F.transform(lines, place), lambda i: i > 0)
    found = docs.select("doc_id", ids.alias("ids"))
    path = F.concat(F.lit(" "), F.array_join(F.col("ids").cast("array<string>"), " "), F.lit(" "))
    stated = []
    for i, (licence, rule) in enumerate(RULES):
        sequence = lambda r: " " + " ".join(str(names.index(s) + 1) for s in r) + " "
        matched = path.contains(sequence(rule))
        for _, longer in RULES[:i]:
            if len(longer) > len(rule) and longer[: len(rule)] == rule:
                matched = matched & ~path.contains(sequence(longer))
        stated.append(F.when(matched, F.lit(licence)))
    return found.select(
        "doc_id",
        F.array_distinct(F.array_compact(F.array(*stated))).alias("licences"),
        F.transform("ids", lambda i: F.element_at(F.array(*[F.lit(n) for n in names]), i.cast("int"))).alias("sentences"),
    )
