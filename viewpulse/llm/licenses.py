"""Licence scans by a positional index of rare words, in built-in expressions only.

Every licence notice is known by its rarest words and their places.  Where such a word
stands in a document, the notice would start so many words before; the notice is found
there if enough of its other rare words stand at their places too and its key phrase,
which tells it from similar notices, is complete.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that name a licence wherever their words stand consecutively.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices as their publishers word them: label, opening text, key phrase.
NOTICES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge to any person"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("gpl-2", "this work is licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
)
#: Plain mentions of the licences: each is a notice of its own, known by its rarest word.
MENTIONS = {
    "mit": ("mit license", "mit licence", "mit licensed"),
    "apache-2": ("apache license 2 0", "apache license v2", "apache license v 2", "apache 2 0 license", "apache 2 0 licence", "apache 2 license"),
    "bsd": ("bsd license", "bsd licence", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd"),
    "isc": ("isc license", "isc licence"),
    "gpl-2": ("gnu general public license 2", "gnu general public license 2 0", "gnu general public license v2", "gnu general public license v 2", "gplv2", "gpl v2", "gpl 2", "gpl 2 0", "gpl version 2"),
    "gpl-3": ("gnu general public license 3", "gnu general public license 3 0", "gnu general public license v3", "gnu general public license v 3", "gplv3", "gpl v3", "gpl 3", "gpl 3 0", "gpl version 3"),
    "lgpl": ("lesser general public license", "lgpl", "lgplv2", "lgplv3"),
    "agpl": ("affero general public license", "agpl", "agplv3"),
    "mpl-2": ("mozilla public license 2", "mozilla public license version 2", "mozilla public license v 2", "mozilla public license v2", "mpl 2 0", "mplv2"),
    "cc-by": ("creative commons attribution 4 0", "cc by 4 0"),
    "cc-by-sa": ("creative commons attribution sharealike", "creative commons attribution share alike", "cc by sa"),
    "cc-by-nc": ("creative commons attribution noncommercial", "creative commons attribution non commercial"),
    "unlicense": ("the unlicense", "unlicense org"),
}
ALL_NOTICES = (*NOTICES, *((label, text, text) for label, texts in MENTIONS.items() for text in texts))
#: Every phrase and notice holds one of these key phrases; documents without any aren't split into words.
KEYS = {*PHRASES, *(key for _, _, key in ALL_NOTICES)}
MENTION = r"(?i)(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?:" + "|".join(
    key.replace(" ", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+") for key in sorted(KEYS) if not any(other != key and other in key for other in KEYS)
) + ")"
#: Rare words that each notice is looked up by, and the share of them that must be in place.
RARE_WORDS, IN_PLACE = 4, 0.75


def rare_words() -> list[list[tuple[str, int]]]:
    """For each notice its words of the highest inverse document frequency among the notices, with their first places."""
    texts = [text.split() for _, text, _ in NOTICES]
    df = Counter(word for words in texts for word in set(words))
    idf = {word: math.log(len(texts) / n) for word, n in df.items()}
    rare = [[(word, words.index(word)) for word in sorted(set(words), key=lambda x: (-idf[x], words.index(x)))[:RARE_WORDS]] for words in texts]
    mentions = [text.split() for _, text, _ in ALL_NOTICES[len(NOTICES) :]]
    df = Counter(word for words in [*texts, *mentions] for word in set(words))
    letters = [[word for word in words if len(word) > 2] for words in mentions]  # numbers and the like are rare in notices only
    return rare + [[(word, words.index(word))] for words, known in zip(mentions, letters, strict=True) for word in [min(known or words, key=df.__getitem__)]]


def _array(items: list[str]) -> str:
    return f"array({', '.join(items)})"


def _stands(words: list[str], start: str) -> str:
    """SQL: whether ``words`` stand in the array ``words`` from the place ``start``, which may lie outside."""
    return " and ".join(f"get(words, cast({start} + {i} as int)) = '{word}'" for i, word in enumerate(words))


def _base_places() -> Column:
    """Places (at, label) of the phrases."""
    cases = " ".join(f"when {_stands(phrase.split(), 'i')} then '{label}'" for phrase, label in PHRASES.items())
    first = ", ".join(f"'{phrase.split()[0]}'" for phrase in PHRASES)
    return F.expr(f"filter(transform(words, (w, i) -> if(w in ({first}), struct(i as at, case {cases} end as label), null)), x -> x.label is not null)")


def _notice_places() -> Column:
    """Places (label, start, share) of the notices found by their rare words."""
    notices, postings = [], []
    for i, ((label, text, key), rare) in enumerate(zip(ALL_NOTICES, rare_words(), strict=True)):
        places = _array([f"struct('{word}' as word, {at} as at)" for word, at in rare])
        key_at = len(re.split(rf"\b{key}\b", text)[0].split())
        notices.append(f"struct('{label}' as label, {places} as rare, '{key}' as phrase, {key_at} as phrase_at, {len(key.split())} as phrase_words)")
        postings += [f"struct('{word}' as word, {i} as notice, {at} as at)" for word, at in rare]
    known = ", ".join(sorted({f"'{word}'" for rare in rare_words() for word, _ in rare}))
    return F.expr(f"""
        filter(
            transform(
                flatten(transform(
                    filter(transform(words, (w, i) -> struct(w as word, i as at)), x -> x.word in ({known})),
                    x -> transform(
                        filter({_array(postings)}, p -> p.word = x.word),
                        p -> struct(element_at({_array(notices)}, p.notice + 1) as notice, x.at - p.at as start)))),
                f -> struct(
                    f.notice.label as label,
                    f.start as start,
                    size(filter(f.notice.rare, r -> coalesce(get(words, f.start + r.at) = r.word, false))) / size(f.notice.rare) as share,
                    f.start + f.notice.phrase_at >= 0
                        and array_join(slice(words, greatest(f.start + f.notice.phrase_at, 0) + 1, f.notice.phrase_words), ' ') = f.notice.phrase as verified)),
            x -> x.verified and x.share >= {IN_PLACE})
    """)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in every row of ``docs`` (doc_id, text), A to Z in either case.

    Returns doc_id, n_words; n_base, first_word and last_word, the number of places of the
    phrases in PHRASES and the least and greatest word they start at (null without any);
    base_labels and labels, those of the phrases and of phrases and notices together, sorted
    and joined by commas; and score, 1 for a phrase, else the share of the best notice's
    rare words in place, 0 without any.

    Null and wordless texts have no words and no labels.  Each row is scanned on its own.
    """
    body = F.coalesce("text", F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate("body", upper, upper.lower()), F.lit(WORD), F.lit(0))
    found = (
        docs.select("doc_id", body.alias("body"))
        .select("doc_id", F.regexp_count("body", F.lit(WORD)).cast("long").alias("n_words"),
                F.when(F.col("body").rlike(MENTION), words).otherwise(F.array().cast("array<string>")).alias("words"))
        .select("doc_id", "n_words", _base_places().alias("base"), _notice_places().alias("notices"))
    )
    labels = "array_join(array_sort(array_distinct({})), ',')"
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.at").cast("long").alias("first_word"), F.array_max("base.at").cast("long").alias("last_word"),
        F.expr(labels.format("base.label")).alias("base_labels"),
        F.expr(labels.format("concat(base.label, notices.label)")).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share").cast("double"), F.lit(0.0))).alias("score"),
    )
