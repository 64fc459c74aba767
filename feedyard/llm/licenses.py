"""Licences named in documents: one Aho-Corasick pass finds notices and tags, and tag expressions are evaluated."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices whose places are counted, and the label of each.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices, and the label of each.
NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "cc by sa": "cc-by-sa",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
    "european union public licence": "eupl",
    "common development and distribution license": "cddl",
    "boost software license": "bsl",
    "artistic license": "artistic",
    "creative commons attribution": "cc-by",
    "sil open font license": "ofl",
    "do what the fuck you want to public license": "wtfpl",
    "python software foundation license": "psf",
    "academic free license": "afl",
    "server side public license": "sspl",
    "business source license": "busl",
}
TAG = "spdx license identifier"
#: Licence identifiers that allow use without a duty to share changes.
PERMISSIVE = {"mit", "mit-0", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "zlib", "unlicense", "cc0-1.0", "cc-by-4.0", "0bsd",
              "bsl-1.0", "bsd-1-clause", "bsd-3-clause-clear", "bsd-4-clause", "apache-1.1", "psf-2.0", "python-2.0", "postgresql", "ncsa", "x11", "mit-cmu",
              "wtfpl", "zlib-acknowledgement", "libpng-2.0", "curl", "icu", "unicode-3.0", "unicode-dfs-2016", "afl-3.0", "artistic-2.0", "blueoak-1.0.0",
              "cc-by-3.0", "ecl-2.0", "ftl", "hpnd", "json", "mulanpsl-2.0", "openssl", "php-3.01", "ruby", "tcl", "upl-1.0", "vim", "w3c", "zpl-2.1"}

_TAG_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*((?:(?!spdx-license-identifier:)[a-z0-9.+:() \t-])+)", re.I)
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+", re.I)
_RANK = {"or": 1, "and": 2, "with": 3}
_WORDS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def evaluate(expression: str) -> tuple[list[str], bool] | None:
    """Licences of an and/or/with expression, and whether permissive ones alone can satisfy it.

    Shunting-yard: "with" binds closest, then "and", then "or"; an exception
    after "with" changes neither the licence nor the verdict. None if the
    expression is malformed.
    """
    values: list[bool] = []
    operators: list[str] = []
    names: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append(left if operator == "with" else left and right if operator == "and" else left or right)

    wants_name = True
    try:
        for token in map(str.lower, _TOKEN.findall(expression)):
            if token in _RANK:
                if wants_name:
                    return None
                while operators and operators[-1] != "(" and _RANK[operators[-1]] >= _RANK[token]:
                    apply()
                operators.append(token)
                wants_name = True
            elif token == ")":
                if wants_name:
                    return None
                while operators[-1] != "(":
                    apply()
                operators.pop()
            elif not wants_name:
                return None
            elif token == "(":
                operators.append(token)
            else:
                if not (operators and operators[-1] == "with"):
                    names.append(token)
                values.append(token in PERMISSIVE)
                wants_name = False
        while operators:
            if operators[-1] == "(":
                return None
            apply()
    except IndexError:
        return None
    return (names, values[0]) if len(values) == 1 and not wants_name else None


def tag_expression(line: str) -> tuple[list[str], bool] | None:
    """The longest well-formed expression at the start of a tag's text; prose may follow it on the line."""
    tokens, wants_name = [], True
    for token in _TOKEN.finditer(line):
        token = token[0].lower()
        if wants_name == (token in _RANK or token == ")"):
            break  # no expression goes on like this
        tokens.append(token)
        wants_name = token in _RANK or token == "("
    for n in range(len(tokens), 0, -1):
        found = evaluate(" ".join(tokens[:n]))
        if found:
            return found
    return None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """One document's counts, places, labels and score."""
    # One character per byte, so that the automaton works on single bytes.
    words = (text or "").encode().translate(_WORDS_ONLY).split(b" ")
    words = [w for w in words if w]
    joined = f" {b' '.join(words).decode('latin-1')} "
    places, base, more, score, permissive, tagged = [], set(), set(), 0.0, None, False
    passed = at = 0  # words that end before a place in the text
    for end, phrase in automaton.iter(joined):
        if phrase in BASE_PHRASES:
            passed, at = passed + joined.count(" ", at, end), end
            places.append(passed - phrase.count(" ") - 1)
            base.add(BASE_PHRASES[phrase])
            score = max(score, 0.9)
        elif phrase == TAG:
            tagged = True
        else:
            more.add(NOTICES[phrase])
            score = max(score, 0.7)
    for line in _TAG_EXPRESSION.findall(text) if tagged else ():
        if found := tag_expression(line):
            more.update(found[0])
            permissive = found[1] and permissive is not False
            score = 1.0
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | more)), score, permissive)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices and tags of every whole document.

    Returns doc_id, n_words, n_base (places of the base notices), first_word
    and last_word (their smallest and largest first word, from 0, else null),
    base_labels, labels (those of further notices and tags too), score (1 for
    a readable tag, 0.9 for a base notice, 0.7 for another, else 0) and
    permissive (whether all tag expressions can be met by permissive licences
    alone; null without a tag). A null text is empty. Rows are scanned one by
    one; other columns are ignored.
    """
    fields = {"n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
              "base_labels": "string", "labels": "string", "score": "double", "permissive": "boolean"}

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = _automaton()
        for batch in batches:
            found = pd.DataFrame([scan(x, automaton) for x in batch["text"]], columns=list(fields), index=batch.index)
            found = found.astype({k: {"bigint": "Int64", "boolean": "boolean"}.get(v, object) for k, v in fields.items() if v != "double"})
            yield pd.concat([batch[["doc_id"]], found], axis=1)

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInPandas(rows, "doc_id bigint, " + ", ".join(f"{k} {v}" for k, v in fields.items()))
