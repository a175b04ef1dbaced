"""Licence notices and texts in documents, by the Dice coefficient of word bigrams.

Every line of a document, and the document as a whole, is normalised to plain
words and compared with licence templates: twice the number of shared bigrams
over the sum of both numbers. A pair can only reach the threshold if their
sizes are close, which rules most templates out before any bigram is compared.
Notices wrapped over several lines or inside a longer line are found by windows
of about a template's length, which start where the text shares its bigrams.
All steps are DataFrame functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.llm.binding import bound

DICE = 0.8

#: Licence names and the wording of their notices and short texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _bigrams(words: list[str]) -> list[str]:
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def anchor_words(forms: list[tuple[str, list[str]]], ratio: float) -> list[str]:
    """Words of which every text that matches a template has at least one.

    A match may lack at most ``m`` of a template's bigrams, so it has one of any
    ``m + 1``. Words are chosen, those that serve most templates first, until
    they touch ``m + 1`` bigrams of each.
    """
    need = {k: len(grams) - math.ceil(ratio * len(grams) - 1e-9) + 1 for k, (_, grams) in enumerate(forms)}
    open_ = {k: set(grams) for k, (_, grams) in enumerate(forms)}
    chosen = []
    while any(n > 0 for n in need.values()):
        gains = Counter()
        for k, grams in open_.items():
            for word in {w for g in grams for w in g.split() if need[k] > 0}:
                gains[word] += min(need[k], sum(word in g.split() for g in grams)) * (1 if len(word) > 4 else 0.01)
        word = min(gains, key=lambda w: (-gains[w], w))
        chosen.append(word)
        for k, grams in open_.items():
            met = {g for g in grams if word in g.split()}
            need[k] -= len(met)
            grams -= met
    return chosen


def window_lengths(words: int) -> list[int]:
    """Window sizes for a template of so many words.

    Longer windows take in notices with insertions. Shorter ones are for long
    templates only: in a short one, the last words tell versions apart.
    """
    shares = (1, 1.25, 1.5) if words <= 20 else (0.75, 1, 1.25, 1.5)
    return sorted({round(words * share) for share in shares})


def _normal_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, dice: float = DICE) -> DataFrame:
    """``doc_id, licences``: what each document holds, in line order.

    ``licences`` is an array of ``(line, licence, dice)``; line 0 is the text as
    a whole, lines count from 1. A line matching several templates reports the
    closest, ties to the name that sorts first. A notice that is only part of a
    line, or runs over several, has the line it starts in; it is left out if the
    text or one of its lines already reports that licence. Null and empty texts
    have none, as has a text of under two words. Templates are a short fixed
    list, held in the plan; they need two words each.
    """
    worded = sorted((name, re.sub(r"[\W_]+", " ", text.lower()).split()) for name, text in templates)
    worded = [(name, words) for name, words in worded if len(words) > 1]
    forms = [(name, _bigrams(words)) for name, words in worded]
    if not forms:
        raise ValueError("no template has two words")
    ratio = dice / (2 - dice)
    least, most = min(len(g) for _, g in forms) * ratio, max(len(g) for _, g in forms) / ratio
    result = "struct<dice:double,licence:string>"

    def closest(grams: Column) -> Column:
        size = F.size(grams)
        found = []
        for name, own in forms:
            score = 2.0 * F.size(F.array_intersect(grams, F.array(*map(F.lit, own)))) / (size + len(own))
            near = (size >= len(own) * ratio) & (size <= len(own) / ratio)
            found.append(F.when(near, F.struct(score.alias("dice"), F.lit(name).alias("licence"))))
        hits = F.filter(F.array(*found), lambda m: m.dice >= dice)
        order = F.array_sort(F.transform(hits, lambda m: F.struct((-m.dice).alias("far"), m.licence.alias("licence"), m.dice.alias("dice"))))
        return F.get(F.transform(order, lambda m: F.struct(m.dice.alias("dice"), m.licence.alias("licence"))), 0)

    def match(unit: Column) -> Column:
        """The closest template of a unit whose word count could fit any."""

        def of_words(words: Column) -> Column:
            grams = F.array_distinct(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat(w, F.lit(" "), F.get(words, i + 1))))
            return F.when(F.size(words) > least, bound(grams, lambda g: F.when(F.size(g).between(least, most), closest(g))))

        return bound(_normal_words(unit), of_words).cast(result)

    def windows(words: Column, known: Column) -> Column:
        """Parts of the text that match a template, none overlapping a closer one.

        Where a line or the text reports a licence, its windows go first, so
        that no similar licence is reported for the same words.
        """

        def gram(i: Column) -> Column:
            return F.concat(F.get(words, i), F.lit(" "), F.get(words, i + 1))

        def of_template(shared: Column, name: str, own: list[str], text: list[str]) -> Column:
            need, lengths = math.ceil(ratio * len(own) - 1e-9), window_lengths(len(text))

            def starts(at: Column) -> Column:
                def begins(p: Column, k: Column) -> Column:
                    first = (k == 0) | (F.get(at, k - 1) < p - 1) | (gram(p) == " ".join(text[:2]))
                    return (F.get(at, k + need - 1) <= p + lengths[-1] - 2) & first

                return F.filter(at, begins)

            def scored(p: Column, length: Column) -> Column:
                end = F.least(p + length, F.size(words)) - 1
                grams = F.array_distinct(F.transform(F.sequence(p, end - 1), gram))

                def score(g: Column) -> Column:
                    both = F.size(F.array_intersect(g, F.array(*map(F.lit, own))))
                    close = 2.0 * both / (F.size(g) + len(own))
                    other = F.when(F.array_contains(known, name), 0).otherwise(1)
                    return F.struct(other.alias("other"), (-close).alias("far"), (-both).alias("few"), F.lit(name).alias("licence"), p.alias("start"), end.alias("end"))

                return bound(grams, score)

            def found(at: Column) -> Column:
                each = F.flatten(F.transform(starts(at), lambda p: F.transform(F.array(*map(F.lit, lengths)), lambda length: scored(p, length))))
                return F.when(F.size(at) >= need, F.filter(each, lambda w: -w.far >= dice)).otherwise(nothing)

            return bound(F.filter(shared, lambda i: gram(i).isin(own)), found)

        nothing = F.array().cast("array<struct<other:int,far:double,few:int,licence:string,start:int,end:int>>")
        every = sorted({g for _, own in forms for g in own})
        places = F.when(F.size(words) > 1, F.sequence(F.lit(0), F.size(words) - 2)).otherwise(F.array().cast("array<int>"))
        shared = F.filter(places, lambda i: gram(i).isin(every))

        def matches(at: Column) -> Column:
            return F.flatten(F.array(*(of_template(at, name, own, text) for (name, own), (_, text) in zip(forms, worded, strict=True))))

        def apart(kept: Column, w: Column) -> Column:
            clash = F.exists(kept, lambda k: (k.start <= w.end) & (w.start <= k.end))
            return F.when(clash, kept).otherwise(F.concat(kept, F.array(w)))

        fewest = math.ceil(ratio * min(len(own) for _, own in forms) - 1e-9)
        ranked = bound(shared, lambda at: F.when(F.size(at) >= fewest, F.array_sort(matches(at))).otherwise(nothing))
        return F.aggregate(ranked, nothing, apart)

    def with_parts(whole: Column) -> Column:
        """The matches of lines and text, and those of windows they do not cover."""

        def added(parts: Column) -> Column:
            counts = F.transform(F.split("text", "\r?\n"), lambda line, i: F.array_repeat(i + 1, F.size(_normal_words(line))))

            def placed(lines: Column) -> Column:
                def told(w: Column) -> Column:
                    return F.exists(whole, lambda m: (m.licence == w.licence) & ((m.line == 0) | m.line.between(F.get(lines, w.start), F.get(lines, w.end))))

                new = F.filter(parts, lambda w: ~told(w))
                return F.transform(new, lambda w: F.struct(F.get(lines, w.start).alias("line"), w.licence.alias("licence"), (-w.far).alias("dice")))

            return F.when(F.size(parts) > 0, F.array_sort(F.concat(whole, bound(F.flatten(counts), placed)))).otherwise(whole)

        names = F.transform(whole, lambda m: m.licence)
        return bound(bound(_normal_words(F.col("text")), lambda words: windows(words, names)), added)

    words = anchor_words(forms, ratio)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    units = F.concat(F.array(F.col("text")), F.when(F.instr("text", "\n") > 0, F.split("text", "\r?\n")).otherwise(F.array().cast("array<string>")))
    found = F.transform(units, lambda unit, i: F.struct(i.alias("line"), match(unit).alias("m")))
    hits = F.filter(found, lambda u: u.m.isNotNull())
    none = F.array().cast("array<struct<line:int,licence:string,dice:double>>")
    matches = F.transform(hits, lambda u: F.struct(u.line.alias("line"), u.m.licence.alias("licence"), u.m.dice.alias("dice")))
    possible = bound(F.lower("text"), lambda low: reduce(or_, (F.contains(low, F.lit(w)) for w in words)))
    return texts.select("doc_id", F.when(possible, bound(matches, with_parts)).otherwise(none).alias("licences"))
