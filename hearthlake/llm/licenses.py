"""Licence statements in texts, recognised sentence by sentence.

A text is cut into sentences, each is normalised (lower case, letters,
digits and dots only, one blank between words), and known sentences become
identifiers. The sequence of identifiers is then matched against ordered
rules: an earlier, more specific rule uses up its sentences before a later
one sees them. Everything is compiled into DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences, as patterns over the normalised form.
SENTENCES = {
    "apache-2": r"(this \w+ is )?licensed under the apache license version 2\.0( the license)?( you may not use this file except in compliance with the license)?",
    "apache-copy": r"you may obtain a copy of the license at( https?)?( www\.apache\.org licenses license 2\.0( \w+)*)?",
    "apache-asis": r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache-see": r"see the license for the specific language governing permissions and limitations under the license",
    "mit-ref": r"((this \w+ is )?(released|licensed|distributed|available) under )?the mit license( mit)?",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction .*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-asis": r"the software is provided as is without warranty of any kind .*",
    "isc-grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-asis": r"the software is provided as is and .* disclaims? all warranties .*",
    "gpl-3": r"(this \w+ is )?(released|licensed|distributed) under the (terms of the )?gnu general public license( as published by the free software foundation)? version 3( only)?",
    "gpl-2": r"(this \w+ is )?(released|licensed|distributed) under the (terms of the )?gnu general public license( as published by the free software foundation)? version 2( only)?",
    "lgpl-3": r"(this \w+ is )?(released|licensed|distributed) under the gnu lesser general public license version 3",
    "agpl-3": r"(this \w+ is )?(released|licensed|distributed) under the gnu affero general public license version 3",
    "mpl-2": r"this source code form is subject to the terms of the mozilla public license v\. 2\.0",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met.*",
    "bsd-source": r"(\d\.? )?redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": r"(\d\.? )?redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": r"(\d\.? )?neither the name of .* may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-nc-4": r"(this \w+ is )?licensed under (a )?(cc by nc|creative commons attribution noncommercial) 4\.0( international)?( license)?",
    "cc-by-sa-4": r"(this \w+ is )?licensed under (a )?(cc by sa|creative commons attribution sharealike) 4\.0( international)?( license)?",
    "cc-by-4": r"(this \w+ is )?licensed under (a )?(cc by|creative commons attribution) 4\.0( international)?( license)?",
    "spdx": r"spdx license identifier( .*)?",
}

# Notices of the GNU licences. Some have a semicolon before the version, which
# then is a sentence of its own.
_GNU = {"GPL": ("general", ("2", "3")), "LGPL": ("lesser general", ("2.1", "3")), "AGPL": ("affero general", ("3",))}
_VERSIONS = {"later": r"either version {} of the license or at your option any later version", "only": r"version {}( of the license)?( only)?"}
_GNU_RULES = []
for _name, (_kind, _numbers) in _GNU.items():
    _grant = rf"(this \w+ is free software )?you can redistribute it and or modify it under the terms of the gnu {_kind} public license as published by the free software foundation"
    SENTENCES[f"{_name.lower()}-grant"] = _grant
    for _number in _numbers:
        for _which, _version in _VERSIONS.items():
            _version = _version.format(_number.replace(".", r"\."))
            SENTENCES[f"{_name.lower()}-{_number}-grant-{_which}"] = f"{_grant} {_version}"
            SENTENCES[f"version-{_number}-{_which}"] = _version
            _license = f"{_name}-{_number if '.' in _number else _number + '.0'}-{'or-later' if _which == 'later' else 'only'}"
            _GNU_RULES.append((_license, (f"{_name.lower()}-{_number}-grant-{_which}",)))
            _GNU_RULES.append((_license, (f"{_name.lower()}-grant", f"version-{_number}-{_which}")))

# Short notices: a verb and one of the many names of a licence, anywhere in a
# sentence that doesn't say "not", or a title that is nothing but the name.
_UNDER = r"(?!.*\bnot\b.*\bunder\b).*\b(?:licen[sc]ed?|released|distributed|available|published|provided|shared) under (?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?"
_TITLE_CHARS = 80
_AT = r"( license)?( version)? v?\.? ?"
NAMES = {
    "MIT": r"mit( license)?",
    "Apache-2.0": rf"apache( software)?{_AT}2(\.0)?",
    "BSD-3-Clause": r"(bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BSD-2-Clause": r"(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)",
    "ISC": r"isc license",
    "MPL-2.0": rf"(mpl|mozilla public){_AT}2(\.0)?",
    "Unlicense": r"unlicense",
}
for _name, (_kind, _numbers) in _GNU.items():
    for _number in _numbers:
        _at = rf"(gnu )?({_name.lower()}|{_kind} public){_AT}{_number.replace('.', r'[.]')}" + ("" if "." in _number else r"(\.0)?")
        _license = f"{_name}-{_number if '.' in _number else _number + '.0'}"
        NAMES[f"{_license}-or-later"] = _at + r"( license)? or (any )?(later|newer)"
        NAMES[f"{_license}-only"] = _at
for _short, _long in (("by nc nd", "attribution noncommercial noderivatives"), ("by nc sa", "attribution noncommercial sharealike"), ("by nc", "attribution noncommercial"),
                      ("by nd", "attribution noderivatives"), ("by sa", "attribution sharealike"), ("by", "attribution")):
    for _number in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_short.upper().replace(' ', '-')}-{_number}"] = rf"(cc|creative commons) ({_short}|{_long}){_AT}{_number.replace('.', r'[.]')}"
SENTENCES["unlicense-text"] = r"this is free and unencumbered software released into the public domain"

# Licence rules in the order in which they are tried.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2", "apache-copy", "apache-asis", "apache-see")),
    ("MIT", ("mit-grant", "mit-notice", "mit-asis")),
    ("ISC", ("isc-grant", "isc-asis")),
    ("Apache-2.0", ("apache-2",)),
    ("MIT", ("mit-ref",)),
    *_GNU_RULES,
    ("GPL-3.0-only", ("gpl-3",)),
    ("GPL-2.0-only", ("gpl-2",)),
    ("LGPL-3.0-only", ("lgpl-3",)),
    ("AGPL-3.0-only", ("agpl-3",)),
    ("MPL-2.0", ("mpl-2",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("Unlicense", ("unlicense-text",)),
    *[(name, (f"notice-{name}",)) for name in NAMES],
)

# Every known sentence holds one of these, so other texts need no splitting.
_SIGNS = ("licen", "permission", "redistribut", "the above copyright", "as is", "free software", "endorse", r"^version \d", r"\bcc.by\b", "creative commons", "gpl", "public domain")
_SPACED = r"\s+"


def _sentences(text: Column) -> Column:
    """Normalised sentences; a stop ends one only before a blank or the end."""
    cut = F.split(text, r"(?<=[.!?;:])(?<!\bv\.)\s+|\n")
    plain = F.transform(cut, lambda s: F.trim(F.regexp_replace(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}.]+|\.(?!\d)(?<!\bv\.)", " "), _SPACED, " ")))
    return F.filter(plain, lambda s: s != "")


def _identifiers(sentences: Column) -> Column:
    """Identifier of each known sentence in order; other sentences that speak
    of a licence are ``unknown``, the rest vanish."""
    # What a notice says after its verb, or a title after a mark.
    title = lambda s: F.when(F.length(s) <= _TITLE_CHARS, F.concat(F.lit("= "), F.regexp_replace(s, "^the ", ""))).otherwise("")
    named = lambda s: F.when(s.contains(" under "), F.regexp_extract(s, rf"^{_UNDER}(.+)$", 1)).otherwise(title(s))

    def name(sentence: Column) -> Column:
        s, licence = sentence["text"], sentence["licence"]
        known = F.when(F.lit(False), "")
        for key, pattern in SENTENCES.items():
            known = known.when(s.rlike(f"^(?:{pattern})$"), F.lit(key))
        for key, pattern in NAMES.items():
            bare = pattern.replace("mit( license)?", "mit license")
            known = known.when((licence != "") & licence.rlike(f"^(?:{pattern}(?: .*)?|= {bare}(?: license)?)$"), F.lit(f"notice-{key}"))
        return known.when(s.rlike(r"\blicen[sc]e"), F.lit("unknown"))

    telling = F.filter(sentences, lambda s: s.rlike("|".join(_SIGNS)))
    return F.filter(F.transform(F.transform(telling, lambda s: F.struct(s.alias("text"), named(s).alias("licence"))), name), lambda i: i.isNotNull())


def _apply_rules(identifiers: Column) -> Column:
    """Licences of a sequence such as ``,bsd-grant,bsd-source,``."""
    rest = F.concat(F.lit(","), F.array_join(identifiers, ",,"), F.lit(","))
    state = F.struct(rest.alias("rest"), F.array().cast("array<string>").alias("found"))
    rules = F.array(*[F.struct(F.lit(n).alias("name"), F.lit("," + ",,".join(ids) + ",").alias("ids")) for n, ids in RULES])
    return F.aggregate(
        rules, state,
        lambda s, r: F.struct(
            F.replace(s["rest"], r["ids"], F.lit(",")).alias("rest"),
            F.when(F.instr(s["rest"], r["ids"]) > 0, F.array_append(s["found"], r["name"])).otherwise(s["found"]).alias("found"),
        ),
        lambda s: F.array_distinct(s["found"]),
    )


def _spdx_values(text: Column) -> Column:
    """Licences named by SPDX identifier lines, which may join several."""
    name = r"\(*[\w+-]+(?:\.[\w+-]+)*\)*"
    lines = F.regexp_extract_all(text, F.lit(rf"(?i:SPDX-License-Identifier):[ \t]*({name}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{name})*)"), F.lit(1))
    names = F.flatten(F.transform(lines, lambda v: F.split(F.regexp_replace(v, r"\s+WITH\s+[\w.+-]+|[()]", ""), r"\s+(?:AND|OR)\s+")))
    # Older names of the GNU licences: GPL-2.0+ and GPL-2.0.
    current = F.transform(names, lambda n: F.regexp_replace(F.regexp_replace(n, r"^([AL]?GPL-[\d.]+)\+$", "$1-or-later"), r"^([AL]?GPL-[\d.]+)$", "$1-only"))
    return F.filter(current, lambda n: ~n.isin("NONE", "NOASSERTION"))


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``license_sentences`` (identifiers in order) and ``licenses``.

    A text is read with line breaks as sentence ends and, for statements that
    wrap, with only blank lines as such. ``licenses`` has what either reading
    finds, ``license_sentences`` the reading that knows more sentences. A null
    or empty text has empty arrays. Columns of these names in ``docs`` are
    replaced.
    """
    text = F.col(text_col)
    by_line = _identifiers(_sentences(text))
    wrapped = _identifiers(_sentences(F.regexp_replace(F.regexp_replace(text, r"\n[ \t]*\n", ".\n\n"), r"(?<!\n)\n(?!\n)", " ")))
    known = lambda ids: F.size(F.filter(ids, lambda i: i != "unknown"))
    better = F.when(known(F.col("__by_line")) >= known(F.col("__wrapped")), F.col("__by_line")).otherwise(F.col("__wrapped"))

    def found(own: str, other: str) -> Column:
        # A BSD notice whose last clause only the other reading knows is no second licence.
        has = lambda name: F.array_contains(F.col(other), name)
        return F.when(has("BSD-3-Clause") & ~has("BSD-2-Clause"), F.array_remove(own, "BSD-2-Clause")).otherwise(F.col(own))

    speaks = F.coalesce(F.lower(text).rlike("|".join(_SIGNS)), F.lit(False))
    none = F.array().cast("array<string>")
    return (
        docs.withColumn("__by_line", F.when(speaks, by_line).otherwise(none))
        .withColumn("__wrapped", F.when(speaks, wrapped).otherwise(none))
        .withColumn("license_sentences", better)
        .withColumn("__in_lines", _apply_rules(F.col("__by_line")))
        .withColumn("__in_wrapped", _apply_rules(F.col("__wrapped")))
        .withColumn("licenses", F.when(speaks, F.array_distinct(F.concat(found("__in_lines", "__in_wrapped"), found("__in_wrapped", "__in_lines"), _spdx_values(text)))).otherwise(none))
        .drop("__by_line", "__wrapped", "__in_lines", "__in_wrapped")
    )
