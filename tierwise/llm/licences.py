"""Licence detection with ordered signature rules, as Spark column expressions alone.

A text is first tested for a few keywords; most texts have none and are done. In the
others, each place of a keyword is compared with the rules of that keyword. A rule has
a pattern for the words before the keyword and one for the words after it. Rules are
ordered: of those that match at a place the first one counts. A detection that lies
inside the words of another one is dropped, so "lesser general public license" is not
also a "general public license".
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT = 12


class Rule(NamedTuple):
    """One signature: regular expressions for the words on either side of a keyword."""

    label: str
    keyword: str
    before: str
    after: str
    strength: float


# Phrases that always count, with their labels: each is two words and a licence's name.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Licence names as they stand before "license" or after "under the", most specific first.
NAMES = [
    ("agpl", r"(?:gnu )?affero general public"), ("agpl", r"(?:gnu )?agpl(?: ?v?[123])?"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public"), ("lgpl", r"(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("gfdl", r"(?:gnu )?free documentation"), ("gpl", r"(?:gnu )?gpl(?: ?v?[123])?"), ("gpl", r"gnu general public"),
    ("apache-1.1", r"apache(?: software)? 1 1"), ("apache-2.0", r"apache(?: software)? 2(?: 0)?"),
    ("apache", r"apache(?: software)?"), ("mit-0", r"mit no attribution"), ("mit", r"(?:expat|mit|x11)"),
    ("bsd-2-clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", r"(?:bsd 4 clause|4 clause bsd|original bsd)"), ("0bsd", r"(?:0bsd|zero clause bsd)"),
    ("bsd", r"bsd"), ("mpl-1.1", r"mozilla public 1 1"), ("mpl", r"(?:mozilla public|mpl(?: 2 0)?)"),
    ("epl", r"(?:eclipse public|epl(?: [12] 0)?)"), ("cpl", r"common public"), ("ibmpl", r"ibm public"),
    ("cddl", r"(?:common development and distribution|cddl)"), ("eupl", r"(?:european union public|eupl)"),
    ("osl", r"open software"), ("afl", r"academic free"), ("artistic", r"(?:perl )?artistic(?: 2 0)?"),
    ("isc", r"isc"), ("zlib", r"zlib(?: libpng)?"), ("boost", r"boost(?: software)?"), ("python", r"(?:python software foundation|psf)"),
    ("php", r"php"), ("ruby", r"ruby"), ("postgresql", r"postgresql"), ("openssl", r"openssl"), ("wtfpl", r"wtfpl"),
    ("ofl", r"(?:sil )?open font"), ("cc0", r"(?:cc0|creative commons zero)"),
    ("cc-by-nc-sa", r"(?:creative commons|cc) (?:by nc sa|attribution non ?commercial share ?alike)"),
    ("cc-by-nc-nd", r"(?:creative commons|cc) (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?)"),
    ("cc-by-nc", r"(?:creative commons|cc) (?:by nc|attribution non ?commercial)"),
    ("cc-by-nd", r"(?:creative commons|cc) (?:by nd|attribution no ?deriv(?:ative)?s?(?: works)?)"),
    ("cc-by-sa", r"(?:creative commons|cc) (?:by sa|attribution share ?alike)"),
    ("cc-by", r"(?:creative commons|cc) (?:by|attribution)"), ("cc", r"creative commons"),
    ("unlicense", r"unlicense"), ("odbl", r"open (?:database|data commons)"), ("ms-pl", r"(?:microsoft|ms) public"),
    ("sspl", r"(?:server side public|sspl)"), ("busl", r"business source"), ("elastic", r"elastic"),
]

# Licences whose version follows the word "license", with their names before it.
VERSIONS = [("apache-2.0", r"apache(?: software)?", "2(?: 0)?"), ("apache-1.1", r"apache(?: software)?", "1 1"),
            ("mpl-1.1", r"mozilla public", "1 1")]

# Identifiers that count on their own: label, first word, words after it.
IDENTIFIERS = [
    *[(name, name + version, "") for name in ("gpl", "lgpl", "agpl") for version in ("", "v1", "v2", "v3")],
    *[(name, name, "") for name in ("cc0", "0bsd", "wtfpl", "unlicense", "cddl", "eupl", "sspl")],
    ("apache-2.0", "apache", "2 0"), ("apache-1.1", "apache", "1 1"), ("mpl-1.1", "mpl", "1 1"), ("mpl", "mpl", "2 0"),
    ("epl", "epl", "[12] 0"), *[(f"bsd-{n}-clause", "bsd", f"{n} clause") for n in (2, 3, 4)],
    *[("cc-" + kind.replace(" ", "-"), word, before + kind) for kind in ("by nc sa", "by nc nd", "by nc", "by nd", "by sa", "by")
      for word, before in (("cc", ""), ("creativecommons", "org licenses "))],
    ("cc0", "creativecommons", "org publicdomain zero"),
]

# Sentences that identify a licence text by its own words, around a keyword.
SENTENCES = [
    Rule("mit", "permission", r"", r"is hereby granted free of charge to any person obtaining", 1.0),
    Rule("isc", "permission", r"", r"to use copy modify and or distribute this software", 1.0),
    Rule("bsd", "redistribution", r"", r"and use in source and binary forms", 1.0),
    Rule("apache-2.0", "limitations", r"permissions and", r"under the license", 0.8),
    Rule("gpl", "redistribute", r"free software you can", r"it and or modify it", 0.9),
    Rule("zlib", "warranty", r"without any express or implied", r"in no event will the authors", 0.9),
    Rule("unlicense", "unencumbered", r"free and", r"software released into the public domain", 1.0),
    Rule("cc0", "waived", r"", r"all copyright and related or neighbou?ring rights", 1.0),
    Rule("public-domain", "domain", r"(?:in|into|to) the public", r"", 0.6),
    Rule("proprietary", "reserved", r"all rights", r"", 0.4),
]


def signature_rules() -> list[Rule]:
    """All rules in order: whole sentences, then each licence name in each way of citing it."""
    rules = list(SENTENCES)
    rules += [Rule(label, word, name, rf"(?:version |v ?)?{version}", 0.9)
              for label, name, version in VERSIONS for word in ("license", "licence")]
    for label, name in NAMES:
        # As in "Attribution 3.0 United States License" and "BSD-style license".
        more = r"(?: [1-4] [0-9](?: [a-z]+){0,3})?" if label.startswith("cc") else r"(?: v?[0-9](?: [0-9])?)?(?: style)?"
        for word in ("license", "licence"):
            rules.append(Rule(label, word, rf"spdx {name}", r"identifier", 1.0))
            rules.append(Rule(label, word, name + more, r"", 0.8))
            rules.append(Rule(label, word, r"spdx", rf"identifier {name}", 1.0))
        for word in ("licensed", "released", "distributed"):
            rules.append(Rule(label, word, r"", rf"under (?:the )?(?:terms of )?(?:the |an? )?{name}", 0.9))
    # "License: MIT" comes last, so that a name before the word counts first.
    rules += [Rule(label, word, r"", name, 0.6) for label, name in NAMES for word in ("license", "licence")]
    rules += [Rule(label, word, r"", after, 0.6) for label, word, after in IDENTIFIERS]
    return rules


def _normal(text: Column) -> Column:
    """Words of the text in lower case with one space around each."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), upper, lower), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def _spaces(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


def _words_in(text: str) -> str:
    """The number of words in a string of words divided by single spaces."""
    return f"if(trim({text}) = '', 0, {_spaces(f'trim({text})')} + 1)"


def _rule_table(rules: list[Rule]) -> str:
    """SQL map from keyword to its ordered rules."""
    def quoted(x: str) -> str:
        return "'" + x.replace("\\", "\\\\").replace("'", "\\'") + "'"

    table = []
    for word in dict.fromkeys(r.keyword for r in rules):
        own = [f"named_struct('label', {quoted(r.label)}, 'before', {quoted(f'(?:^| )({r.before})$' if r.before else '^()')}, "
               f"'after', {quoted(f'^({r.after})(?: |$)' if r.after else '^()')}, 'strength', {r.strength}D)"
               for r in rules if r.keyword == word]
        table.append(f"{quoted(word)}, array({', '.join(own)})")
    return f"map({', '.join(table)})"


def scan_licences(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Licence detections of every whole text.

    Returns doc_id, n_words, found (detections by place: label, first and last word
    number, strength), n_base, first_word, last_word, base_labels, labels and score. The
    base columns are about PHRASES alone: how often they stand in the text, the numbers
    of the first and last word where one starts, and their labels. ``labels`` adds those
    of the detections. ``score`` is the strongest evidence, from 0 to 1; a base phrase
    counts 0.8. A null or empty text has no words and finds nothing. One row for each
    input row; other columns are dropped.
    """
    rules = signature_rules() if rules is None else rules
    keywords = "|".join(dict.fromkeys(r.keyword for r in rules))
    heads = "|".join(p.rsplit(" ", 1)[0] for p in PHRASES)
    phrase = f" (?:{heads}) license(?= )"
    base = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), _normal(F.col("text")).alias("words"))
            .withColumn("n_words", F.expr(_words_in("words")).cast("long"))
            .withColumn("pieces", F.expr(f"if(contains(words, ' license '), split(words, '{phrase}'), array(words))"))
            .withColumn("hits", F.expr(f"if(size(pieces) > 1, regexp_extract_all(words, '{phrase}', 0), array())")))
    labels = "array_sort(array_distinct(transform(hits, h -> case " + " ".join(
        f"when h = ' {p}' then '{label}'" for p, label in PHRASES.items()) + " end)))"
    based = base.select(
        "doc_id", "words", "n_words", F.size("hits").cast("long").alias("n_base"),
        F.expr(f"if(size(hits) > 0, {_words_in('pieces[0]')}, null)").cast("long").alias("first_word"),
        F.expr(f"if(size(hits) > 0, n_words - {_words_in('element_at(pieces, -1)')} - {_words_in('element_at(hits, -1)')}, null)")
        .cast("long").alias("last_word"), F.expr(labels).alias("own"))
    # Only texts with a keyword are split into words; each keyword's place then meets its rules.
    anchors = f"""if(words rlike ' (?:{keywords}) ', filter(transform(split(trim(words), ' '), (w, i) ->
        struct(i as at, w as word)), x -> x.word rlike '^(?:{keywords})$'), array())"""
    context = f"""transform(anchors, x -> struct(x.at as at, rules[x.word] as rules,
        array_join(slice(list, greatest(1, x.at + 1 - {CONTEXT}), least(x.at, {CONTEXT})), ' ') as before,
        array_join(slice(list, x.at + 2, {CONTEXT}), ' ') as after))"""
    matched = f"""filter(transform(context, x -> get(transform(slice(filter(x.rules, r ->
        x.before rlike r.before and x.after rlike r.after), 1, 1), r -> struct(x.at as at, r.label as label,
        cast(x.at - {_words_in("regexp_extract(x.before, r.before, 1)")} as long) as first,
        cast(x.at + {_words_in("regexp_extract(x.after, r.after, 1)")} as long) as last,
        r.strength as strength)), 0)), d -> d is not null)"""
    # A detection that holds another one's words has its keyword at most CONTEXT words away.
    inside = f"""filter(transform(matched, (d, i) -> if(exists(slice(matched, greatest(1, i + 1 - {2 * CONTEXT}), {4 * CONTEXT + 1}), e ->
        e.first <= d.first and e.last >= d.last and (e.last - e.first > d.last - d.first)), null, d)), d -> d is not null)"""
    return (based.withColumn("anchors", F.expr(anchors))
            .withColumn("list", F.expr("if(size(anchors) > 0, split(trim(words), ' '), array())"))
            .withColumn("rules", F.expr(_rule_table(rules)))
            .withColumn("context", F.expr(context)).withColumn("matched", F.expr(matched))
            .withColumn("found", F.expr(inside))
            .select("doc_id", "n_words", "found", "n_base", "first_word", "last_word",
                    F.array_join("own", ",").alias("base_labels"),
                    F.expr("array_join(array_sort(array_union(own, transform(found, d -> d.label))), ',')").alias("labels"),
                    F.expr("greatest(if(n_base > 0, 0.8D, 0D), coalesce(array_max(transform(found, d -> d.strength)), 0D))").alias("score")))


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("found")
