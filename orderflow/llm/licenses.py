"""Detection of licenses by ordered signature rules, with DataFrame functions only.

Rules are tried in order on texts that hold any license keyword, and each only where its own keyword occurs. A rule takes the
words that it matches out of the text. As longer and more specific signatures come first, a mention inside a detected one,
or overlapping it, is not detected again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Separates words: all ASCII characters but letters and digits.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that are always reported where their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Licenses as label, keyword and a pattern of the name, on lower-case words with one space between; more specific first.
NAMES = """
agpl-3.0 | affero | gnu affero general public licen[sc]e(?: as published by the free software foundation)? (?:either )?(?:version|v) ?3(?: 0)?(?: or (?:any )?later(?: version)?)?
agpl-1.0 | affero | affero general public licen[sc]e version 1(?: 0)?
agpl | affero | (?:gnu )?affero general public licen[sc]e
agpl-3.0 | agpl | agpl ?v?3(?: 0)?(?: only| or later)?
lgpl-3.0 | lesser | gnu lesser general public licen[sc]e(?: as published by the free software foundation)? (?:either )?(?:version|v) ?3(?: 0)?(?: or (?:any )?later(?: version)?)?
lgpl-2.1 | lesser | gnu lesser general public licen[sc]e(?: as published by the free software foundation)? (?:either )?(?:version|v) ?2 1(?: or (?:any )?later(?: version)?)?
lgpl-2.0 | library | gnu library general public licen[sc]e(?: version 2(?: 0)?)?
lgpl | lesser | (?:gnu )?lesser general public licen[sc]e
lgpl-3.0 | lgpl | lgpl ?v?3(?: 0)?(?: only| or later)?
lgpl-2.1 | lgpl | lgpl ?v?2 1(?: only| or later)?
gfdl-1.3 | documentation | gnu free documentation licen[sc]e version 1 3
gfdl-1.2 | documentation | gnu free documentation licen[sc]e version 1 2
gfdl | documentation | (?:gnu )?free documentation licen[sc]e
gpl-3.0 | general | gnu general public licen[sc]e(?: as published by the free software foundation)? (?:either )?(?:version|v) ?3(?: 0)?(?: or (?:any )?later(?: version)?)?
gpl-2.0 | general | gnu general public licen[sc]e(?: as published by the free software foundation)? (?:either )?(?:version|v) ?2(?: 0)?(?: or (?:any )?later(?: version)?)?
gpl-1.0 | general | gnu general public licen[sc]e (?:version|v) ?1(?: 0)?
gpl | general | (?:gnu )?general public licen[sc]e
gpl-3.0 | gpl | (?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?
gpl-2.0 | gpl | (?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?
gpl | gpl | gnu gpl
apache-2.0 | apache | apache(?: software)? licen[sc]e (?:version |v)?2(?: 0)?
apache-1.1 | apache | apache(?: software)? licen[sc]e (?:version |v)?1 1
apache-1.0 | apache | apache(?: software)? licen[sc]e (?:version |v)?1 0
apache | apache | apache(?: software)? licen[sc]e
mit-0 | mit | mit no attribution(?: licen[sc]e)?
mit | mit | (?:the )?mit licen[sc]e(?: mit)?
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software
x11 | x11 | (?:the )?x11 licen[sc]e
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
bsd-3-clause | endorse | may be used to endorse or promote products derived from this software
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?
bsd-0-clause | bsd | (?:0bsd|zero clause bsd)(?: licen[sc]e)?
bsd | bsd | bsd(?: style)? licen[sc]e
isc | permission | permission to use copy modify and or distribute this software for any purpose
isc | isc | isc licen[sc]e
mpl-2.0 | mozilla | mozilla public licen[sc]e (?:version |v)?2(?: 0)?
mpl-1.1 | mozilla | mozilla public licen[sc]e (?:version |v)?1 1
mpl-1.0 | mozilla | mozilla public licen[sc]e (?:version |v)?1 0
mpl | mozilla | mozilla public licen[sc]e
epl-2.0 | eclipse | eclipse public licen[sc]e (?:version |v)?2(?: 0)?
epl-1.0 | eclipse | eclipse public licen[sc]e (?:version |v)?1(?: 0)?
epl | eclipse | eclipse public licen[sc]e
cddl-1.1 | distribution | common development and distribution licen[sc]e (?:version |v)?1 1
cddl-1.0 | distribution | common development and distribution licen[sc]e(?: (?:version |v)?1(?: 0)?)?
cpl-1.0 | common | common public licen[sc]e(?: (?:version |v)?1(?: 0)?)?
ipl-1.0 | ibm | ibm public licen[sc]e(?: (?:version |v)?1(?: 0)?)?
eupl-1.2 | european | european union public licen[sc]e (?:version |v)?1 2
eupl-1.1 | european | european union public licen[sc]e (?:version |v)?1 1
eupl | european | european union public licen[sc]e
osl-3.0 | open | open software licen[sc]e(?: (?:version |v)?3(?: 0)?)?
afl-3.0 | academic | academic free licen[sc]e(?: (?:version |v)?3(?: 0)?)?
artistic-2.0 | artistic | artistic licen[sc]e (?:version |v)?2(?: 0)?
artistic-1.0 | artistic | artistic licen[sc]e(?: (?:version |v)?1(?: 0)?)?
bsl-1.0 | boost | boost software licen[sc]e(?: (?:version |v)?1(?: 0)?)?
busl-1.1 | business | business source licen[sc]e(?: (?:version |v)?1 1)?
sspl-1.0 | server | server side public licen[sc]e(?: (?:version |v)?1)?
elastic-2.0 | elastic | elastic licen[sc]e(?: (?:version |v)?2(?: 0)?)?
zlib | zlib | zlib(?: libpng)? licen[sc]e
libpng | libpng | libpng licen[sc]e
openssl | openssl | openssl licen[sc]e
php-3.01 | php | php licen[sc]e(?: (?:version |v)?3 01?)?
python-2.0 | python | python(?: software foundation)? licen[sc]e(?: (?:version |v)?2(?: 0)?)?
ruby | ruby | ruby licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
unicode | unicode | unicode(?: inc)? licen[sc]e(?: agreement)?
w3c | w3c | w3c(?: software)?(?: notice and)? licen[sc]e
ncsa | illinois | university of illinois (?:ncsa )?open source licen[sc]e
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
qpl-1.0 | public | q public licen[sc]e(?: (?:version |v)?1(?: 0)?)?
sil-ofl-1.1 | font | (?:sil )?open font licen[sc]e(?: (?:version |v)?1 1)?
wtfpl | do what the f | do what the f\\w* you want to public licen[sc]e(?: version 2)?
wtfpl | wtfpl | wtfpl
unlicense | released | this is free and unencumbered software released into the public domain
unlicense | unlicense | (?:the )?unlicense
odbl-1.0 | database | (?:odc )?open database licen[sc]e(?: (?:version |v)?1(?: 0)?)?
odc-by-1.0 | commons | open data commons attribution licen[sc]e(?: (?:version |v)?1(?: 0)?)?
pddl-1.0 | public | public domain dedication and licen[sc]e(?: (?:version |v)?1(?: 0)?)?
cc0-1.0 | cc0 | (?:creative commons )?cc0(?: (?:version )?1(?: 0)?)?(?: universal)?
cc0-1.0 | zero | creative commons zero(?: (?:version |v)?1(?: 0)?)?(?: universal)?
cc-by-nc-nd | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?
cc-by-nc-sa | commons | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
cc-by-nc | commons | creative commons attribution non ?commercial(?: [1-4] [05])?
cc-by-nd | commons | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?
cc-by-sa | commons | creative commons attribution share ?alike(?: [1-4] [05])?
cc-by | commons | creative commons attribution(?: [1-4] [05])?
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc | cc by nc(?: [1-4] [05])?
cc-by-nd | cc | cc by nd(?: [1-4] [05])?
cc-by-sa | cc | cc by sa(?: [1-4] [05])?
cc-by | cc | cc by(?: [1-4] [05])?
public-domain | public | (?:released into|dedicated to|in) the public domain
proprietary | rights | all rights reserved
"""

#: Any text with a detection has one of these. A word may also begin after an underscore, which \b does not see.
KEYWORDS = r"(?i)licen[sc]|(?<![A-Za-z0-9])cc|gpl|bsd|wtfpl|copyright|public|permission|redistribution|rights|endorse|advertising|commons|attribution"


def rules() -> list[tuple[str, str, str, float]]:
    """All rules in order: label, keyword, pattern and confidence.

    A license is most surely meant by a machine-readable tag, then by a notice, then by its name.
    """
    names = [tuple(part.strip() for part in line.split(" | ")) for line in NAMES.strip().splitlines()]
    tags = {label: label.replace("-", " ").replace(".", " ") for label, _, _ in names}
    out = [(label, "spdx", f"spdx license identifier {words}(?: only| or later)?", 1.0) for label, words in sorted(tags.items(), key=lambda x: -len(x[1]))]
    notice = "(?:is |are |be )?(?:re)?(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?"
    out += [(label, keyword, notice + pattern, 0.9) for label, keyword, pattern in names if not pattern.startswith(("permission", "redistribution", "may be", "all "))]
    out += [(label, keyword, pattern, 0.6) for label, keyword, pattern in names]
    return [(label, keyword, f"(?<= )(?:{pattern})(?= )", sure) for label, keyword, pattern, sure in out]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses that each document mentions.

    Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z. Returns one row per row of `docs`: doc_id,
    n_words; n_base, first_word and last_word (how often phrases of `PHRASES` occur, and the first and last place, counted
    in words); base_labels, and labels (with those of the rules), each sorted; and score, the confidence of the surest
    detection. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.when(text.rlike(KEYWORDS), F.concat(F.lit(" "), F.trim(_ascii_lower(F.regexp_replace(text, SEPARATOR, " "))), F.lit(" ")))
    base = f"(?<= )(?:{'|'.join(PHRASES)})(?= )"
    table = F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(rule, ("label", "keyword", "pattern", "sure"))]) for rule in rules()])
    none = F.array().cast("array<string>")

    def apply(state: Column, rule: Column) -> Column:
        found = F.contains(state["text"], rule["keyword"]) & F.rlike(state["text"], rule["pattern"])
        after = F.struct(
            F.regexp_replace(state["text"], rule["pattern"], F.lit("|")).alias("text"),
            F.array_union(state["labels"], F.array(rule["label"])).alias("labels"),
            F.greatest(state["sure"], rule["sure"]).alias("sure"),
        )
        return F.when(found, after).otherwise(state)

    start = F.struct(F.col("_words").alias("text"), none.alias("labels"), F.lit(0.0).alias("sure"))
    phrases = F.array(*[F.when(F.contains("_words", F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items()])
    out = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), words.alias("_words"))
    out = out.withColumn("_found", F.when(F.col("_words").isNotNull(), F.aggregate(table, start, apply)))
    out = out.withColumn("n_base", F.coalesce(F.regexp_count("_words", F.lit(base)), F.lit(0)).cast("long"))
    out = out.withColumn("_base", F.coalesce(F.array_compact(phrases), none))
    at = lambda before: F.when(F.col("n_base") > 0, _spaces(F.regexp_extract("_words", f"(?s)^({before}){base}", 1)) - 1)
    return out.select(
        "doc_id", "n_words", "n_base", at(".*?").alias("first_word"), at(".*").alias("last_word"),
        F.array_join(F.array_sort("_base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_base", F.coalesce("_found.labels", none))), ",").alias("labels"),
        F.when(F.size("_base") > 0, F.greatest(F.lit(0.6), "_found.sure")).otherwise(F.coalesce("_found.sure", F.lit(0.0))).alias("score"),
    )
