from __future__ import annotations

import random
import re

from orderflow.llm.licenses import KEYWORDS, PHRASES, rules, scan_licenses

from .corpora import PLAIN, corpus, frame, lower, prose


def brute_force(text: str | None) -> tuple:
    words = PLAIN.findall(lower(text or ""))
    places = [(at, label) for phrase, label in PHRASES.items() for n in [len(phrase.split())] for at in range(len(words)) if words[at : at + n] == phrase.split()]
    return len(words), len(places), min(places, default=(None,))[0], max(places, default=(None,))[0], ",".join(sorted({x[1] for x in places}))


def test_phrases_equal_brute_force(spark):
    rng, rows = random.Random(1), corpus(1)
    pieces = ["GNU General\nPublic License", "MIT License", "mit-license mit license", "Apache (License)", "CC BY-NC 4.0", "CC-BY", "cc0", "Submit license", "MIT Licenses", "ç MIT license"]
    rows += [(20_000 + i, " ".join(rng.choice((*pieces, prose(rng, 3))) for _ in range(rng.randrange(1, 12)))) for i in range(80)]
    rows += [(30_000, "mit license " * 30_000), (30_001, "cc by")]
    found = {r[0]: tuple(r)[1:6] for r in scan_licenses(frame(spark, rows)).collect()}
    assert found == {i: brute_force(text) for i, text in rows}


def test_specific_signatures_hide_what_they_contain(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0 (the License)": ("apache,apache-2.0", 0.9),
        "This program is released under the GNU Lesser General Public License version 2.1 or later": ("lgpl-2.1", 0.9),
        "GNU General Public License v3": ("gpl,gpl-3.0", 0.6),
        "SPDX-License-Identifier: BSD-3-Clause": ("bsd-3-clause", 1.0),
        "SPDX-License-Identifier: MIT. Also: Mozilla Public License 2.0": ("mit,mpl-2.0", 1.0),
        "CC BY-NC-SA 4.0": ("cc-by,cc-by-nc-sa", 0.6),
        "a driving license is a license": ("", 0.0),
        "": ("", 0.0),
    }
    docs = frame(spark, list(enumerate(texts)))
    found = {r.doc_id: (r.labels, r.score) for r in scan_licenses(docs).collect()}
    assert found == dict(enumerate(texts.values()))
    assert len(rules()) > 200
    assert scan_licenses(frame(spark, [])).count() == 0


def test_keywords_let_all_detections_through(spark):
    # Made-up notices, each with no other keyword.
    texts = {
        "Photo: J. Doe, _CC BY 4.0_": (1, "cc-by"),
        "_cc0_": (0, "cc0-1.0"),
        "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE Version 2, December 2004": (0, "wtfpl"),
        "MIT No Attribution": (0, "mit-0"),
    }
    found = {r.doc_id: (r.n_base, r.labels) for r in scan_licenses(frame(spark, list(enumerate(texts)))).collect()}
    assert found == dict(enumerate(texts.values()))


def wordings(pattern: str, rng: random.Random) -> str:
    """A random text that a rule's pattern matches."""
    pattern = pattern.replace("(?<= )", "").replace("(?= )", "").replace(r"\w*", "")
    while group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        chosen = rng.choice(group[1].split("|")) if not group[2] or rng.random() < 0.5 else ""
        pattern = pattern[: group.start()] + chosen + pattern[group.end() :]
    pattern = re.sub(r"\[([^]]*)\]", lambda m: rng.choice("1234" if "-" in m[1] else m[1]), pattern)
    return re.sub(r"(.)\?", lambda m: rng.choice((m[1], "")), pattern)


def test_each_rule_has_a_keyword_of_all_its_wordings():
    rng = random.Random(1)
    for label, keyword, pattern, _ in rules():
        for _ in range(50):
            text = f" {wordings(pattern, rng)} "
            assert re.search(pattern, text) and keyword in text and re.search(KEYWORDS, text), (label, text)
