import random
import re

import pytest

from riskline.llm import licences

# Invented texts, and what each names: stated phrases with their first words, all labels, freedom.
CASES = [
    ("Released under the MIT License.", [(1, "mit")], {"mit"}, 0.9),
    ("Apache-License\n(version 2.0), CC BY-NC 4.0; cc by nc", [(0, "apache-2"), (5, "cc-by-nc"), (10, "cc-by-nc")], {"apache-2", "cc-by-nc"}, 0.3),
    ("under the mit licenses; wunder the mit license", [], set(), 0.0),
    ("under\u00a0the mit license", [], set(), 0.0),  # a no-break space is part of a word
    ("// SPDX-License-Identifier: MIT OR (GPL-2.0-only AND EPL-2.0) */ x", [], {"mit", "gpl-2", "epl-2"}, 0.9),
    ("SPDX-License-Identifier: GPL-2.0-or-later\nwith care", [], {"gpl-2"}, 0.5),
    ("GNU General Public License, version 3. All rights reserved.", [], {"gpl-3", "all-rights-reserved"}, 0.5),
    ("All rights reserved.", [], {"all-rights-reserved"}, 0.0),
    ("", [], set(), 0.0), (None, [], set(), 0.0),
    ("word " * 200_000 + "under the mit license " * 2000, [(200_000 + 4 * i, "mit") for i in range(2000)], {"mit"}, 0.9),
]


def test_documents(spark):
    docs = spark.createDataFrame([(i % len(CASES), CASES[i % len(CASES)][0], "own") for i in range(len(CASES) + 2)],
                                 "doc_id int, text string, score string")
    rows = licences.scan(docs).collect()
    assert len(rows) == len(CASES) + 2
    for row in rows:
        _, stated, labels, freedom = CASES[row.doc_id]
        assert [(p.word, p.label) for p in row.places if p.kind == "stated"] == stated
        assert {p.label for p in row.places} == labels and row.score == freedom
    assert licences.scan(docs.limit(0)).count() == 0


def test_places_equal_a_plain_search():
    rng = random.Random(2)
    stated = (("a b a", "x"), ("b a", "y"), ("a", "z"), ("b a b a", "x"))
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "B", " ", ". ", "é", "A"]) for _ in range(rng.randint(0, 40)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("A", "a").replace("B", "b"))
        expected = [(i, label) for phrase, label in stated for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        n_words, places, _ = licences.licences_in(text, stated)
        assert n_words == len(words) and sorted((p["word"], p["label"]) for p in places) == sorted(expected)


@pytest.mark.parametrize("text, names, freedom", [
    ("MIT", ["mit"], 0.9), ("MIT AND GPL-3.0+", ["mit", "gpl-3"], 0.5), ("mit or gpl-3.0 and cc-by-nc-4.0", ["mit", "gpl-3", "cc-by-nc"], 0.9),
    ("(MIT OR GPL-3.0) AND CC-BY-NC-4.0", ["mit", "gpl-3", "cc-by-nc"], 0.3), ("GPL-2.0 WITH Classpath-exception-2.0", ["gpl-2"], 0.7),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND CC-BY-SA-4.0", ["gpl-2", "cc-by-sa"], 0.5), ("MIT OR", ["mit"], 0.9), ("MIT) AND GPL-3.0", ["mit"], 0.9),
    ("(MIT", [], 0.0), ("", [], 0.0), ("AND MIT", [], 0.0), ("((ISC)) */", ["isc"], 0.9), ("LicenseRef-Own OR MIT.", ["licenseref-own", "mit"], 0.9),
    ("MIT OR (GPL-3.0", ["mit"], 0.9),
])
def test_expressions(text, names, freedom):
    assert licences.evaluate(text) == (names, freedom)
