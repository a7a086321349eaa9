import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.llm import phrases


def plain_phrases(docs, least, first, inside):
    """The definition, phrase by phrase."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {}
    for key, a in counts.items():
        lang, *words = key
        if len(words) < 2 or a < least:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        found[key] = a, min(cuts)
    parts = {(k[0], *k[i:i + n]) for k, (a, _) in found.items() for n in range(2, len(k) - 1) for i in range(1, len(k) - n + 1)
             if (k[0], *k[i:i + n]) in found and 100 * a >= inside * found[k[0], *k[i:i + n]][0]}
    rows = sorted(((k[0], -c[0], -a, " ".join(k[1:]).encode(), c[2], c[3]) for k, (a, c) in found.items() if k not in parts))
    ranks, result = Counter(), []
    for lang, score, a, phrase, left, right in rows:
        ranks[lang] += 1
        if ranks[lang] <= first:
            result.append((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return result


@pytest.mark.parametrize("shard, least, first, inside", [(phrases.SHARD, 3, 2000, 100), (7, 4, 2000, 80), (phrases.SHARD, 1, 40, 100)])
def test_equals_the_definition(spark, monkeypatch, shard, least, first, inside):
    monkeypatch.setattr(phrases, "SHARD", shard)
    rng = random.Random(least)
    words = ["a", "B", "ab", "É", "é", "x y", "\x00", "c-d", "(e)", "zz", "Q"]
    fixed = ["a b ab É", "zz Q zz Q zz"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words + fixed) + rng.choice([" ", "\t ", " ", " ", ". ", ",", "\n", "\r\n"])
                                                     for _ in range(rng.randint(0, 30)))) for _ in range(60)]
    rows += [("en", None), ("de", ""), ("en", " . "), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("words", F.lit("own")).repartition(3)
    found = phrases.mine(docs, least=least, first=first, inside=inside).collect()
    assert sorted(map(tuple, found)) == sorted(plain_phrases(rows, least, first, inside))


def test_no_words(spark):
    docs = spark.createDataFrame([("en", None), ("en", ".")], "lang string, text string")
    assert phrases.mine(docs).count() == phrases.mine(docs.limit(0)).count() == 0


def test_exact_beyond_64_bits(spark):
    row = spark.range(1).select(*(F.lit(v).cast("decimal(19,0)").alias(k) for k, v in {"a": 10**12, "n": 10**14, "l": 10**12 + 1, "r": 10**12}.items()))
    found = row.select(F.call_function("div", F.lit(1000) * F.col("a") * F.col("n"), F.col("l") * F.col("r"))).first()[0]
    assert found == 1000 * 10**26 // ((10**12 + 1) * 10**12)


def test_trie_knows_its_phrases_only():
    rng = np.random.default_rng(3)
    for length in (1, 2, 4):
        known = np.unique(rng.integers(1, 60, (2000, length)) ** 2, axis=0)
        trie = phrases.Trie(known, np.arange(len(known)) + 1)
        numbers = rng.integers(0, 60, 20_000) ** 2
        states = trie.accepted(numbers)
        whole = {tuple(row): i + 1 for i, row in enumerate(known.tolist())}
        assert states.tolist() == [whole.get(tuple(numbers[i:i + length].tolist()), 0) for i in range(len(numbers))]
