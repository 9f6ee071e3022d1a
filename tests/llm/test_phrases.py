"""Collocations against a direct count over small made-up texts."""

import random
import re
from collections import Counter

import pytest

from quarry.llm.phrases import collocations, frequent_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, fp int"


def made_up_texts() -> list[tuple]:
    """Texts of few words, so that phrases repeat, with odd separators and rows."""
    rng = random.Random(4)
    words = ["Red", "blue", "sky", "été", "x1", "the", "of", "(a)", "naïve-Bayes"]
    rows = []
    for i in range(150):
        parts = []
        for _ in range(rng.randint(0, 40)):
            parts.append(rng.choice(["New York City", "of the", *words]))
            parts.append(rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "; ", "\r\n"]))
        rows.append((i, "".join(parts), rng.choice(["en", "en", "fr", None]), "y", 1))
    rows += rows[:20]
    return rows + [(None, "of the sky " * 3000, "en", None, None), (7, None, "en", None, None), (8, "", "de", None, None)]


def counted(rows: list[tuple]) -> tuple[Counter, Counter]:
    found, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    found[lang, tuple(words[i : i + size])] += 1
    return found, total


def expected(rows: list[tuple], least: int, n_first: int) -> list[tuple]:
    found, total = counted(rows)
    frequent = {key: a for key, a in found.items() if len(key[1]) > 1 and a >= least}
    longest = Counter()
    for (lang, words), a in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = lang, words[i : i + size]
                longest[part] = max(longest[part], a)
    ranked = {}
    for (lang, words), a in frequent.items():
        if 100 * longest[lang, words] >= 80 * a:
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = found[lang, words[:k]], found[lang, words[k:]]
            cuts.append((2_000_000 * a // (l + r), k, l, r))
        score, _, l, r = min(cuts)
        ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    out = []
    for lang, rows_ in ranked.items():
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows_)[:n_first], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize(("least", "n_first"), [(5, 2000), (12, 7)])
def test_collocations_equal_direct_counts(spark, least, n_first):
    rows = made_up_texts()
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least, n_first).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected(rows, least, n_first))


def test_counts_do_not_depend_on_colliding_fingerprints(spark):
    rows = made_up_texts()
    got = frequent_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), 9, bits=9).where("size > 0")
    found, _ = counted(rows)
    assert {(r.lang, tuple(r.phrase.split(" "))): r.a for r in got.collect()} == {
        key: a for key, a in found.items() if a >= 9
    }


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
