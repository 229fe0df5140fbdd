"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from footfall.llm.spelling import near_words, spelling_forms, word_counts


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def brute_force(texts, shortest, least, times):
    counts = Counter()
    for text in texts:
        plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", plain) if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}
    near = {w: [v for v in counts if v != w and one_edit(w, v)] for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= times * n else None

    def root(w):
        return w if forms[w] is None else root(forms[w])

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


@pytest.mark.parametrize("times", [2, 10])
def test_forms_as_by_comparing_all_pairs(spark, times):
    pick = random.Random(times)
    # Made-up words over few letters, so that many are one edit apart; the first ones are much more frequent.
    words = ["".join(pick.choices("abÉé×", k=pick.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(words[int(len(words) * pick.random() ** 4)].upper() if pick.random() < 0.1 else
                      words[int(len(words) * pick.random() ** 4)] for _ in range(200)) for _ in range(60)]
    texts += [None, "", "  --  12", "aab,ab;aaab", "aab,ab;aaab"]
    df = spark.createDataFrame([(k, t, 0, "x") for k, t in enumerate(texts)], "doc_id int, text string, n int, word string")
    made = [tuple(r) for r in spelling_forms(df, shortest=2, least=2, times=times).collect()]
    assert len(made) == len(set(made))
    assert set(made) == brute_force(texts, 2, 2, times)
    assert times > 2 or any(r[1] and r[2] != r[1] for r in made), "some chain of forms has several steps"


def test_one_row_a_pair_and_direction(spark):
    words = spark.createDataFrame([("aaaa", 5), ("aaaaa", 3), ("aaaab", 2), ("b", 1), ("", 1)], "word string, n long")
    assert sorted(tuple(r) for r in near_words(words).collect()) == [
        ("", "b", 1), ("aaaa", "aaaaa", 3), ("aaaa", "aaaab", 2), ("aaaaa", "aaaa", 5), ("aaaaa", "aaaab", 2),
        ("aaaab", "aaaa", 5), ("aaaab", "aaaaa", 3), ("b", "", 1)]


def test_changed_words_are_counted_in_one_python_pass(spark):
    def change(key, words):
        return [word[:-1] if (key + len(word)) % 3 == 0 else word for word in words]

    # Made-up texts; a word can fall below the shortest length, or vanish, by its change.
    texts = ["ABCD abcd abcde b", "abcd abcde, abc É", "abce abcd abcd", None, "abcdé abcdé abc abce a"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    changed = [" ".join(change(k, re.findall("[A-Za-zÀ-ÿ]+", text or ""))) for k, text in enumerate(texts)]
    made = [tuple(r) for r in spelling_forms(df, shortest=3, times=2, key="id", change=change).collect()]
    assert len(made) == len(set(made))
    assert set(made) == brute_force(changed, 3, 2, 2) != brute_force(texts, 3, 2, 2)
    # Each further pass would hold a batch of whole texts in the memory of one more worker a task.
    plan = word_counts(df, key="id", change=change)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_no_texts_and_long_texts(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling_forms(empty).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling_forms(empty).count() == 0
    text = "longword " * 200_000 + "longwort longwort " + "x" * 300_000
    df = spark.createDataFrame([(text,), (text + "x",), (text + "x",), (text,)], "text string")
    assert {r.word: r.n for r in word_counts(df, shortest=7).collect()} == {
        "longword": 800_000, "longwort": 8, "x" * 300_000: 2, "x" * 300_001: 2}
    assert sorted(r.n_near for r in spelling_forms(df).collect()) == [1, 1, 1, 1]
