import random
import re
from collections import Counter

from mendspark.llm import quality_rules
from tests.llm.conftest import SCHEMA, rows_of


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, lines = Counter(grams), [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = len({i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)})
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
            len(words) < 50 or 100 * repeated > 50 * len(words))


def test_counts_match_a_plain_count(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["the", "of", "cat", "dog#", "漢字", "a\nb", "\n", "x|y", "the cat sat", "\x0b"]) for _ in range(n))
             for n in (0, 1, 2, 3, 5, 60, 61, 200, 500)] + [None, "", "\n\n", "a b c a b c", "a a a a"]
    got = quality_rules.assess(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[n] for n in names) for r in got} == {k: slow_counts(t) for k, t in enumerate(texts, 1)}
    assert not any(r.kept for r in got if r.base_failed)


def test_labelled_documents_are_told_apart(spark, sf001):
    found = quality_rules.assess(spark.read.parquet(f"{sf001}/documents.parquet")).where("NOT base_failed")
    rows = found.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) >= 0.97 * len(rows)


def test_odd_rows(odd_documents, no_documents):
    assert quality_rules.assess(odd_documents).count() == odd_documents.count()
    assert quality_rules.assess(no_documents).count() == 0
