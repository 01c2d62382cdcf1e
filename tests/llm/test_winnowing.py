import hashlib

from pyspark.sql import functions as F

from mendspark.llm import winnowing
from tests.llm.conftest import SCHEMA, rows_of


def test_keeps_the_rightmost_smallest_hash_of_every_window(spark):
    text = "a b c a b c a b c d e f g h i a b c a b k l m n o p a b c q"
    words = text.split()
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    df = spark.createDataFrame([(text, words)], "text string, words array<string>")
    row = df.select(winnowing.positions(winnowing.winnow(F.col("text"))).alias("kept"), F.transform(
        F.sequence(F.lit(0), F.lit(len(grams) - 1)), lambda i: F.shiftrightunsigned(F.xxhash64(
            F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)), 29)).alias("hashes")).first()
    want = sorted({max((i for i in range(s, s + 4)), key=lambda i: (-row.hashes[i], i)) for s in range(len(grams) - 3)})
    assert [k.position for k in row.kept] == want
    assert [k.hash for k in row.kept] == [row.hashes[i] for i in want]


def test_a_shared_passage_leaves_a_common_hash(spark):
    passage = "six words are enough to match"
    texts = [f"unrelated beginning of one text {passage} and its end", f"something else {passage} entirely different here"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    one, two = (set(r[0]) for r in df.select(winnowing.hashes(winnowing.winnow(F.col("text")))).collect())
    assert one & two


def test_edited_texts_follow_descending_ids_across_ranges(spark):
    texts = [None if k % 17 == 0 else "é漢" * (k % 7) + f"text number {k} " * (k % 5) for k in range(1, 200)]
    got = {r.doc_id: r for r in winnowing.compare_with_edited(
        spark.createDataFrame(rows_of(texts), SCHEMA).repartition(7)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts, 1):
        own, following = text or "", texts[k - 2] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert got[k].n_chars == len(own)
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[k].near_edited <= 1 and 0 <= got[k].near_next <= 1
        if edited == own:
            assert got[k].near_edited == 1 and got[k].fingerprint == got[k].edited_fingerprint


def test_odd_rows(odd_documents, no_documents):
    rows = winnowing.compare_with_edited(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert len({r.fingerprint for r in rows if r.doc_id in (1, 2)}) == 1
    assert winnowing.compare_with_edited(no_documents).count() == 0
