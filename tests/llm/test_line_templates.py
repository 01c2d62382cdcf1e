"""Recurring lines: boilerplate and copied passages go, what documents merely have in common stays."""

import collections
import random
import time

from mendspark.llm import line_templates
from mendspark.llm.line_templates import drop_recurring_lines
from tests.llm.conftest import SCHEMA, rows_of

NOTICE = "This page was last changed on {} by the editors of the town newspaper archive"


def texts_after(spark, texts):
    rows = drop_recurring_lines(spark.createDataFrame(rows_of(texts), SCHEMA), count_as="n").collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def test_recurring_templates_go_from_all_but_the_first_document(spark):
    own = ["Ants build hills in the woods", "Bees make honey through the whole summer", "Cows give milk twice a day"]
    texts = [f"{own[k]}\n{NOTICE.format(f'{k + 3} May 20{k + 10}')}" for k in range(3)]
    assert texts_after(spark, texts) == [texts[0], own[1], own[2]]


def test_one_changed_word_in_a_long_line_is_a_field(spark):
    line = "we would like to thank our partner {} for its help with the printing of this little book"
    assert texts_after(spark, [line.format("Anna"), line.format("Bernd"), "something else"]) == [line.format("Anna"), "", "something else"]


def test_lines_repeated_in_one_document_and_rare_short_lines_stay(spark):
    texts = ["la la la la la la la la la\n" * 3, "Good morning", "Good morning", "a\n\nb"]
    assert texts_after(spark, texts) == texts


def test_frequent_short_lines_go(spark):
    assert texts_after(spark, ["Read more"] * 12) == ["Read more", *[""] * 11]


def test_copied_passages_of_short_lines_go(spark):
    verse = "The owl sat still\nThe moon was high\n\nAnd no one came"
    texts = [f"Some verse\n{verse}", f"{verse}\nMy own last line\nThe owl sat still", "The moon was high\nSomething else"]
    assert texts_after(spark, texts) == [texts[0], "\nMy own last line\nThe owl sat still", texts[2]]


def test_copies_keep_no_short_lines(spark):
    text = f"News\n{NOTICE.format('3 May 2010')}\nRead more"
    edited = f"News\n{NOTICE.format('3 May 2010').replace('town', 'city')}\nRead more"
    assert texts_after(spark, [text, text, edited]) == [text, "", ""]


def test_odd_rows(odd_documents, no_documents):
    found = drop_recurring_lines(odd_documents)
    assert found.columns == odd_documents.columns
    rows = found.collect()
    assert len(rows) == odd_documents.count()
    assert [r.text for r in rows if r.doc_id == 4] == [None]
    assert {r.row for r in rows if r.doc_id} == {"own"}
    assert drop_recurring_lines(no_documents, count_as="n").count() == 0


def test_endings_that_two_functions_share_stay(spark):
    first = "int open_door(void) {\n    int key = find_key();\n    turn(key);\n    return 0;\n}"
    second = "int close_window(int pane) {\n    for (int i = 0; i < pane; i++) {\n        pull(i);\n    }\n    return 0;\n}"
    texts = [first, second, second.replace("pull", "push").replace("window", "curtain")]
    assert texts_after(spark, texts) == texts


def test_names_in_short_lines_are_fields(spark):
    names = ["Anna", "Bernd", "Chloé", "Dmitri", "Eve", "Farid", "Greta", "Hugo", "Ines", "Jan", "Kim", "Lea"]
    own = [" ".join(f"{name}{k}" for k in range(20)) for name in names]
    texts = [f"Posted by {name} in the local news\n{text}" for name, text in zip(names, own)]
    assert texts_after(spark, texts) == [texts[0], *own[1:]]


def test_copied_text_without_spaces_between_words_goes(spark):
    text = "今天的天气很好我们一起去公园散步吧然后再回家吃晚饭"
    assert texts_after(spark, [text, text]) == [text, ""]


def plain_templates(text: str) -> dict[tuple, set[int]]:
    """Templates of runs and of short lines by the definition, for texts of plain words, with the lines they stand for."""
    lines = [(n, line.split()) for n, line in enumerate(text.split("\n")) if line.split()]
    found: dict[tuple, set[int]] = {}
    for third in range(3):
        kept = [(n, tuple("*" if i >= 2 and i % 3 == third else t for i, t in enumerate(tokens))) for n, tokens in lines]
        for i in range(len(kept)):
            for j in range(i + 1, len(kept) + 1):
                words = sum(t != "*" for _, line in kept[i:j] for t in line)
                if words >= 10 or j == i + 1 and words > 1:
                    found.setdefault((min(words, 10), *(line for _, line in kept[i:j])), set()).update(n for n, _ in kept[i:j])
    return found


def test_equals_comparing_all_runs_of_all_documents(spark):
    random.seed(8)
    pool = [" ".join(random.choices(["ant", "bee", "cow", "dog", "elk", "fox"], k=random.randrange(1, 14))) for _ in range(60)]
    texts = []
    for _ in range(60):
        at, n = random.randrange(55), random.randrange(1, 6)
        texts.append("\n".join(random.sample(pool, 2) + [""] + pool[at:at + n] + [" ".join(random.choices(["gnu", "hen", "ibis"], k=12))]))
    templates = [plain_templates(text) for text in texts]
    often = collections.Counter(template for own in templates for template in own)
    recur = {t for t, n in often.items() if n > 1 and (t[0] == 10 or n >= max(10, len(texts) * 0.5 ** t[0]))}
    assert any(t[0] < 10 for t in recur)
    seen, want = set(), []
    for text, own in zip(texts, templates):
        gone = set().union(*(lines for template, lines in own.items() if template in recur & seen))
        want.append("\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone))
        seen |= own.keys()
    assert texts_after(spark, texts) == want


def test_time_grows_with_the_number_of_lines():
    def seconds(lines: int) -> float:
        text = "\n".join(f"entry {'abcdefghij'[k % 10]} of the long list that every copy of this page repeats in full" for k in range(lines))
        start = time.perf_counter()
        line_templates.text_keys([text])
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(100_000) < 12 * seconds(25_000)


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = "one two three\n\n  four 5 " + "x" * 50 + "\tsix seven eight nine ten eleven twelve thirteen fourteen\nfifteen"
    whole = line_templates.text_keys([text, "other", text])
    monkeypatch.setattr(line_templates, "BLOCK_BYTES", 7)
    assert whole.equals(line_templates.text_keys([text, "other", text]))
