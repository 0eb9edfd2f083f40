from __future__ import annotations

import random
import re
import time
import unicodedata

from hitlens.llm.quality_rules import quality_report, with_quality

DOCS = "doc_id long, text string"


def plain_figures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = [i for i, w in enumerate(windows) if windows.count(w) > 1]
    repeated = len({i + k for i in twice for k in range(8)})
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed


def test_figures_follow_their_definitions(spark):
    rng = random.Random(6)
    parts = ["a", "bé", "𝐀", "#x", "|", " ", "\n", "\t", "\x0b", " ", " \n\n ", "the ", "one two three four five six seven eight nine ", "\x1c"]
    texts = [None, "", " \n ", "x", "w " * 500] + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 90))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).selectExpr("*", "'x' as words", "1 as kept")
    got = {r.doc_id: tuple(r)[1:-1] for r in quality_report(docs).collect()}
    assert got == {i: plain_figures(t) for i, t in enumerate(texts)}


def test_failing_lines_go_and_documents_that_lose_most_of_their_text(spark):
    prose = "This first line is plain prose with enough words in it to count as a text of its own."
    body = prose + "\nThe second one goes on about the weather, which was fine until the evening came.\nThen it rained."
    texts = {
        1: body,
        2: body + "\nHome | News | Sport | Weather\nAll rights reserved.",
        3: prose + "\n" + "name | age | city | " * 20,
        4: "\n".join(f"BUY!! NOW!! {i}$$$ OFFER{i}!!" for i in range(20)),
        5: None,
        6: "",
    }
    docs = spark.createDataFrame(list(texts.items()) + [(None, body), (1, body)], DOCS)
    out = with_quality(docs).collect()
    assert [(r.doc_id, r.kept) for r in out] == [(1, True), (2, True), (3, False), (4, False), (5, False), (6, False), (None, True), (1, True)]
    assert out[0].clean_text == body and out[1].clean_text == body and out[4].clean_text is None
    assert quality_report(docs.limit(0)).count() == 0


def test_short_sentences_and_dialogue_stay(spark):
    lines = ["It.", "For.", '"Yes," he said.', "“No!”", "« Oui ? »", "- Why?", "Wait...", "It's $5.", "Q&A", "No!!", "(Laughs.)", "He left."]
    junk = ["***", "if (x[i] == {}) { y(&z); }", "WIN!!! $$$ CASH!!!"]
    text = "\n".join(lines)
    kept, mixed = with_quality(spark.createDataFrame([(1, text), (2, "\n".join(lines + junk))], DOCS)).orderBy("doc_id").collect()
    assert kept.kept and kept.clean_text == mixed.clean_text == text


def test_sentences_that_begin_like_a_page_frame_stay(spark):
    sentences = [
        "Copyright law protects authors for seventy years after their death.",
        "Powered by steam, the engine drew forty cars up the hill.",
        "Read more books than you buy, she used to say.",
        "Terms and conditions of the treaty were kept secret for a century.",
        "The theorem holds if a > b > c > d and all of them are positive.",
        "We use cookies as a reward for the children who finish early.",
        "Sign in the left margin before you hand over the form.",
    ]
    frame = [
        "© 2024 Example Press. All rights reserved.", "Copyright (c) 2019-2024 Example", "Read more...", "Privacy policy",
        "We use cookies to improve your experience on our website.", "Home > News > Sport > A long title of the page that is shown",
        "| name | age | city |", "Powered by Example", "Terms of use",
    ]
    kept = with_quality(spark.createDataFrame([(1, "\n".join(sentences + frame))], DOCS)).first()
    assert kept.clean_text.split("\n") == sentences


def test_lines_of_a_million_characters_take_seconds(spark):
    # Made up: text without spaces, and lines that nearly match the rules again and again.
    lines = ["x" * 1_000_000, "ab>" * 300_000, "a b " * 250_000, " " * 1_000_000, "copyright " * 100_000, "© 2024" + " 1" * 400_000]
    began = time.monotonic()
    out = with_quality(spark.createDataFrame(list(enumerate(lines)), DOCS)).orderBy("doc_id").collect()
    assert time.monotonic() - began < 60
    assert out[0].clean_text == lines[0] and out[1].clean_text == ""


def plain_line_fails(line: str) -> bool:
    """The line rules, worked out character by character and word by word."""
    ordinary = set(".,;:!?…()'\"‘’‚‛“”„‟«»‹›¿¡–—-")
    marks = [i for i, c in enumerate(line) if unicodedata.category(c)[0] in "PS"]
    repeated = {i for i in marks if line[i] in "!?-" and any(0 <= j < len(line) and line[j] in "!?-" for j in (i - 1, i + 1))}
    counted = len([i for i in marks if line[i] not in ordinary or i in repeated])
    spare = 2 if any(unicodedata.category(c)[0] in "LN" for c in line) else 0
    items = re.split(r"\s*[|»›·•>][\s|»›·•>]*", line.lstrip(" |»›·•>"))
    menu = len(items) > 3 and all(1 <= len(item.split()) <= 3 for item in items[:3])
    return counted > spare and counted > 0.15 * len(line) or menu


def test_line_verdicts_match_a_plain_version(spark):
    rng = random.Random(12)
    parts = ["word", "two", "é", "7", " ", " ", " ", "|", ">", "!", "?", "-", "$", "#", "=", ".", ",", '"', "»", "(", "a b c d"]
    lines = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(1500)]
    out = with_quality(spark.createDataFrame(list(enumerate(lines)), DOCS)).collect()
    for r in out:
        assert (r.clean_text == "") == plain_line_fails(r.text), r.text


def test_other_columns_of_documents_stay(spark):
    docs = spark.createDataFrame([(1, "a b c")], DOCS).selectExpr("*", "'w' as words", "2 as lines", "3 as passed")
    out = with_quality(docs).first()
    assert (out.words, out.lines, out.passed, out.n_words) == ("w", 2, 3, 3)
