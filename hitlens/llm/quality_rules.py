"""Line-first cleaning: drop failing lines, then documents that lose too much text.

Everything is a Spark SQL expression over whole texts; there is no shuffle and
no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.llm.expressions import let

WHITE_SPACE = " \t\n\u000b\f\r"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_SHARE = 0.3

PUNCTUATION = r"[\p{P}\p{S}&&[^.,;:!?…()'\"‘’‚‛“”„‟«»‹›¿¡–—-]]|(?<=[!?-])[!?-]|[!?-](?=[!?-])"
"""Symbols, and marks in a row; single sentence marks, dashes brackets and quotation marks belong to any text."""

MAX_PUNCTUATION_SHARE = 0.15
"""A line with more punctuation among its characters is a table, code or shouting."""

SPARE_MARKS = 2
"""So many symbols or repeated marks never fail a line with a letter or digit, however short it is: "$5", "Q&A"."""

NAVIGATION = r"^[\s|»›·•>]*+(?:[^\s|»›·•>]++(?:\s++[^\s|»›·•>]++){0,2}+\s*+[|»›·•>][\s|»›·•>]*+){3}"
"""A line that begins with three items of up to three words, each with a separator behind it: a menu, bread crumbs, a table row.

Nothing in the pattern backtracks, so a line takes time in proportion to its length.
"""

BOILERPLATE = (
    r"(?i)^\s*+(?:all rights reserved|(?:copyright|©)[\s©(c)]*+\d{4}[^.]{0,60}(?:\.\s*all rights reserved)?"
    r"|(?:we|this (?:web)?site) uses? cookies(?:(?=[^.]{0,100}\b(?:experience|(?:web)?site|traffic|browser|browsing|consent)\b)[^.]{0,100})?"
    r"|accept (?:all )?cookies|terms (?:of (?:use|service)|and conditions)|privacy policy|click here|read more"
    r"|sign (?:in|up)|log in|subscribe now|share (?:this|on \w{1,20})|skip to (?:main )?content|powered by \w{1,20})"
)
"""Phrases of a page's frame; a line fails if one makes up more than half of it."""

MAX_LOST_SHARE = 0.5


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; an empty array for null."""
    return let(
        F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"\s+")),
    )


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that the text has twice or more."""
    # Bound by let: an optimizer that moves a filter may put the array's own
    # expression in its place, which would split the text anew for every window.
    return let(words, _repeated_words)


def _repeated_words(words: Column) -> Column:
    windows = F.transform(
        F.when(F.size(words) < WINDOW_WORDS, F.array().cast("array<int>")).otherwise(
            F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
        ),
        lambda at: F.xxhash64(F.slice(words, at, WINDOW_WORDS)),
    )

    def covered(hashes: Column) -> Column:
        """Equal windows are neighbours after sorting; their words are counted once where they overlap."""
        placed = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))

        def equal(rows: Column, row: Column, at: Column) -> Column:
            return F.coalesce(F.get(rows, at)["h"] == row["h"], F.lit(False))

        found = let(
            placed,
            lambda rows: F.filter(rows, lambda row, i: equal(rows, row, i - 1) | equal(rows, row, i + 1)),
        )
        return F.aggregate(
            F.sort_array(F.transform(found, lambda row: row["at"])),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
            lambda seen, at: F.struct(
                (seen["n"] + F.least(F.lit(WINDOW_WORDS), at - seen["last"])).alias("n"), at.alias("last")
            ),
            lambda seen: seen["n"],
        )

    return let(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))
    )


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule; blank lines pass."""
    marks = F.regexp_count(line, F.lit(PUNCTUATION))
    spare = F.when(line.rlike(r"[\p{L}\p{N}]"), SPARE_MARKS).otherwise(0)
    allowed = F.char_length(line) * MAX_PUNCTUATION_SHARE
    # The plain count is quick and never smaller, so that few lines need the other.
    share = (F.regexp_count(line, F.lit(r"[\p{P}\p{S}]")) > allowed) & (marks > spare) & (marks > allowed)
    frame = 2 * F.char_length(F.regexp_extract(line, BOILERPLATE, 0)) > F.char_length(line)
    return share | line.rlike(NAVIGATION) | frame


def with_quality(docs: DataFrame) -> DataFrame:
    """Add clean_text and the figures of the quality rules to ``docs`` (any columns, with text).

    Adds the columns n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and clean_text, in place of any of that
    name. A document is dropped (``kept`` is false) if it has fewer than 20
    words, if over 30 % of its words lie in repeated windows, or if its failing
    lines hold more than half of its characters. ``clean_text`` is the text
    without failing lines. Null and empty texts have no words and are dropped;
    a null text stays null. Repeated rows are judged alike.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    passed = F.filter(lines, lambda x: ~line_fails(x))
    # Working columns have names of their own, so that columns of docs such as "words" stay.
    words = docs.withColumns({"_quality_words": words_of(F.col("text")), "_quality_lines": lines, "_quality_passed": passed})
    full_lines = F.filter("_quality_lines", lambda x: x.rlike(r"\S"))
    counted = words.withColumns(
        {
            "n_words": F.size("_quality_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_quality_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": let(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_quality_words")).cast("long"),
            "clean_text": F.when(F.col("text").isNotNull(), F.array_join("_quality_passed", "\n")),
        }
    )
    too_short = F.col("n_words") < MIN_WORDS
    repeats = 100 * F.col("n_repeat_words") > int(100 * MAX_REPEATED_SHARE) * F.col("n_words")
    judged = counted.withColumn("base_failed", too_short | repeats)
    lost = F.char_length(F.coalesce("clean_text", F.lit(""))) < F.char_length(text) * (1 - MAX_LOST_SHARE)
    return judged.withColumn("kept", ~F.col("base_failed") & ~lost).drop("_quality_words", "_quality_lines", "_quality_passed")


def quality_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) for every row."""
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return with_quality(docs.select("doc_id", "text")).select("doc_id", *figures)
