"""Clean documents line by line, and reject those that lose too much text.

Each line is judged on its own by rules for punctuation, navigation and boilerplate.
Failing lines are removed; a document is rejected when its failing lines hold too
large a share of its text, or when the text as a whole is too short or repeats
itself too much. Everything is built from column functions on one row at a time,
so a document never leaves its partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Menu entries and link bars as they stand alone on a line.
NAVIGATION = (
    r"(?i)^\W*(home|next|previous|back|menu|search|log ?in|log ?out|sign (in|up)|register|contact( us)?|about( us)?|"
    r"sitemap|share|tweet|print|skip to content|read more|back to top)(\W+(home|next|previous|back|menu|search|log ?in|"
    r"log ?out|sign (in|up)|register|contact( us)?|about( us)?|sitemap|share|tweet|print|read more|back to top))*\W*$"
)
# Phrases of legal and technical notices that sites add to every page.
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (use|service)|privacy policy|cookie policy|(use|uses|accept) cookies|"
    r"enable javascript|javascript is (disabled|required)|licensed under|released under the|lorem ipsum|"
    r"subscribe to our newsletter|powered by|^\W*(copyright|©)"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use a value several times, also inside lambdas, but compute it once per row."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def repeated_window_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice in the same text."""
    zero = F.lit(0).cast("long")

    def known(positions: Column) -> Column:
        return F.filter(positions, lambda at: at.isNotNull())

    def starts(windows: Column) -> Column:
        """Positions of all repeated windows, ascending."""

        def by_sorting(s: Column) -> Column:
            def same(e: Column, k: Column) -> Column:
                return F.coalesce(F.get(s, k)["window"] == e["window"], F.lit(False))

            return F.array_sort(known(F.transform(s, lambda e, k: F.when(same(e, k - 1) | same(e, k + 1), e["at"]))))

        pairs = F.transform(windows, lambda h, i: F.struct(h.alias("window"), i.alias("at")))
        repeated = let(
            F.array_sort(windows), lambda s: F.array_distinct(F.filter(s, lambda h, k: F.coalesce(F.get(s, k + 1) == h, F.lit(False))))
        )
        # Most texts repeat a handful of windows: looking those up beats sorting positions.
        return let(repeated, lambda few: F.when(
            F.size(few) <= 32, known(F.transform(windows, lambda h, i: F.when(F.array_contains(few, h), i)))
        ).otherwise(let(F.array_sort(pairs), by_sorting)))

    def covered(at: Column) -> Column:
        return total(F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))).cast("long")))

    def of(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return let(windows, lambda t: F.when(F.size(F.array_distinct(t)) == F.size(t), zero).otherwise(let(starts(t), covered)))

    return let(words, lambda w: F.when(F.size(w) < 4, zero).otherwise(of(w)))


def symbol_count(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))


def failing_line(line: Column, max_symbol_share: float = 0.05, max_notice_chars: int = 300) -> Column:
    """Whether a line is a navigation bar, a notice, or made of symbols rather than sentences."""
    unpunctuated = ~F.rlike(line, F.lit(r"[\p{P}\p{S}]")) & (F.char_length(line) > 200)
    return (
        (symbol_count(line) > max_symbol_share * F.char_length(line))
        | unpunctuated
        | ((F.char_length(line) <= max_notice_chars) & (F.rlike(line, F.lit(NAVIGATION)) | F.rlike(line, F.lit(BOILERPLATE))))
    )


def clean_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_lost_share: float = 0.5,
) -> DataFrame:
    """One row per input row: counts, the cleaned text and whether the document is kept.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words, or too many in repeated
    3-word windows), ``kept``, ``n_failed_lines``, ``lost_share`` and
    ``clean_text``. A null or blank text has no words and fails. Repeated rows
    and null ids pass through; other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counted = docs.select(
        F.col(id_col),
        text.alias("_text"),
        F.filter(F.split(text, SPACES), lambda w: w != "").alias("_words"),
        lines.alias("_lines"),
    )
    measured = counted.select(
        id_col,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        symbol_count(F.col("_text")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("_words")).alias("n_repeat_words"),
        let(F.filter("_lines", lambda line: failing_line(line)), lambda bad: F.struct(
            F.size(bad).alias("lines"), F.char_length(F.array_join(bad, "")).alias("chars")
        )).alias("_lost"),
        F.greatest(F.lit(1), F.char_length("_text")).alias("_chars"),
        F.array_join(F.filter("_lines", lambda line: ~failing_line(line)), "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    lost = F.col("_lost.chars") / F.col("_chars")
    return measured.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (lost <= max_lost_share)).alias("kept"),
        F.col("_lost.lines").alias("n_failed_lines"),
        lost.alias("lost_share"),
        "clean_text",
    )
