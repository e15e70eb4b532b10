"""Quality rules: a table of thresholds, compiled into one projection.

Every rule bounds a measure of the text: its length, its symbols, its stop
words or its lines. ``judge_quality`` turns the table into columns that Spark
evaluates in the scan's own stage, with built-in functions only: no shuffle,
no user function. Repeated phrases are found by sorting a text's own word
windows.

Memory for a text grows with its length, by some 200 bytes a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("a an and are as at be but by for from had has have he in is it its not of on or that the this to was were "
              "which with you der die das den dem des ein eine und oder ist sind war im in zu zum zur mit von auf für nicht "
              "sich auch als le la les un une des du de et ou est sont dans en que qui pour par sur pas ce se au aux avec el "
              "los las uno del y o es son por con para no una su al lo como más")


class Rule(NamedTuple):
    """A text breaks the rule if ``amount`` for each ``per`` (1 if None) lies outside the limits."""

    name: str
    amount: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


#: A text that breaks one of these fails whatever the other rules say.
BASE_RULES = (
    Rule("few_words", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    Rule("word_length", "word_chars", "n_words", least=2, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("exclamations", "n_exclamations", "n_words", most=0.3),
    Rule("stop_words", "n_stop_words", "n_words", least=0.03),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("cut_off_lines", "n_cut_off_lines", "n_lines", most=0.5),
)


def _sorted_windows(words: Column) -> Column:
    """All runs of three words with their places, equal ones side by side."""
    n = F.greatest(F.size(words) - 2, F.lit(0))
    return F.sort_array(F.arrays_zip(
        F.slice(words, 1, n).alias("a"), F.slice(words, 2, n).alias("b"), F.slice(words, 3, n).alias("c"),
        F.slice(F.sequence(F.lit(1), n + 1), 1, n).alias("at")))


def _words_in_repeats(windows: Column) -> Column:
    """How many words stand in windows that occur twice or more, from the sorted windows."""
    neighbours = F.arrays_zip(windows.alias("x"), F.slice(windows, 2, F.greatest(F.size(windows), F.lit(1))).alias("y"))
    equal = F.filter(neighbours, lambda p: (p.x.a == p.y.a) & (p.x.b == p.y.b) & (p.x.c == p.y.c))
    places = F.flatten(F.transform(equal, lambda p: F.array(*(w.at + i for w in (p.x, p.y) for i in range(3)))))
    return F.size(F.array_distinct(places))


def _count(items: str, test: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, test))


def _broken(rule: Rule) -> Column:
    value, per = F.col(rule.amount), F.col(rule.per) if rule.per else F.lit(1)
    outside = [value < rule.least * per] if rule.least is not None else []
    outside += [value > rule.most * per] if rule.most is not None else []
    return reduce(Column.__or__, outside)


def _names(rules: Iterable[Rule]) -> Column:
    return F.filter(F.array(*(F.when(_broken(r), F.lit(r.name)) for r in rules)), lambda name: name.isNotNull())


def judge_quality(docs: DataFrame, base_rules: Iterable[Rule] = BASE_RULES, rules: Iterable[Rule] = RULES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures of every text, the names of the rules it breaks, and whether it is kept.

    One row per document: ``id_col``, the measures, ``broken_base_rules``,
    ``broken_rules`` and ``kept`` (no rule is broken). A null text is empty: it
    counts zero everywhere and has too few words. Repeated rows give repeated
    rows, an empty table an empty one, and other columns are ignored.
    """
    text, visible = F.coalesce(docs[text_col], F.lit("")), f"[^{SPACE}]"
    parts = docs.select(
        docs[id_col].alias("id"), F.regexp_extract_all(text, F.lit(f"{visible}+"), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(visible)).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"), F.regexp_count(text, F.lit("!")).alias("n_exclamations"))
    counts = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")), "n_symbols": F.col("n_symbols"),
        "n_exclamations": F.col("n_exclamations"), "n_stop_words": _count("words", lambda w: w.isin(STOP_WORDS.split())),
        "n_lines": F.size("lines"), "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_bullet_lines": _count("lines", lambda line: line.rlike(r"^[\x20\x09]*[-*•‣·][\x20\x09]")),
        "n_cut_off_lines": _count("lines", lambda line: line.endswith("...") | line.endswith("…")),
    }
    measured = (parts.select("id", *(c.cast("long").alias(name) for name, c in counts.items()),
                             _sorted_windows(F.col("words")).alias("windows"))
                .withColumn("n_repeat_words", _words_in_repeats(F.col("windows")).cast("long")).drop("windows"))
    judged = measured.select("*", _names(base_rules).alias("broken_base_rules"), _names(rules).alias("broken_rules"))
    return (judged.withColumn("kept", (F.size("broken_base_rules") == 0) & (F.size("broken_rules") == 0))
            .withColumnRenamed("id", id_col))
