"""Quality rules: a table of thresholds, compiled into one projection over whole texts.

Each rule bounds one measure of a text: its length, or a ratio of symbols, stop words or repeated
lines. The measures and the rules become ordinary column expressions, so a document is judged
where it is read, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[ \t-\r]+"
WORD_CHARACTER = r"[^ \t-\r]"
SYMBOL = r"[#*$%&|<>]"

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was as are with on be this at from or by not "
    "der die das und ist von den mit ein eine im zu auf für nicht des dem "
    "le la les de et est un une du en que dans pour sur par il au pas "
    "el los las y del se su con por lo una al como"
).split()


@dataclass(frozen=True)
class Rule:
    """Keeps texts whose ``measure`` lies between ``least`` and ``most``, both included."""

    measure: str
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        bounds = [F.col(self.measure) >= self.least] if self.least is not None else []
        bounds += [F.col(self.measure) <= self.most] if self.most is not None else []
        return reduce(Column.__and__, bounds, F.lit(True))


#: Texts that are too short or repeat themselves are no prose in any collection.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_word_percent", most=50))

RULES = (
    Rule("mean_word_chars", least=3, most=10),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_ratio", least=0.05),
    Rule("dup_line_ratio", most=0.5),
)


def _repeated_words() -> Column:
    """How many words lie in a three-word window that occurs twice or more in the text.

    Sorting the windows' hashes brings equal windows side by side, however long the text is.
    """
    near = lambda k: F.get("windows", k)["hash"]
    return F.filter(
        "windows", lambda x, k: (x["hash"] == near(k - 1)) | (x["hash"] == near(k + 1))
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: the struct ``row`` with its columns, then its measures.

    A missing text counts as empty; all its counts and ratios are 0.
    """
    stop_words = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    words = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).select(
        "row",
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD_CHARACTER)).alias("lines"),
        F.array_remove(F.split("text", BLANKS), "").alias("words"),
    )
    windows = words.select(
        "row",
        "n_symbols",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(stop_words))).alias("n_stop_words"),
        F.sort_array(
            F.transform(
                F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                lambda w, k: F.struct(
                    F.xxhash64(w, F.get("words", k + 1), F.get("words", k + 2)).alias("hash"),
                    k.alias("at"),
                ),
            )
        ).alias("windows"),
    )
    repeats = windows.select(
        *[c for c in windows.columns if c != "windows"],
        F.transform(_repeated_words(), lambda x: x["at"]).alias("at"),
    )
    later = lambda k: F.transform("at", lambda x: x + k)
    counts = repeats.select(
        *[c for c in repeats.columns if c != "at"],
        F.size(F.array_distinct(F.concat("at", later(1), later(2))))
        .cast("long")
        .alias("n_repeat_words"),
    )
    ratio = lambda part, whole: F.col(part) / F.greatest(whole, F.lit(1))
    return counts.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        ratio("word_chars", "n_words").alias("mean_word_chars"),
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        (100 * ratio("n_repeat_words", "n_words")).alias("repeat_word_percent"),
    )


def judge(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    base: tuple[Rule, ...] = BASE_RULES,
    text: str = "text",
) -> DataFrame:
    """``measure`` with two verdicts: ``base_failed``, and ``kept`` if every rule holds."""
    passes = lambda table: reduce(
        Column.__and__, [r.holds() for r in table], F.lit(True)
    )
    return measure(docs, text).withColumns(
        {"base_failed": ~passes(base), "kept": passes(base) & passes(rules)}
    )


def keep_good(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    base: tuple[Rule, ...] = BASE_RULES,
    text: str = "text",
) -> DataFrame:
    """The documents that pass every rule, with the columns they came with."""
    # Spark copies a filter's expressions below the projections that make them, which would
    # measure a text again for each of its words. It doesn't move a filter past row numbers.
    judged = judge(docs, rules, base, text).withColumn("place", F.monotonically_increasing_id())
    return judged.where("kept and place >= 0").select("row.*")
