"""Quality rules whose limits follow the data.

Counts per document come from built-in functions only. Instead of one fixed
cutoff for all text, each language and source gets its own limits from
mergeable quantile sketches: a document fails where a measure lies far outside
what is usual in its group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasekit.llm.storage import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Measure:
    """A ratio per document; its limit is the group's upper quartile plus ``spread``
    times the distance from median to upper quartile. Where most of a group has
    the same ratio, so that this distance says nothing, ``room`` is added instead."""

    name: str
    ratio: str
    room: float
    spread: float = 8.0


MEASURES = (
    Measure("symbols_per_word", "n_symbols / n_words", 0.1),
    Measure("repeated_words", "n_repeat_words / n_words", 0.1),
    Measure("repeated_lines", "n_dup_lines / n_words", 0.02),
    Measure("chars_per_word", "word_chars / n_words", 0.5),
)


def words(text: Column) -> Column:
    """Words between ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _count_repeated_words(measured: DataFrame) -> DataFrame:
    """Replace ``hashes``, those of all windows in order, by ``n_repeat_words``: the
    words inside windows that occur at least twice. Only texts with a repeated
    window are sorted."""
    places = F.sequence(F.lit(0), F.size("hashes") - 1)
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    others = [c for c in measured.columns if c != "hashes"]
    ordered = measured.select(*others, F.when(repeats, F.sort_array(F.arrays_zip(
        F.col("hashes").alias("h"), places.alias("at")))).alias("ordered"))
    # A window is repeated if its neighbour in hash order has the same hash.
    same = F.zip_with("ordered", F.slice("ordered", F.lit(2), F.size("ordered")), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["at"], b["at"])))
    found = ordered.select(*others, F.sort_array(F.array_distinct(F.flatten(F.filter(
        same, lambda pair: pair.isNotNull())))).alias("found"))
    steps = F.zip_with("found", F.slice("found", F.lit(2), F.size("found")),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(0), lambda n, step: n + step)
    return found.select(*others, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def measure(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts per document: words, their characters, symbols, repeated lines and
    words in repeated windows of five. Returns the id, the group columns and the counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    window_hashes = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW),
        lambda at: F.xxhash64(*(F.get("words", at + i) for i in range(WINDOW)))))
    counted = (
        documents.select(F.col(id_col).alias("id"), F.struct(*group_cols).alias("group"), F.col(text_col).alias("text"))
        .select("id", "group", "text", words(F.col("text")).alias("words"), lines.alias("lines"))
        .select("id", "group", "words", F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
        .withColumn("hashes", window_hashes).drop("words")
    )
    return _count_repeated_words(counted)


def fails_fixed_rules() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def limits(measured: DataFrame) -> DataFrame:
    """One row per group with the limit of each measure, from one sketch each.

    Documents that fail the fixed rules don't count towards what is usual.
    """
    sketches = measured.where(~fails_fixed_rules()).groupBy("group").agg(
        *(F.kll_sketch_agg_double(F.expr(m.ratio)).alias(m.name) for m in MEASURES))
    columns = []
    for m in MEASURES:
        middle, upper = (F.kll_sketch_get_quantile_double(m.name, F.lit(q)) for q in (0.5, 0.75))
        columns.append((upper + F.greatest(m.spread * (upper - middle), F.lit(m.room))).alias(m.name))
    return sketches.select("group", *columns)


def judge(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts and verdict per document: (id, counts, base_failed, kept).

    Fixed rules come first: texts of fewer than ten words fail, and those with
    over a fifth of their words in repeated windows. The others must keep
    within their group's limits. NULL counts as an empty text, and NULL
    languages or sources form groups of their own.
    """
    rows = materialize(measure(documents, id_col, text_col, group_cols))
    found = rows.alias("d").join(limits(rows).alias("l"), F.col("d.group").eqNullSafe(F.col("l.group")), "left")
    failed = fails_fixed_rules()
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & (F.expr(m.ratio) <= F.col(f"l.{m.name}"))
    return found.select(
        F.col("d.id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.when(failed, False).otherwise(usual).alias("kept"))
