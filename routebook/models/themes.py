"""Theme extraction from the free-text answers of no-sale surveys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.functions.text import MISSING_MARKERS, clean_reason
from routebook.operators.keyed import lookup, union_tables
from routebook.plans.reasons.wording import build_spelling_map
from routebook.sources.tables import Tables
from routebook.workspace import materialize

_FORM_PREFIX = r"(?i)\A\s*other\s*:"
_CLAUSE_END = r"[.,;:!?\r\n]+"
_WORD = r"[\p{L}\p{M}\p{N}][\p{L}\p{M}\p{N}']*"
_ARTICLES = ("a", "an", "the")
_MAX_PHRASE_WORDS = 6


def free_text_reason_themes(
    spark: SparkSession, data_dir: str, *, min_surveys: int = 3
) -> DataFrame:
    """Group free-text no-sale answers into themes, as candidates for new survey options.

    An answer is free text if it is neither a common reason nor a misspelling of one. Answers often give
    several reasons, so each clause is assigned independently to its best-matching frequent n-gram.
    That n-gram is the ``theme``, which makes it readable as a survey option. The number of themes
    is determined by the data.

    ``surveys`` counts the answers that mention a theme, ``share`` is their fraction of all free-text answers,
    ``wordings`` counts the theme's distinct clauses and ``example`` is the most frequent one. An extra row
    with a null theme reports the same metrics for answers that match no theme.
    """
    surveys = Tables(spark, data_dir).surveys
    is_missing = F.col("reason").isin(*(marker.lower() for marker in MISSING_MARKERS))
    free_text_reasons = build_spelling_map(surveys).where(
        F.col("common_reason").isNull() & ~is_missing
    )
    answers = materialize(
        surveys.groupBy(F.col("reason").alias("answer"))
        .agg(F.count("*").alias("surveys"), F.min("seq").alias("answer_id"))
        .join(free_text_reasons, clean_reason("answer") == F.col("reason"), "left_semi")
    )
    raw_clauses = F.split(F.regexp_replace("answer", _FORM_PREFIX, ""), _CLAUSE_END)
    clauses = F.array_remove(
        F.array_distinct(F.transform(raw_clauses, _normalize_text)), ""
    )
    mentions = answers.select(
        "answer_id", "surveys", F.explode(clauses).alias("clause")
    )

    assigned = materialize(
        _assign_themes(
            mentions.groupBy("clause").agg(F.sum("surveys").alias("uses")), min_surveys
        )
    )
    clause_stats = assigned.groupBy("theme").agg(
        F.count("*").alias("wordings"),
        F.min_by("clause", F.struct(-F.col("uses"), "clause")).alias("example"),
    )
    matches = (
        lookup(mentions, assigned, ["clause"], "inner")
        .select("theme", "answer_id", "surveys")
        .distinct()
    )
    themes = (
        matches.groupBy("theme")
        .agg(F.sum("surveys").alias("surveys"))
        .where(F.col("surveys") >= min_surveys)
    )
    unmatched_stats = answers.join(
        matches.join(themes, "theme", "left_semi"), "answer_id", "left_anti"
    ).agg(
        F.sum("surveys").alias("surveys"),
        F.count("*").alias("wordings"),
        F.min_by("answer", F.struct(-F.col("surveys"), "answer")).alias("example"),
    )
    share = (F.col("surveys") / answers.select(F.sum("surveys")).scalar()).alias(
        "share"
    )
    summary = union_tables(
        themes.join(clause_stats, "theme"), unmatched_stats.where(F.col("wordings") > 0)
    )
    return summary.select("theme", "surveys", share, "wordings", "example")


def _normalize_text(text: Column) -> Column:
    return F.array_join(F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0), " ")


def _assign_themes(clauses: DataFrame, min_support: int) -> DataFrame:
    """Assign a ``theme`` to each clause that contains an n-gram meeting ``min_support``.

    A clause casts a full vote for its top n-gram, scored by frequency and length, and a fractional vote for
    each of the others. It is then assigned to its n-gram with the most votes overall. An n-gram that merely
    co-occurs with many reasons, such as the person who gave them, gets only fractional votes and is not chosen.
    """
    clauses = clauses.withColumn("clause_id", F.sha2("clause", 256))
    word_count = F.size("words")
    ngram_lengths = F.sequence(
        F.least(word_count, F.lit(2)), F.least(word_count, F.lit(_MAX_PHRASE_WORDS))
    )
    ngram = F.array_join(F.slice("words", F.col("start"), F.col("length")), " ")
    ngrams = (
        clauses.withColumn("words", F.split("clause", " "))
        .withColumn("length", F.explode(ngram_lengths))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), word_count - F.col("length") + 1))
        )
        .where(~F.element_at("words", F.col("start")).isin(*_ARTICLES))
        .select("clause_id", "uses", "length", ngram.alias("theme"))
        .distinct()
    )
    frequent_ngrams = (
        ngrams.groupBy("theme")
        .agg(F.sum("uses").alias("support"))
        .where(F.col("support") >= min_support)
    )

    # Scale votes by 1e6 and floor to integers so that their sums do not depend on row order.
    score = F.col("support") * F.col("length") * F.col("length")
    vote = F.floor(
        score / F.max(score).over(Window.partitionBy("clause_id")) * F.col("uses") * 1e6
    )
    candidates = lookup(ngrams, frequent_ngrams, ["theme"], "inner")
    clause_votes = materialize(
        candidates.select("clause_id", "theme", vote.alias("vote"))
    )
    vote_totals = clause_votes.groupBy("theme").agg(F.sum("vote").alias("votes"))
    themes = (
        lookup(clause_votes, vote_totals, ["theme"], "inner")
        .groupBy("clause_id")
        .agg(F.max_by("theme", F.struct("votes", "theme")).alias("theme"))
    )
    return clauses.join(themes, "clause_id").drop("clause_id")
