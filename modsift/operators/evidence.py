"""Evidence that a question is legitimate: moderator approvals, well-rated answers, and non-sensitive tags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnan,
    lit,
    row_number,
    sort_array,
    struct,
)

from modsift.functions.times import timestamp_ntz_literal
from modsift.operators.questions import deduplicate_questions
from modsift.operators.skew import count_copies, find_hot_keys, repeat_rows, skew_join
from modsift.sources.scratch import materialize
from modsift.sources.tables import Warehouse

# The site's tags for sensitive topics, which don't count as evidence that a question is legitimate.
STOP_TAGS = tuple("""
    sex aerger hass liebe beziehung freundschaft familie party drogen schwul gefuehle depression
    gesundheit medizin penis vagina scheide religion schwuchtel fotze muschi wixen schwanzvergleich
    schwanz politik fluechtlinge geschlechtsverkehr homosexualitaet liebe-und-beziehung erotik
    erotikfilm sexfilme porno bdsm sklaven gesundheit-und-medizin
    """.split())
IS_LIVE = "is_deleted = 0"
IS_APPROVAL = "resolve_status = 'Approved'"


@dataclass(frozen=True)
class CurationRules:
    """Criteria for treating an unreviewed question as legitimate: recency, answer rating and a non-stop tag."""

    created_after: datetime = datetime(2019, 1, 1)
    min_rating: float = 0.7
    stop_tags: Sequence[str] = STOP_TAGS

    def is_recent(self) -> Column:
        return col("created_at") > timestamp_ntz_literal(self.created_after)


def filter_good_ratings(ratings: DataFrame, min_rating: float) -> DataFrame:
    """Keep individual ratings of at least ``min_rating``, excluding NaN, which Spark orders above every number."""
    return ratings.filter(
        (col("value") >= min_rating) & ~isnan("value") & col("answer_id").isNotNull()
    )


def _get_live_answer_ids(answers: DataFrame) -> DataFrame:
    return answers.filter(IS_LIVE).select(col("id").alias("answer_id"))


def _count_rating_answer_pairs(
    answers: DataFrame, good_ratings: DataFrame
) -> DataFrame:
    """Return each distinct good rating of a live answer, with its rating-answer row pair count in ``copies``."""
    answer_counts = count_copies(
        _get_live_answer_ids(answers), "answer_id"
    ).withColumnRenamed("copies", "answer_copies")
    rating_counts = count_copies(good_ratings, "question_id", "answer_id", "value")
    return skew_join(
        rating_counts,
        answer_counts,
        ["answer_id"],
        find_hot_keys(good_ratings, "answer_id"),
    ).selectExpr(
        "question_id", "answer_id", "value", "copies * answer_copies AS copies"
    )


def get_well_rated_answers(
    answers: DataFrame, ratings: DataFrame, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Join live answers to their good ratings, preserving duplicates. ``question_id`` comes from the rating."""
    pair_counts = _count_rating_answer_pairs(
        answers, filter_good_ratings(ratings, rules.min_rating)
    )
    return repeat_rows(pair_counts, ["question_id", "answer_id", "value"])


def resolve_tags(question_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Join question-tag links to the given tags, returning one ``question_id`` and ``tag`` row per match.

    Both sides come straight from a scan, so Spark broadcasts the tags if they are small enough and
    otherwise splits the skewed partitions of popular tags.
    """
    tag_names = tags.select(
        col("id").alias("tag_id"), col("normalized_tag").alias("tag")
    )
    return (
        question_tags.filter("question_id IS NOT NULL")
        .join(tag_names, "tag_id")
        .select("question_id", "tag")
    )


def exclude_stop_tags(
    tags: DataFrame, stop_tags: Sequence[str] = STOP_TAGS
) -> DataFrame:
    """Drop tags whose name is null or exactly matches a stop tag."""
    tag_name = col("normalized_tag")
    return tags.filter(tag_name.isNotNull() & ~tag_name.isin(list(stop_tags)))


def build_tag_lists(
    question_tags: DataFrame, tags: DataFrame, stop_tags: Sequence[str] = STOP_TAGS
) -> DataFrame:
    """Collect each question's non-stop tags into a sorted ``tags`` array, with one element per link.

    Duplicate links are pre-aggregated into counts, so a question's group holds at most one row per tag name.
    """
    links = resolve_tags(question_tags, exclude_stop_tags(tags, stop_tags))
    return (
        count_copies(links, "question_id", "tag")
        .groupBy("question_id")
        .agg(sort_array(collect_list(struct("tag", "copies"))).alias("links"))
        .selectExpr(
            "question_id",
            "flatten(transform(links, link -> array_repeat(link.tag, int(link.copies)))) AS tags",
        )
    )


def get_top_rated_answers(
    warehouse: Warehouse, rules: CurationRules = CurationRules(), max_rank: int = 3
) -> DataFrame:
    """Return the good ratings ranked ``max_rank`` or better for each recent, live question with a non-stop tag.

    Ties share a rank. To avoid a skewed window partition for heavily rated questions, ranks are computed
    over each question's distinct rating values, and each task shuffles only the top ``max_rank`` of them.
    """
    good_ratings = filter_good_ratings(warehouse.ratings, rules.min_rating).filter(
        "question_id IS NOT NULL"
    )
    pair_counts = materialize(
        _count_rating_answer_pairs(warehouse.answers, good_ratings), "rated-pairs"
    )
    eligible_questions = (
        warehouse.questions.filter(IS_LIVE)
        .filter(rules.is_recent())
        .groupBy(col("id").alias("question_id"))
        .agg(count("*").alias("question_copies"))
        .join(
            build_tag_lists(warehouse.question_tags, warehouse.tags, rules.stop_tags),
            "question_id",
        )
    )
    rank_window = Window.partitionBy("question_id").orderBy(desc("value"))
    ranked_values = (
        pair_counts.groupBy("question_id", "value")
        .agg(F.sum("copies").alias("tied"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= max_rank)
        .withColumn("better", F.sum("tied").over(rank_window) - col("tied"))
        .join(eligible_questions, "question_id")
        .selectExpr(
            "question_id",
            "value",
            "1 + better * question_copies AS rank",
            "question_copies",
            "tags",
        )
        .filter(col("rank") <= max_rank)
    )
    top_ratings = skew_join(
        pair_counts,
        ranked_values,
        ["question_id", "value"],
        find_hot_keys(pair_counts, "question_id"),
    )
    rating_columns = ["question_id", "answer_id", "value"]
    return repeat_rows(
        top_ratings.selectExpr(
            *rating_columns,
            "int(rank) AS rating_rank",
            "tags",
            "copies * question_copies AS copies",
        ),
        rating_columns,
    )


def _aggregate_evidence_flags(warehouse: Warehouse, rules: CurationRules) -> DataFrame:
    """Aggregate the large tables into three evidence flags per question, using a single shuffle of question ids."""
    good_ratings = filter_good_ratings(warehouse.ratings, rules.min_rating).filter(
        "question_id IS NOT NULL"
    )
    sources_by_flag = {
        "has_approval": warehouse.premoderation.filter(IS_APPROVAL),
        "has_good_answer": skew_join(
            good_ratings.select("question_id", "answer_id").distinct(),
            _get_live_answer_ids(warehouse.answers).distinct(),
            ["answer_id"],
            find_hot_keys(good_ratings, "answer_id"),
            "left_semi",
        ),
        "has_ordinary_tag": resolve_tags(
            warehouse.question_tags, exclude_stop_tags(warehouse.tags, rules.stop_tags)
        ),
    }
    approval_flags, answer_flags, tag_flags = (
        df.select(
            "question_id",
            *(lit(flag == source_flag).alias(flag) for flag in sources_by_flag),
        )
        for source_flag, df in sources_by_flag.items()
    )
    all_flags = approval_flags.unionByName(answer_flags).unionByName(tag_flags)
    return all_flags.groupBy("question_id").agg(
        *(bool_or(flag).alias(flag) for flag in sources_by_flag)
    )


def assess_questions(
    warehouse: Warehouse, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Deduplicate questions and add a non-null boolean flag for each rule.

    ``live``, ``recent``, ``well_answered`` and ``curated`` each imply the previous flag. ``approved``
    implies ``live``, and ``legitimate`` means approved or curated. Text columns are pruned unless selected.
    """

    def coalesce_to_false(condition: Column | str) -> Column:
        return coalesce(
            expr(condition) if isinstance(condition, str) else condition, lit(False)
        )

    return (
        deduplicate_questions(warehouse.questions)
        .join(_aggregate_evidence_flags(warehouse, rules), "question_id", "left")
        .withColumn("live", coalesce_to_false(IS_LIVE))
        .withColumn("recent", coalesce_to_false(col("live") & rules.is_recent()))
        .withColumn("well_answered", coalesce_to_false("recent AND has_good_answer"))
        .withColumn("curated", coalesce_to_false("well_answered AND has_ordinary_tag"))
        .withColumn("approved", coalesce_to_false("live AND has_approval"))
        .withColumn("legitimate", expr("approved OR curated"))
        .drop("has_approval", "has_good_answer", "has_ordinary_tag")
    )


def get_legitimate_questions(
    warehouse: Warehouse, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Return the legitimate rows of ``assess_questions``, filtering out deleted questions at scan time."""
    filtered_warehouse = warehouse.replace(
        questions=warehouse.questions.filter(IS_LIVE)
    )
    return assess_questions(filtered_warehouse, rules).filter("legitimate")
