"""Named read-only jobs over a data folder holding the raw tables.

Every function takes ``(spark, data_dir)``, reads ``raw_messages`` /
``raw_statuses`` from that folder and returns a lazy DataFrame; nothing is
written.  Jobs that store tables live in :mod:`chatledger.plans.stored`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.timeparts import week_key, week_label
from chatledger.operators import duplicates as dup
from chatledger.operators import clusters, lifecycle, metrics, pairs, people, quality
from chatledger.sources import exports
from chatledger.sources.tables import read_messages, read_sheet_files, read_statuses


def _ms(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.message_status(read_messages(spark, data_dir), read_statuses(spark, data_dir))


# --- lifecycle -------------------------------------------------------------

def latest_status_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event time of each known status per message id."""
    return lifecycle.latest_status_times(read_statuses(spark, data_dir))


def first_status_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest record time of sent, delivered, read and deleted per message id."""
    return lifecycle.first_status_times(read_statuses(spark, data_dir))


def message_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message row with its five latest status times (not stored)."""
    return _ms(spark, data_dir)


def explode_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reached status of each outbound message since 2024."""
    return lifecycle.explode_statuses(_ms(spark, data_dir))


def rank_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival rank of every status row within its message."""
    return lifecycle.rank_statuses(read_statuses(spark, data_dir))


def delivered_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows of messages whose first recorded status is delivered."""
    return lifecycle.delivered_first(read_statuses(spark, data_dir))


def message_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week label and week key of every distinct message date."""
    days = read_messages(spark, data_dir).select(F.to_date("inserted_at").alias("day")).distinct()
    return days.select("day", week_label("day").alias("week"), week_key("day").alias("week_key"))


# --- dashboard metrics -----------------------------------------------------

def activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active over total users since July 2023."""
    return metrics.activation_rate(read_messages(spark, data_dir))


def weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly total and active users since July 2023 (the activation feed's rows)."""
    return metrics.weekly_users(read_messages(spark, data_dir)).orderBy("week")


def user_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct inbound and outbound messages per user and week since July 2023."""
    return metrics.user_weekly_activity(read_messages(spark, data_dir))


def approx_weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly total and active users estimated with HyperLogLog++ sketches."""
    return metrics.approx_weekly_users(read_messages(spark, data_dir))


def weekly_read_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of sent outbound messages that were read, since 2024."""
    return metrics.weekly_read_rate(_ms(spark, data_dir))


def weekly_read_rate_excluding_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly read share of sent outbound messages that never failed, since 2024."""
    return metrics.weekly_read_rate(_ms(spark, data_dir), exclude_failed=True)


def read_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound messages per whole hour from sending to reading."""
    return metrics.read_latency_histogram(_ms(spark, data_dir))


def read_latency_from_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound messages per whole hour from delivery to reading."""
    return metrics.read_latency_histogram(_ms(spark, data_dir), start="delivered_at")


def read_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly approximate median and 90th percentile of send-to-read seconds."""
    return metrics.read_latency_quantiles(_ms(spark, data_dir))


def weekly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly number of outbound messages that reached each status, since 2024."""
    return metrics.weekly_status_counts(_ms(spark, data_dir))


def quick_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rate, latency histogram and status counts in one tagged table (not stored)."""
    return metrics.quick_analytics(_ms(spark, data_dir)).orderBy("query_type", "week", "status")


def delivery_funnel_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sent / delivered / read counts of outbound messages per bot line, since 2024."""
    return metrics.delivery_funnel_by_line(_ms(spark, data_dir))


def weekly_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of sent outbound messages that failed, per bot line, since 2024."""
    return metrics.weekly_failure_rate(_ms(spark, data_dir))


def reply_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound messages per whole hour until the user's next reply in the same conversation."""
    return metrics.reply_latency_histogram(read_messages(spark, data_dir))


def status_record_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late status rows are recorded after their event, per status, in log2-second buckets."""
    return metrics.status_record_lag(read_statuses(spark, data_dir))


# --- data quality ----------------------------------------------------------

def duplicate_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_statuses(read_statuses(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_counts(read_statuses(spark, data_dir))


def direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.direction_counts(read_messages(spark, data_dir))


def invalid_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """message_status rows whose direction is neither inbound nor outbound."""
    messages = quality.invalid_directions(read_messages(spark, data_dir))
    return lifecycle.message_status(messages, read_statuses(spark, data_dir))


def invalid_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_statuses(read_statuses(spark, data_dir))


def orphan_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_statuses(read_statuses(spark, data_dir), read_messages(spark, data_dir))


def outbound_without_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.outbound_without_status(read_messages(spark, data_dir), read_statuses(spark, data_dir))


def repeated_message_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_message_rows(read_messages(spark, data_dir))


def address_role_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.address_role_overlap(read_messages(spark, data_dir))


def out_of_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.out_of_order_statuses(read_statuses(spark, data_dir))


def read_before_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.read_before_sent(read_statuses(spark, data_dir))


def sent_then_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sent_then_failed(read_statuses(spark, data_dir))


def negative_read_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_read_latency(_ms(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the two raw tables."""
    return quality.table_shape([
        ("raw_messages", read_messages(spark, data_dir)),
        ("raw_statuses", read_statuses(spark, data_dir)),
    ])


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows flagged by each quality check, one summary row per check."""
    return quality.data_quality_report(read_messages(spark, data_dir), read_statuses(spark, data_dir))


# --- repeated messages -----------------------------------------------------

def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.similar_pairs(read_messages(spark, data_dir))


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute same-conversation pairs, word-scored, most similar first."""
    return pairs.most_similar_first(_pairs(spark, data_dir))


def exact_copy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.copy_pairs(read_messages(spark, data_dir))


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs scoring strictly between 0.5 and 1."""
    return pairs.similarity_band(_pairs(spark, data_dir), 0.5, 1.0)


def similar_pairs_above_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs scoring above 0.5, copies included."""
    return pairs.similarity_band(_pairs(spark, data_dir), low=0.5)


def unicode_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-minute pairs scored with words of any script."""
    return pairs.similar_pairs(read_messages(spark, data_dir), scorer="unicode")


def pair_scores_both(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.pair_scores_both(read_messages(spark, data_dir))


def repeated_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return dup.find_repeats(read_messages(spark, data_dir))


def duplicate_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dup.duplicate_gap_histogram(pairs.copy_pairs(read_messages(spark, data_dir)))


def duplicate_rate_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_messages(spark, data_dir)
    return dup.duplicate_rate_by_week(messages, dup.find_repeats(messages))


def duplicate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_messages(spark, data_dir)
    return dup.duplicate_chains(messages, pairs.copy_pairs(messages))


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """message_status with ``is_duplicate`` (later copies FALSE) and ``is_repeat`` (not stored)."""
    messages, statuses = read_messages(spark, data_dir), read_statuses(spark, data_dir)
    ms = lifecycle.message_status(messages, statuses)
    return dup.apply_duplicate_flag(ms, dup.find_repeats(messages))


def flag_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate flag with the word-score threshold lowered to 0.8."""
    messages, statuses = read_messages(spark, data_dir), read_statuses(spark, data_dir)
    ms = lifecycle.message_status(messages, statuses)
    return dup.apply_duplicate_flag(ms, dup.find_repeats(messages, threshold=0.8))


def inbound_bigram_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound one-minute pairs by sender, bigram-scored, most similar first."""
    return pairs.most_similar_first(pairs.inbound_bigram_pairs(read_messages(spark, data_dir)))


def bigram_band_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound bigram pairs in [0.6, 1): close but not identical, the typo band."""
    return pairs.similarity_band(pairs.inbound_bigram_pairs(read_messages(spark, data_dir)),
                                 0.6, 1.0, low_inclusive=True)


def fuzzy_inbound_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.fuzzy_inbound_duplicates(read_messages(spark, data_dir))


# --- uploaded exports --------------------------------------------------------

def csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed message rows parsed from the CSV exports of the Messages tab."""
    return exports.csv_messages(read_sheet_files(spark, data_dir))


def csv_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed status rows parsed from the CSV exports of the Statuses tab."""
    return exports.csv_statuses(read_sheet_files(spark, data_dir))


def workbook_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed message rows decoded from the Messages tab of every uploaded workbook."""
    return exports.workbook_messages(read_sheet_files(spark, data_dir))


def workbook_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed status rows decoded from the Statuses tab of every uploaded workbook."""
    return exports.workbook_statuses(read_sheet_files(spark, data_dir))


# --- users and content -------------------------------------------------------

def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who first wrote in a week, and how many of them still write in each later week."""
    return people.user_retention(read_messages(spark, data_dir))


def unreachable_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whom the latest messages no longer reach, how many they missed and since when."""
    return people.unreachable_users(_ms(spark, data_dir))


def content_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each text that the bot sends, how many messages were sent, delivered, read and answered within a day."""
    return people.content_performance(_ms(spark, data_dir), read_messages(spark, data_dir))


def recurring_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of nearly the same wording in all that users write."""
    return clusters.recurring_questions(read_messages(spark, data_dir))


def user_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations of users with bot lines: who starts them, how long they last and how much is said."""
    return people.user_conversations(read_messages(spark, data_dir))
