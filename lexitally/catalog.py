"""Registry of the queries that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lexitally.plans.audits import inputs, results
from lexitally.plans.counting import steps, tallies
from lexitally.plans.estimates import frequencies, line_lengths, vocabulary
from lexitally.plans.frequency import rankings, trends
from lexitally.plans.jobs import count, export, letter_sets, merge, report
from lexitally.plans.maintenance import backfill, edits, history, incremental, ingest
from lexitally.plans.models import (
    classifier,
    clusters,
    embeddings,
    graphs,
    next_token,
    topics,
    zipf,
)
from lexitally.plans.phrases import itemsets, neighbours
from lexitally.plans.profiles import files, sources
from lexitally.plans.search import index, phrases, related, relevance, watch
from lexitally.plans.spelling import terms, variants
from lexitally.streaming import counts, leaderboard, sessions, sightings

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        count.text_scan,
        count.letter_count_job,
        count.line_tally_count_job,
        count.file_tally_count_job,
        count.table_count_job,
        report.count_run_report_job,
        letter_sets.letter_set_count_job,
        merge.merge_stored_results_job,
        export.balanced_vocabulary_export,
        steps.tokenize,
        steps.word_initial,
        steps.filter_by_initial,
        steps.bucket_lookup,
        steps.count_words,
        tallies.merge_counts,
        steps.partition_by_initial,
        steps.sort_within_buckets,
        steps.token_table,
        steps.initial_histogram,
        tallies.line_tally,
        tallies.source_tally,
        tallies.merge_shard_tallies,
        tallies.cross_table_counts,
        tallies.volume_report,
        incremental.incremental_count_job,
        edits.edit_upsert_job,
        backfill.daily_backfill_job,
        ingest.ingest_text_folder,
        history.result_history_job,
        inputs.input_folder_audit,
        results.stored_result_audit,
        results.stored_result_diff,
        rankings.top_words_per_letter,
        rankings.rank_frequency,
        rankings.frequency_spectrum,
        rankings.top_content_words,
        trends.vocabulary_growth,
        trends.trending_words,
        rankings.prefix_completions,
        sources.source_letter_cube,
        files.folder_rollup,
        files.file_vocabulary_profile,
        files.word_dispersion,
        sources.source_keyness,
        sources.source_similarity,
        watch.watch_list_counts,
        index.inverted_index,
        relevance.file_keywords,
        relevance.ranked_search,
        related.related_files,
        phrases.phrase_search,
        watch.concordance,
        neighbours.ngram_counts,
        neighbours.word_associations,
        itemsets.frequent_word_sets,
        terms.normalized_counts,
        variants.spelling_suggestions,
        variants.spelling_families,
        vocabulary.approx_vocabulary_size,
        vocabulary.approx_rolling_vocabulary,
        frequencies.approx_heavy_words,
        frequencies.approx_count_lookup,
        line_lengths.approx_line_quantiles,
        frequencies.sampled_counts,
        graphs.word_centrality,
        graphs.word_communities,
        zipf.zipf_fit,
        next_token.next_token_model,
        classifier.topic_classifier,
        clusters.file_clusters,
        topics.topic_model,
        embeddings.word_vectors,
        counts.stream_folder_counts,
        counts.stream_running_counts,
        counts.stream_hourly_counts,
        leaderboard.stream_sliding_top_words,
        sightings.stream_new_words,
        sessions.stream_writer_sessions,
        sightings.stream_watch_alerts,
    )
}


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent to ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
