"""Reference SQL for jobs whose result plain SQL can state, used to test the jobs.

Each ``.sql`` file lies beside the module of its job and is named for what it
computes. The SQL runs in DuckDB over the input tables registered as views.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent

# Job name -> SQL file, relative to the package.
SQL_FILES = {
    "role_names": "operators/role_names.sql",
    "genre_names": "operators/genre_names.sql",
    "change_drain": "operators/change_drain.sql",
    "high_water_mark": "operators/high_water_mark.sql",
    "genre_fanout": "operators/genre_fanout.sql",
    "affected_films": "operators/affected_films.sql",
    "fanout_sizes": "operators/fanout_sizes.sql",
    "skip_processed": "operators/skip_processed.sql",
    "restrict_by_keys": "operators/restrict_by_keys.sql",
    "change_log_dedup": "operators/change_log_dedup.sql",
    "latest_change_per_key": "operators/latest_change_per_key.sql",
    "late_changes": "operators/late_changes.sql",
    "namesakes": "operators/namesakes.sql",
    "duplicate_links": "operators/duplicate_links.sql",
    "dangling_links": "operators/dangling_links.sql",
    "unlisted_roles": "operators/unlisted_roles.sql",
    "index_coverage": "operators/index_coverage.sql",
    "title_exact_lookup": "operators/title_exact_lookup.sql",
    "sort_by_title": "operators/sort_by_title.sql",
    "genre_facets": "operators/genre_facets.sql",
    "keyword_filter": "operators/keyword_filter.sql",
    "apply_deletes": "plans/apply_deletes.sql",
    "relational_scan": "plans/relational_scan.sql",
    "corpus_tokens": "operators/corpus_tokens.sql",
    "stopword_filter": "operators/stopword_filter.sql",
    "film_person_join": "operators/film_person_join.sql",
    "film_genre_join": "operators/film_genre_join.sql",
    "index_lag": "operators/index_lag.sql",
    "bulk_error_report": "operators/bulk_error_report.sql",
    "strict_validation": "operators/strict_validation.sql",
    "streaming_latest_changes": "operators/latest_change_per_key.sql",
    "streaming_cursor": "streaming/streaming_cursor.sql",
    "streaming_affected_films": "streaming/streaming_affected_films.sql",
}


def oracle_queries() -> dict[str, str]:
    return {name: (_ROOT / rel).read_text() for name, rel in SQL_FILES.items()}
