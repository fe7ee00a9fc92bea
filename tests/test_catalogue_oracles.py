"""Catalogue, profile and report jobs against DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from cinesketch.plans import catalogue, reports
from conftest import duck, duck_rows, rows_of

CASES = [
    (catalogue.valid_ratings, catalogue.VALID_RATINGS_SQL),
    (catalogue.rejected_ratings, catalogue.REJECTED_RATINGS_SQL),
    (catalogue.clean_links, catalogue.CLEAN_LINKS_SQL),
    (catalogue.clean_user_tags, catalogue.CLEAN_USER_TAGS_SQL),
    (catalogue.named_genome_scores, catalogue.NAMED_GENOME_SCORES_SQL),
    (catalogue.top_genome_tag, catalogue.TOP_GENOME_TAG_SQL),
    (catalogue.top_user_tag, catalogue.TOP_USER_TAG_SQL),
    (catalogue.enriched_movies, catalogue.ENRICHED_MOVIES_SQL),
    (catalogue.rating_distribution, catalogue.RATING_DISTRIBUTION_SQL),
    (catalogue.rating_column_summary, catalogue.RATING_COLUMN_SUMMARY_SQL),
    (catalogue.null_profile, catalogue.NULL_PROFILE_SQL),
    (catalogue.user_tag_genome_matches, catalogue.USER_TAG_GENOME_MATCHES_SQL),
    (reports.genre_rating_report, reports.GENRE_RATING_REPORT_SQL),
    (reports.yearly_genre_rating_report, reports.YEARLY_GENRE_RATING_REPORT_SQL),
    (reports.ratings_by_year, reports.RATINGS_BY_YEAR_SQL),
    (reports.genre_year_trends, reports.GENRE_YEAR_TRENDS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    got = rows_of(job(spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert got, "empty result"
    assert got == want
