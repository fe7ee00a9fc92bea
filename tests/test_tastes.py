"""Films with several ids, titles liked together and taste segments on small made-up tables."""

from __future__ import annotations

import math

import pytest

from cinesketch.operators import films
from cinesketch.sources import tables


def test_films_are_grouped_by_year_and_plain_title(spark):
    titles = [
        "Harbor, The (1999)", "the  HARBOR (1999)", "The Harbor (2001)", "The Harbor", "The Harbor", "(1999)", " (1999)",
        "Theatre (1999)", "An Oak (1980)", "Oak, An (1980)", None,
    ]
    movies = spark.createDataFrame([(k, t, None) for k, t in enumerate(titles)], tables.MOVIES)
    got = {r["movie_id"]: r["film_id"] for r in films.film_ids(movies).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}
