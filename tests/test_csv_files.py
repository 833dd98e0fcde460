"""CSV readers and the searches on small hand-written files with quoting corner cases."""

from __future__ import annotations

import tempfile

import pytest

from reelstat.operators import search
from reelstat.sources.csv_files import new_user_profile, read_movies_csv

# Invented catalogue rows: quoted commas, doubled quotes, namesakes, an unrated
# movie, a title without a year.
MOVIES_CSV = '''movieId,title,genres
1,Plain Tale (1995),Adventure|Fantasy
2,"Locked Room, The (2018)",Mystery|Thriller
3,"Night, Mystery and Fog (2016)",Drama
4,"Say ""Hi"", Bob (2017)",Comedy
5,Twin (2018),Mystery
6,Twin (2018),Mystery|Drama
7,Unrated Riddle (2016),Mystery
8,No Year,(no genres listed)
'''

# Invented ratings, including one for an unknown movie (99).
RATINGS_CSV = '''userId,movieId,rating,timestamp
1,1,5.0,1000
2,1,5.0,1001
3,1,2.0,1002
1,2,4.5,1003
2,2,1.0,1004
1,3,2.0,1005
2,4,1.5,1006
1,5,5.0,1007
2,5,4.0,1008
3,6,3.0,1009
3,8,0.5,1010
3,99,5.0,1011
'''


@pytest.fixture(scope="module")
def files():
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/movies.csv", "w") as f:
        f.write(MOVIES_CSV)
    with open(f"{folder}/ratings.csv", "w") as f:
        f.write(RATINGS_CSV)
    return folder


def _titles(df):
    return sorted(r.title for r in df.collect())


def test_unquoted_titles_are_cut(spark, files):
    movies = {r.movie_id: r for r in read_movies_csv(spark, f"{files}/movies.csv", quoted=False).collect()}
    assert movies[2].title == '"Locked Room' and movies[2].genres == ' The (2018)"'
    quoted = {r.movie_id: r for r in read_movies_csv(spark, f"{files}/movies.csv").collect()}
    assert quoted[4].title == 'Say "Hi", Bob (2017)'


def test_new_user_profile(spark):
    profile = new_user_profile(spark, [(260, 4), (1, 3)])
    assert [tuple(r) for r in profile.collect()] == [(0, 260, 4.0), (0, 1, 3.0)]
