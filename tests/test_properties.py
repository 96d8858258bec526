"""Laws that hold for any records: generated genre lists, checked on Spark."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import records
from cinecat.operators import genres, records as R

GENRE = st.sampled_from(["科幻", "动作", "剧情", " 喜剧", "", "Drama", "drama"])
LISTS = st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), GENRE), max_size=6)), min_size=0, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def rows_from(lists):
    return [dict(seq=i, title=f"t{i}", genres=g) for i, g in enumerate(lists)]


@SETTINGS
@given(LISTS)
def test_cooccurrence_is_symmetric_and_sums_to_pairs(spark, lists):
    cells = {(r.genre_a, r.genre_b): r.n for r in genres.genre_cooccurrence(records(spark, rows_from(lists))).collect()}
    assert all(cells.get((b, a)) == n for (a, b), n in cells.items())
    k = [len([g for g in lst if g is not None]) for lst in lists if lst is not None]
    assert sum(cells.values()) == sum(x * (x - 1) for x in k)


@SETTINGS
@given(LISTS)
def test_movie_counts_never_exceed_occurrences(spark, lists):
    recs = records(spark, rows_from(lists))
    occ = {r.genre: r.n for r in genres.genre_distribution(recs).collect()}
    per = {r.genre: r.n for r in genres.genre_movie_counts(recs).collect()}
    assert set(per) == set(occ)
    assert all(per[g] <= occ[g] for g in per)


@SETTINGS
@given(LISTS)
def test_combinations_sum_to_lists_of_two_or_more(spark, lists):
    got = genres.genre_combinations(records(spark, rows_from(lists))).collect()
    expected = sum(1 for lst in lists if lst is not None and len([g for g in lst if g is not None]) >= 2)
    assert sum(r.n for r in got) == expected
    assert sorted(r.rank for r in got) == list(range(1, len(got) + 1))


@SETTINGS
@given(LISTS)
def test_cleaning_is_idempotent_and_repartitioning_changes_nothing(spark, lists):
    recs = records(spark, rows_from(lists))
    once = R.clean_movies(recs)
    assert sorted(map(tuple, R.clean_movies(once).collect())) == sorted(map(tuple, once.collect()))
    spread = recs.repartition(7)
    a = sorted(map(tuple, genres.genre_distribution(recs).collect()))
    b = sorted(map(tuple, genres.genre_distribution(spread).collect()))
    assert a == b
