"""The four catalogue questions on small hand-made catalogues with known answers."""

from __future__ import annotations

import pytest

from reelstat.plans import catalogue
from tests.conftest import canon
from tests.helpers import load_all

# A catalogue made up for these tests; "|" is a TAB and \N the null marker.
TITLES = [
    r"t11|movie|Harbour Lights|Harbour Lights|0|1994|\N|90|Crime,Drama",
    r"t12|movie|Quiet Engines|Motores|0|1997|\N|110|Comedy,Drama",
    r"t13|short|Paper Moons|Paper Moons|0|2012|\N|12|Comedy",
    r"t14|tvMovie|North Pier|North Pier|0|2021|\N|75|Drama",
    r"t15|movie|Salt Road|Salt Road|0|2024|\N|101|Crime",
]
RATINGS = ["t11|7.9|610000", "t12|8.4|400001"]
CREW = [r"t11|\N|nm22", r"t12|\N|\N", r"t13|\N|nm21,nm24"]
PEOPLE = [
    r"nm21|Ada Brook|1950|\N|actress|t13,t11",
    r"nm22|Ben Calder|\N|\N|writer,producer|t13,t14",
    r"nm23|Cleo Dunn|\N|2019|\N|t12,t13,t14,t15,t13",
    r"nm24|Dan Esk|\N|\N|editor|t12",
]


def catalogue_of(spark, titles=TITLES, ratings=RATINGS, crew=CREW, people=PEOPLE):
    return load_all(spark, {"title.basics.tsv": titles, "title.ratings.tsv": ratings,
                            "title.crew.tsv": crew, "name.basics.tsv": people})


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_runtime_stats_on_two_titles(spark):
    t = catalogue_of(spark, titles=TITLES[:2])
    got = rows(catalogue.genre_runtime_stats(t["title_basics"]))
    assert canon(got) == canon([(90.0, 90, 90, "Crime"), (100.0, 90, 110, "Drama"), (110.0, 110, 110, "Comedy")])


def test_runtime_stats_ignore_null_runtime_and_null_genres(spark):
    extra = [r"t16|movie|Unmeasured|\N|0|2003|\N|\N|Western", r"t17|video|Unsorted|\N|0|2004|\N|33|\N"]
    t = catalogue_of(spark, titles=TITLES[:2] + extra)
    got = rows(catalogue.genre_runtime_stats(t["title_basics"]))
    assert canon(got) == canon([(90.0, 90, 90, "Crime"), (100.0, 90, 110, "Drama"), (110.0, 110, 110, "Comedy")])


def test_runtime_stats_zero_runtime_repeated_genre_and_empty_genre(spark):
    titles = [r"a|short|A|A|0|2000|\N|0|Drama,Drama", r"b|short|B|B|0|2000|\N|6|Drama,",
              r"c|movie|C|C|0|2000|\N|4|,x", r"d|movie|D|D|0|2000|\N|\N|Noir", r"e|movie|E|E|0|2000|\N|9|,"]
    t = catalogue_of(spark, titles=titles)
    got = rows(catalogue.genre_runtime_stats(t["title_basics"]))
    # Drama occurs with 0, 0 and 6; ",x" holds the genre ""; Noir has only a
    # null runtime and "," is an empty list, so neither gives a row.
    assert canon(got) == canon([(2.0, 0, 6, "Drama"), (4.0, 4, 4, ""), (4.0, 4, 4, "x")])


def test_acclaimed_titles_inline(spark):
    t = catalogue_of(spark, titles=TITLES[:2])
    assert rows(catalogue.acclaimed_titles(t["title_basics"], t["title_ratings"])) == [("Harbour Lights",)]


def test_acclaimed_titles_bounds_are_inclusive_and_duplicates_kept(spark):
    titles = [
        r"y89|movie|Y89|Y|0|1989|\N|90|Drama", r"y90|movie|Y90|Y|0|1990|\N|90|Drama",
        r"y18|movie|Y18|Y|0|2018|\N|90|Drama", r"y19|movie|Y19|Y|0|2019|\N|90|Drama",
        r"r74|movie|R74|Y|0|2000|\N|90|Drama", r"v49|movie|V49|Y|0|2000|\N|90|Drama",
        r"d1|movie|Same|Y|0|2000|\N|90|Drama", r"d2|movie|Same|Y|0|2000|\N|90|Drama",
        r"m1|Movie|Caps|Y|0|2000|\N|90|Drama", r"m2|movie |Space|Y|0|2000|\N|90|Drama",
    ]
    ratings = ["y89|8|500000", "y90|7.5|500000", "y18|9|600000", "y19|9|600000", "r74|7.4|900000",
               "v49|9|499999", "d1|8|500000", "d2|8|500000", "m1|9|900000", "m2|9|900000"]
    t = catalogue_of(spark, titles=titles, ratings=ratings)
    got = rows(catalogue.acclaimed_titles(t["title_basics"], t["title_ratings"]))
    assert canon(got) == canon([("Y90",), ("Y18",), ("Same",), ("Same",)])


def test_top_title_inline_order(spark):
    t = catalogue_of(spark, titles=TITLES[:2])
    got = rows(catalogue.top_title_by_decade_genre(t["title_basics"], t["title_ratings"]))
    assert got == [(9, "Comedy", "Quiet Engines"), (9, "Crime", "Harbour Lights"), (9, "Drama", "Quiet Engines")]


def test_top_title_early_films_and_unrated(spark):
    titles = TITLES[:2] + [
        r"e1|movie|Lantern Street|x|0|1908|\N|41|Action,Family,Horror",
        r"e2|movie|The Ferry|x|0|1903|\N|9|Action,Short",
    ]
    ratings = ["t11|6.6|12", "e1|6.4|31", "e2|5.2|8"]
    t = catalogue_of(spark, titles=titles, ratings=ratings)
    got = rows(catalogue.top_title_by_decade_genre(t["title_basics"], t["title_ratings"]))
    assert got == [
        (0, "Action", "Lantern Street"), (0, "Family", "Lantern Street"), (0, "Horror", "Lantern Street"),
        (0, "Short", "The Ferry"), (9, "Crime", "Harbour Lights"), (9, "Drama", "Harbour Lights"),
    ]


def test_top_title_year_bounds_and_binary_tie_break(spark):
    titles = [
        r"a|movie|Old|x|0|1899|\N|1|Drama", r"b|movie|Zed|x|0|1900|\N|1|Drama",
        r"c|movie|abe|x|0|1900|\N|1|Drama", r"d|movie|Été|x|0|1909|\N|1|Drama",
        r"e|movie|Late|x|0|1999|\N|1|Drama", r"f|movie|New|x|0|2000|\N|1|Drama",
    ]
    ratings = ["a|9|1", "b|7|1", "c|7|1", "d|7|1", "e|1|1", "f|9|1"]
    t = catalogue_of(spark, titles=titles, ratings=ratings)
    got = rows(catalogue.top_title_by_decade_genre(t["title_basics"], t["title_ratings"]))
    assert got == [(0, "Drama", "Zed"), (9, "Drama", "Late")]


def test_top_title_rejects_range_before_base_year(spark):
    t = catalogue_of(spark)
    with pytest.raises(ValueError):
        catalogue.top_title_by_decade_genre(t["title_basics"], t["title_ratings"], years=(1890, 1999))


def test_prolific_people_inline(spark):
    t = catalogue_of(spark)
    got = rows(catalogue.prolific_people(t["title_basics"], t["name_basics"]))
    assert canon(got) == canon([("Ben Calder", 2), ("Cleo Dunn", 3)])


def test_prolific_people_unknown_ids_namesakes_and_repeats(spark):
    people = PEOPLE + [
        r"nm05|Ghost|\N|\N|\N|x1,x2,x3,x4",
        r"nm06|Cleo Dunn|\N|\N|\N|t13,t14",
        r"nm07|Twice|\N|\N|\N|t13,t13",
        r"nm08|\N|\N|\N|\N|t13,t14",
    ]
    titles = TITLES + [r"t09|tvEpisode|Ep|Ep|0|2015|\N|20|Drama"]
    people.append(r"nm09|Series|\N|\N|\N|t09,t10")
    t = catalogue_of(spark, titles=titles, people=people)
    got = rows(catalogue.prolific_people(t["title_basics"], t["name_basics"]))
    assert canon(got) == canon([
        ("Ben Calder", 2), ("Cleo Dunn", 3), ("Cleo Dunn", 2), ("Twice", 2),
    ])
    # A title type plays no role: one episode in range counts once.
    scores = rows(catalogue.known_for_scores(t["title_basics"], t["name_basics"]).where("nconst = 'nm09'"))
    assert scores == [("nm09", "Series", 1)]


def test_prolific_people_repeated_person_rows_add_up(spark):
    people = [r"nm31|Solo|\N|\N|\N|t13", r"nm31|Solo|\N|\N|\N|t14"]
    t = catalogue_of(spark, people=people)
    assert rows(catalogue.prolific_people(t["title_basics"], t["name_basics"])) == [("Solo", 2)]


def test_prolific_people_minimum_zero_keeps_everyone_with_entries(spark):
    t = catalogue_of(spark)
    got = rows(catalogue.prolific_people(t["title_basics"], t["name_basics"], min_titles=0))
    assert canon(got) == canon([("Ada Brook", 1), ("Ben Calder", 2), ("Cleo Dunn", 3), ("Dan Esk", 0)])


def test_directors_are_counted_by_different_titles(spark):
    crew = CREW + [r"t13|nm09,nm09|\N", r"t13|nm09|\N", r"t14|nm09|\N", r"t11|nm08|\N", r"t13|nm08|\N",
                   r"t13|nm07,nm07|\N", r"t13|nm07|\N", r"t13|nm06|\N", r"t14|nm06|\N"]
    people = PEOPLE + [r"nm09|Dir Nine|\N|\N|director|\N", r"nm09|Another Nine|\N|\N|director|\N"]
    t = catalogue_of(spark, titles=TITLES + TITLES[2:3], crew=crew, people=people)
    got = rows(catalogue.director_title_counts(t["title_basics"], t["title_crew"], t["name_basics"]))
    # nm09 and nm06 directed t13 and t14, however often that is repeated; nm07 only t13; one of
    # nm08's two is too old. nm06 has no person row.
    assert canon(got) == canon([("nm09", "Another Nine", 2), ("nm06", None, 2)])
