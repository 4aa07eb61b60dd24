import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from helpers import bag

from marquee.plans import genres, performers, title_links


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_titles_link_like_in_a_full_comparison(spark):
    rng = random.Random(2)
    titles = ["", "a", "é", "Ab", "  The Long Harbor ", *("".join(rng.choice("abcd é") for _ in range(rng.randint(1, 30))) for _ in range(60))]
    for t in list(titles) * 3:  # misspelt copies
        t = list(t)
        for _ in range(rng.randint(0, 1 + len(t) // 4)):
            at = rng.randint(0, len(t))
            t[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "b"])
        titles.append("".join(t))
    rng.shuffle(titles)
    cat = [(t, rng.choice(["2001-01-02", "01/02/2002", "2001", "soon"])) for t in titles[:150]] + [(None, "2001")]
    docs = [(t, rng.choice([2001, 2002, None])) for t in titles[120:]] + [(None, 2001)]
    got = title_links.link_titles(spark.createDataFrame(docs, "title string, year long"), spark.createDataFrame(cat, "title string, release_date string"))
    plain = lambda t: t.strip(" ").lower()
    known = {(plain(t), 2002 if "2002" in d else 2001) for t, d in cat if t is not None and d != "soon"}
    want = []
    for t, y in {(plain(t), y) for t, y in docs if t is not None and y}:
        near = [(edits(t, c), c) for c, cy in known if cy == y]
        near = [n for n in near if 5 * n[0] <= max(len(t), len(n[1]))]
        want.append((t, y, *(min(near)[::-1] if near else (None, None))))
    assert bag(got.collect()) == bag(want)


def test_title_links_of_the_tables(spark, sf001, duck):
    got = [r for r in title_links.film_title_links(spark, sf001).collect() if r.title.isascii() and (r.catalog_title or "").isascii()]
    want = {(r[0], r[1]): r for r in duck.sql(title_links.TITLE_LINKS_SQL).fetchall()}  # compares bytes, so only ASCII titles are equal
    same = [r for r in got if (want[r.title, r.year][2] or "").isascii()]
    assert len(same) > 0.8 * len(want) and bag(same) == bag(want[r.title, r.year] for r in same)


@pytest.mark.parametrize("percent", [1, 20, 50])
def test_genre_sets_are_those_of_a_full_count(spark, percent):
    rng = random.Random(3)
    names = ["Drama", "comedy ", "WAR", "Sci", ""]
    rows = [(str(rng.randint(1, 60)), "|".join(rng.sample(names, rng.randint(0, 5)))) for _ in range(90)] + [("x", "Drama|WAR"), ("1", None)]
    films = defaultdict(set)
    for i, g in rows:
        if i.isdigit():
            films[i] |= {x.strip().lower() for x in (g or "").split("|")} - {""}
    sets = [f for f in films.values() if f]
    n = lambda s: sum(set(s) <= f for f in sets)
    want = []
    for k in range(2, 5):
        for s in combinations(["comedy", "drama", "sci", "war"], k):
            if n(s) and 100 * n(s) >= percent * len(sets):
                chance = 1.0
                for g in s:
                    chance *= n([g]) / len(sets)
                want.append(("|".join(s), k, n(s), n(s) / len(sets) / chance))
    got = genres.combinations(spark.createDataFrame(rows, "movie_id string, genres string"), percent)
    assert bag(got.collect()) == bag(want)
    assert genres.combinations(got.selectExpr("genres AS movie_id", "genres").where("false")).count() == 0


@pytest.mark.parametrize("start", [None, "p3", "nobody"])
def test_steps_between_performers(spark, start):
    rng = random.Random(4)
    casts = [[f"p{i}", f" p{i + 1} ", f"p{i}"] for i in range(12)] + [[f"q{rng.randint(0, 9)}" for _ in range(3)] + [None, " "] for _ in range(9)] + [None, []]
    plain = [{n.strip() for n in c or [] if n and n.strip()} for c in casts]
    n = {p: sum(p in c for c in plain) for c in plain for p in c}
    first = start or min(n, key=lambda p: (-n[p], p))
    steps, newest = {first: 0} if first in n else {}, {first}
    while newest:
        met = set().union(*(c for c in plain if c & newest)) - set(steps)
        steps |= {p: max(steps.values()) + 1 for p in met}
        newest = met
    got = performers.separation(spark.createDataFrame([(c,) for c in casts], "cast array<string>"), start)
    assert bag(got.collect()) == bag((p, k, steps.get(p)) for p, k in n.items())


def test_performers_of_the_tables(spark, sf001):
    rows = performers.performer_separation(spark, sf001).collect()
    assert sum(r.steps == 0 for r in rows) == 1 and len({r.performer for r in rows}) == len(rows)


def test_separation_sends_no_performers_through_the_driver(spark):
    got = performers.separation(spark.createDataFrame([(["a", "b"],), (["b", "c"],)], "cast array<string>"), "a")
    assert sorted(map(tuple, got.collect())) == [("a", 1, 0), ("b", 2, 1), ("c", 1, 2)]
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
