"""Rental analyses on small invented rentals against plain Python."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from quarry.plans import rentals

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
RENTAL = "rental_id long, rental_date timestamp, inventory_id long, customer_id long, return_date timestamp"


def _rentals(rng, n, renters, copies):
    """Starts and ends on a coarse grid, so that many coincide; a third belong to renter 1."""
    for i in range(n):
        start = START + dt.timedelta(hours=6 * rng.randrange(40))
        end = rng.choice([None, start, start - dt.timedelta(hours=1), *(start + dt.timedelta(hours=6 * h) for h in range(1, 20))])
        yield i, start, rng.randrange(copies), 1 if i % 3 == 0 else rng.randrange(2, renters), end


def test_peak_demand_counts_each_instant(spark):
    rows = list(_rentals(random.Random(4), 400, 20, 30))
    films = {copy: copy % 7 for copy in range(28)} | {99: 8}
    got = rentals.peak_demand(spark.createDataFrame(rows, RENTAL), spark.createDataFrame(list(films.items()), "inventory_id long, film_id long"))
    want = {}
    for film in {*films.values()}:
        held = [(s, e) for _, s, copy, _, e in rows if films.get(copy) == film and (e is None or e > s)]
        out = {at: sum(s <= at and (e is None or e > at) for s, e in held) for at, _ in held}
        peak = max(out.values(), default=0)
        want[film] = (sum(f == film for f in films.values()), peak, min((at for at in out if out[at] == peak), default=None))
    stamp = lambda at: at and at.astimezone(dt.timezone.utc)
    assert {r.film_id: (r.copies, r.peak_out, stamp(r.peak_at)) for r in got.collect()} == want


def test_rented_together_with_several_large_renters(spark, monkeypatch):
    monkeypatch.setattr(rentals, "PAIRED_FILMS", 4)
    rng = random.Random(9)
    rows = [*_rentals(rng, 300, 15, 40), *((1000 + i, START, i % 40, 2 + i % 2, None) for i in range(80))]
    films = {copy: copy // 2 for copy in range(38)}
    got = rentals.rented_together(spark.createDataFrame(rows, RENTAL), spark.createDataFrame(list(films.items()), "inventory_id long, film_id long"), k=3)
    rented = defaultdict(set)
    for _, _, copy, renter, _ in rows:
        if copy in films:
            rented[renter].add(films[copy])
    pairs = Counter(pair for held in rented.values() for pair in itertools.permutations(held, 2))
    want = set()
    for film in {*films.values()}:
        best = sorted((-n, other) for (a, other), n in pairs.items() if a == film and n >= 2)[:3]
        want |= {(film, other, -n, rank) for rank, (n, other) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want and want


def test_retention_shares_start_at_one(spark):
    rows = [(i, START + dt.timedelta(days=d), 1, c, None) for i, (c, d) in enumerate([(1, 0), (1, 1), (1, 40), (2, 5), (3, 31), (3, 400), (3, 401)])]
    got = {tuple(r) for r in rentals.cohort_retention(spark.createDataFrame(rows, RENTAL)).collect()}
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    assert got == {(march, 0, 2, 1.0), (march, 1, 1, 0.5), (april, 0, 1, 1.0), (april, 12, 1, 1.0)}
