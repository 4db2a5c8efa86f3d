"""Every report that reads the tables directly matches its DuckDB statement."""

import pytest

from quarry.plans import apps, census, distribution, dorm, rentals, store
from tests.oracle import assert_same, data_dir

CASES = []
for module in (store, rentals, census, dorm, apps, distribution):
    for name, sql in module.REPORT_SQL.items():
        CASES.append((module, name, sql))

RUNNERS = {"first_percentile_above_threshold": distribution.first_percentile_above_threshold}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql(spark, folder, module, name, sql):
    root = data_dir(folder)
    run = RUNNERS.get(name) or getattr(module, name)
    assert_same(run(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ordered_reports_keep_their_order(spark, folder):
    root = data_dir(folder)
    assert_same(store.film_count_by_category(spark, root), root, store.FILM_COUNT_BY_CATEGORY_SQL, ordered=True)
    assert_same(store.film_city_activity(spark, root), root, store.FILM_CITY_ACTIVITY_SQL, ordered=True)
    assert_same(store.film_not_in_inventory(spark, root), root, store.FILM_NOT_IN_INVENTORY_SQL, ordered=True)
    assert_same(census.census_sex_counts(spark, root), root, census.CENSUS_SEX_COUNTS_SQL, ordered=True)
    assert_same(dorm.dorm_youngest_rooms(spark, root), root, dorm.DORM_YOUNGEST_ROOMS_SQL, ordered=True)
    assert_same(dorm.dorm_widest_age_gap(spark, root), root, dorm.DORM_WIDEST_AGE_GAP_SQL, ordered=True)
