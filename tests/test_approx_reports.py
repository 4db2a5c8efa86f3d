"""Approximate quantile reports stay within their stated rank error."""

import pytest

from quarry.plans import apps, census, store
from tests.approx import check_quantiles
from tests.oracle import data_dir, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_census_age_percentiles(spark, folder):
    root = data_dir(folder)
    got = [tuple(r) for r in census.census_age_percentiles_approx(spark, root).collect()]
    values = sql_rows(root, "SELECT education, age FROM census_person WHERE education IS NOT NULL")
    check_quantiles(got, values, 1, (0.25, 0.5, 0.75))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rental_hours_quantiles(spark, folder):
    root = data_dir(folder)
    got = [tuple(r) for r in store.rental_hours_quantiles_approx(spark, root).collect()]
    values = sql_rows(root, """
        SELECT c.name, (epoch_us(r.return_date) - epoch_us(r.rental_date)) // 3600000000
        FROM rental r JOIN inventory i USING (inventory_id)
        LEFT JOIN film_category fc ON fc.film_id = i.film_id LEFT JOIN category c ON c.category_id = fc.category_id
        WHERE r.return_date IS NOT NULL""")
    check_quantiles(got, values, 1, (0.5, 0.9))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_app_rating_quantiles(spark, folder):
    root = data_dir(folder)
    got = [tuple(r) for r in apps.app_rating_quantiles_approx(spark, root).collect()]
    values = sql_rows(root, apps._LATEST_SQL + """
        SELECT primary_genre, TRY_CAST(avg_rating AS DOUBLE) FROM latest WHERE primary_genre IS NOT NULL""")
    check_quantiles(got, values, 1, (0.25, 0.5, 0.75))
