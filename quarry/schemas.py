"""Declared schemas of the tables the reports read.

Reading Parquet with a declared schema skips footer sampling for schema inference (a
separate job per table) and makes a changed file fail loudly instead of silently changing
a report's types.  Tables not listed here are read with their own schema.
"""

TABLE_SCHEMAS: dict[str, str] = {
    "category": (
        "category_id INT, name STRING, last_update TIMESTAMP"
    ),
    "film": (
        "film_id BIGINT, title STRING, description STRING, release_year INT, rental_duration INT, "
        "rental_rate DECIMAL(4,2), length INT, replacement_cost DECIMAL(5,2), rating STRING, "
        "special_features ARRAY<STRING>, last_update TIMESTAMP"
    ),
    "film_category": (
        "film_id BIGINT, category_id INT, last_update TIMESTAMP"
    ),
    "actor": (
        "actor_id BIGINT, first_name STRING, last_name STRING, last_update TIMESTAMP"
    ),
    "film_actor": (
        "actor_id BIGINT, film_id BIGINT, last_update TIMESTAMP"
    ),
    "inventory": (
        "inventory_id BIGINT, film_id BIGINT, store_id INT, last_update TIMESTAMP"
    ),
    "renter": (
        "customer_id BIGINT, store_id INT, first_name STRING, last_name STRING, email STRING, active INT, "
        "create_date TIMESTAMP, address_id BIGINT, address STRING, district STRING, city_id BIGINT, "
        "city STRING, postal_code STRING, phone STRING"
    ),
    "rental": (
        "rental_id BIGINT, rental_date TIMESTAMP, inventory_id BIGINT, customer_id BIGINT, "
        "return_date TIMESTAMP, staff_id INT, last_update TIMESTAMP"
    ),
    "dorm_room_load": (
        "batch_no INT, pos BIGINT, id BIGINT, name STRING"
    ),
    "dorm_student_load": (
        "batch_no INT, pos BIGINT, id BIGINT, name STRING, birthday TIMESTAMP, room_id BIGINT, sex STRING"
    ),
    "census_person": (
        "person_id BIGINT, age INT, workclass STRING, fnlwgt INT, education STRING, education_num INT, "
        "marital_status STRING, occupation STRING, relationship STRING, race STRING, sex STRING, "
        "capital_gain INT, capital_loss INT, hours_per_week INT, native_country STRING, salary STRING"
    ),
    "app_listing_raw": (
        "landing_file BIGINT, line_no BIGINT, loaded_at TIMESTAMP, app_id STRING, title STRING, "
        "developer_id STRING, developer_name STRING, store_url STRING, seller_site STRING, "
        "age_rating STRING, avg_rating STRING, rating_count STRING, released STRING, updated STRING, "
        "price_usd STRING, primary_genre STRING, all_genres STRING, languages STRING, description STRING"
    ),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
    ),
    "embeddings": (
        "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
    ),
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "nation": (
        "n_nationkey INT, n_name STRING, n_regionkey INT"
    ),
    "region": (
        "r_regionkey INT, r_name STRING"
    ),
    "supplier": (
        "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE"
    ),
}
