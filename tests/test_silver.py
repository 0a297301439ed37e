from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, stop_before_writing
from tierforge.plans.refresh import RUN_LOG, refresh_layers, refresh_star
from tierforge.plans.star import (
    StarSchema,
    StarTable,
    load_dimension,
    load_fact,
    load_dimension_with_surrogate_keys,
)

SCHEMA = (
    "sale_id int, buyer_id string, name string, price decimal(5,2), date_inserted int"
)
SALES = [
    (1, "b1", " Ada ", Decimal("1.25"), 1),
    (2, "b1", " Ada L ", Decimal("2.00"), 2),
    (3, None, "Bo", None, None),
]

MAPPING = [
    ("sales", "fct_sale", "price", "FALSE", None),
    ("sales", "fct_sale", "buyer_id", None, "foreign key"),
    ("Sales ", " FCT_SALE", "Sale_ID ", "TRUE", None),
    ("sales", "fct_sale", "sale_id", "FALSE", None),
    ("sales", "dim_buyer", "buyer_id", "TRUE", None),
    ("sales", "dim_buyer", "name", "true", " upper() "),
    ("sales", "dim_buyer", "email", "FALSE", None),
    ("sales", "dim_name", "name", "FALSE", "TRIM()"),
    ("sales", "dim_ghost", "fax", "TRUE", None),
    ("sales", None, "name", "TRUE", None),
    ("other", "dim_other", "name", "TRUE", None),
]

BUYERS = StarTable("dim_buyer", "buyer_id", ("name",))
STAR = StarSchema(
    "raw_sales", StarTable("fct_sale", "sale_id", ("buyer_id", "price")), (BUYERS,)
)


@pytest.fixture
def silver(new_layer):
    return new_layer("silver")


@pytest.mark.parametrize(
    "stopped_at", ["bronze_sales", "dim_buyer", "fct_sale", RUN_LOG]
)
def test_refresh_recovers_from_failure_at_any_table(
    new_layer, silver, frame, stopped_at
):
    raw = new_layer("raw")
    bronze = new_layer("bronze")
    raw.table("raw_sales").replace(frame(SCHEMA, SALES))
    with stop_before_writing(stopped_at):
        refresh_star(STAR, raw, bronze, silver, "night")
    refresh_star(STAR, raw, bronze, silver, "night")
    assert_rows_equal(
        STAR.read(silver).drop("price"), [(1, "b1", " Ada L "), (2, "b1", " Ada L ")]
    )
    run_log_df = silver.read(RUN_LOG).select("table_name", "inserted")
    assert_rows_equal(
        run_log_df, [("bronze_sales", 2), ("dim_buyer", 1), ("fct_sale", 2)]
    )


def test_silver_load_is_skipped_when_bronze_merge_fails(
    spark, new_layer, silver, frame
):
    raw = new_layer("raw")
    bronze = new_layer("bronze")
    raw.table("raw_sales").replace(frame(SCHEMA, SALES))
    bronze.table("bronze_sales").replace(frame(SCHEMA, SALES).drop("price"))
    run = refresh_layers(raw, bronze, silver, STAR.control(spark), STAR.mapping(spark))
    assert [outcome.status for outcome in run.outcomes] == [
        "error"
    ] and silver.names() == []


def test_star_schema_round_trips_through_mapping(spark, frame):
    assert (
        StarSchema.from_mapping(STAR.mapping(spark), "raw_sales", frame(SCHEMA, []))
        == STAR
    )


def test_facts_look_up_stable_surrogate_keys(silver, frame):
    first_df = frame(SCHEMA, [(1, "m", "M", None, 1), (2, "z", "Z", None, 1)])
    second_df = frame(
        SCHEMA,
        [(3, "a", "A", None, 2), (4, "z", None, None, 2), (5, "Z", "Z", None, 2)],
    )
    for batch_number, batch_df in [(1, first_df), (2, second_df), (2, second_df)]:
        load_dimension_with_surrogate_keys(silver, BUYERS, batch_df, batch_number)
    assert_rows_equal(
        silver.read("dim_buyer"),
        [("m", 1, "M", 1), ("z", 2, None, 1), ("Z", 3, "Z", 2), ("a", 4, "A", 2)],
    )
    load_fact(silver, STAR, second_df)
    assert_rows_equal(
        silver.read("fct_sale").select("sale_id", "buyer_key"), [(3, 4), (4, 2), (5, 3)]
    )


def test_unresolved_facts_are_retained_and_resolved_on_later_run(silver, frame):
    sales_df = frame(SCHEMA, SALES)
    for buyers_df, status in [
        (sales_df.limit(0), "unresolved"),
        (sales_df, "resolved"),
    ]:
        load_dimension(silver, BUYERS, buyers_df)
        load_fact(silver, STAR, sales_df)
        assert_rows_equal(
            silver.read("fct_sale").select("sale_id", "buyer_status"),
            [(1, status), (2, status), (3, "missing")],
        )
