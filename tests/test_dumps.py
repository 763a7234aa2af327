"""Tests for parsing SQL dumps and loading the shop database. Invalid lines are synthetic."""

import os
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabcart.errors import NoInputFound
from cabcart.jobs.dump_load import load_dump, merge_dump, restore_shop
from cabcart.schemas import ORDERS, PRODUCTS, REJECTED_STATEMENTS, REVIEWS, USERS
from cabcart.sinks.shop import ShopDatabase
from cabcart.sources.dumps import parse_statements, read_dump_files
from tests.comparison import assert_same_rows


@pytest.fixture
def dump(frame):
    return lambda *lines: frame(
        "line_id long, line_text string", enumerate(lines, start=1)
    )


@pytest.fixture
def product_dump(dump):
    return lambda *suffixes: dump(
        *[f"INSERT INTO products{suffix}" for suffix in suffixes]
    )


@pytest.fixture
def shop(spark):
    return ShopDatabase.in_workspace(spark)


def test_parse_preserves_literal_values(product_dump):
    lines_df = product_dump(
        " ( title , ean,id, created_at,price,vendor,category )VALUES( 'a, (b); ''c'' \\' , 0012,"
        "-7,'2025-03-09T02:30:00.5Z',3,'','NULL' ) ; "
    )
    created_at = datetime(2025, 3, 9, 2, 30, 0, 500_000)
    expected = (
        -7,
        created_at,
        "NULL",
        "0012",
        3.0,
        5000,
        None,
        "a, (b); 'c' \\",
        "",
        None,
    )
    parsed_df = parse_statements(lines_df, PRODUCTS)
    assert parsed_df.select(*PRODUCTS.columns, "problem").first() == expected


def test_parse_reports_error_for_each_invalid_statement(product_dump):
    expected_errors = {
        "(id) VALUES (1)": "malformed statement",
        "(id, title) VALUES (1, 'cut": "malformed statement",
        "(id, title) VALUES (1, 'a' 'b');": "malformed statement",
        "(id) VALUES (1), (2);": "malformed statement",
        "_old (id) VALUES (1);": "malformed statement",
        "(id, title) VALUES (1);": "column and value counts differ",
        "(id, colour) VALUES (1, 'red');": "unknown or repeated column",
        "(id, id) VALUES (1, 1);": "unknown or repeated column",
        "(id) VALUES ('1');": "unfit value for id",
        "(id) VALUES (9223372036854775808);": "unfit value for id",
        "(quantity) VALUES (2147483648);": "unfit value for quantity",
        "(quantity) VALUES (1.5);": "unfit value for quantity",
        "(price) VALUES (NaN);": "unfit value for price",
        "(title) VALUES (12);": "unfit value for title",
        "(ean) VALUES (-12);": "unfit value for ean",
        "(created_at) VALUES ('2025-02-30T00:00:00');": "unfit value for created_at",
        "(created_at) VALUES ('2025-02-03 00:00:00');": "unfit value for created_at",
    }
    parsed_df = parse_statements(product_dump(*expected_errors), PRODUCTS).orderBy(
        "line_id"
    )
    assert [row.problem for row in parsed_df.collect()] == list(
        expected_errors.values()
    )


def test_parse_keeps_only_inserts_for_target_table(dump):
    insert_sql = "INSERT INTO shop_orders (id, total) VALUES (1, -2.5);"
    lines_df = dump(
        "",
        "BEGIN;",
        f"-- {insert_sql}",
        insert_sql.lower(),
        "INSERT INTO reviews",
        insert_sql,
    )
    assert parse_statements(lines_df, ORDERS).select("line_id", "total").collect() == [
        (6, -2.5)
    ]


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text() | st.text("',() ;\\\n"), min_size=20, max_size=20))
def test_arbitrary_text_round_trips_through_dump(dump, bodies):
    bodies = [*bodies, "it's " * 200_000]
    escaped = [body.replace("'", "''") for body in bodies]
    lines_df = dump(
        *[f"INSERT INTO reviews(body,id) VALUES ('{text}',1);" for text in escaped]
    )
    parsed_df = parse_statements(lines_df, REVIEWS).select("line_id", "body")
    assert sorted(parsed_df.collect()) == list(enumerate(bodies, start=1))


def test_line_ids_are_sequential_across_files_and_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "500")
    files = {
        "a.sql": ["", "short"],
        "b.sql": [f"line {number}" for number in range(500)],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    ordered_lines = [(name, line) for name, lines in files.items() for line in lines]
    expected = [(line_id, *line) for line_id, line in enumerate(ordered_lines, start=1)]
    assert_same_rows(read_dump_files(spark, str(tmp_path)), expected)


def test_strips_carriage_return_only_at_end_of_line(spark, tmp_path):
    (tmp_path / "windows.sql").write_bytes(b"'a\rb';\r\nlast")
    lines_df = read_dump_files(spark, str(tmp_path)).select("line_id", "line_text")
    assert_same_rows(lines_df, [(1, "'a\rb';"), (2, "last")])


def test_load_keeps_first_valid_statement_per_id(product_dump, shop):
    lines_df = product_dump(
        "(id, quantity) VALUES (1, 'many');",
        "(id, quantity) VALUES (1, NULL);",
        "(id, quantity) VALUES (1, 3);",
        "(title) VALUES ('no id');",
        "(id) VALUES (2);",
    )
    load_dump(lines_df, shop, PRODUCTS)
    assert_same_rows(
        shop.read(REJECTED_STATEMENTS).select("line_id", "reason"),
        [(1, "unfit value for quantity"), (3, "repeated id"), (4, "null id")],
    )
    load_dump(lines_df, shop, PRODUCTS)
    assert_same_rows(
        shop.read(PRODUCTS).select("id", "quantity"), [(1, None), (2, 5000)]
    )
    assert shop.read(REJECTED_STATEMENTS).filter("reason = 'stored id'").count() == 2


def test_rejected_statements_record_load_id_and_dump_file(
    spark, shop, tmp_path, caplog
):
    statements = [
        f"INSERT INTO {name} (id) VALUES (1);" for name in ("users", "users", "orders")
    ]
    (tmp_path / "people.sql").write_text("\n".join(statements))
    lines_df = read_dump_files(spark, str(tmp_path))
    reports = [
        load_dump(lines_df, shop, table) for table in (USERS, USERS, ORDERS, REVIEWS)
    ]
    assert [(r.accepted, r.rejected) for r in reports] == [
        (1, 1),
        (0, 2),
        (1, 0),
        (0, 0),
    ]
    assert_same_rows(
        shop.read(REJECTED_STATEMENTS).groupBy("load_id", "dump_file").count(),
        [(report.load_id, "people.sql", report.rejected) for report in reports[:2]],
    )
    assert "no INSERT statement for reviews" in caplog.text


def test_restore_loads_all_tables_and_rejects_duplicates_on_rerun(
    spark, shop, tmp_path
):
    (tmp_path / "a.sql").write_text(
        "INSERT INTO users (zip, id) VALUES ('00501', 1);\n"
        "INSERT INTO orders (total, id) VALUES (0.1, 1);\n"
        "INSERT INTO products (id) VALUES (NULL);\n"
    )
    (tmp_path / "b.sql").write_text(
        "INSERT INTO reviews (body, id) VALUES ('', 1);\n"
        "INSERT INTO products (ean, id) VALUES (007, 1);\n"
        "INSERT INTO users (id) VALUES (1);\n"
    )
    first_run, second_run = (restore_shop([str(tmp_path)], shop) for _ in range(2))
    assert [(r.accepted, r.rejected) for r in first_run.values()] == [
        (1, 1),
        (1, 1),
        (1, 0),
        (1, 0),
    ]
    assert [(r.accepted, r.rejected) for r in second_run.values()] == [
        (0, 2),
        (0, 2),
        (0, 1),
        (0, 1),
    ]
    expected = {"ean": "007", "zip": "00501", "total": 0.1, "body": ""}
    for name, column in zip(
        ("products", "users", "orders", "reviews"), expected, strict=True
    ):
        assert spark.table(shop.qualified(name)).select(column).collect() == [
            (expected[column],)
        ]
    rejected_df = shop.read(REJECTED_STATEMENTS).filter(
        f"load_id = '{first_run['users'].load_id}'"
    )
    assert_same_rows(
        rejected_df.select("table_name", "dump_file", "line_id", "reason"),
        [("products", "a.sql", 3, "null id"), ("users", "b.sql", 6, "repeated id")],
    )


def test_restore_raises_when_dump_has_no_shop_tables(shop, tmp_path):
    (tmp_path / "other.sql").write_text(
        "BEGIN;\nINSERT INTO invoices (id) VALUES (1);\nCOMMIT;"
    )
    with pytest.raises(NoInputFound, match="products, users, orders, reviews"):
        restore_shop([str(tmp_path)], shop)


def test_merge_supports_relative_database_path(spark, product_dump, tmp_path):
    shop = ShopDatabase(spark, "relative_shop", os.path.relpath(tmp_path / "the shop"))
    load_dump(product_dump("(id) VALUES (1);"), shop, PRODUCTS)
    merge_dump(product_dump("(id) VALUES (2);"), shop, PRODUCTS)
    assert_same_rows(shop.read(PRODUCTS).select("id"), [(1,), (2,)])
    assert (tmp_path / "the shop" / "products").is_dir()


def test_merge_upserts_last_specified_value_per_column(frame, product_dump, shop):
    nan = float("nan")
    existing_rows = [(1, "old", 1.0, None), (2, "same", nan, 2), (3, "alone", nan, 3)]
    shop.insert(
        PRODUCTS,
        frame("id long, title string, price double, quantity int", existing_rows),
    )
    pre_merge_df = shop.read(PRODUCTS)
    lines_df = product_dump(
        "(id, title, price) VALUES (1, 'new', 2);",
        "(id, price) VALUES (1, NULL);",
        "(id, title) VALUES (2, 'same');",
        "(id, title) VALUES (4, 'added');",
        "(price, id) VALUES (4.5, 4);",
    )
    columns = ["id", "title", "price", "quantity"]
    expected = [(1, "new", None, None), *existing_rows[1:], (4, "added", 4.5, 5000)]

    outcomes = (
        merge_dump(lines_df, shop, PRODUCTS).orderBy("id").select("outcome").collect()
    )
    assert [outcome for (outcome,) in outcomes] == [
        "updated",
        "unchanged",
        "unchanged",
        "inserted",
    ]
    assert_same_rows(shop.read(PRODUCTS).select(*columns), expected)
    assert_same_rows(pre_merge_df.select(*columns), existing_rows)

    rerun_df = merge_dump(lines_df, shop, PRODUCTS).select(*columns, "outcome")
    assert_same_rows(rerun_df, [(*row, "unchanged") for row in expected])
