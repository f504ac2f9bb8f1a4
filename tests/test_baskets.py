"""Test basket parsing on synthetic data against hand-written cases and Python's JSON parser."""

import json
import re
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tallylake.operators.baskets import (
    basket_items,
    explode_baskets,
    parse_baskets,
    with_product_set,
)
from tallylake.operators.frames import create_local_df
from tests.support import make_basket_json, rows


def make_orders_df(spark, baskets):
    df = create_local_df(
        spark, list(enumerate(baskets)), "OrderID bigint, products string"
    )
    return df.repartition(1).selectExpr("*", "TIMESTAMP_NTZ '2024-01-01' AS OrderDate")


def parse_with_spark(spark, baskets, id_type="bigint"):
    """Map each basket string to its items if valid, or to its parse state otherwise."""
    exploded_df = explode_baskets(
        parse_baskets(make_orders_df(spark, baskets), id_type), id_type
    )
    parsed = {}
    columns = ("OrderID", "position", "state", "ProductID", "Quantity")
    for order_id, _, state, *item in rows(exploded_df, *columns):
        parsed[order_id] = (
            [*parsed.get(order_id, []), tuple(item)] if state == "sound" else state
        )
    return {text: parsed[order_id] for order_id, text in enumerate(baskets)}


def parse_with_python(text):
    def reject(_):
        raise ValueError

    def require_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    def parse_item(item):
        product = item.get("ProductID")
        quantity = item.get("Quantity", 0)
        assert (
            product is None
            or type(product) in (int, Decimal)
            and product == int(product)
        )
        assert not isinstance(quantity, str) or re.fullmatch(
            r" *[+-]?[0-9]+ *", quantity
        )
        values = None if product is None else int(product), int(quantity)
        assert all(-(2**63) <= (value or 0) < 2**63 for value in values)
        return values

    try:
        value = json.loads(
            text.replace("'", '"'),
            parse_float=Decimal,
            parse_constant=reject,
            object_pairs_hook=require_unique_keys,
        )
    except ValueError:
        return "malformed"
    if value in ([], {}, ""):
        return "empty"
    try:
        return [parse_item(item) for item in value]
    except (AssertionError, AttributeError, TypeError):
        return "faulty"


def test_parses_valid_baskets_into_items(spark):
    expected = {
        make_basket_json((1, 2), (1, 0), (-5, -1)): [(1, 2), (1, 0), (-5, -1)],
        "[{'ProductID':1,'Quantity':2}]": [(1, 2)],
        '\n[ {"Quantity": " +3 ", "ProductID": 1.0} ]\t': [(1, 3)],
        '[{"ProductID": 1e2, "Quantity": -2.9}, {"Quantity": 25e-1}]': [
            (100, -2),
            (None, 2),
        ],
        '[{"ProductID": null, "Quantity": true}, {"Quantity": false}]': [
            (None, 1),
            (None, 0),
        ],
        '[{"productid": 1, "quantity": 2}, {}]': [(None, 0), (None, 0)],
        '[{"Was": {"ProductID": 9}, "Note": "},:[", "Product\\u0049D": 4}]': [(4, 0)],
        make_basket_json((2**63 - 1, -(2**63))): [(2**63 - 1, -(2**63))],
    }
    assert parse_with_spark(spark, expected) == expected


def test_classifies_empty_malformed_and_faulty_baskets(spark):
    valid = make_basket_json((1, 2))
    baskets_by_state = {
        "empty": ["[]", " { } ", '""', "''"],
        "malformed": [
            *[
                "",
                " ",
                "see form",
                valid[:-1],
                valid + " x",
                valid + "]",
                f"{valid},{valid}",
                f"{valid}],[1",
            ],
            *[
                valid[:-1] + ",]",
                '[{"Note": "it\'s"}]',
                '[{"a": {"b": 1, "b": 1}}]',
                "NaN",
                "[]]",
            ],
            '[{"ProductID": 01, "Quantity": 2}]',
        ],
        "faulty": [
            *[
                None,
                "null",
                "5",
                '"x"',
                '"[]"',
                '{"ProductID": 1}',
                "[1]",
                "[null]",
                "[[]]",
            ],
            *(
                make_basket_json((1, 1), (product, 1))
                for product in ["1", True, 1.5, 1e-30, 2**63, [1]]
            ),
            *(
                make_basket_json((1, quantity))
                for quantity in [None, "2.9", "\t2", "", 1e30, str(2**63), {}]
            ),
        ],
    }
    expected = {
        text: state for state, baskets in baskets_by_state.items() for text in baskets
    }
    assert parse_with_spark(spark, expected) == expected


def test_string_ids_allow_any_character(spark):
    expected = {
        make_basket_json(("A-1", 2), (7, "3")): [("A-1", 2), ("7", 3)],
        make_basket_json(('}, ":', 1), (None, 1)): [('}, ":', 1), (None, 1)],
        "[{'ProductID': 7, 'Quantity': 1}]": [("7", 1)],
        make_basket_json((True, 1)): "faulty",
    }
    assert parse_with_spark(spark, expected, "string") == expected


def test_large_baskets_are_not_truncated(spark):
    items = [(product, 1) for product in range(100_000)]
    orders_df = make_orders_df(
        spark, [make_basket_json(*items), make_basket_json(*items, (0, "2"))]
    )
    totals_df = basket_items(orders_df).groupBy("OrderID").sum("Quantity")
    assert rows(totals_df) == [(0, 100_000), (1, 100_002)]


def test_parses_baskets_exceeding_default_json_parser_limits(spark):
    def make_basket(extra_fields, quantity="2"):
        return f'[{{{extra_fields}, "ProductID": 1, "Quantity": {quantity}}}]'

    note = f'"Note": "{"x" * 30_000}"'
    valid = [
        make_basket(f'"Note": "{"x" * 21_000_000}"'),
        make_basket(f'"{"k" * 60_000}": 1', quantity=f'"{" " * 30_000}2"'),
        make_basket(f'"Was": {"[" * 1100}{"]" * 1100}'),
        make_basket(note, quantity=f"2.{'1' * 1100}"),
    ]
    malformed = [
        make_basket(note)[:-1],
        make_basket(note) + "x",
        make_basket(f'{note}, "Note": 1'),
        "[" * 5000,
    ]
    malformed += [
        make_basket(note[:-1] + '\\q"'),
        make_basket(note, "NaN"),
        f"{make_basket(note)},{make_basket(note)}",
    ]
    actual = list(parse_with_spark(spark, valid + malformed).values())
    assert actual == [[(1, 2)]] * len(valid) + ["malformed"] * len(malformed)


def test_excessive_nesting_raises_instead_of_reporting_malformed(spark):
    with pytest.raises(PySparkException, match='"OrderID":1,.*too deep or too large'):
        parse_with_spark(spark, ["[]", f'[{{"Was": {"[" * 100_000}{"]" * 100_000}}}]'])


def test_product_sets_are_distinct_and_sorted(spark):
    baskets = [
        make_basket_json((10, 1), (-2, 0), (10, 2.5), (None, 1)),
        make_basket_json((None, 1)),
        "[]",
    ]
    product_sets_df = with_product_set(make_orders_df(spark, baskets))
    assert rows(product_sets_df, "OrderID", "products") == [
        (0, [-2, 10]),
        (1, []),
        (2, None),
    ]


VALUES = st.one_of(
    st.integers(-99, 99),
    st.sampled_from(
        [None, True, 2.0, -0.5, 1e3, 1e19, 2**63 - 1, 2**63, "7", " -7", "x", [], {}]
    ),
)
ITEMS = st.dictionaries(st.sampled_from(["ProductID", "Quantity", "Note"]), VALUES)
PLAIN_ITEMS = st.fixed_dictionaries(
    {"ProductID": st.integers(), "Quantity": st.integers()}
)


@st.composite
def damaged_baskets(draw):
    text = json.dumps(draw(st.lists(PLAIN_ITEMS | ITEMS, max_size=3)))
    offset = draw(st.integers(0, len(text)))
    insertion = draw(st.sampled_from(["", "", "", *"[]{},:\"' 0-."]))
    return [text, text[:offset] + insertion + text[offset + draw(st.integers(0, 1)) :]]


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_baskets(), min_size=80, max_size=80))
def test_random_baskets_match_python_parser(spark, pairs):
    expected = {text: parse_with_python(text) for pair in pairs for text in pair}
    assert parse_with_spark(spark, expected) == expected
