"""Parse an order's basket: a JSON string such as ``[{"ProductID": 131, "Quantity": 3}]``.

Single quotes are treated as double quotes. Each basket is classified into one of four states:

``sound``      a non-empty list of valid items; the only state that produces order lines
``empty``      ``[]``, ``{}`` or ``""``
``malformed``  not exactly one strict JSON value; the order is dropped, but the run continues
``faulty``     anything else, such as a missing basket or a null quantity; it fails the run

An item's ``ProductID`` defaults to null. Its ``Quantity`` defaults to 0 and is otherwise truncated
toward zero; ``"3"`` is 3 and ``true`` is 1. Keys are case-sensitive, and other keys are ignored.
``id_type`` is ``"string"`` for catalogues with string product ids.

Basket parsing dominates the cost of most jobs. About 90% of baskets are canonical: each item has
just an integer id and an integer quantity. These are matched by a regex and split on delimiters,
which is several times faster than JSON parsing. Only the rest go through Spark's JSON parser, to
be converted to canonical form. Both paths run within whole-stage code generation.
"""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOUND = "sound"
EMPTY = "empty"
MALFORMED = "malformed"
FAULTY = "faulty"

# Hook applied to the ``parse_baskets`` output before it is exploded, to count or validate states.
Inspector = Callable[[DataFrame], DataFrame] | None


def _list_pattern(item_pattern: str) -> str:
    # Possessive quantifiers keep matching linear and avoid stack overflows on large baskets.
    return rf"\A\[\{{{item_pattern}\}}(?:, ?+\{{{item_pattern}\}})*+\]\z"


_QUOTE_PATTERN = r'["\x27]'
_INTEGER_PATTERN = r" ?+-?+(?:[1-9]\d{0,17}+|0)"
_CANONICAL_BASKET_PATTERN = _list_pattern(
    rf"{_QUOTE_PATTERN}ProductID{_QUOTE_PATTERN}:{_INTEGER_PATTERN}, ?+{_QUOTE_PATTERN}Quantity{_QUOTE_PATTERN}:{_INTEGER_PATTERN}"
)

# Spark's JSON parser ignores trailing content after the first value. To detect it, a basket is
# parsed as [basket, checksum]: the checksum is the second element only if nothing trails it.
_JSON_WITH_CHECKSUM_SQL = (
    """concat('[', replace(products, chr(39), '"'), ',', xxhash64(products), ']')"""
)
_CHECKSUM_MATCHES_SQL = (
    "try_variant_get(_parsed, '$[1]', 'bigint') <=> xxhash64(products)"
)

# Valid item values, as serialized by to_json.
_NUMBER_PATTERN = r"[-\d.E]++"
_ID_PATTERNS = {
    "bigint": rf"null|{_NUMBER_PATTERN}",
    "string": r'null|-?\d++|"(?:[^"\\]|\\.)*+"',
}
_QUANTITY_PATTERN = rf'{_NUMBER_PATTERN}|true|false|" *+[+-]?\d++ *+"'

# Spark's JSON parser rejects very long numbers, keys and strings, as well as deep nesting. Baskets
# up to this size cannot hit those limits.
_PARSER_SAFE_LENGTH = 1_000
# Even with the parser limits lifted, values are built recursively and are capped at 128 MB.
MAX_NESTING = 2_000
_MAX_SAFE_SIZE = 16 << 20
_NO_LIMIT = 2**31 - 1
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
# Captures a string's first 20,000 characters and its remainder. Skips id and quantity values.
_NEXT_STRING_PATTERN = (
    rf'\G((?:[^"]++|"(?:ProductID|Quantity)"\s*+:\s*+"{_JSON_CHAR_PATTERN}*+")*+'
    rf'"{_JSON_CHAR_PATTERN}{{0,20000}}+)({_JSON_CHAR_PATTERN}*+)"'
)


def _from_json_sql(
    json_sql: str, schema: str, max_depth: int, *extra_options: str
) -> str:
    limits = {
        "maxNestingDepth": max_depth,
        "maxNumLen": _NO_LIMIT,
        "maxStringLen": _NO_LIMIT,
    }
    options = [
        *chain(*limits.items()),
        "allowNonNumericNumbers",
        "false",
        *extra_options,
    ]
    return f"from_json({json_sql}, '{schema}', map({', '.join(repr(str(part)) for part in options)}))"


def _fallback_parse_sql(order_label: str) -> str:
    """Build SQL to reparse a large basket with its long strings and keys truncated.

    If that also fails, the basket is malformed or exceeds Spark's limits. If its syntax is valid
    and a limit may be the cause, the job fails with ``order_label`` rather than dropping the order.
    """
    truncated_json = f"""regexp_replace({_JSON_WITH_CHECKSUM_SQL}, r'{_NEXT_STRING_PATTERN}', '$1"')"""
    removed_suffixes = f"array_remove(regexp_extract_all({_JSON_WITH_CHECKSUM_SQL}, r'{_NEXT_STRING_PATTERN}', 2), '')"

    def is_well_formed_sql(max_depth: int) -> str:
        wrapped_json = f"""concat('{{"ignored":', {truncated_json}, '}}')"""
        return f"{_from_json_sql(wrapped_json, '_corrupt_record string', max_depth)}._corrupt_record IS NULL"

    may_exceed_limits = f"""{is_well_formed_sql(_NO_LIMIT)} AND (NOT {is_well_formed_sql(MAX_NESTING)}
        OR octet_length({truncated_json}) > {_MAX_SAFE_SIZE} OR array_size({removed_suffixes}) > 1)"""
    parsed = _from_json_sql(
        truncated_json, "basket variant", MAX_NESTING, "singleVariantColumn", "basket"
    )
    return f"""coalesce(
        {parsed}.basket,
        if({may_exceed_limits},
           raise_error(concat('the basket of ', {order_label}, ' is too deep or too large to read')),
           NULL))"""


def _retry_parse_sql(orders: DataFrame) -> str:
    """Build SQL for ``_parsed`` that retries if the first parse may have hit a parser limit."""
    id_columns = [name for name in ("OrderID", "OrderDate") if name in orders.columns]
    order_label = f"to_json(struct({', '.join([*id_columns, 'left(products, 80) AS beginning'])}))"
    needs_retry = f"NOT _plain AND _parsed IS NULL AND octet_length(products) > {_PARSER_SAFE_LENGTH}"
    return f"if({needs_retry}, {_fallback_parse_sql(order_label)}, _parsed)"


def _reserialize_sql(fields: str, omit_nulls: str = "true") -> str:
    """Build SQL to serialize the parsed basket to JSON with only ``fields``, cast to their types."""
    items = f"try_variant_get(_parsed, '$[0]', 'array<struct<{fields}>>')"
    return f"to_json({items}, map('ignoreNullFields', '{omit_nulls}'))"


def _canonicalize_sql(id_type: str) -> str:
    """Build SQL for a basket's canonical form; null if an item has a value of the wrong type."""
    item_pattern = f'(?:"ProductID":(?:{_ID_PATTERNS[id_type]}))?+,?+(?:"Quantity":(?:{_QUANTITY_PATTERN}))?+'
    typed_json = _reserialize_sql(
        f"ProductID:{id_type},Quantity:bigint", omit_nulls="false"
    )
    return f"""
        CASE
            WHEN _written RLIKE r'{_CANONICAL_BASKET_PATTERN}' THEN _written
            WHEN _written RLIKE r'{_list_pattern(item_pattern)}' THEN {typed_json}
        END"""


def _basket_state_sql() -> str:
    """Build SQL to classify a basket. Casting must neither overflow 64 bits nor truncate an id."""
    preserves_values = (
        "regexp_count(_converted, ':(?!null)') = regexp_count(_written, ':(?!null)')"
    )
    has_fractional_id = rf"""
        _written RLIKE r'"ProductID":-?\d+\.'
        AND (_written RLIKE r'"ProductID":[-\d.]+E-'
             OR {_reserialize_sql("ProductID:decimal(38,19)")} RLIKE r'\.\d*[1-9]|[1-9]E-')"""
    return f"""
        CASE
            WHEN _plain THEN '{SOUND}'
            WHEN products IS NULL THEN '{FAULTY}'
            WHEN NOT {_CHECKSUM_MATCHES_SQL} THEN '{MALFORMED}'
            WHEN _converted = _written THEN '{SOUND}'
            WHEN {preserves_values} AND NOT ({has_fractional_id}) THEN '{SOUND}'
            WHEN to_json(try_variant_get(_parsed, '$[0]')) IN ('[]', '{{}}', '""') THEN '{EMPTY}'
            ELSE '{FAULTY}'
        END"""


def parse_baskets(orders: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Add each basket's ``state`` and canonicalize ``products``, which is null unless ``sound``."""
    # Variants preserve the original values and distinguish null fields from missing ones.
    untyped_json = _reserialize_sql("ProductID:variant,Quantity:variant")
    return (
        orders.selectExpr(
            "*", f"products RLIKE r'{_CANONICAL_BASKET_PATTERN}' AS _plain"
        )
        .selectExpr(
            "*",
            f"if(_plain, NULL, try_parse_json({_JSON_WITH_CHECKSUM_SQL})) AS _parsed",
        )
        .withColumn("_parsed", F.expr(_retry_parse_sql(orders)))
        .selectExpr("*", f"{untyped_json} AS _written")
        .selectExpr("*", f"{_canonicalize_sql(id_type)} AS _converted")
        .selectExpr("*", f"{_basket_state_sql()} AS state")
        .selectExpr(
            "* EXCEPT (products, _plain, _parsed, _written, _converted)",
            f"if(state = '{SOUND}', coalesce(_converted, products), NULL) AS products",
        )
    )


def _items_sql(id_type: str) -> str:
    """Build SQL for a canonical basket's items: substrings, or structs if ids may hold delimiters."""
    substrings = "array_remove(split(products, '}'), ']')"
    structs = "from_json(products, 'array<struct<ProductID:string,Quantity:bigint>>')"
    return f"nvl2(OrderDate, {structs if id_type == 'string' else substrings}, NULL)"


def item_count(id_type: str = "bigint") -> Column:
    """Count the items in a ``parse_baskets`` row; null without a date or a ``sound`` basket."""
    return F.expr(f"array_size({_items_sql(id_type)})")


def explode_baskets(baskets: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Explode ``parse_baskets`` output into rows of ``position``, ``ProductID`` and ``Quantity``.

    An order with no date or no items yields one row with a null ``position``. An order may span
    several input rows, indexed from 0 by ``sheet``. Only its very first item has position 0.
    """
    if id_type == "string":
        product_id = "item.ProductID"
        quantity = "item.Quantity"
    else:
        product_id = "bigint(nullif(substring_index(substring_index(item, ':', -2), ',', 1), 'null'))"
        quantity = "bigint(nullif(substring_index(item, ':', -1), 'null'))"
    exploded = baskets.selectExpr(
        "* EXCEPT (products)",
        f"posexplode_outer({_items_sql(id_type)}) AS (position, item)",
    )
    if "sheet" in baskets.columns:
        exploded = exploded.withColumn(
            "position", F.expr("shiftleft(sheet, 32) + position")
        )
    return exploded.selectExpr(
        "* EXCEPT (item)",
        f"{product_id} AS ProductID",
        f"coalesce({quantity}, 0) AS Quantity",
    )


def basket_items(
    orders: DataFrame, id_type: str = "bigint", inspect: Inspector = None
) -> DataFrame:
    """Return one row per item of each dated order with a ``sound`` basket, keeping other columns."""
    baskets = parse_baskets(orders, id_type)
    # With an inner explode, Catalyst would infer a filter that parses every basket a second time.
    exploded = explode_baskets(
        (inspect(baskets) if inspect else baskets).drop("state"), id_type
    )
    return exploded.filter("position IS NOT NULL")


def order_count() -> Column:
    """Count the ``orders`` in a group of items, without a distinct aggregate."""
    return F.expr("count_if(position = 0) AS orders")


def with_product_set(orders: DataFrame) -> DataFrame:
    """Replace ``products`` with its sorted, distinct, non-null ids; null if there are no items."""
    ids = (
        r"cast(regexp_extract_all(products, r'ProductID.: ?(-?\d+)') AS array<bigint>)"
    )
    product_set = F.expr(f"nvl2(OrderDate, sort_array(array_distinct({ids})), NULL)")
    return parse_baskets(orders).drop("state").withColumn("products", product_set)
