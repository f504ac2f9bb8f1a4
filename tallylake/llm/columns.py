"""Column expressions and column name handling shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def valid_text() -> Column:
    """Return ``text`` that is safe to decode: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def words(text: Column) -> Column:
    """Split ``text`` into an array of words."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def document_key() -> Column:
    """Return the join key for results. Unlike ``doc_id``, it is non-null and identifies the text."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Spark would otherwise evaluate it at each use, which inside a lambda is once per array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of counts.

    Uses recursive doubling, because appending to an array for each element takes quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            index_range(F.ceil(F.log2(F.size(initial) + 1)).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that Catalyst does not inline it into downstream filters."""
    return F.explode(F.array(value))


class OperatorInput:
    """Wraps an operator's input, giving pass-through columns temporary aliases in ``rows``.

    This prevents name collisions between those columns and the operator's intermediate columns.
    """

    def __init__(self, df: DataFrame, *input_cols: str):
        self._names = df.columns
        self.rows = df.toDF(
            *(
                (
                    name
                    if name in input_cols and i == self._names.index(name)
                    else f"_input_{i}"
                )
                for i, name in enumerate(self._names)
            )
        )

    def restore(self, rows: DataFrame, /, **results: Column) -> DataFrame:
        """Select the input columns from ``rows`` under their original names, plus ``results``."""
        columns = [
            results.get(name, F.col(alias)).alias(name)
            for name, alias in zip(self._names, self.rows.columns, strict=True)
            if name == alias or name.lower() not in results
        ]
        new_cols = [name for name in results if name not in self.rows.columns]
        return rows.select(*columns, *(results[name].alias(name) for name in new_cols))
