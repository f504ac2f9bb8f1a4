"""SQL expressions for parsing a CSV record with any number of cells.

A quote starts a quoted cell only at the beginning of the cell. Inside a quoted cell, quotes are
escaped by doubling; elsewhere they are literal. Spark's ``from_csv`` cannot distinguish a missing
cell from an empty one, and fails the job on a record with more than 20,480 cells.
"""

# The value ``split_raw_cells`` returns for an opening quote that is never closed.
UNCLOSED_QUOTE_SQL = """'"'"""

_QUOTED_RUNS_PATTERN = '(?:"[^"]*+")*+'
_CELL_PATTERN = f'{_QUOTED_RUNS_PATTERN}(?!")[^,]*+'


def ends_within_quotes(line: str) -> str:
    """Return SQL that checks whether a record's first ``line`` ends inside a quoted cell."""
    return (
        rf"""{line} RLIKE r'\A(?:{_CELL_PATTERN},)*+{_QUOTED_RUNS_PATTERN}"[^"]*+\z'"""
    )


def split_raw_cells(record: str) -> str:
    """Return SQL that splits ``record`` into raw cells, preserving quotes."""
    return f"""regexp_extract_all(concat({record}, ','), r'({_CELL_PATTERN}(?=,)|"),?', 1)"""


def unquote_cell(cell: str) -> str:
    """Return SQL that unquotes a raw cell. Text after the closing quote is left unchanged."""
    # An escaped quote is parsed as the end of one quoted segment and the start of the next.
    unquoted = rf"""regexp_replace({cell}, r'\G"([^"]*+)"(?=("?))', '$1$2')"""
    return f"""if(startswith({cell}, '"'), {unquoted}, {cell})"""


def parse_cells(record: str) -> str:
    """Return SQL that parses ``record`` into an array of unquoted cell values."""
    return f"transform({split_raw_cells(record)}, cell -> {unquote_cell('cell')})"
