"""CSV field handling on text columns, in the JVM.

Fields are separated by commas. A field that starts with a double quote is quoted: it
runs to the next quote that is not doubled, may hold commas and newlines, and a doubled
quote inside stands for one. A quote inside an unquoted field is a plain character, and
a quoted field left open runs to the end of the text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The inside of a quoted field. Possessive, so that it takes no stack however many doubled
# quotes a field holds.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'

# One field per match, applied to the text with a comma put in front so that every match
# consumes the separator before its field: a quoted field, with any text that follows its
# closing quote, or left open to the end; or a run of non-commas.
FIELD_PATTERN = rf',("{_QUOTED}(?:"[^,]*+|\z)|[^,]*+)'

_CLOSED_QUOTED = rf'^"{_QUOTED}"\z'

# Fields that end in their line, each with its comma, and then a field left open.
_OPENS = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+"{_QUOTED}\z'


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def raw_fields(text) -> Column:
    """The raw (still quoted) field tokens of a record's text."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(text)), F.lit(FIELD_PATTERN), 1)


def unquote(token: Column) -> Column:
    """A field's value: surrounding quotes removed and doubled quotes undone. Text after
    the closing quote belongs to the value as it is."""
    undouble = lambda x: F.replace(x, F.lit('""'), F.lit('"'))
    inside = F.regexp_extract(token, f'^"({_QUOTED})', 1)
    rest = token.substr(F.length(inside) + 3, F.length(token))
    return (
        F.when(~token.startswith('"'), token)
        .when(token.rlike(_CLOSED_QUOTED), undouble(token.substr(F.lit(2), F.length(token) - 2)))
        .otherwise(F.concat(undouble(inside), rest))
    )


def csv_fields(text) -> Column:
    """The unquoted fields of a record's text as array<string>."""
    return F.transform(raw_fields(text), unquote)


def empty_as_null(fields: Column) -> Column:
    """The same array with empty fields as nulls."""
    return F.transform(fields, lambda x: F.when(x != "", x))


def open_after(line, inside: bool) -> Column:
    """Whether a quoted field is open at the end of a line that was entered inside or
    outside one. A quote within an unquoted field is plain text and opens nothing."""
    outside = _col(line).rlike(f"^{_OPENS}")
    if not inside:
        return outside
    return _col(line).rlike(rf'^{_QUOTED}(?:\z|"[^,]*+,{_OPENS})')
