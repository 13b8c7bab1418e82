"""Column expressions that read fields out of one tagged bibliography record.

A record is the text after a ``#*`` delimiter: the title line, then tag
lines.  ``#index`` carries the paper id and every ``#%`` line one cited id.
Ids are runs of ASCII letters and digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_DELIMITER = "#*"
# Regex form of the delimiter for split(); '*' is escaped.
RECORD_DELIMITER_REGEX = r"#\*"
ID_TAG = "#index"
ID_PATTERN = r"#index([A-Za-z0-9]*)"
REFERENCE_PATTERN = r"#%([A-Za-z0-9]*)"
# Characters U+0000 to U+0020 trimmed from both ends of a title ("$" would also match before a last line end).
EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def paper_id(record: Column) -> Column:
    """Letters and digits right after the first ``#index`` (case-sensitive).

    '' for a bare tag, NULL when the record has no ``#index`` at all.
    """
    return F.when(F.instr(record, ID_TAG) > 0, F.regexp_extract(record, ID_PATTERN, 1))


def title(record: Column) -> Column:
    """Text before the record's first '#', trimmed of U+0000..U+0020 at both ends."""
    return F.regexp_replace(F.substring_index(record, "#", 1), EDGE_CONTROL_PATTERN, "")


def references(record: Column) -> Column:
    """Every ``#%`` id in record order, repeats and empty ids kept."""
    return F.regexp_extract_all(record, F.lit(REFERENCE_PATTERN), 1)


def clean_text_field(text: Column) -> Column:
    """Replace each tab, carriage return and line feed with one space.

    Used before writing tab-separated text so a field cannot break a line.
    """
    return F.translate(text, "\t\r\n", "   ")


def _line_after(record: Column, tag: str) -> Column:
    """The text after the record's first ``tag`` up to the end of its line; NULL without the tag."""
    return F.when(F.instr(record, tag) > 0, F.regexp_extract(record, f"{tag}([^\\n\\r]*)", 1))


def authors(record: Column) -> Column:
    """The distinct names on the first ``#@`` line, trimmed like titles; empty names are dropped."""
    names = F.split(_line_after(record, "#@"), ",", -1)
    trimmed = F.transform(names, lambda name: F.regexp_replace(name, EDGE_CONTROL_PATTERN, ""))
    return F.array_distinct(F.filter(trimmed, lambda name: name != ""))


def year(record: Column) -> Column:
    """The four digits right after the first ``#t``, as a number; NULL if they are none."""
    return F.regexp_extract(record, "#t([0-9]{4})?", 1).try_cast("int")


def venue(record: Column) -> Column:
    """The first ``#c`` line, trimmed like titles."""
    return F.regexp_replace(_line_after(record, "#c"), EDGE_CONTROL_PATTERN, "")
