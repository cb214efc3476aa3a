"""Extract tables, rows and cells from fetched HTML pages.

An element spans from its opening tag to its closing tag, the next element of the same type or
the end of the input, so unclosed cells and truncated pages need no special handling.
The patterns use possessive quantifiers to avoid backtracking and stack overflows on long pages.
"""

from __future__ import annotations

import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.text import strip

_NAME_END = r"[\s/>]"
_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_ANY_TAG = rf"</?[A-Za-z]{_ATTRIBUTES}>?"
_HIDDEN_CONTENT = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_NAME_END}.*?(?:</\1\s*>|\z))"
)
# Matches a tag with markup in a quoted attribute value. The prefix before that value is
# captured (group 2 when combined with _HIDDEN_CONTENT) so the remaining attributes can be dropped.
_QUOTED_MARKUP = (
    r"""(<[a-z][^<>=]*+(?:=\s*+(?:"[^"<]*+"|'[^'<]*+'|(?!["']))[^<>=]*+)*+)"""
    rf"""=\s*+(?:"[^"]*+"|'[^']*+'){_ATTRIBUTES}"""
)
_SECTION = "t(?:head|body|foot)"
ANY_CELL = "t[dh]"

# Lookup string of every named entity followed by its numeric form and a space.
# _LEGACY_NAMES matches the entities that are valid without a semicolon.
_ENTITIES = "".join(
    f"&{name}{''.join(f'&#{ord(char)};' for char in text)} "
    for name, text in html5.items()
    if name.endswith(";")
)
_LEGACY_NAMES = "|".join(
    sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)
)
_UNTERMINATED_ENTITY = rf"\A&(#[0-9]++|#[xX]\p{{XDigit}}++|{_LEGACY_NAMES});?"
# The two entities whose code points changed between HTML 4 and HTML5.
_REDEFINED_ENTITY = r"\A&[lr]ang;"


def _split_at_tags(markup: Column, tags: str) -> Column:
    """Split at each opening or closing tag matching ``tags``; fragments start after the '<'."""
    fragments = F.split(markup, f"(?i)<(?=/?{tags}{_NAME_END})")
    return F.filter(fragments, lambda _, index: index > 0)


def _opening_tag_pattern(tags: str) -> str:
    return f"<{tags}(?={_NAME_END}){_ATTRIBUTES}>"


def _extract_elements(markup: Column, start_pattern: str, end_tags: str) -> Column:
    """Extract the content after each ``start_pattern`` match, up to any tag in ``end_tags``."""
    content_pattern = f"[^<]*+(?:<(?!/?{end_tags}{_NAME_END})[^<]*+)*+"
    return F.regexp_extract_all(
        markup, F.lit(f"(?i)(?:{start_pattern})({content_pattern})"), 1
    )


def _assign_to_table(state: Column, piece: Column) -> Column:
    """Open a table with ``piece``, or close one and append ``piece`` to its parent table."""
    parsed_tables = state["found"]
    open_stack = state["open"]
    parent_index = F.get(open_stack, 1)
    state_after_open = F.struct(
        F.array_append(parsed_tables, piece).alias("found"),
        F.array_prepend(open_stack, F.size(parsed_tables)).alias("open"),
    )
    updated_tables = F.transform(
        parsed_tables,
        lambda table, i: F.when(
            i == parent_index, F.concat_ws("<", table, piece)
        ).otherwise(table),
    )
    state_after_close = F.struct(
        F.when(parent_index.isNull(), parsed_tables)
        .otherwise(updated_tables)
        .alias("found"),
        F.slice(open_stack, 2, F.size(open_stack)).alias("open"),
    )
    return F.when(piece.startswith("/"), state_after_close).otherwise(state_after_open)


def tables(html: Column | str) -> Column:
    """Extract each table's markup in document order, with comments and scripts removed.

    Nested tables are returned separately and removed from their parent table.
    """
    fragments = _split_at_tags(
        F.regexp_replace(html, f"{_HIDDEN_CONTENT}|{_QUOTED_MARKUP}", "$2"), "table"
    )
    initial_state = F.struct(F.array(), F.array()).cast(
        "struct<found:array<string>,open:array<int>>"
    )
    return F.aggregate(
        fragments, initial_state, _assign_to_table, lambda state: state["found"]
    )


def has_class(table: Column, class_name: str) -> Column:
    """Check whether a table's opening tag has the CSS class ``class_name``."""
    opening_tag = F.regexp_extract(table, rf"\A{_ATTRIBUTES}", 0)
    classes = F.regexp_extract(
        opening_tag, r"""(?i)\sclass\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1
    )
    return classes.rlike(rf"""(?:\A|["'\s]){re.escape(class_name)}(?:["'\s]|\z)""")


def has_tag(markup: Column, tag: str) -> Column:
    """Check whether ``markup`` contains an opening ``tag``."""
    return markup.rlike(f"(?i)<{tag}{_NAME_END}")


def extract_tag_structure(markup: Column) -> Column:
    """Extract lowercase cell, row and section tags without attributes: '<tr><td></td></tr>'."""
    tags = F.regexp_extract_all(
        markup, F.lit(f"(?i)(</?(?:t[dhr]|{_SECTION})){_NAME_END}"), 1
    )
    return F.lower(F.array_join(F.array_append(tags, ""), ">"))


def rows(markup: Column) -> Column:
    """Extract each row's inner HTML. Cells outside a row form an implicit one, as in a browser."""
    start_pattern = f"{_opening_tag_pattern('tr')}|(?=<{ANY_CELL}{_NAME_END})"
    return _extract_elements(markup, start_pattern, "t(?:r|head|body|foot)")


def extract_section_rows(table: Column, section: str) -> Column:
    """Extract the rows of a table's explicit thead, tbody or tfoot elements."""
    sections = F.filter(
        _split_at_tags(table, _SECTION),
        lambda piece: F.lower(piece.substr(1, 5)) == section,
    )
    return F.flatten(F.transform(sections, rows))


def extract_header_rows(table: Column) -> Column:
    """Extract the thead rows or, if there is no thead, the rows with a th cell."""
    rows_with_th = F.filter(rows(table), lambda row: has_tag(row, "th"))
    return F.when(
        has_tag(table, "thead"), extract_section_rows(table, "thead")
    ).otherwise(rows_with_th)


def extract_body_rows(table: Column) -> Column:
    """Extract the tbody rows or, if there is no tbody, the rows without a th cell."""
    rows_without_th = F.filter(rows(table), lambda row: ~has_tag(row, "th"))
    return F.when(
        has_tag(table, "tbody"), extract_section_rows(table, "tbody")
    ).otherwise(rows_without_th)


def cells(row: Column, tags: str = ANY_CELL) -> Column:
    """Extract the inner HTML of each cell in a row; pass 'td' to exclude header cells."""
    return _extract_elements(row, _opening_tag_pattern(tags), ANY_CELL)


def _decode_html4(text: Column) -> Column:
    unescape_method = F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit(
        "unescapeHtml4"
    )
    return F.try_reflect(*unescape_method, text)


def _to_numeric_entity(piece: Column) -> Column:
    """Replace the leading named entity in ``piece`` with its numeric form; null if it has none."""
    entity = F.regexp_extract(piece, r"\A&\w+;", 0)
    numeric_entity = F.substring_index(
        F.split_part(F.lit(_ENTITIES), entity, F.lit(2)), " ", 1
    )
    return F.replace(piece, entity, F.regexp_substr(numeric_entity, F.lit(".+")))


def _decode_entity(piece: Column) -> Column:
    """Decode the leading entity in ``piece``, normalizing HTML5 and unterminated ones first."""
    html4_decoded = F.when(
        ~piece.rlike(_REDEFINED_ENTITY) & (_decode_html4(piece) != piece),
        _decode_html4(piece),
    )
    terminated = F.regexp_replace(piece, _UNTERMINATED_ENTITY, "&$1;")
    normalized = F.coalesce(
        _to_numeric_entity(piece), _to_numeric_entity(terminated), terminated
    )
    return F.coalesce(html4_decoded, _decode_html4(normalized), piece)


def cell_text(cell: Column) -> Column:
    """Extract a cell's text by stripping tags, decoding entities and trimming whitespace."""
    # Fast path: &nbsp; is usually the only entity in a cell, so replacing it skips the decoder.
    cell = F.replace(cell, F.lit("&nbsp;"), F.lit("\xa0"))
    without_tags = F.when(
        cell.contains("<"), F.regexp_replace(cell, _ANY_TAG, "")
    ).otherwise(cell)
    decoded = F.array_join(
        F.transform(F.split(without_tags, "(?=&)"), _decode_entity), ""
    )
    return strip(F.when(cell.contains("&"), decoded).otherwise(without_tags))


def extract_cell_texts(row: Column, tags: str = ANY_CELL) -> Column:
    """Extract the text of each cell in a row."""
    return F.transform(cells(row, tags), cell_text)
