"""Text expressions: blanks, concatenation, literal matching, highlighting,
money formatting and movie key tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Markers that wrap a highlighted search match.
MARK_OPEN = "<font style='background:yellow;color:red'><b>"
MARK_CLOSE = "</b></font>"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Change batches use '' for "no value"."""
    c = col_of(c)
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def concat_text(*parts: Column | str) -> Column:
    """Concatenation in which a NULL part counts as empty text."""
    return F.concat_ws("", *[col_of(p) for p in parts])




def like_live(text: str) -> str:
    """A LIKE pattern in which '%' and '_' stay wildcards and a backslash is
    an ordinary character."""
    return text.replace("\\", "\\\\")


def java_regex_quote(text: str) -> str:
    """Quote ``text`` for a Java regular expression, escaping every ASCII
    character that is not a letter or digit."""
    out = []
    for ch in text:
        if ch.isascii() and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def highlight_all(c: Column | str, needle: str, open_mark: str = MARK_OPEN,
                  close_mark: str = MARK_CLOSE) -> Column:
    """Wrap every non-overlapping case-insensitive occurrence of ``needle``,
    leftmost first, keeping the text's own case."""
    if needle == "":
        return col_of(c)
    replacement = open_mark.replace("\\", "\\\\").replace("$", "\\$") + "$0" + \
        close_mark.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(col_of(c), F.lit("(?iu)" + java_regex_quote(needle)), F.lit(replacement))


def highlight_first(c: Column | str, needle: str, open_mark: str = MARK_OPEN,
                    close_mark: str = MARK_CLOSE) -> Column:
    """Wrap only the first case-sensitive occurrence of ``needle``."""
    c = col_of(c)
    if needle == "":
        return c
    pos = F.instr(c, needle)
    before = c.substr(F.lit(1), pos - 1)
    after = c.substr(pos + F.lit(len(needle)), F.length(c) + F.lit(1))
    marked = F.concat(before, F.lit(open_mark + needle + close_mark), after)
    return F.when(pos > 0, marked).otherwise(c)


def highlight(c: Column | str, needle: str, case_sensitive: bool) -> Column:
    """Search highlighting: the first match when case matters, all otherwise."""
    return highlight_first(c, needle) if case_sensitive else highlight_all(c, needle)


def format_whole(c: Column | str) -> Column:
    """Money as a whole number with thousands separators: 50000000 gives
    '50,000,000'.  Rounds half away from zero first (format_number alone would
    round half to even).  NULL stays NULL."""
    return F.format_number(F.round(col_of(c), 0), 0)


def format_cents(c: Column | str) -> Column:
    """Money with thousands separators and exactly two decimals, without a
    leading zero below 1 (0.5 gives '.50').  NULL stays NULL."""
    return F.call_function("format_number", F.round(col_of(c), 2), F.lit("#,###.00"))


def movie_key(title: Column | str, year: Column | str) -> Column:
    """The 'title|year' token that identifies a movie in bulk actions; a
    missing part is empty."""
    return concat_text(col_of(title), F.lit("|"), col_of(year).cast("string"))


def movie_key_title(token: Column | str) -> Column:
    """Title part of a key token: everything before the last bar; NULL if empty."""
    token = col_of(token)
    year = F.substring_index(token, "|", -1)
    return blank_to_null(F.substring(token, F.lit(1), F.char_length(token) - F.char_length(year) - 1))


def movie_key_year(token: Column | str) -> Column:
    """Year part of a key token (after the last bar); NULL if not a number."""
    return F.substring_index(col_of(token), "|", -1).try_cast("int")


def title_year(title: Column | str, year: Column | str) -> Column:
    """'title(year)', the way lists show a movie."""
    return concat_text(col_of(title), F.lit("("), col_of(year).cast("string"), F.lit(")"))
