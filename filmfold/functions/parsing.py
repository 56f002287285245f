"""SQL expressions that turn free text into numbers, dates and ids.

Every parser is built from Spark's regular-expression and cast functions, so
it runs inside whole-stage code generation with no Python in the task. Each
function takes SQL expression text and returns SQL expression text (see
:mod:`filmfold.functions.sql`).

Java regular expressions differ from Python's in two ways that matter here:
``\\s`` and ``\\d`` are ASCII-only unless ``(?U)`` is given, and ``.`` also
stops at ``\\r`` and Unicode line separators unless ``(?d)`` is given. The
patterns below carry those flags so that ``\\s`` matches a non-breaking space
and ``.`` stops only at a newline.
"""

from __future__ import annotations

from filmfold.functions.sql import raw

# ---------------------------------------------------------------------------
# Money
# ---------------------------------------------------------------------------

# A dollar range such as "$10-12 million": everything from the first "$" to
# the last dash not followed by a lower-case letter becomes a single "$", so
# the upper end of the range is what remains. Greedy and case-sensitive.
MONEY_RANGE = r"(?d)\$.*[-—–](?![a-z])"
# Citation marks such as "[3]" and the white space after them.
CITATION = r"(?U)\[\d+\]\s*"
# "$21.4 million", "$1.2 billion", also the misspelling "millon".
MONEY_WORD_FORM = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
# "$1,234,567" or "$1.234.567", not followed by " million"/" billion".
MONEY_GROUPED_FORM = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"
# Leftmost match of either form, word form first at the same position.
MONEY_EITHER = f"(?iU)(?:{MONEY_WORD_FORM}|{MONEY_GROUPED_FORM})"

_AMOUNT = r"(?U)\d+\.?\d*"
_GROUPED_AMOUNT = r"(?U)\d.*"
_WORD_SUFFIX = r"(?i)[mb]illi?on$"


def collapse_ranges(t: str) -> str:
    """Reduce a dollar range to its upper end (step 1 of money parsing)."""
    return f"regexp_replace({t}, {raw(MONEY_RANGE)}, {raw(chr(92) + '$')})"


def strip_citations(t: str) -> str:
    """Delete citation marks such as ``[3]`` and the white space after them."""
    return f"regexp_replace({t}, {raw(CITATION)}, '')"


def money_text(t: str, strip_citation_marks: bool = False) -> str:
    """Text after steps 1 and 2: ranges collapsed, citations optionally removed."""
    cleaned = collapse_ranges(t)
    return strip_citations(cleaned) if strip_citation_marks else cleaned


def money_token(t: str) -> str:
    """The leftmost substring in either money form, or NULL."""
    return f"regexp_substr({t}, {raw(MONEY_EITHER)})"


def money_form_matches(t: str, form: str) -> str:
    """True when the given form ('word' or 'grouped') matches anywhere, ignoring case."""
    pattern = MONEY_WORD_FORM if form == "word" else MONEY_GROUPED_FORM
    return f"({t} RLIKE {raw('(?iU)' + pattern)})"


def money_value(tok: str) -> str:
    """Dollar amount of a token produced by :func:`money_token`.

    The word form is scaled by a million or a billion; the grouped form loses
    its "$" and commas and is read as a decimal, so "$1.234" is 1.234 and
    "$1.234.567" (several points) is NULL.
    """
    word_number = f"try_cast(regexp_substr({tok}, {raw(_AMOUNT)}) AS DOUBLE)"
    scale = (f"CASE WHEN contains(lower({tok}), 'm') THEN CAST(1000000 AS DOUBLE) "
             f"ELSE CAST(1000000000 AS DOUBLE) END")
    grouped_number = f"try_cast(replace(regexp_substr({tok}, {raw(_GROUPED_AMOUNT)}), ',', '') AS DOUBLE)"
    return (f"CASE WHEN {tok} IS NULL THEN CAST(NULL AS DOUBLE) "
            f"WHEN {tok} RLIKE {raw(_WORD_SUFFIX)} THEN {word_number} * {scale} "
            f"ELSE {grouped_number} END")


def parse_money(t: str, strip_citation_marks: bool = False) -> str:
    """Full money grammar: ranges, optional citation removal, first amount."""
    return money_value(money_token(money_text(t, strip_citation_marks)))


# ---------------------------------------------------------------------------
# Dates
# ---------------------------------------------------------------------------

# Full English month names, as written with an initial capital.
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
DATE_F1 = rf"(?:{MONTHS})\s[123]\d,\s\d{{4}}"   # July 11, 1990
DATE_F2 = r"\d{4}.[01]\d.[123]\d"              # 1990-07-11, any separator
DATE_F3 = rf"(?:{MONTHS})\s\d{{4}}"            # July 1990
DATE_F4 = r"\d{4}"                             # 1990
DATE_FORMS = {"F1": DATE_F1, "F2": DATE_F2, "F3": DATE_F3, "F4": DATE_F4}
DATE_ANY = f"(?dU)(?:{DATE_F1}|{DATE_F2}|{DATE_F3}|{DATE_F4})"
_WHITE = r"(?U)\s"


def date_form_matches(t: str, form: str) -> str:
    """True when the named date form matches anywhere, case-sensitively."""
    return f"({t} RLIKE {raw('(?dU)' + DATE_FORMS[form])})"


def date_token(t: str) -> str:
    """The leftmost substring in one of the four date forms, or NULL."""
    return f"regexp_substr({t}, {raw(DATE_ANY)})"


def date_from_token(tok: str) -> str:
    """Calendar date of a token produced by :func:`date_token`."""
    spaced = f"regexp_replace({tok}, {raw(_WHITE)}, ' ')"
    iso = f"concat_ws('-', substring({tok}, 1, 4), substring({tok}, 6, 2), substring({tok}, 9, 2))"
    return (f"CASE WHEN {tok} IS NULL THEN CAST(NULL AS DATE) "
            f"WHEN {tok} RLIKE {raw('(?dU)^' + DATE_F1 + '$')} THEN try_to_date({spaced}, 'MMMM d, yyyy') "
            f"WHEN {tok} RLIKE {raw('(?dU)^' + DATE_F2 + '$')} THEN try_to_date({iso}, 'yyyy-MM-dd') "
            f"WHEN {tok} RLIKE {raw('(?dU)^' + DATE_F3 + '$')} THEN try_to_date({spaced}, 'MMMM yyyy') "
            f"ELSE try_to_date({tok}, 'yyyy') END")


def parse_release_date(t: str) -> str:
    """Calendar date of the leftmost of four date forms in free text.

    F1 and F2 give that day, F3 the first of the month, F4 January 1. A date
    that does not exist in the calendar gives NULL, as does text with no
    match. Days 1-9 never match F1, so "July 4, 1990" falls through to F4.
    """
    return date_from_token(date_token(t))


# ---------------------------------------------------------------------------
# Durations
# ---------------------------------------------------------------------------

DURATION_HOURS = r"(\d+)\s*ho?u?r?s?\s*(\d*)"
DURATION_MINUTES = r"(\d+)\s*m"
DURATION = f"(?U){DURATION_HOURS}|{DURATION_MINUTES}"
_LEADING_NUMBER = r"(?U)^(\d+)"
_TRAILING_NUMBER = r"(?U)(\d*)$"


def duration_form_matches(t: str, form: str) -> str:
    """True when the 'hours', 'minutes' or 'any' form matches anywhere."""
    pattern = {"hours": DURATION_HOURS, "minutes": DURATION_MINUTES,
               "any": f"{DURATION_HOURS}|{DURATION_MINUTES}"}[form]
    return f"({t} RLIKE {raw('(?U)' + pattern)})"


def duration_token(t: str) -> str:
    """The leftmost match of the duration pattern, or NULL."""
    return f"regexp_substr({t}, {raw(DURATION)})"


def minutes_from_token(t: str, tok: str) -> str:
    """Minutes of a token from :func:`duration_token` over the text ``t``.

    An hours match (the token holds an "h") gives 60 * hours + minutes, a
    minutes match its number; empty groups count 0.
    """
    zero = "CAST(0 AS DOUBLE)"
    lead = f"coalesce(try_cast(regexp_extract({tok}, {raw(_LEADING_NUMBER)}, 1) AS DOUBLE), {zero})"
    trail = f"coalesce(try_cast(regexp_extract({tok}, {raw(_TRAILING_NUMBER)}, 1) AS DOUBLE), {zero})"
    return (f"CASE WHEN {t} IS NULL THEN CAST(NULL AS DOUBLE) "
            f"WHEN {tok} IS NULL THEN {zero} "
            f"WHEN contains({tok}, 'h') THEN {lead} * 60 + {trail} "
            f"ELSE {lead} END")


def parse_running_time(t: str) -> str:
    """Minutes in free text by the hours-and-minutes grammar.

    The leftmost match of ``(\\d+)\\s*ho?u?r?s?\\s*(\\d*)|(\\d+)\\s*m`` is
    taken; empty groups count 0. A minutes match gives its number, an hours
    match 60 * hours + minutes. Text without a match gives 0 and NULL text
    gives NULL.
    """
    return minutes_from_token(t, duration_token(t))


# ---------------------------------------------------------------------------
# Identifiers and strict text conversions
# ---------------------------------------------------------------------------

IMDB_ID = r"tt[0-9]{7}"


def imdb_id(link: str, pattern: str = IMDB_ID) -> str:
    """Leftmost ``tt`` + seven ASCII digits in a link; an 8-digit id is cut."""
    return f"regexp_substr({link}, {raw(pattern)})"


# Anchored with \z so that a trailing newline is not accepted.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def integer_or_null(t: str) -> str:
    """Integer of text made of ASCII digits with an optional minus."""
    return f"CASE WHEN {t} RLIKE {raw(INTEGER_TEXT)} THEN try_cast({t} AS BIGINT) END"


def decimal_or_null(t: str) -> str:
    """Number of plain decimal text (optional minus, digits, optional fraction)."""
    return f"CASE WHEN {t} RLIKE {raw(DECIMAL_TEXT)} THEN try_cast({t} AS DOUBLE) END"


def whole_number_or_null(t: str) -> str:
    """Plain decimal text whose value is whole, as an integer."""
    value = decimal_or_null(t)
    return f"CASE WHEN ({value}) = floor({value}) THEN try_cast({value} AS BIGINT) END"


def iso_date_or_null(t: str) -> str:
    """Date written ``yyyy-MM-dd`` when it exists in the calendar."""
    return f"CASE WHEN {t} RLIKE {raw(ISO_DATE_TEXT)} THEN try_to_date({t}, 'yyyy-MM-dd') END"


def exact_flag(t: str, true_text: str = "True") -> str:
    """Non-null boolean: true only for exactly ``true_text``."""
    return f"coalesce({t} = '{true_text}', false)"


def epoch_seconds_to_ntz(seconds: str) -> str:
    """Zone-less date-time equal to the UTC wall clock at Unix ``seconds``."""
    return f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def epoch_seconds_to_utc_date(seconds: str) -> str:
    """UTC calendar date of Unix ``seconds`` (day arithmetic, no time zone)."""
    return f"date_from_unix_date(CAST(floor({seconds} / 86400) AS INT))"
